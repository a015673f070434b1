"""Daily CSV drop files held as text lines: parsing, audit and quarantine.

The input is one row per physical line: (file_name, line_no, line,
received_at). Line 1 of each file is its header; columns are matched by
header name, so files may list them in any order or lack optional ones. A
file whose header lacks a required measure is rejected whole.

Parsing stays inside the JVM:

* a line without quotes splits on commas; a line with quotes is cut into
  fields by one linear regular-expression pass that keeps a quoted field
  (commas and doubled quotes included) whole; a used field then loses its
  outer quotes and has doubled quotes turned into one;
* each file's header becomes a row of column positions, joined to the file's
  lines on file_name. That table has one row per file; the join goes by blocks of
  line numbers (:mod:`orderlake.operators.keyed_join`), so a file holding a
  large share of all lines is spread over many tasks, and adaptive execution
  may still broadcast the header table when it is small;
* values are picked by position, missing-value tokens become null and the
  measures are cast with ``try_cast`` (unreadable numbers become null).

Everything is a projection, a filter or a grouped count; no Python runs per
line.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.operators.keyed_join import join_per_key
from orderlake.sources.tables import EXTRACT_COLUMNS

#: Texts that mean "no value" in a drop file, besides the empty field.
NULL_TOKENS = ("NA", "N/A", "null", "NaN", "#N/A", "n/a", "None")
#: Header names a file must carry, in the files' own dotted spelling.
REQUIRED_HEADER = ("Sales", "Profit", "Quantity", "Discount")
#: One CSV field with the comma before it (a line gets one in front): either a
#: double-quoted text, in which two quotes stand for one, or plain text up to
#: the next comma. Matching fields instead of separators keeps the scan linear.
CSV_FIELD = ',("[^"]*(?:""[^"]*)*"|[^,]*)'
BYTE_ORDER_MARK = "\ufeff"

#: How columns are typed; all others stay text.
COLUMN_TYPES = {
    "Row_ID": "bigint", "Quantity": "bigint",
    "Sales": "double", "Discount": "double", "Profit": "double", "Shipping_Cost": "double",
}


def split_fields(line: Column) -> Column:
    """CSV fields of a line as an array of texts, still quoted as written.

    Lines without a double quote, the usual case, take a plain comma split;
    quoted lines take one regular-expression pass. Quotes are removed later
    with :func:`unquote`, and only from the fields that are used.
    """
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(quoted)


def unquote(field: Column) -> Column:
    """Drop a field's enclosing double quotes and turn two quotes into one."""
    return F.when(field.startswith('"'), F.regexp_replace(F.regexp_replace(field, '^"|"$', ""), '""', '"')).otherwise(
        field
    )


def _null_if_token(v: Column, tokens: Sequence[str]) -> Column:
    """Null for the empty field and the missing-value tokens. Longer values,
    nearly all of them, are kept after one length test."""
    return F.when((F.length(v) > max(map(len, tokens), default=0)) | ~(v.isin("", *tokens)), v)


def to_long(v: Column) -> Column:
    """Whole numbers written as '12' or '12.0' become bigint; others null."""
    d = v.try_cast("decimal(38,18)")
    whole = F.when(d == F.floor(d), d.try_cast("bigint"))
    return F.coalesce(v.try_cast("bigint"), whole)


def header_positions(lines: DataFrame, columns: Sequence[str] = EXTRACT_COLUMNS) -> DataFrame:
    """One row per file: whether it is accepted, how many fields its header
    has and, for each wanted column, its 1-based position (0 when absent).
    Header names are read with '.' as '_' and a leading byte-order mark dropped."""
    header = lines.where(F.col("line_no") == 1).select(
        "file_name",
        F.transform(
            split_fields(F.regexp_replace("line", "^" + BYTE_ORDER_MARK, "")),
            lambda name: F.regexp_replace(unquote(name), r"\.", "_"),
        ).alias("_names"),
    )
    required = [c.replace(".", "_") for c in REQUIRED_HEADER]
    accepted = F.lit(True)
    for c in required:
        accepted = accepted & (F.array_position("_names", c) > 0)
    return header.select(
        "file_name",
        accepted.alias("_accepted"),
        F.size("_names").alias("_width"),
        *[F.array_position("_names", c).cast("int").alias(f"_pos_{c}") for c in columns],
    )


def classify_lines(
    lines: DataFrame, columns: Sequence[str] = EXTRACT_COLUMNS, few_files: bool = False
) -> DataFrame:
    """Every line with its file's header facts and a verdict.

    Adds ``_accepted`` (the file's header has the required columns; false when
    the file has no header line), ``_fields`` (the parsed fields) and
    ``_kind`` in ('header', 'blank', 'kept', 'field_count', 'missing_columns').

    The fields are split before the join with the header table, so they are a
    plain column above the join: filters that later test parsed values are
    evaluated on that column instead of splitting the line once more.

    ``few_files`` says the caller knows the lines come from a bounded number
    of files (a streaming micro-batch), so the header table, one row per
    file, is broadcast without waiting for adaptive execution to measure it.
    """
    heads = header_positions(lines, columns)
    split = lines.withColumn("_fields", split_fields(F.col("line")))
    if few_files:
        joined = split.join(F.broadcast(heads), "file_name", "left")
    else:
        joined = join_per_key(split, heads, "file_name", "line_no", how="left")
    accepted = F.coalesce(F.col("_accepted"), F.lit(False))
    kind = (
        F.when(F.col("line_no") == 1, "header")
        .when(F.col("line") == "", "blank")
        .when(~accepted, "missing_columns")
        .when(F.size(F.col("_fields")) != F.col("_width"), "field_count")
        .otherwise("kept")
    )
    return joined.withColumn("_accepted", accepted).withColumn("_kind", kind)


def _typed(name: str, kind: str) -> Column:
    v = F.col(name)
    if kind == "string":
        return v
    return (to_long(v) if kind == "bigint" else v.try_cast(kind)).alias(name)


def parse_drop_files(
    lines: DataFrame,
    columns: Sequence[str] = EXTRACT_COLUMNS,
    few_files: bool = False,
    null_tokens: Sequence[str] = NULL_TOKENS,
    types: Mapping[str, str] = COLUMN_TYPES,
) -> DataFrame:
    """Typed order-line rows of every kept line of every accepted file, with
    ``source_file`` and ``line_no``. Repeated lines each give a row.

    ``null_tokens`` are the texts that mean no value, besides the empty field, and
    ``types`` maps columns to the Spark types that they are read as; text that a type
    cannot hold becomes null.

    Each step is its own projection: cut the field out by its header
    position, unquote it, map missing-value tokens to null, then type it.
    Every value is computed once and read by the next step, which keeps the
    generated code per step small enough for the JIT compiler.
    """
    return typed_rows(classify_lines(lines, columns, few_files), columns, null_tokens, types)


def typed_rows(
    classified: DataFrame,
    columns: Sequence[str] = EXTRACT_COLUMNS,
    null_tokens: Sequence[str] = NULL_TOKENS,
    types: Mapping[str, str] = COLUMN_TYPES,
) -> DataFrame:
    """The typed rows of the kept lines of already classified lines."""
    kept = classified.where(F.col("_kind") == "kept")
    keys = [F.col("file_name").alias("source_file"), F.col("line_no").cast(T.LongType()).alias("line_no")]
    cut = kept.select(
        *[
            F.when(F.col(f"_pos_{c}") > 0, F.try_element_at("_fields", F.greatest(F.col(f"_pos_{c}"), F.lit(1))))
            .alias(c)
            for c in columns
        ],
        *keys,
    )
    unquoted = cut.select(*[unquote(F.col(c)).alias(c) for c in columns], "source_file", "line_no")
    texts = unquoted.select(*[_null_if_token(F.col(c), null_tokens).alias(c) for c in columns], "source_file", "line_no")
    return texts.select(*[_typed(c, types.get(c, "string")) for c in columns], "source_file", "line_no")


def drop_file_audit(lines: DataFrame) -> DataFrame:
    """Per file: arrival time, all lines, blank lines, whether accepted,
    malformed data lines and rows kept (0 when the file is rejected)."""
    classified = classify_lines(lines)
    return classified.groupBy("file_name").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).cast(T.LongType()).alias("lines"),
        F.count_if(F.col("line") == "").cast(T.LongType()).alias("blank"),
        F.bool_and("_accepted").alias("accepted"),
        F.count_if(F.col("_kind") == "field_count").cast(T.LongType()).alias("malformed"),
        F.count_if(F.col("_kind") == "kept").cast(T.LongType()).alias("rows_kept"),
    )


def drop_quarantine(lines: DataFrame) -> DataFrame:
    """Every line held back, with why: 'missing_columns' for the data lines
    of a rejected file, 'field_count' for a data line whose field count
    differs from its header's. Headers and blank lines never appear."""
    return held_lines(classify_lines(lines))


def held_lines(classified: DataFrame) -> DataFrame:
    """The quarantine rows of already classified lines."""
    held = classified.where(F.col("_kind").isin("missing_columns", "field_count"))
    return held.select("file_name", F.col("line_no").cast(T.LongType()), "line", F.col("_kind").alias("reason"))
