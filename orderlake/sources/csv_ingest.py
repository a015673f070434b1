"""Reading the raw order export from CSV.

The export is UTF-8 with a header row and dotted column names
(``Order.ID``). Every field is read as text first; tokens that mean "no value"
become null in every column, and then only the numeric measures are cast,
with ``try_cast`` so a stray word becomes null instead of failing the load.
Dates stay text here: the load parses them later, after de-duplication, so
two rows that differ only in an unreadable date text stay apart.

The reader never infers types from the data (that is a full extra pass over
the files, and one ``NA`` would turn a numeric column into text); the types
come from :data:`EXPORT_TYPES` or the caller. ``multiLine`` stays off unless a
caller asks, so Spark can split large files across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Texts read as missing in any column, besides the empty field. These are
#: the markers spreadsheet and pandas-style exports write for "no value".
NA_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

#: Types of the export's numeric columns, by their names in the file.
EXPORT_TYPES = {
    "Row.ID": "bigint",
    "Sales": "double",
    "Quantity": "bigint",
    "Discount": "double",
    "Profit": "double",
    "Shipping.Cost": "double",
}


def csv_ingest(
    spark: SparkSession,
    path: str | Sequence[str],
    types: Mapping[str, str] | None = None,
    na_tokens: Sequence[str] = NA_TOKENS,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header into a DataFrame with the file's own
    column names and order.

    ``types`` maps column names (as in the header) to Spark SQL types; columns
    not named stay strings. An empty field or any of ``na_tokens`` is null.
    Doubled quotes inside a quoted field stand for one quote. All files must
    list the same columns in the same order; reading one that does not fails.
    """
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    raw = reader.csv(path)
    wanted = dict(EXPORT_TYPES if types is None else types)
    tokens = list(na_tokens)
    cols = []
    for name in raw.columns:
        c = F.col("`" + name.replace("`", "``") + "`")
        text = F.when(c.isin(*tokens) | (c == ""), F.lit(None).cast("string")).otherwise(c)
        if name in wanted:
            text = text.try_cast(wanted[name])
        cols.append(text.alias(name))
    return raw.select(*cols)
