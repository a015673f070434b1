"""Drop-file parsing, audit, quarantine and the arrival-order incremental load,
each against a plain Python version built on the standard csv module."""

from __future__ import annotations

import csv
import datetime as dt
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlake.plans import incremental
from orderlake.plans.drop_jobs import arrivals
from orderlake.sources import drop_files
from orderlake.sources.tables import EXTRACT_COLUMNS, FACT_COLUMNS, extract_lines, table_path

NULLS = {"", "NA", "N/A", "null", "NaN", "#N/A", "n/a", "None"}
REQUIRED = ("Sales", "Profit", "Quantity", "Discount")


def _num(text, kind):
    if text is None:
        return None
    try:
        v = float(text)
    except ValueError:
        return None
    if kind == "long":
        return int(v) if v == int(v) else None
    return v


def brute_parse(lines: pd.DataFrame):
    """(kept rows, audit rows, quarantine rows) of a lines table."""
    kept, audit, held = [], [], []
    for name, g in lines.sort_values(["file_name", "line_no"]).groupby("file_name"):
        by_no = dict(zip(g.line_no, g.line))
        header = next(csv.reader([by_no.get(1, "").lstrip("\ufeff")])) if 1 in by_no else []
        header = [h.replace(".", "_") for h in header]
        ok = 1 in by_no and all(c in header for c in REQUIRED)
        malformed = kept_n = 0
        for no, line in sorted(by_no.items()):
            if no == 1 or line == "":
                continue
            if not ok:
                held.append((name, no, line, "missing_columns"))
                continue
            fields = next(csv.reader([line]))
            if len(fields) != len(header):
                malformed += 1
                held.append((name, no, line, "field_count"))
                continue
            kept_n += 1
            row = {}
            for c in EXTRACT_COLUMNS:
                v = fields[header.index(c)] if c in header else None
                v = None if v is None or v in NULLS else v
                if c in ("Row_ID", "Quantity"):
                    v = _num(v, "long")
                elif c in ("Sales", "Discount", "Profit", "Shipping_Cost"):
                    v = _num(v, "double")
                row[c] = v
            kept.append(tuple(row[c] for c in EXTRACT_COLUMNS) + (name, int(no)))
        audit.append((name, g.received_at.max().to_pydatetime(), len(g), int((g.line == "").sum()), ok,
                      malformed if ok else 0, kept_n if ok else 0))
    return kept, audit, held


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple(None if (isinstance(v, float) and v != v) else v for v in r))
    return sorted(out, key=_key)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lines_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_parse_audit_quarantine_match_csv_module(spark, lines_dir):
    lines = extract_lines(spark, lines_dir)
    want_kept, want_audit, want_held = brute_parse(lines.toPandas())
    got_kept = [tuple(r) for r in drop_files.parse_drop_files(lines).collect()]
    assert _norm(got_kept) == _norm(want_kept)
    got_audit = [tuple(r) for r in drop_files.drop_file_audit(lines).collect()]
    assert _norm(got_audit) == _norm(want_audit)
    got_held = [tuple(r) for r in drop_files.drop_quarantine(lines).collect()]
    assert _norm(got_held) == _norm(want_held)


# Lines made up for the test: a byte-order mark, columns in another order, a
# quoted comma and quote, null tokens, '12.0' as a whole number, a short line,
# an extra field, a blank line, and a second file without Discount.
HEADER = "\ufeffOrder.ID,Sales,Profit,Quantity,Discount,Product.Name,Order.Date"
ODD_LINES = [
    ("f1.csv", 1, HEADER),
    ("f1.csv", 2, 'A1,10.5,2,3,0,"Desk, ""Oak""",2025-01-02'),
    ("f1.csv", 3, "A2,NA,1,12.0,0.1,Lamp,1/2/2025"),
    ("f1.csv", 4, "A3,5,1"),
    ("f1.csv", 5, "A4,5,1,1,0,Pen,2025-01-03,extra"),
    ("f1.csv", 6, ""),
    ("f1.csv", 7, "A5,abc,n/a,,None,#N/A,2025-01-04"),
    ("f2.csv", 1, "Order.ID,Sales,Profit,Quantity"),
    ("f2.csv", 2, "B1,1,1,1"),
]


def test_made_up_drop_lines(spark):
    when = dt.datetime(2025, 1, 5, 3, 0)
    schema = "file_name string, line_no long, line string, received_at timestamp_ntz"
    lines = spark.createDataFrame([(f, n, line, when) for f, n, line in ODD_LINES], schema)
    kept = {r["Order_ID"]: r for r in drop_files.parse_drop_files(lines).collect()}
    assert set(kept) == {"A1", "A2", "A5"}
    assert kept["A1"]["Product_Name"] == 'Desk, "Oak"' and kept["A1"]["Sales"] == 10.5
    assert kept["A2"]["Sales"] is None and kept["A2"]["Quantity"] == 12
    assert kept["A2"]["Order_Date"] == "1/2/2025"
    assert (kept["A5"]["Sales"], kept["A5"]["Profit"], kept["A5"]["Quantity"], kept["A5"]["Product_Name"]) == (
        None, None, None, None
    )
    assert kept["A1"]["Customer_Name"] is None
    held = sorted((r["file_name"], r["line_no"], r["reason"]) for r in drop_files.drop_quarantine(lines).collect())
    assert held == [("f1.csv", 4, "field_count"), ("f1.csv", 5, "field_count"), ("f2.csv", 2, "missing_columns")]
    audit = {r["file_name"]: tuple(r)[2:] for r in drop_files.drop_file_audit(lines).collect()}
    assert audit == {"f1.csv": (7, 1, True, 2, 3), "f2.csv": (2, 0, False, 0, 0)}


DATE_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$")


def _parse_date(text):
    if text is None or not DATE_RE.match(text):
        return None
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


def brute_incremental(warehouse: pd.DataFrame, lines: pd.DataFrame):
    """Apply files one at a time in arrival order, as the definition reads."""
    kept, _, _ = brute_parse(lines)
    cols = list(EXTRACT_COLUMNS)
    rows = pd.DataFrame(kept, columns=cols + ["source_file", "line_no"])
    cutoff = warehouse["Order_Date"].max()
    cutoff = None if pd.isna(cutoff) else cutoff.to_pydatetime()
    files = lines.groupby("file_name").received_at.max().reset_index().sort_values(["received_at", "file_name"])
    appended = []
    for name in files.file_name:
        f = rows[rows.source_file == name][cols]
        recs = {tuple(None if (isinstance(v, float) and v != v) else v for v in r) for r in f.itertuples(index=False)}
        for r in recs:
            rec = dict(zip(cols, r))
            if rec["Sales"] is None or rec["Profit"] is None:
                continue
            rec["Order_Date"] = _parse_date(rec["Order_Date"])
            rec["Ship_Date"] = _parse_date(rec["Ship_Date"])
            if cutoff is not None and (rec["Order_Date"] is None or rec["Order_Date"] <= cutoff):
                continue
            appended.append(rec)
        dated = [r["Order_Date"] for r in appended if r["Order_Date"] is not None]
        if dated:
            cutoff = max([cutoff] + dated) if cutoff is not None else max(dated)
    return appended


def test_drop_files_incremental_matches_sequential(spark, lines_dir, tmp_path):
    lines = extract_lines(spark, lines_dir)
    table = incremental.GrowingTable([table_path(lines_dir, "warehouse_orders")], str(tmp_path / "inc")).create(spark)
    parsed = drop_files.parse_drop_files(lines)
    got = incremental.apply_drop_files(spark, table, parsed, arrivals(lines))
    got_rows = [tuple(r[c] for c in FACT_COLUMNS[:-1]) for r in got.collect()]
    wh = spark.read.parquet(table_path(lines_dir, "warehouse_orders")).select("Order_Date").toPandas()
    want = brute_incremental(wh, lines.toPandas())
    want_rows = [tuple(r[c] for c in FACT_COLUMNS[:-1]) for r in want]
    assert _norm(got_rows) == _norm(want_rows)
    # Running again appends nothing and leaves the table as it was.
    before = table.read(spark).count()
    again = incremental.apply_drop_files(spark, table, parsed, arrivals(lines))
    assert again.count() == 0
    assert table.read(spark).count() == before


def test_drop_files_resume_after_stop(spark, sf001, tmp_path):
    """Applying the first files, stopping, then applying all ends the same as
    one run over all files."""
    lines = extract_lines(spark, sf001)
    files = arrivals(lines).orderBy("received_at", "file_name")
    first = [r["file_name"] for r in files.limit(3).collect()]
    one = incremental.GrowingTable([table_path(sf001, "warehouse_orders")], str(tmp_path / "one")).create(spark)
    incremental.apply_drop_files(spark, one, drop_files.parse_drop_files(lines), arrivals(lines))
    two = incremental.GrowingTable([table_path(sf001, "warehouse_orders")], str(tmp_path / "two")).create(spark)
    early = lines.where(F.col("file_name").isin(*first))
    incremental.apply_drop_files(spark, two, drop_files.parse_drop_files(early), arrivals(early))
    incremental.apply_drop_files(spark, two, drop_files.parse_drop_files(lines), arrivals(lines))
    a = sorted(map(tuple, one.read(spark).collect()), key=_key)
    b = sorted(map(tuple, two.read(spark).collect()), key=_key)
    assert a == b
