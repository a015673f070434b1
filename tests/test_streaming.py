"""The drop-file stream on made-up line files: drained on demand, restarted,
and run continuously, each ending with every distinct row loaded once."""

from __future__ import annotations

import datetime as dt

from orderlake.streaming import drop_stream

SCHEMA = "file_name string, line_no long, line string, received_at timestamp_ntz"
HEADER = "Order.ID,Order.Date,Region,Sales,Profit,Quantity,Discount"


def _file(name, day, body):
    # Made-up drop file: a header and data lines, one repeated in a later file.
    when = dt.datetime(2025, 1, day, 4, 0)
    lines = [HEADER] + body
    return [(name, i + 1, line, when) for i, line in enumerate(lines)]


FILES = [
    _file("f1.csv", 2, ["A1,2025-01-01,East,10,1,1,0", "A1,2025-01-01,East,5,1,1,0", "A2,bad,West,NA,1,1,0"]),
    _file("f2.csv", 3, ["A3,2025-01-02,East,7,-2,1,0.2", "", "A4,2025-01-02,West"]),
    _file("f2_resend.csv", 4, ["A3,2025-01-02,East,7,-2,1,0.2", "", "A4,2025-01-02,West"]),
    _file("f3.csv", 5, ["A1,2025-01-01,East,10,1,1,0", "A5,2025-01-03,,3,1,2,0"]),
]


def _land(spark, landing, files):
    for i, rows in files:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{landing}/{i:03d}")


def _check(spark, folders):
    rows = sorted((r["Order_ID"], r["Sales"]) for r in drop_stream.loaded_rows(spark, folders).collect())
    assert rows == [("A1", 5.0), ("A1", 10.0), ("A3", 7.0), ("A5", 3.0)]
    kpi = drop_stream.kpi_view(spark, folders).collect()[0]
    assert (kpi["total_sales"], kpi["total_profit"]) == (25.0, 1.0)
    regions = {r["Region"]: r["order_count"] for r in drop_stream.region_view(spark, folders).collect()}
    assert regions == {"East": 2, None: 1}
    held = sorted((r["file_name"], r["reason"]) for r in drop_stream.quarantined_lines(spark, folders).collect())
    assert held == [("f2.csv", "field_count"), ("f2_resend.csv", "field_count")]


def test_drained_with_a_restart(spark, tmp_path):
    landing, folders = str(tmp_path / "landing"), drop_stream.DropStreamFolders(str(tmp_path / "stream"))
    _land(spark, landing, list(enumerate(FILES))[:2])
    drop_stream.run_drop_stream(spark, f"{landing}/*", folders, files_per_batch=1)
    _land(spark, landing, list(enumerate(FILES))[2:])
    drop_stream.run_drop_stream(spark, f"{landing}/*", folders, files_per_batch=1)
    drop_stream.run_drop_stream(spark, f"{landing}/*", folders, files_per_batch=1)
    _check(spark, folders)


def test_continuous_queries(spark, tmp_path):
    landing, folders = str(tmp_path / "landing"), drop_stream.DropStreamFolders(str(tmp_path / "stream"))
    _land(spark, landing, list(enumerate(FILES)))
    queries = drop_stream.start_drop_stream(spark, f"{landing}/*", folders, every="1 second")
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    _check(spark, folders)


def test_rows_are_told_apart_by_their_digest(spark):
    """Null moved to a neighbour, an empty text, a last digit and a microsecond all count."""
    when = dt.datetime(2025, 1, 1)
    row = dict.fromkeys(drop_stream.FACT_SCHEMA.names) | {"Order_Date": when, "Region": "East", "Sales": 0.1}
    changes = [
        {}, {}, {"Region": None, "Category": "East"}, {"Category": ""}, {"Sales": 0.1 + 2**-55},
        {"Order_Date": when.replace(microsecond=1)}, {"Order_Date": None, "Ship_Date": when}, {"Sales": float("nan")},
    ]
    rows = spark.createDataFrame([tuple((row | c).values()) for c in changes], drop_stream.FACT_SCHEMA)
    digests = [bytes(r[0]) for r in rows.select(drop_stream.row_digest()).collect()]
    assert digests[0] == digests[1] and len(set(digests)) == len(changes) - 1
    assert {len(d) for d in digests} == {16}
