"""The star schema against the fact rows that it holds, over several loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake.operators.quality import fact_rows
from orderlake.plans import star
from orderlake.sources.tables import FACT_COLUMNS, order_extract
from orderlake.sources.versions import WarehouseVersions


def _dimension(warehouse, table):
    key, columns = star.DIMENSIONS[table]
    rows = warehouse.read(table).select(key, *columns).collect()
    found = {tuple(r)[1:]: r[0] for r in rows}
    assert len(found) == len(rows) and sorted(found.values()) == list(range(1, len(rows) + 1))
    return found


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_lines_come_back_and_keys_last(spark, request, tmp_path, folder):
    fact = fact_rows(order_extract(spark, request.getfixturevalue(folder))).select(*FACT_COLUMNS)
    warehouse = WarehouseVersions(spark, str(tmp_path / "star"))
    changed = fact.where("Row_ID % 3 > 0").withColumn("Region", F.when(F.col("Region") != "West", F.col("Region")))
    seen = {table: {} for table in star.DIMENSIONS}
    for lines in (fact.where("Row_ID % 2 = 0"), fact, changed, fact.where("false"), fact):
        star.load_star_schema(warehouse, lines)
        back = star.star_lines(warehouse)
        assert back.exceptAll(lines).isEmpty() and lines.exceptAll(back).isEmpty()
        assert len(warehouse.read(star.LINES).columns) == 15
        for table, before in seen.items():
            seen[table] = _dimension(warehouse, table)
            assert before.items() <= seen[table].items()
