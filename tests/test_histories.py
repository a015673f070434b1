"""Baskets, forecasts and histories on hand-worked rows and against plain loops."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from orderlake.operators.baskets import bought_together
from orderlake.operators.cube import sales_cube
from orderlake.operators.discounts import discount_cap_effect
from orderlake.operators.forecast import sales_forecast
from orderlake.operators.histories import customer_cohorts, event_sessions, price_history
from orderlake.sources.tables import warehouse_orders

DAY = dt.datetime(2024, 1, 1)


def test_pairs_of_a_few_orders(spark):
    rows = [("1", "b"), ("1", "a"), ("1", "a"), ("2", "a"), ("2", "b"), ("2", "Z"), ("3", "a"), ("4", None), (None, "a"), (None, "b"), ("5", "c")]
    found = bought_together(spark.createDataFrame(rows, "Order_ID string, Sub_Category string"))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("Z", "a", 1, 1, 3, pytest.approx(1 * 4 / 3)), ("Z", "b", 1, 1, 2, 2.0), ("a", "b", 2, 3, 2, pytest.approx(2 * 4 / 6)),
    ]
    assert bought_together(found.selectExpr("sub_category_a Order_ID", "sub_category_b Sub_Category").where("false")).collect() == []


def test_forecast_equals_a_dummy_variable_regression(spark, sf001):
    orders = warehouse_orders(spark, sf001)
    sales = defaultdict(float)
    for r in orders.where("Order_Date is not null").select("Category", "Order_Date", "Sales").collect():
        sales[r[0], r[1].year * 12 + r[1].month - 1] += r[2]
    latest = max(t for _, t in sales)
    want = {}
    for category in {c for c, _ in sales}:
        t = np.array(sorted(m for c, m in sales if c == category))
        y = np.array([sales[category, m] for m in t.tolist()])
        design = np.column_stack([t - latest, *[(t % 12 == m).astype(float) for m in range(12)]])
        fit = np.linalg.lstsq(design, y, rcond=None)[0]
        for m in range(latest + 1, latest + 13):
            known = (t % 12 == m % 12).any()
            want[category, f"{m // 12}-{m % 12 + 1:02d}"] = fit[0] * (m - latest) + fit[1 + m % 12] if known else None
    found = {(r[0], r[1]): r[2] for r in sales_forecast(orders).collect()}
    assert set(found) == set(want) and all(found[k] == (want[k] and pytest.approx(want[k], rel=1e-6)) for k in want)


def test_forecasts_that_the_past_does_not_determine(spark):
    rows = [("a", dt.datetime(2022, 1, 5), 10.0), ("a", dt.datetime(2023, 1, 7), 22.0), ("a", dt.datetime(2023, 3, 1), 5.0)]
    rows += [("b", dt.datetime(2023, 3, 1), 5.0), (None, dt.datetime(2023, 1, 1), 1.0), (None, dt.datetime(2022, 1, 1), 1.0), ("c", None, 9.0)]
    found = sales_forecast(spark.createDataFrame(rows, "Category string, Order_Date timestamp_ntz, Sales double")).collect()
    assert len(found) == 36 and {r["month"] for r in found} == {f"{2023 + (m > 12)}-{(m - 1) % 12 + 1:02d}" for m in range(4, 16)}
    assert {(r[0], r[1]): r[2] for r in found if r[2] is not None} == {("a", "2024-01"): 34.0, ("a", "2024-03"): 17.0, (None, "2024-01"): 1.0}


def test_a_slow_drift_ends_a_price_period(spark):
    # Undiscounted prices by month: 100, 104, 106 (drifted from 100), 106, a pause, 50.
    rows = [("p", 1, 100.0, 1, 0.0), ("p", 2, 104.0, 2, 0.5), ("p", 2, 156.0, 1, 0.0), ("p", 3, 106.0, 1, 0.0), ("p", 4, 53.0, 1, 0.5), ("p", 9, 100.0, 2, 0.0)]
    rows += [("p", 5, 0.0, 1, 0.0), ("p", 5, 9.0, 0, 0.0), ("p", 5, 9.0, 1, 1.0), ("p", 5, float("nan"), 1, 0.0), ("p", 5, 9.0, 1, None), (None, 5, 9.0, 1, 0.0)]
    rows[1], rows[2] = ("p", 2, 104.0, 2, 0.5), ("p", 2, 104.0, 1, 0.0)  # (208 + 104) / 3 = 104
    df = spark.createDataFrame(
        [(p, dt.datetime(2024, m, 3), s, q, d) for p, m, s, q, d in rows],
        "Product_ID string, Order_Date timestamp_ntz, Sales double, Quantity long, Discount double",
    )
    assert sorted(tuple(r) for r in price_history(df).collect()) == [
        ("p", "2024-01", "2024-02", 100.0, 3), ("p", "2024-03", "2024-04", 106.0, 2), ("p", "2024-09", "2024-09", 50.0, 1),
    ]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_price_periods_by_a_plain_loop(spark, request, folder):
    orders = warehouse_orders(spark, request.getfixturevalue(folder))
    sums = defaultdict(lambda: [0.0, 0, 0])
    for p, at, s, q, d in orders.select("Product_ID", "Order_Date", "Sales", "Quantity", "Discount").collect():
        if None not in (p, at, s, q, d) and s > 0 and q > 0 and 0 <= d < 1:
            own = sums[p, f"{at:%Y-%m}"]
            own[0], own[1], own[2] = own[0] + s / (1 - d), own[1] + q, own[2] + 1
    want: dict[str, list] = defaultdict(list)
    for (product, month), (value, units, lines) in sorted(sums.items()):
        price, own = value / units, want[product]
        if own and abs(price - own[-1][2]) <= 0.05 * own[-1][2] + 1e-9:
            own[-1][1], own[-1][3] = month, own[-1][3] + lines
        else:
            own.append([month, month, price, lines])
    found = sorted(tuple(r) for r in price_history(orders).collect())
    plain = sorted((p, *period) for p, own in want.items() for period in own)
    assert [(r[0], r[1], r[2], r[4]) for r in found] == [(r[0], r[1], r[2], r[4]) for r in plain]
    assert [r[3] for r in found] == pytest.approx([r[3] for r in plain])


def test_cohorts_of_four_customers(spark):
    rows = [("x", 1), ("x", 1), ("x", 3), ("y", 1), ("y", 2), ("z", 3), ("Z", 3), (None, 1)]
    df = spark.createDataFrame([(c, dt.datetime(2024, m, 9)) for c, m in rows] + [("w", None)], "Customer_ID string, Order_Date timestamp_ntz")
    assert sorted(tuple(r) for r in customer_cohorts(df).collect()) == [
        ("2024-01", 0, 2, 2, 1.0), ("2024-01", 1, 2, 1, 0.5), ("2024-01", 2, 2, 1, 0.5), ("2024-03", 0, 2, 2, 1.0),
    ]


EVENTS = "event_id long, ts timestamp_ntz, user_id long, event_type string"


def test_visits_last_past_midnight_and_for_days(spark):
    minutes = [0, 30, 61, 1430, 1445, 1476]  # half an hour still belongs; a minute more does not
    rows = [(i, DAY + dt.timedelta(minutes=m), 1, "purchase" if i % 2 else None) for i, m in enumerate(minutes)]
    rows += [(99, DAY, None, "purchase"), (98, None, 1, "purchase"), rows[1]]
    rows += [(1000 + i, DAY + dt.timedelta(minutes=29 * i), 2, "view") for i in range(200)]  # one visit of four days
    found = event_sessions(spark.createDataFrame(rows, EVENTS))
    at = [DAY + dt.timedelta(minutes=m) for m in minutes]
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, at[0], at[1], 2, 1), (1, at[2], at[2], 1, 0), (1, at[3], at[4], 2, 1), (1, at[5], at[5], 1, 1),
        (2, DAY, DAY + dt.timedelta(minutes=29 * 199), 200, 0),
    ]


def test_visits_by_a_sequential_pass(spark):
    pick = random.Random(5)
    rows = [(i, DAY + dt.timedelta(minutes=pick.randrange(9000)), pick.randrange(4), pick.choice(["purchase", "view"])) for i in range(900)]
    want = []
    for _, ts, user, kind in sorted(rows, key=lambda r: (r[2], r[1])):
        if want and want[-1][0] == user and ts - want[-1][2] <= dt.timedelta(minutes=20):
            want[-1][2:] = [ts, want[-1][3] + 1, want[-1][4] + (kind == "purchase")]
        else:
            want.append([user, ts, ts, 1, int(kind == "purchase")])
    found = event_sessions(spark.createDataFrame(rows + rows[:300], EVENTS), gap_minutes=20)
    assert sorted(list(r) for r in found.collect()) == want


def test_cube_and_discount_cap_of_a_few_lines(spark):
    rows = [("1", DAY, "A", "N", "c", 10.0, 1.0, 0.5), ("1", DAY, "A", None, "c", 20.0, 2.0, 0.4), ("2", None, "B", "N", "c", 5.0, -1.0, None), (None, DAY, "A", "N", "c", 1.0, 0.0, 1.0)]
    df = spark.createDataFrame(rows, "Order_ID string, Order_Date timestamp_ntz, Category string, Region string, Segment string, Sales double, Profit double, Discount double")
    found = {tuple(r)[:5]: tuple(r)[5:] for r in sales_cube(df).collect()}
    assert found["", None, None, None, None] == (2, 36.0, 2.0)
    assert found["Region", None, None, "N", None] == (2, 16.0, 0.0) and found["Region", None, None, None, None] == (1, 20.0, 2.0)
    assert found["order_year,Category", 2024, "A", None, None] == (1, 31.0, 3.0) and len({k[0] for k in found}) == 16
    # Undiscounted 20, so 12 at the cap: 2 more than the 10 paid.
    assert {(r[0], r[1]): tuple(r)[2:] for r in discount_cap_effect(df).collect()} == {
        ("A", "N"): (1, 1.0, 3.0), ("A", None): (0, 2.0, 2.0), ("B", "N"): (0, -1.0, -1.0),
    }
