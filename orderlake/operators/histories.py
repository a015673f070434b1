"""What happened to products, customers and visitors over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import month_text
from orderlake.session import materialize


def price_history(orders: DataFrame, change: float = 0.05) -> DataFrame:
    """Periods in which a product's undiscounted unit price stayed about the same.

    A product's price in a month is its undiscounted sales over its units. The first
    month opens a period; a later one opens the next when its price is more than
    ``change`` away from that of the current period's first month, so a slow drift
    still ends a period. Lines need a product, a date, sales and units above 0 and
    a discount from 0 to below 1. One row per period, with its first and last month
    with lines, the first month's price and all its lines.

    Lines are summed by product and month before they meet, so a product's months fit
    in one array whatever its sales.
    """
    priced = orders.where(
        "Product_ID is not null and Order_Date is not null and Sales > 0 and Quantity > 0 and Discount >= 0 and Discount < 1"
        " and not isnan(Sales) and not isnan(Discount)"
    )
    monthly = priced.groupBy("Product_ID", month_text("Order_Date").alias("month")).agg(
        (F.sum(F.col("Sales") / (1 - F.col("Discount"))) / F.sum("Quantity")).alias("price"), F.count("*").alias("lines")
    )
    months = monthly.groupBy("Product_ID").agg(F.sort_array(F.collect_list(F.struct("month", "price", "lines"))).alias("months"))

    def period(first, last, price, lines):
        return F.struct(first.alias("first_month"), last.alias("last_month"), price.alias("price"), lines.alias("lines"))

    def joined(periods, month):
        current = F.element_at(periods, -1)
        opens = F.abs(month["price"] - current["price"]) > current["price"] * change + 1e-9
        longer = period(current["first_month"], month["month"], current["price"], current["lines"] + month["lines"])
        return F.when(opens, F.concat(periods, F.array(period(month["month"], month["month"], month["price"], month["lines"])))).otherwise(
            F.concat(F.slice(periods, 1, F.size(periods) - 1), F.array(longer))
        )

    first = F.col("months")[0]
    opened = F.array(period(first["month"], first["month"], first["price"], first["lines"]))
    periods = F.aggregate(F.slice("months", 2, F.size("months")), opened, joined)
    return months.select("Product_ID", F.inline(periods))


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Of the customers who first ordered in a month (a cohort), how many ordered in
    each month since, up to the latest month of all.

    A customer is one Customer_ID. Lines without it or without a date are left out,
    and repeated lines change nothing. Months in which nobody of a cohort ordered
    are there with 0.
    """
    at = F.year("Order_Date") * 12 + F.month("Order_Date") - 1
    known = orders.where("Customer_ID is not null and Order_Date is not null")
    months = known.groupBy("Customer_ID").agg(F.collect_set(at).alias("months"))
    first = F.array_min("months")
    active = months.select(first.alias("first"), F.explode("months").alias("month")).groupBy("first", "month").agg(F.count("*").alias("n"))
    # From here on, one row for each cohort and month.
    cohorts = (
        active.withColumn("latest", F.max("month").over(Window.partitionBy(F.lit(0))))
        .groupBy("first", "latest")
        .agg(F.map_from_entries(F.collect_list(F.struct(F.col("month") - F.col("first"), "n"))).alias("active"))
    )
    size = F.col("active")[0]
    found = cohorts.select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort"),
        F.explode(F.sequence(F.lit(0), F.col("latest") - F.col("first"))).alias("months_since"),
        size.alias("cohort_size"),
        "active",
    )
    customers = F.coalesce(F.try_element_at("active", F.col("months_since")), F.lit(0).cast("long"))
    return found.select(
        "cohort", "months_since", "cohort_size", customers.alias("customers"), (customers / F.col("cohort_size")).alias("retention")
    )


def event_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's visits: events that follow one another by at most ``gap_minutes``.

    One row per visit with its first and last time, its events and the purchases
    among them. Equal rows are one event; events without a user or a time belong to
    no visit.

    A user's events are grouped by day first, so that a machine that makes a third
    of all events is spread over its days. Only the first and the last group of a
    day can go on in another day; these few are joined in a second step.
    """
    gap = F.expr(f"interval {int(gap_minutes)} minutes")
    day = F.to_date("ts").alias("day")
    dealt = events.where("user_id is not null and ts is not null").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    # Equal rows share user and day, so they are found where the groups are made.
    single = dealt.select("*", day).repartition("user_id", "day").dropDuplicates()

    def grouped(rows: DataFrame, start: str, end: str, keys: list[str]) -> DataFrame:
        """Number the groups of rows that begin at most ``gap`` after all before them ended."""
        own = Window.partitionBy(*keys).orderBy(start, end)
        opens = F.coalesce(F.col(start) > F.lag(end).over(own) + gap, F.lit(True))
        return rows.withColumn("opens", opens.cast("int")).withColumn("group", F.sum("opens").over(own.rowsBetween(Window.unboundedPreceding, 0)))

    def visits(rows: DataFrame, keys: list[str], start: str, end: str, events, purchases) -> DataFrame:
        return rows.groupBy(*keys, "group").agg(
            F.min(start).alias("session_start"), F.max(end).alias("session_end"),
            F.sum(events).alias("events"), F.sum(purchases).alias("purchases"),
        )

    bought = F.when(F.col("event_type") == "purchase", 1).otherwise(0)
    in_day = visits(grouped(single, "ts", "ts", ["user_id", "day"]), ["user_id", "day"], "ts", "ts", F.lit(1), bought)
    last = F.max("group").over(Window.partitionBy("user_id", "day"))
    edge = materialize(in_day.withColumn("edge", (F.col("group") == 1) | (F.col("group") == last)))
    columns = ["user_id", "session_start", "session_end", "events", "purchases"]
    joined = visits(
        grouped(edge.where("edge").select(columns), "session_start", "session_end", ["user_id"]),
        ["user_id"], "session_start", "session_end", F.col("events"), F.col("purchases"),
    )
    return edge.where("not edge").select(columns).unionAll(joined.select(columns))
