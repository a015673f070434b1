"""Which customers are worth a call."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import exact_sum, r2
from orderlake.operators.running import running_total
from orderlake.session import materialize

#: Each score and the measure that it ranks; more is better.
SCORES = {"recency_score": "last_order", "frequency_score": "orders", "sales_score": "total_sales"}


def customer_rfm(orders: DataFrame, steps: int = 5) -> DataFrame:
    """Each customer's latest order, number of orders and sales, scored from 1 to ``steps``.

    A customer with a share s of all customers below them has the score
    1 + floor(steps * s), so equal values have equal scores; no value counts as the
    lowest. Lines without Customer_ID are left out.

    A score changes only at ``steps`` - 1 values of its measure. These are found from
    running totals over the distinct values, so customers are never sorted in one task.
    """
    customers = materialize(
        orders.where("Customer_ID is not null").groupBy("Customer_ID").agg(
            F.max("Order_Date").alias("last_order"), F.countDistinct("Order_ID").alias("orders"), r2(exact_sum("Sales")).alias("total_sales")
        )
    )
    as_number = {"last_order": F.unix_micros(F.col("last_order").cast("timestamp")).cast("double")}
    measures = {score: as_number.get(m, F.col(m).cast("double")) for score, m in SCORES.items()}
    pairs = F.array(*[F.struct(F.lit(score).alias("score"), value.alias("value")) for score, value in measures.items()])
    values = customers.select(F.inline(pairs)).groupBy("score", "value").agg(F.count("*").alias("n"))
    ranked = running_total(values, "value", "n", "up_to", descending=False, total_out="all", by="score")
    step = F.floor(steps * (F.col("up_to") - F.col("n")) / F.col("all"))
    begins = ranked.where(step > 0).groupBy("score", step.alias("step")).agg(F.min("value").alias("value"))
    bounds: dict[str, dict[int, float]] = {score: {} for score in SCORES}
    for r in begins.collect():  # at most steps - 1 for each score
        bounds[r["score"]][r["step"]] = r["value"]

    def scored(score: str):
        found = F.lit(1)
        for step, value in sorted(bounds[score].items()):
            found = F.when(measures[score] >= value, F.lit(step + 1)).otherwise(found)
        return found.cast("int").alias(score)

    return customers.select("*", *[scored(s) for s in SCORES])


def loss_risk(orders: DataFrame, weight: float = 20.0) -> DataFrame:
    """How likely each order line of the latest year is to lose money, as earlier years teach.

    The risk is the share of losing lines among earlier ones with the same discount,
    in whole percent, and sub-category. Few such lines say little, so ``weight`` lines
    with the share of the next wider group are added: all sub-categories, then
    discounts within the same ten percent, then all lines. A group without earlier
    lines leaves it at the wider one, and without any earlier lines the risk is 0.5.
    Discounts below 0 and above 1 count as 0 and 1, and a missing one is a group of its own.
    """
    year = F.year("Order_Date")
    percent = F.round(100 * F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.when(~F.isnan("Discount"), F.col("Discount")))))
    percent = F.when(F.col("Discount").isNotNull() & ~F.isnan("Discount"), percent).cast("int")
    lines = orders.where("Order_Date is not null").select(
        "Row_ID", "Sub_Category", year.alias("year"), percent.alias("percent"), F.floor(percent / 10).alias("tenth"), "Profit"
    )
    latest = lines.agg(F.max("year")).first()[0]
    # One row for each discount and sub-category.
    past = materialize(
        lines.where(F.col("year") < F.lit(latest)).groupBy("tenth", "percent", "Sub_Category")
        .agg(F.count("*").alias("n"), F.count_if(F.col("Profit") < 0).alias("lost"))
    )
    share = past.agg(F.sum("lost") / F.sum("n")).first()[0]
    found = lines.where(F.col("year") == F.lit(latest)).withColumn("risk", F.lit(0.5 if share is None else share))
    for keys in (["tenth"], ["percent"], ["percent", "Sub_Category"]):
        group = past.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.sum("n").alias("_n"), F.sum("lost").alias("_lost"))
        same = F.lit(True)
        for k in keys:
            same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
        narrower = (F.col("_lost") + weight * F.col("risk")) / (F.col("_n") + weight)
        found = found.join(group, same, "left").withColumn("risk", F.coalesce(narrower, "risk")).select(*found.columns)
    return found.select("Row_ID", F.col("risk").alias("loss_risk"))
