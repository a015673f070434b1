"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (the smallest node that links reach) for each node of
    ``edges`` (a, b). Repeated edges, loops and either direction are fine.

    Each round takes the smallest label among a node's neighbours and then the
    label of that label, so a chain shortens by at least half; labels are written
    out after each round.
    """
    both = materialize(
        edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
        .unionAll(edges.select("b", "a"))
        .distinct()
    )
    labels = materialize(
        both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("component")).withColumn("moved", F.lit(True))
    )
    while labels.where("moved").limit(1).count():
        known = labels.select("node", "component")
        nearest = (
            both.join(known.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("component").alias("near"))
        )
        stepped = known.join(nearest, "node").select(
            "node", F.col("component").alias("was"), F.least("component", "near").alias("via")
        )
        further = known.select(F.col("node").alias("via"), F.col("component").alias("end"))
        labels = materialize(
            stepped.join(further, "via", "left")
            .withColumn("component", F.least("via", "end"))
            .select("node", "component", (F.col("component") < F.col("was")).alias("moved"))
        )
    return labels.select("node", "component")
