"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.scratch import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each id of ``links`` (a long, b long).

    Returns (id, component). Each round gives every id the smallest label among
    itself and its neighbours, then the label of that label, so chains shrink
    by doubling. Only grouped minima and joins on ids are used: a hub with very
    many links is combined map-side. No links give no rows.
    """
    both = saved(
        links.select("a", "b").union(links.select("b", "a")).toDF("id", "other").distinct(), "links"
    )
    labels = saved(both.groupBy("id").agg(F.least("id", F.min("other")).alias("component")), "labels")
    while True:
        near = (
            both.join(labels.select(F.col("id").alias("other"), "component"), "other")
            .groupBy("id")
            .agg(F.min("component").alias("near"))
        )
        known = labels.select(F.col("id").alias("near"), F.col("component").alias("far"))
        step = saved(
            labels.join(near, "id")
            .withColumn("near", F.least("near", "component"))
            .join(known, "near")
            .select("id", F.least("near", "far").alias("next"), "component"),
            "labels",
        )
        labels = step.select("id", F.col("next").alias("component"))
        if step.where("next < component").isEmpty():
            return labels
