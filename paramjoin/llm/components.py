"""Connected components of a graph of links, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paramjoin.session import stored


def _towards_least(links: DataFrame, both: bool) -> DataFrame:
    """Link every neighbour to the least node around it; `both` looks both ways, else only downwards."""
    if both:
        links = links.unionAll(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = links.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("least", "high"))
    near = links.join(least, "high")
    if both:
        return near.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return near.where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low")) \
        .unionAll(least.select("high", F.col("least").alias("low")))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node but the least of each component.

    `links` has whole numbers `high` > `low`. A component is named by its least
    node. Links turn into stars in a number of steps that grows with the
    logarithm of the nodes; a hub's links are never gathered in one row.
    """
    links = stored(links.select("high", "low").distinct(), "links")
    seen = None
    while True:
        links = stored(_towards_least(_towards_least(links, True).distinct(), False).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        seen = now
