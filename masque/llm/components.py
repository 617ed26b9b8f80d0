"""Connected components of a graph whose edges are too many for one machine.

Edges are rewired by turns until every component is a star around its smallest
node: first each node links its larger neighbours to its smallest neighbour,
then its smaller ones.  Each turn is a grouped minimum and a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masque.shared import settled


def _turn(links: DataFrame, keep_larger: bool) -> DataFrame:
    """``links`` has each edge once as (u, v) with u > v."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v"))) if keep_larger else links
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    ends = both.join(least, "u")
    if keep_larger:
        moved = ends.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = ends.select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
                            F.col("m").alias("v"))
    return moved.where(F.col("u") > F.col("v")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is linked with) of every node in ``links`` (u, v)."""
    links = settled(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                    .where(F.col("u") > F.col("v")).distinct())
    state = None
    while True:
        after = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == state:
            break
        state = after
        links = settled(_turn(_turn(links, keep_larger=True), keep_larger=False))
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
