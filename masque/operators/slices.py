"""How many mail domains age groups share, estimated from small summaries that are kept with each append.

A summary is a theta sketch per age group: a bounded sample of hashed values that can be merged with others.  With
2^15 hashes each, an estimate's standard error is below 0.6% of the values in either group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SKETCH_BITS = 15


def summaries(persons: DataFrame) -> DataFrame:
    """One sketch of the distinct mail domains for each age group that has any."""
    # Sketches skip empty texts, which are values here; hashes of them are not skipped.
    return (persons.where(F.col("email").isNotNull() & F.col("birthday").isNotNull()).groupBy(F.col("birthday").alias("age_group"))
            .agg(F.theta_sketch_agg(F.xxhash64("email"), SKETCH_BITS).alias("domains")))


def overlap(kept: DataFrame) -> DataFrame:
    """Estimated domains in both and in either of every two age groups, from the summaries of any number of appends.

    There are some fifteen age groups, so each can be put beside all that follow it.
    """
    groups = kept.groupBy("age_group").agg(F.theta_union_agg("domains", SKETCH_BITS).alias("domains"))
    following = Window.orderBy("age_group").rowsBetween(1, Window.unboundedFollowing)
    others = F.collect_list(F.struct(F.col("age_group").alias("other_group"), F.col("domains").alias("other_domains")))
    pairs = groups.withColumn("others", others.over(following)).select("age_group", "domains", F.inline("others"))
    return pairs.select("age_group", "other_group",
                        F.theta_sketch_estimate(F.theta_intersection("domains", "other_domains")).alias("shared_domains"),
                        F.theta_sketch_estimate(F.theta_union("domains", "other_domains", SKETCH_BITS)).alias("all_domains"))
