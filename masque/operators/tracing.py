"""Tracing landed files to the runs whose settings were in force when they arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from masque.functions.age import parse_birthday
from masque.shared import settled


def latest_before(times: DataFrame, runs: DataFrame) -> DataFrame:
    """Each different ``at`` of ``times`` with ``run_id`` of the latest run scheduled up to then; null if there is none.

    Of runs scheduled at the same time the one with the larger id counts.  Times and runs are sorted together hour by
    hour, and each hour begins with the last run of the hours before; there is one such row for each hour.
    """
    hour = F.floor(F.unix_micros("at") / 3_600_000_000)
    both = settled(times.select("at").distinct().withColumn("run_id", F.lit(None).cast("long")).unionByName(
        runs.groupBy(F.col("scheduled_at").alias("at")).agg(F.max("run_id").alias("run_id"))).withColumn("hour", hour))
    hours = both.groupBy("hour").agg(F.max_by("run_id", F.when(F.col("run_id").isNotNull(), F.col("at"))).alias("last_run"))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("hour", F.last("last_run", ignorenulls=True).over(earlier).alias("carried"))
    # Runs come before times that equal theirs.
    upto = Window.partitionBy("hour").orderBy("at", F.col("run_id").isNull())
    found = both.withColumn("found", F.last("run_id", ignorenulls=True).over(upto)).where(F.col("run_id").isNull())
    return found.join(carried, "hour").select("at", F.coalesce("found", "carried").alias("run_id"))


def landing_run_as_of(records: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per delivery of a landed file: the run in force, its rows, and those that the run's filters exclude.

    A run's gender filter lets all pass when empty; its birth date filter always excludes unparseable dates, unless
    its own date is unparseable.  Exact copies of a row count once.  Without a run, nothing can be excluded (null).
    """
    rows = records.groupBy("source_file", "landed_at", "row_in_file").agg(
        F.first("gender").alias("gender"), F.first("birthday").alias("birthday"))
    deliveries = records.select("source_file", "landed_at").distinct()
    in_force = latest_before(deliveries.select(F.col("landed_at").alias("at")), runs).join(
        runs.select("run_id", F.col("gender").alias("asked_gender"), parse_birthday(F.col("birthday_start")).alias("asked_from")),
        "run_id", "left")
    traced = rows.join(in_force.withColumnRenamed("at", "landed_at"), "landed_at")
    passes = ((F.coalesce(F.col("asked_gender"), F.lit("")) == "") | F.coalesce(F.col("gender") == F.col("asked_gender"), F.lit(False))) & (
        F.col("asked_from").isNull() | F.coalesce(parse_birthday(F.col("birthday")) >= F.col("asked_from"), F.lit(False)))
    counted = traced.groupBy("source_file", "landed_at", "run_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~passes).alias("excluded"))
    return counted.select("source_file", "landed_at", "run_id", "rows",
                          F.when(F.col("run_id").isNotNull(), F.col("excluded")).alias("filtered_rows"))
