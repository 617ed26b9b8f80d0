"""Alerts for scheduled runs that never came.

A run is due in every half-hour.  Runs come as a stream in the order of their schedule.  A second stream of clock times
lets an alert go out as soon as a half-hour has passed; without one, the next run shows what was missed before it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from masque.streaming.batches import BatchLog

HALF_HOUR = 1800
WATCHED = "slot bigint, scheduled_at timestamp, run_id bigint"
ALERTS = "expected_at timestamp, last_run_id bigint, missed_in_row bigint"


def with_clock(runs: DataFrame, clock: DataFrame) -> DataFrame:
    """The stream of runs together with a stream of clock times (column ``timestamp``, as Spark's ``rate`` source has it)."""
    return runs.select("scheduled_at", "run_id").unionByName(clock.select(F.col("timestamp").alias("clock")), allowMissingColumns=True)


@dataclass
class RunWatch:
    """Alerts kept under ``path``.  A run may be recorded up to ``grace_seconds`` after its half-hour."""

    path: str
    grace_seconds: int = 0

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a batch of runs and clock times, and raise what has become due.

        Half-hours with runs are put in one order; there are some 17,500 a year.
        """
        spark = batch.sparkSession
        log = BatchLog(spark, self.path)
        if log.holds(batch_id):
            return
        now = None
        if "clock" in batch.columns:
            now = batch.agg(F.unix_seconds(F.max("clock"))).first()[0]
        slot = F.floor(F.unix_seconds("scheduled_at") / HALF_HOUR)
        last_run = F.max(F.struct("scheduled_at", "run_id")).alias("last")
        came = batch.where(F.col("scheduled_at").isNotNull()).groupBy(slot.alias("slot")).agg(last_run).select("slot", "last.*")
        before = log.read("watched", WATCHED).orderBy(F.desc("slot"), F.desc("scheduled_at"), F.desc("run_id")).limit(1)
        latest = before.first()
        if latest is not None:  # what lies before the latest run has been judged
            came = came.where(F.col("slot") >= latest["slot"])
        known = came.unionByName(before).groupBy("slot").agg(last_run).select("slot", "last.*")
        passed = F.lit(None if now is None else (now - self.grace_seconds) // HALF_HOUR).cast("long")
        gaps = known.withColumn("until", F.coalesce(F.lead("slot").over(Window.orderBy("slot")), passed)).where("until > slot + 1")
        missed = gaps.select("slot", "run_id", F.explode(F.sequence(F.col("slot") + 1, F.col("until") - 1)).alias("missed"))
        due = missed.select(F.timestamp_seconds(F.col("missed") * HALF_HOUR).alias("expected_at"), F.col("run_id").alias("last_run_id"),
                            (F.col("missed") - F.col("slot")).alias("missed_in_row"))
        alerts = due.join(self.alerts(spark), "expected_at", "left_anti")
        if came.isEmpty() and alerts.isEmpty():  # a clock time alone leaves nothing to keep
            return
        log.commit(batch_id, {"watched": known.orderBy(F.desc("slot")).limit(1), "alerts": alerts})

    def alerts(self, spark: SparkSession) -> DataFrame:
        """One row per half-hour without a run: the last run before it, and how many were missed in a row by then."""
        return BatchLog(spark, self.path).read("alerts", ALERTS)
