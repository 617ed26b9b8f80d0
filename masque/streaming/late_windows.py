"""Persons per day of fetching, counted while their files still arrive late.

Rows come in the order in which they landed.  A row is in time if it landed within the allowed delay after it was
fetched.  Once the stream has reached a time at which no row of a day can be in time any more, that day's count is
published, once and for good.  Rows that came too late are listed in a table of their own.

Each row of a file counts once, by its first delivery.  A ledger of row ranges per file tells repeats, however much
later they come.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masque.streaming.batches import BatchLog
from masque.streaming.landing import ROW_KEY, _ranges

DAY = 86_400
LEDGER = "source_file string, first_row int, last_row int"
COUNTS = "day date, persons bigint, last_landed_at timestamp"
LATE = "source_file string, row_in_file int, fetched_at timestamp, landed_at timestamp, day date"


@dataclass
class DayWindows:
    """Daily counts kept under ``path``."""

    path: str
    delay_hours: int = 48

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Count a batch of landed rows, and publish the days that it closes."""
        log = BatchLog(batch.sparkSession, self.path)
        if log.holds(batch_id):
            return
        reached = batch.agg(F.unix_seconds(F.max("landed_at"))).first()[0]
        if reached is None:
            return
        first = batch.groupBy(*ROW_KEY).agg(F.min(F.struct("landed_at", "fetched_at")).alias("came")).select(*ROW_KEY, "came.*")
        seen = log.read("ledger", LEDGER).withColumnRenamed("source_file", "seen_file")
        fresh = first.join(seen, (F.col("source_file") == F.col("seen_file")) & F.col("row_in_file").between(
            F.col("first_row"), F.col("last_row")), "left_anti")
        published = log.read("published", COUNTS)
        delay = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
        # Files out of order could still bring rows of a published day; its count stays, so they are late as well.
        judged = (fresh.withColumn("day", F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / DAY).cast("int")))
                  .join(published.select("day", F.lit(True).alias("closed")), "day", "left")
                  .withColumn("late", F.col("closed").isNotNull() | (delay > self.delay_hours * 3_600_000_000))).persist()
        counts = judged.where(~F.col("late")).groupBy("day").agg(
            F.count(F.lit(1)).alias("persons"), F.max("landed_at").alias("last_landed_at"))
        last_chance = (F.unix_date("day") + 1).cast("long") * DAY + self.delay_hours * 3600
        closing = _per_day(log.read("counts", COUNTS).join(published, "day", "left_anti").unionByName(counts)).where(
            last_chance <= reached)
        log.commit(batch_id, {"counts": counts, "published": closing, "ledger": _ranges(judged),
                              "late": judged.where("late").select("source_file", "row_in_file", "fetched_at", "landed_at", "day")})
        judged.unpersist()

    def published(self, spark: SparkSession) -> DataFrame:
        """Days whose counts are final, without the rows that came too late."""
        return BatchLog(spark, self.path).read("published", COUNTS)

    def late_rows(self, spark: SparkSession) -> DataFrame:
        """Rows that landed too late to be counted."""
        return BatchLog(spark, self.path).read("late", LATE)

    def counts(self, spark: SparkSession) -> DataFrame:
        """Every day with rows: the published count, or the count so far, and how many rows came too late."""
        published = self.published(spark)
        still_open = _per_day(BatchLog(spark, self.path).read("counts", COUNTS).join(published, "day", "left_anti"))
        late = self.late_rows(spark).groupBy("day").agg(F.count(F.lit(1)).alias("late_persons"))
        return published.unionByName(still_open).join(late, "day", "full").select(
            "day", F.coalesce("persons", F.lit(0)).alias("persons"), F.coalesce("late_persons", F.lit(0)).alias("late_persons"),
            "last_landed_at")


def _per_day(counts: DataFrame) -> DataFrame:
    return counts.groupBy("day").agg(F.sum("persons").alias("persons"), F.max("last_landed_at").alias("last_landed_at"))
