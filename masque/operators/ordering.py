"""Row numbering in a total order without funnelling rows into one task.

``number_rows`` range-partitions by the sort keys, sorts each partition and
tags each row with ``monotonically_increasing_id`` (partition index in the
upper bits, row index within the partition in the lower 33 bits).  The tagged
rows are settled in the shared folder: rows and offsets must come from one and
the same partitioning, and Spark may cut a second range shuffle at other
points.  One row per partition of counts gives each partition's offset; that
table is bounded by the number of partitions, so broadcasting it is safe.

``first_rows`` keeps the first ``n`` rows of an order; Spark plans the
filtered ``row_number`` as a per-partition group limit before the final
single-partition window, so at most ``n`` rows per partition move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from masque.shared import settled

_LOCAL_BITS = 33


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` (which should be total)."""
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = settled(ranged.withColumn("_row_tag", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_row_tag"), _LOCAL_BITS))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    local = F.col("_row_tag").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    cols = [c for c in df.columns]
    return numbered.select((F.col("_offset") + local + 1).cast("int").alias(name), *cols)


def first_rows(df: DataFrame, order: Sequence[Column], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows of ``order``, numbered from 1 in ``name``."""
    w = Window.orderBy(*order)
    cols = list(df.columns)
    return (df.withColumn(name, F.row_number().over(w))
            .where(F.col(name) <= n)
            .select(F.col(name).cast("int").alias(name), *cols))
