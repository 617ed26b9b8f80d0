"""Mixing sources to target weights by hash thresholds.

Every document has a fixed place, a keyed 64-bit hash of its id.  A source
keeps the documents whose place is below a threshold, so a smaller budget
always takes a subset of what a larger one takes.  The thresholds come from
histograms: sizes are summed by source and the upper bits of the place, a
running sum finds the bucket where the budget ends, and only that bucket is
split again by the next bits.  Nothing is sorted, and what moves between
executors are sums.

The document at the threshold rarely fits the rest of the budget.  Smaller
documents above the threshold fill that rest: each top-up is one more, nested
threshold that only documents of at most the remaining size may pass.

Edge cases: a null text has size 0; a null source is a source of its own, the
last in order; rows that repeat an id share its place and are taken or left
together; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from masque.llm.common import if_small
from masque.operators.ordering import number_rows
from masque.shared import settled

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
TOP_UPS = 3
_BITS = 12


def place(doc_id: Column, seed: str) -> Column:
    """The document's fixed place among all hashes."""
    return F.xxhash64(F.lit(seed), doc_id)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source its ``source_size`` and its ``target`` share of all sizes.

    ``sizes`` has ``source`` and ``size``.  Sources take ``weights`` in code-point
    order, null last, repeating.  No target exceeds ``max_repeats`` times the
    source's size; what is cut off goes to the other sources by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.col("position") - 1) % len(weights)
    weighed = settled(number_rows(totals, [F.col("source").asc_nulls_last()]).select(
        "source", "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")).alias("weight"),
        (F.col("source_size") * float(max_repeats)).alias("most")))
    whole = weighed.agg(F.sum("source_size")).first()[0] or 0
    # A source is full once its share by weight reaches its most; every full source raises the others' share.
    rate, full = 0.0, -1
    while True:
        is_full = F.col("weight") * rate >= F.col("most") if full >= 0 else F.lit(False)
        now, fixed, free = weighed.agg(
            F.coalesce(F.sum(is_full.cast("long")), F.lit(0)),
            F.coalesce(F.sum(F.when(is_full, F.col("most"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~is_full, F.col("weight"))), F.lit(0.0))).first()
        if now == full or not free:
            break
        rate, full = (whole - fixed) / free, now
    return weighed.select("source", "source_size", F.least("most", F.col("weight") * rate).alias("target"))


def _thresholds(docs: DataFrame, goals: DataFrame) -> DataFrame:
    """Per source of ``goals`` (source, goal), where its goal ends: ``cut``, the place of the first
    document that no longer fits, and ``rest``, what the documents before it leave of the goal.
    Sources whose documents all fit have no row."""
    found, ends, shift = None, goals.select("source", "goal", F.lit(None).cast("long").alias("bucket")), 64
    by_source = Window.partitionBy("source").orderBy("bucket")
    while True:
        begun = ends.select(F.col("source").alias("_source"), "goal", F.col("bucket").alias("_bucket"))
        inside = F.lit(True) if shift == 64 else F.shiftright("place", shift) == F.col("_bucket")
        shift = max(0, shift - _BITS)
        sums = (docs.join(if_small(begun), F.col("source").eqNullSafe(F.col("_source")) & inside)
                .groupBy("source", F.shiftright("place", shift).alias("bucket"))
                .agg(F.sum("size").alias("size"), F.min("place").alias("cut"), F.max("place").alias("last"),
                     F.first("goal").alias("goal")))
        before = F.sum("size").over(by_source) - F.col("size")
        ends = settled(sums.withColumn("before", before)
                       .where((F.col("before") <= F.col("goal")) & (F.col("before") + F.col("size") > F.col("goal")))
                       .select("source", (F.col("goal") - F.col("before")).alias("goal"), "bucket", "cut", "last"))
        done = ends.where(F.col("cut") == F.col("last")).select("source", "cut", F.col("goal").alias("rest"))
        found = done if found is None else found.unionByName(done)
        ends = ends.where(F.col("cut") < F.col("last"))
        if ends.isEmpty():
            return settled(found)


def mix_plan(docs: DataFrame, targets: DataFrame, top_ups: int = TOP_UPS) -> DataFrame:
    """Per source how to reach its target: whole ``passes`` over all its documents, and ``cuts``,
    the nested thresholds of one more, partial pass.

    ``docs`` has ``source``, ``size`` and ``place``.  A document takes part in the partial pass if for
    one of the cuts its size is at most ``most`` and its place is from ``low`` on and below ``high``.
    """
    plan = targets.select(
        "source", "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
        .cast("int").alias("passes"))
    goals = settled(plan.select("source", F.round(F.col("target") - F.col("passes") * F.col("source_size"))
                                .cast("long").alias("goal")).where(F.col("goal") > 0))
    low = F.lit(-(1 << 63))
    docs, rounds = docs.where(F.col("size") > 0), []
    limits = goals.select("source", "goal", F.lit((1 << 63) - 1).alias("most"), low.alias("low"))
    for _ in range(top_ups + 1):
        held = limits.select(F.col("source").alias("_source"), "most", "low")
        able = (docs.join(if_small(held), F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") <= F.col("most"))
                          & (F.col("place") >= F.col("low"))).select("source", "size", "place"))
        ends = _thresholds(able, limits.select("source", "goal")).withColumnRenamed("source", "_source")
        joined = settled(limits.join(ends, F.col("source").eqNullSafe(F.col("_source")), "left"))
        rounds.append(joined.select("source", F.struct("most", "low", F.col("cut").alias("high")).alias("cut")))
        limits = joined.where(F.col("rest") > 0).select(
            "source", F.col("rest").alias("goal"), F.col("rest").alias("most"), F.col("cut").alias("low"))
        if limits.isEmpty():
            break
    cuts = rounds[0]
    for more in rounds[1:]:
        cuts = cuts.unionByName(more)
    cuts = cuts.groupBy(F.col("source").alias("_source")).agg(F.collect_list("cut").alias("cuts"))
    return settled(plan.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source"))


def copies(size: Column, place: Column) -> Column:
    """How often the mix takes a document, by its source's ``passes`` and ``cuts``."""
    taken = F.exists("cuts", lambda c: (size <= c["most"]) & (place >= c["low"])
                     & (c["high"].isNull() | (place < c["high"])))
    return (F.col("passes") + (F.coalesce(taken, F.lit(False)) & (size > 0)).cast("int")).cast("int")


def plan(docs: DataFrame, seed: str, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``mix_plan`` for documents with ``doc_id``, ``source`` and ``size``."""
    placed = settled(docs.select("source", "size", place(F.col("doc_id"), seed).alias("place")))
    return mix_plan(placed, source_targets(placed, weights, max_repeats))


def mix(docs: DataFrame, seed: str, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Mix ``docs`` (``doc_id``, ``source``, ``size``) so that each source comes near its target.

    Adds ``source_size``, ``target``, ``copies`` (0 to ``max_repeats``) and ``taken`` (size times copies).
    The same ids, sizes and seed give the same mix.
    """
    docs = settled(docs.select("doc_id", "source", "size"))
    by_source = plan(docs, seed, weights, max_repeats).withColumnRenamed("source", "_source")
    return (docs.join(if_small(by_source), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", copies(F.col("size"), place(F.col("doc_id"), seed)))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))
