"""Nearest neighbours by cosine with a forest of hash-prefix trees.

Each tree gives a vector a long string of bits, one per random hyperplane, and
keeps all vectors sorted by it.  Vectors that share a long prefix point in
similar directions.  A query first descends in every tree to where its own
string would stand and compares the vectors around that place, which share the
longest prefixes with it, however long those are.  Then it ascends in all trees
together, to one common prefix length, and compares all that share so much.
The nearest of all that either visit has found are the result.

That length follows from the similarity ``s`` of the neighbours found so far: a
vector as near as the last of them shares ``n`` bits in one of ``t`` trees with
probability ``1 - (1 - p**n)**t``, where ``p = 1 - acos(s) / pi``.  The query
ascends until this reaches ``recall``, so no cap cuts candidates off, and
clustered data stop early.

Sorted arrays are dealt out in blocks by their first bits and read in batches;
no task holds a whole tree.  Of identical vectors only the ``k`` + 1 smallest
ids can ever be among a query's ``k`` nearest, so only those are filed.

Edge cases: vectors that are null, zero, or hold null or non-finite components
take no part, nor do those of another length than most; a query without other
vectors has no rows; repeated ids are separate rows with equal ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from masque.shared import settled

TREES = 20
RECALL = 0.95
_KEY_BITS = 48
_BLOCK_ROWS = 20_000
_AROUND = 800


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that have a direction, all of the most frequent length."""
    values = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    fine = values.where(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                        & F.exists("embedding", lambda x: x != 0))
    lengths = fine.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return fine.where(F.size("embedding") == (lengths["n"] if lengths else 0))


def _planes(dims: int, trees: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).normal(size=(dims, trees * _KEY_BITS))


def _keys(x: np.ndarray, planes: np.ndarray, trees: int) -> np.ndarray:
    """One string of bits per vector and tree, as an integer whose highest bits come first."""
    bits = (x @ planes > 0).reshape(len(x), trees, _KEY_BITS)
    return bits @ (1 << np.arange(_KEY_BITS - 1, -1, -1, dtype=np.int64))


def _file(vectors: DataFrame, dims: int, trees: int, block_bits: int, seed: int) -> DataFrame:
    """A row per vector and tree: ``tree``, ``block`` (the key's first bits), ``key``, and the vector's bytes.

    ``level`` is null for points of the index.  For queries it is how many bits must agree, or -1 to descend;
    below ``block_bits`` a query goes to every block that begins with those bits.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes = _planes(dims, trees, seed)
        for batch in batches:
            for part in (batch.iloc[k: k + 1000] for k in range(0, len(batch), 1000)):
                x = np.stack(part["embedding"].to_numpy()).astype(float)
                keys = _keys(x, planes, trees)
                raw = [v.tobytes() for v in x]
                for tree in range(trees):
                    yield pd.DataFrame({"tree": tree, "key": keys[:, tree], "vec_id": part["vec_id"].to_numpy(),
                                        "level": part["level"].to_numpy(), "vector": raw})

    rows = vectors.mapInPandas(run, "tree int, key long, vec_id long, level int, vector binary")
    shift = _KEY_BITS - block_bits
    own = F.shiftright("key", shift)
    spread = F.when(F.col("level").between(0, block_bits - 1), F.lit(block_bits) - F.col("level")).otherwise(0)
    first = F.expr(f"shiftleft(shiftright(key, {shift} + spread), spread)")
    return rows.withColumn("spread", spread).withColumn("block", F.explode(F.when(
        F.col("spread") > 0, F.sequence(first, first + F.expr("shiftleft(1L, spread)") - 1)).otherwise(F.array(own)))
    ).drop("spread")


def _top(points: np.ndarray, ids: np.ndarray, unit: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nearest of ``points``, ties to smaller ids; cosines are computed row by row in double precision."""
    rough = unit @ query
    if len(rough) > k:
        near = np.flatnonzero(rough >= np.partition(rough, -k)[-k] - 1e-9)
        points, ids = points[near], ids[near]
    exact = (points * query).sum(axis=1) / (np.sqrt((points * points).sum(axis=1)) * np.sqrt((query * query).sum()))
    order = np.lexsort((ids, -exact))[:k]
    return ids[order], exact[order]


def _visit(filed: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query (``query_id``, ``vec_id``, ``score``) in the parts of the trees that it visits."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, asking = None, []
        for batch in batches:
            found = []
            for at, rows in batch.groupby(["tree", "block"], sort=False):
                if at != place:
                    place, asking = at, []
                there = rows["level"].isna().to_numpy()
                for q in rows[~there].itertuples():
                    asking.append((q.vec_id, int(q.key), int(q.level), np.frombuffer(q.vector)))
                rows = rows[there]
                if not asking or rows.empty:
                    continue
                keys, ids = rows["key"].to_numpy(), rows["vec_id"].to_numpy()
                points = np.frombuffer(b"".join(rows["vector"])).reshape(len(rows), -1)
                unit = points / np.sqrt((points * points).sum(axis=1))[:, None]
                for query_id, key, level, query in asking:
                    if level < 0:
                        middle = int(np.searchsorted(keys, key))
                        a, b = max(0, middle - _AROUND), middle + _AROUND
                    else:
                        free = _KEY_BITS - level
                        a, b = np.searchsorted(keys, [key >> free << free, (key >> free) + 1 << free])
                    if a < min(b, len(keys)):
                        near, scores = _top(points[a:b], ids[a:b], unit[a:b], query, k)
                        found.append(pd.DataFrame({"query_id": query_id, "vec_id": near, "score": scores}))
            if found:
                yield pd.concat(found)

    # In every block the queries come first (level not null), then the points by their keys.
    both = filed.unionByName(queries).repartition("tree", "block").sortWithinPartitions(
        "tree", "block", F.col("level").isNull(), "key")
    best = both.mapInPandas(run, "query_id long, vec_id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return settled(best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def _common_level(score: Column, trees: int, recall: float) -> Column:
    """The longest prefix at which a vector with this cosine is met in some tree with probability ``recall``."""
    p = 1 - F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), score))) / math.pi
    needed = math.log(1 - (1 - recall) ** (1 / trees))
    return F.when(p <= 0, 0).when(p >= 1, _KEY_BITS).otherwise(
        F.least(F.lit(_KEY_BITS), F.floor(F.lit(needed) / F.log(p)))).cast("int")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, trees: int = TREES, recall: float = RECALL,
            seed: int = 1) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest of ``vectors`` for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``.  A query's own id is never among its neighbours.
    """
    same = Window.partitionBy("embedding").orderBy("vec_id")
    points = settled(usable(vectors).withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1))
    size, dims = points.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    block_bits = max(0, int(math.log2(max(1, size) / _BLOCK_ROWS)))
    # Identical queries ask once, under the smallest id that has their vector.
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    asked = settled(asked.join(points.where("copy = 1").select("embedding", F.col("vec_id").alias("asked_id")), "embedding"))
    once = asked.select(F.col("asked_id").alias("vec_id"), "embedding").dropDuplicates(["vec_id"])
    filed = _file(points.select("vec_id", "embedding", F.lit(None).cast("int").alias("level")), dims, trees, block_bits, seed)
    begun = _visit(filed, _file(once.withColumn("level", F.lit(-1)), dims, trees, block_bits, seed), k + 1)
    last = begun.groupBy("query_id").agg(F.min("score").alias("score"), F.count(F.lit(1)).alias("n"))
    level = F.when(F.col("n") <= k, 0).otherwise(_common_level(F.col("score"), trees, recall))
    again = once.join(last.select(F.col("query_id").alias("vec_id"), level.alias("level")), "vec_id")
    ascended = _visit(filed, _file(again.select("vec_id", "embedding", "level"), dims, trees, block_bits, seed), k + 1)
    found = begun.unionByName(ascended).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    others = (asked.select("query_id", "asked_id").join(
        found.select(F.col("query_id").alias("asked_id"), "vec_id", "score"), "asked_id")
        .where(F.col("query_id") != F.col("vec_id")))
    return (others.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
