"""Compressing vectors to a few bytes by a codebook for each part of them.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in its position's codebook.  The codebooks are fitted to all
vectors in rounds: every part goes to its nearest entry, then every entry moves
to the mean of its parts.

Most entries need not be looked at again in later rounds.  For each group of
entries a part remembers the distance to the nearest of them and the round in
which it was measured.  All rounds' codebooks are kept, so it is known how far
each entry has really come since that round; that is often less than the sum of
its steps.  Only where the remembered distance less that displacement doesn't
exceed the distance to the best entry known is the group measured again.

Every round writes each vector's codes and distances to the shared folder and
the next one goes on from there, so a lost executor costs its own parts of one
round.  What reaches the driver is one sum per codebook entry.

Edge cases: vectors that are null or hold null or non-finite components are
left out; shorter vectors count as filled up with zeros; with fewer vectors
than entries there are fewer entries; equal distances go to the lower number;
repeated rows give repeated rows; an empty table gives an empty one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from masque.llm.vectors import lists_of, rows_of, sums_by, whole_vectors
from masque.shared import settled

FACTOR = 1024
#: Entries that share one remembered distance.
GROUP = 32
#: Remembered distances are rounded down to fit 16 bits; a lower one is still true.
_FARTHEST = 32_767
_SAFE = 1 + 1e-9


class Compressed(NamedTuple):
    """``rows``: id, label, code (an entry's number for each part) and error, its squared distance.

    ``codebooks``: the entries by part, number and component, as multiples of 1 / FACTOR.
    """

    rows: DataFrame
    codebooks: np.ndarray

    @property
    def digest(self) -> str:
        """SHA-256 of all components in decimal."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def nearest_entries(x: np.ndarray, best: np.ndarray, far: np.ndarray, since: np.ndarray,
                    history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row of ``x`` in the latest codebook of ``history``, and its squared distance.

    ``best`` has each row's entry of the round before.  ``far`` has, for each group of entries, the least
    distance measured in round ``since``; both are brought up to date where a group is measured again.
    """
    now, book = len(history) - 1, history[-1]
    moved = np.sqrt(((book - history) ** 2).sum(2)) * _SAFE  # by round and entry
    best = best.astype(np.int64)
    least = ((x - book[best]) ** 2).sum(1)
    own = (x ** 2).sum(1)
    for g, first in enumerate(range(0, len(book), GROUP)):
        entries = book[first: first + GROUP]
        came = moved[:, first: first + GROUP].max(1)
        again = np.flatnonzero(np.sqrt(least) * _SAFE >= far[:, g] - came[since[:, g]])
        if not len(again):
            continue
        apart = own[again, None] - 2 * (x[again] @ entries.T) + (entries ** 2).sum(1)
        at = apart.argmin(1)
        found = apart[np.arange(len(again)), at]
        far[again, g], since[again, g] = np.minimum(np.floor(np.sqrt(found)), _FARTHEST), now
        nearer = (found < least[again]) | ((found == least[again]) & (first + at < best[again]))
        best[again[nearer]], least[again[nearer]] = first + at[nearer], found[nearer]
    return best, least


def _assign(state: DataFrame, history: list[np.ndarray], last: bool) -> DataFrame:
    """Every vector's codes by the latest codebooks, with what the next round needs, or with the error if ``last``."""
    parts, entries, width = history[0].shape
    groups, books = -(-entries // GROUP), np.stack(history, axis=1).astype(np.float64)
    begun = len(history) > 1
    kept = ["id", "label"] if last else ["id", "label", "v"]
    fields = state.select(*kept).schema
    fields = fields.add("code", T.ArrayType(T.IntegerType()))
    if last:
        fields = fields.add("error", "long")
    else:
        fields = fields.add("far", T.ArrayType(T.ShortType())).add("since", T.ArrayType(T.ByteType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            x = rows_of(batch.column("v"), parts * width).astype(np.float64)
            if begun:
                code, far, since = (rows_of(batch.column(c), w).copy() for c, w in (
                    ("code", parts), ("far", parts * groups), ("since", parts * groups)))
            else:  # nothing is known: distances of 0 exclude no group
                code, far, since = (np.zeros((n, w), np.int16) for w in (parts, parts * groups, parts * groups))
            error = np.zeros(n)
            for p in range(parts):
                own = slice(p * groups, (p + 1) * groups)
                code[:, p], apart = nearest_entries(x[:, p * width: (p + 1) * width], code[:, p], far[:, own], since[:, own],
                                                    books[p])
                error += apart
            out = [batch.column(c) for c in kept] + [lists_of(code, pa.int32())]
            out += [pa.array(error.astype(np.int64))] if last else [lists_of(far, pa.int16()), lists_of(since, pa.int8())]
            yield pa.RecordBatch.from_arrays(out, fields.names)

    return state.mapInArrow(run, fields)


def _moved(state: DataFrame, book: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry at the mean of its parts, rounded down."""
    parts, entries, width = book.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            x, code = rows_of(batch.column("v"), parts * width), rows_of(batch.column("code"), parts)
            for p in range(parts):
                own = np.column_stack([np.ones(len(x), np.int64), x[:, p * width: (p + 1) * width]])
                sums[p] += sums_by(code[:, p], own, entries)
        part, entry = np.nonzero(sums[:, :, 0])
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), lists_of(sums[part, entry], pa.int64())],
                                         ["part", "entry", "sums"])

    partial = state.select("v", "code").mapInArrow(run, "part long, entry long, sums array<long>")
    totals = partial.groupBy("part", "entry").agg(F.array(*[F.sum(F.col("sums")[k]) for k in range(width + 1)]).alias("sums"))
    after = book.copy()
    for row in totals.collect():  # one row for each entry
        after[row["part"], row["entry"]] = np.array(row["sums"][1:]) // row["sums"][0]
    return after


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, id: str = "vec_id",
             vector: str = "embedding", label: str = "label") -> Compressed:
    """Fit codebooks to all ``vectors`` and encode them.

    Each codebook starts from the parts of the ``entries`` vectors with the smallest ids.
    """
    kept = whole_vectors(vectors.withColumn("label", F.col(label)), FACTOR, id, vector, "label")
    longest = kept.agg(F.max(F.size("v"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    padded = F.concat("v", F.array_repeat(F.lit(0), F.lit(parts * width) - F.size("v")))
    state = kept.withColumn("v", padded)
    first = state.orderBy("id", "v").select("v").limit(entries).collect()
    if not first:
        empty = state.select("id", "label", F.col("v").alias("code"), F.lit(0).cast("long").alias("error"))
        return Compressed(empty, np.zeros((parts, 0, width), np.int64))
    start = np.array([r["v"] for r in first], np.int64)
    history = [start.reshape(len(first), parts, width).transpose(1, 0, 2)]
    for _ in range(rounds):
        state = settled(_assign(state, history, last=False))
        history.append(_moved(state, history[-1]))
    return Compressed(settled(_assign(state, history, last=True)), history[-1])


def errors_by_label(rows: DataFrame) -> DataFrame:
    """``rows`` with ``label_error``, the error summed over all rows of the same label, nulls together."""
    sums = rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return rows.join(sums, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")


def restore(rows: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``id`` and ``vector``, the approximate vector that each ``code`` stands for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = rows_of(batch.column("code"), len(codebooks))
            v = np.concatenate([codebooks[p][code[:, p]] for p in range(len(codebooks))], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists_of((v + 0.5) / FACTOR, pa.float64())], ["id", "vector"])

    return rows.select("id", "code").mapInArrow(run, rows.select("id").schema.add("vector", T.ArrayType(T.DoubleType())))
