"""Clustering vectors around centroids, with most comparisons saved by zone maps.

The vectors are sorted along a Hilbert curve through all their dimensions, so
that neighbours in space mostly come to lie together, and cut into blocks.
Each block keeps its box, the least and greatest value of every component.  A
centroid that is farther from the box's nearest point than another one is from
its farthest corner can't be nearest to any vector of the block.  The vectors
are compared exactly with the centroids that remain.

The sorted table is written to the shared folder once, and all rounds read it
there.  What reaches the driver is one sum per centroid.

Edge cases: vectors that are null, of another length, or hold null or
non-finite components are left out; many equal vectors are dealt over several
tasks by a hash of their id; equal distances go to the smaller number;
centroids without vectors stay where they are; an empty table gives an empty one.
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

FACTOR = 64
BLOCK = 256
#: Each dimension of the curve has 2 ** CURVE_BITS cells.
CURVE_BITS = 2


class Clustered(NamedTuple):
    """``rows``: id, cluster and distance (squared); ``centroids`` as multiples of 1 / FACTOR."""

    rows: DataFrame
    centroids: np.ndarray

    def digests(self) -> list[str]:
        """SHA-256 of each centroid's components in decimal."""
        return [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in self.centroids.tolist()]


def curve_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> list[bytes]:
    """Each row's place on the Hilbert curve through a grid of 2 ** bits cells a side, as bytes that sort like it.

    From the coarsest bit to the finest, a cell's half in every dimension turns or mirrors what lies inside.
    """
    axes = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        inside = (1 << bit) - 1
        for axis in range(len(axes)):
            upper = (axes[axis] >> bit) & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axes[axis]) & inside)
            axes[0] ^= np.where(upper, inside, swapped)
            axes[axis] ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flips = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    axes ^= flips
    planes = np.concatenate([(axes >> bit) & 1 for bit in range(bits - 1, -1, -1)])
    return [row.tobytes() for row in np.packbits(planes.T.astype(np.uint8), axis=1)]


def in_blocks(kept: DataFrame, width: int, block: int = BLOCK) -> DataFrame:
    """``id``, ``v`` and ``box``, in curve order; the first row of every block has the block's box, the others null."""
    ends = kept.agg(F.min(F.array_min("v")), F.max(F.array_max("v"))).first()
    low, cell = ends[0] or 0, ((ends[1] or 0) - (ends[0] or 0) + 1) / (1 << CURVE_BITS)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = ((rows_of(batch.column("v"), width) - low) / cell).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(curve_keys(cells), pa.binary())], ["id", "v", "place"])

    def boxed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = rows_of(batch.column("v"), width)
            boxes = [None] * len(v)
            for at in range(0, len(v), block):
                rows = v[at: at + block]
                boxes[at] = np.concatenate([rows.min(0), rows.max(0)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(boxes, pa.list_(pa.int32()))], ["id", "v", "box"])

    order = ["place", F.xxhash64("id")]
    placed = kept.mapInArrow(keyed, T.StructType([*kept.schema.fields, T.StructField("place", T.BinaryType())]))
    ordered = placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("place")
    return settled(ordered.mapInArrow(boxed, T.StructType([*kept.schema.fields, T.StructField("box", T.ArrayType(T.IntegerType()))])))


def candidates(box: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a vector inside ``box`` (least values, then greatest)."""
    low, high = box[: len(box) // 2], box[len(box) // 2:]
    least = (np.maximum(0, np.maximum(low - centroids, centroids - high)) ** 2).sum(1)
    most = (np.maximum(np.abs(centroids - low), np.abs(centroids - high)) ** 2).sum(1)
    return np.flatnonzero(least <= most.min())


def _nearest(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    """Ids, vectors, clusters and squared distances, batch by batch."""
    own, width = centroids.astype(np.float64), centroids.shape[1]
    possible = np.arange(len(own))
    for batch in batches:
        v = rows_of(batch.column("v"), width)
        x, boxes = v.astype(np.float64), batch.column("box")
        starts = np.flatnonzero(boxes.is_valid().to_numpy(zero_copy_only=False)).tolist()
        cluster, distance = np.zeros(len(x), np.int64), np.zeros(len(x))
        # Rows before the first start belong to the block that the batch before has begun.
        for at, end in zip([0, *starts], [*starts, len(x)], strict=True):
            if at in starts:
                possible = candidates(np.array(boxes[at].as_py(), np.float64), own)
            rows, near = x[at:end], own[possible]
            apart = (rows ** 2).sum(1)[:, None] - 2 * (rows @ near.T) + (near ** 2).sum(1)
            best = apart.argmin(1)
            cluster[at:end], distance[at:end] = possible[best], apart[np.arange(len(rows)), best]
        yield batch.column("id"), v, cluster, distance.astype(np.int64)


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of the vectors nearest to it, rounded down."""
    k, width = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, width + 1), np.int64)
        for _, v, cluster, _ in _nearest(batches, centroids):
            sums += sums_by(cluster, np.column_stack([np.ones(len(v), np.int64), v]), k)
        used = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), lists_of(sums[used], pa.int64())], ["cluster", "sums"])

    partial = blocks.mapInArrow(run, "cluster long, sums array<long>")
    totals = partial.groupBy("cluster").agg(F.array(*[F.sum(F.col("sums")[n]) for n in range(width + 1)]).alias("sums"))
    after = centroids.copy()
    for row in totals.collect():  # one row for each centroid
        after[row["cluster"]] = np.array(row["sums"][1:]) // row["sums"][0]
    return after


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, width: int = 64, id: str = "vec_id",
            vector: str = "embedding") -> Clustered:
    """Put every vector of ``width`` components into one of ``k`` clusters.

    The first centroids are the vectors whose ids, after ``1:``, have the smallest SHA-256 in hex.
    """
    kept = whole_vectors(vectors, FACTOR, id, vector).where(F.size("v") == width)
    hashed = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(hashed, "id", "v").select("v").limit(k).collect()
    if not first:
        return Clustered(kept.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")),
                         np.zeros((0, width), np.int64))
    centroids = np.array([r["v"] for r in first], np.int64)
    blocks = in_blocks(kept, width)
    for _ in range(rounds):
        centroids = _moved(blocks, centroids)
    fields = blocks.select("id").schema.add("cluster", "integer").add("distance", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, found, distance in _nearest(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(found, pa.int32()), pa.array(distance)], fields.names)

    return Clustered(settled(blocks.mapInArrow(run, fields)), centroids)


def with_inertia(clustered: Clustered) -> DataFrame:
    """``rows`` with ``cluster_inertia`` and ``inertia``, the distance summed over the cluster and over all."""
    # One sum for each centroid.
    sums = dict(clustered.rows.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = clustered.digests()
    known = clustered.rows.sparkSession.createDataFrame(
        [(c, s, sum(sums.values()), digests[c]) for c, s in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return clustered.rows.join(F.broadcast(known), "cluster")
