"""Near-duplicates by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; texts that share most of their word shingles differ
in few of them.  Fingerprints are cut into segments.  If two differ in at most
``bits`` places, they agree in one segment up to its small share of those, so
each fingerprint is filed under the value of every segment and looked up under
all values in a small Hamming ball around it.  What meets in a table cell is
verified by the complete distance.

Equal fingerprints are one entry.  A cell joins its entries by searching
outward from one to those not reached yet, so a large group of near copies
costs little more than its size, and the cell gives one link per entry at most
instead of all its pairs.  The links connect what all pairs would connect.

Edge cases: a null or empty text has fingerprint 0 and is linked like any
other; texts with fewer words than a shingle have one shingle of all their
words; repeated rows give repeated rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masque.llm.components import components
from masque.shared import settled

SHINGLE_WORDS = 4
MOST_BITS = 4
SEGMENTS = 3
#: Cells of at most so many entries are compared pair by pair, many cells at a time.
SMALL_CELL = 24
_SEED = 42


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """A bit is 1 if over half of the shingles' hashes, repeats included, have it."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(words[k: k + shingle]), _SEED)
                       for k in range(max(1, len(words) - shingle + 1))], np.uint64)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):  # a very long text's bits are counted in parts
        part = hashes[k: k + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint``, as a signed 64-bit integer, of every row of ``docs``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "fingerprint": found.view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, fingerprint long")


def segments(bits: int, parts: int) -> list[tuple[int, int, int]]:
    """(lowest bit, width, radius) of each segment.

    The radii are such that more than ``bits`` differences are needed to leave every ball: each segment
    counts its radius plus one, and together they count ``bits`` + 1.
    """
    edges = [round(64 * k / parts) for k in range(parts + 1)]
    radii = [(bits + 1) // parts + (k < (bits + 1) % parts) - 1 for k in range(parts)]
    return [(low, high - low, r) for low, high, r in zip(edges, edges[1:], radii, strict=False) if r >= 0]


def _ball(width: int, radius: int) -> np.ndarray:
    """All patterns of ``width`` bits with at most ``radius`` ones."""
    return np.array([sum(1 << b for b in chosen) for r in range(radius + 1) for chosen in combinations(range(width), r)],
                    np.uint64)


def _connect(members: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between ``members`` that join all within ``bits`` of each other, directly or through others."""
    left = members
    while len(left) > 1:
        first, left = left[0], left[1:]
        queue = [first]
        while queue and len(left):
            near = np.bitwise_count(left ^ queue.pop()) <= bits
            if near.any():
                found, left = left[near], left[~near]
                yield found, np.full(len(found), first)
                queue.extend(found)


def _meetings(cells: np.ndarray, held: np.ndarray, own: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Verified links within each cell; ``cells`` is sorted."""
    starts = np.flatnonzero(np.diff(cells, prepend=cells[:1] - 1))
    sizes = np.diff(starts, append=len(cells))
    for k in np.flatnonzero(sizes > SMALL_CELL):
        yield from _connect(held[starts[k]: starts[k] + sizes[k]], bits)
    at = np.flatnonzero(np.repeat(sizes <= SMALL_CELL, sizes))
    for ahead in range(1, SMALL_CELL):  # all small cells at once: each entry with the one so many places on
        at = at[at + ahead < len(cells)]
        at = at[cells[at] == cells[at + ahead]]
        if not len(at):
            break
        near = (np.bitwise_count(held[at] ^ held[at + ahead]) <= bits) & (own[at] | own[at + ahead])
        if near.any():
            yield held[at[near]], held[at[near] + ahead]


def links(prints: DataFrame, bits: int = MOST_BITS, parts: int = SEGMENTS) -> DataFrame:
    """Links (u, v) that connect all different fingerprints of ``prints`` at most ``bits`` apart."""
    plan = [(np.uint64(low), np.uint64((1 << width) - 1), _ball(width, r), n)
            for n, (low, width, r) in enumerate(segments(bits, parts))]

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = batch["fingerprint"].to_numpy().view(np.uint64)
            for low, mask, ball, n in plan:
                cells = (((whole >> low) & mask)[:, None] ^ ball[None]) * np.uint64(len(plan)) + np.uint64(n)
                yield pd.DataFrame({"cell": cells.ravel().view(np.int64),
                                    "fingerprint": np.repeat(whole, len(ball)).view(np.int64)})

    def at_home(cells: np.ndarray, held: np.ndarray) -> np.ndarray:
        """Whether a fingerprint is filed in this cell, not just looked up there."""
        table, value = cells.view(np.uint64) % np.uint64(len(plan)), cells.view(np.uint64) // np.uint64(len(plan))
        own = np.zeros(len(cells), bool)
        for low, mask, _, n in plan:
            own |= (table == n) & ((held >> low) & mask == value)
        return own

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells, held = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in _with_end(batches):
            if batch is not None:
                cells = np.concatenate([cells, batch["cell"].to_numpy()])
                held = np.concatenate([held, batch["fingerprint"].to_numpy().view(np.uint64)])
            if not len(cells):
                continue
            # The last cell may go on in the next batch.
            whole = len(cells) if batch is None else int(np.searchsorted(cells, cells[-1]))
            found = list(_meetings(cells[:whole], held[:whole], at_home(cells[:whole], held[:whole]), bits))
            cells, held = cells[whole:], held[whole:]
            if found:
                u, v = (np.concatenate(side).view(np.int64) for side in zip(*found, strict=True))
                yield pd.DataFrame({"u": u, "v": v})

    filed = prints.select("fingerprint").distinct().mapInPandas(look_up, "cell long, fingerprint long")
    return filed.repartition("cell").sortWithinPartitions("cell").mapInPandas(verify, "u long, v long")


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def fingerprint_of(text: str, shingle: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of the column ``text`` as a signed 64-bit integer; never null."""

    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return run(F.col(text))


def first_of_groups(rows: DataFrame, order: Column, bits: int = MOST_BITS) -> DataFrame:
    """``first``, the smallest ``order`` in each group of near-duplicates among ``rows``, which have a ``fingerprint``."""
    least = settled(rows.select("fingerprint", order.alias("first")).groupBy("fingerprint").agg(F.min("first").alias("first")))
    linked = components(links(least, bits)).withColumnRenamed("node", "fingerprint")
    return least.join(linked, "fingerprint", "left").groupBy(
        F.coalesce("component", "fingerprint").alias("component")).agg(F.min("first").alias("first"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, bits: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    Texts belong together if a chain of fingerprints, each at most ``bits`` from the next, connects them;
    ``component_id`` is the smallest id among them.
    """
    prints = settled(fingerprints(docs, shingle))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = components(links(prints, bits)).withColumnRenamed("node", "fingerprint")
    member = first.join(linked, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    member = settled(member)
    least = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = member.join(least, "component").select("fingerprint", "component_id")
    return prints.join(known, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
