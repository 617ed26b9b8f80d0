"""Byte-level BPE encoding and decoding by replaying the merges.

Texts are split into pieces by the tokenizer's pattern, and each piece is
encoded on its own.  The different pieces of a batch of documents are laid out
one after another as bytes.  An inverted index leads from each merge, a pair of
neighbouring tokens that the vocabulary joins, to all places where it stands.
Merges are then applied in rank order to all their places, and each changes
only the index entries of the tokens next to it.  Pieces already known from
earlier batches are not encoded again.

Ids equal those of the vocabulary's own library: a piece that is itself a token
is one id, and no special tokens are recognised.

Edge cases: null and empty texts have no ids and decode to nothing; characters
that UTF-8 can't carry become ``?``; repeated rows give repeated rows.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How texts are split for the vocabularies this module reads.
PATTERN = (r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: A worker keeps up to twice so many encoded pieces, those it has met last.
KNOWN_PIECES = 250_000
#: So many pieces are laid out together.
_TOGETHER = 4_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are the ids, from the driver's file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Encoder:
    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        # merges[left][right] is the token that the two make.
        self.merges: list[dict[int, int]] = [{}] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            for k in range(1, len(token)):
                left, right = ranks.get(token[:k]), ranks.get(token[k:])
                if left is not None and right is not None:
                    self.merges[left] = self.merges[left] or {}
                    self.merges[left][right] = rank
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        self.byte_merges = np.array([self.merges[a].get(b, -1) for a in self.bytes for b in self.bytes])
        self.tokens = Tokens(ranks)
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def replay(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece, as 32-bit integers in a row: every merge in rank order, wherever it stands."""
        data = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.cumsum(lengths + 1) - 1
        merge_at = np.append(self.byte_merges[data[:-1].astype(np.int64) * 256 + data[1:]], -1)
        merge_at[ends] = merge_at[ends - 1] = -1
        ids = self.bytes[data]
        ids[ends] = -1  # between pieces
        order = np.argsort(merge_at, kind="stable")[np.count_nonzero(merge_at < 0):]
        starts = np.flatnonzero(np.diff(merge_at[order], prepend=-1))
        ranks, order = merge_at[order[starts]].tolist(), order.tolist()
        places = {r: order[a:b] for r, a, b in zip(ranks, starts.tolist(), [*starts[1:].tolist(), len(order)], strict=True)}
        self._merge(ids := ids.tolist(), merge_at.tolist(), places)
        kept = np.array(ids, np.int32)
        count = np.cumsum(kept >= 0)[ends] * 4
        flat = kept[kept >= 0].tobytes()
        return [flat[a:b] for a, b in zip([0, *count.tolist()], count.tolist(), strict=False)]

    def _merge(self, ids: list[int], merge_at: list[int], places: dict[int, list[int]]) -> None:
        """Apply all merges to ``ids``; a token that has gone into the one before it becomes -1.

        ``merge_at`` has the merge that each token makes with the next one, or -1; ``places`` is its index.
        """
        after, before, merges = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1)), self.merges
        waiting = list(places)
        heapify(waiting)
        while waiting:
            rank = heappop(waiting)
            for at in sorted(places.pop(rank)):
                if merge_at[at] != rank:
                    continue  # a merge next to this place has changed it
                gone = after[at]
                end = after[at] = after[gone]
                before[end] = at
                ids[at], ids[gone], merge_at[gone] = rank, -1, -1
                start = before[at]
                merge_at[at] = new = merges[rank].get(ids[end], -1)
                if new >= 0:
                    if new in places:
                        places[new].append(at)
                    else:
                        places[new] = [at]
                        heappush(waiting, new)
                if start >= 0 and ids[start] >= 0:
                    merge_at[start] = new = merges[ids[start]].get(rank, -1)
                    if new >= 0:
                        if new in places:
                            places[new].append(start)
                        else:
                            places[new] = [start]
                            heappush(waiting, new)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, as 32-bit integers in a row."""
        split = [self.split(text or "") for text in texts]
        if len(self.known) > KNOWN_PIECES:
            self.known, self.before = {}, self.known
        known, hard = self.known, {}
        for piece in dict.fromkeys(p for pieces in split for p in pieces):
            if piece in known:
                continue
            if piece in self.before:
                known[piece] = self.before[piece]
                continue
            raw = piece.encode("utf-8", "replace")
            if raw in self.ranks:
                known[piece] = np.int32(self.ranks[raw]).tobytes()
            else:
                hard[piece] = raw
        names, raws = list(hard), list(hard.values())
        for k in range(0, len(names), _TOGETHER):
            known.update(zip(names[k: k + _TOGETHER], self.replay(raws[k: k + _TOGETHER]), strict=True))
        return [b"".join([known[p] for p in pieces]) for pieces in split]


#: The encoder of this Python worker, under its vocabulary's name; later tasks of the worker go on with it.
_ENCODERS: dict[str, Encoder] = {}


def _encoder(name: str, ranks: Broadcast) -> Encoder:
    if name not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[name] = Encoder(ranks.value)
    return _ENCODERS[name]


class Tokens:
    """The bytes of all tokens in a row, and where each one's begin."""

    def __init__(self, ranks: dict[bytes, int]):
        by_rank = {rank: token for token, rank in ranks.items()}
        tokens = [by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)]
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(token) for token in tokens])
        self.begins = np.cumsum(self.lengths) - self.lengths

    def decode(self, rows: pa.ListArray) -> pa.Array:
        """The bytes that each row of ids stands for."""
        ids = rows.flatten().to_numpy()
        lengths = self.lengths[ids]
        ends = np.append(0, np.cumsum(lengths))
        # Every output byte's place among the tokens' bytes: its token's begin plus its place in the token.
        data = self.data[np.repeat(self.begins[ids] - ends[:-1], lengths) + np.arange(ends[-1])]
        cuts = ends[np.append(0, np.cumsum(rows.value_lengths().fill_null(0).to_numpy()))]
        return pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(cuts), pa.py_buffer(data)]).cast(pa.binary())


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A few documents at a time: their pieces and ids as Python objects take many times their text's memory."""
    return (batch.slice(k, 250) for k in range(0, batch.num_rows, 250))


def _lists(parts: list[bytes], values: pa.Array, width: int, kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *(len(p) // width for p in parts)])
    return pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), values).cast(pa.list_(kind))


def _encoded(docs: DataFrame, ranks: dict[bytes, int], name: str, decoded: str | None) -> DataFrame:
    """``doc_id``, ``name`` and, if there is to be such a column, ``decoded``, all made by the same Python worker."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # the vocabulary, whose size is fixed
    vocabulary = uuid.uuid4().hex
    names = ["doc_id", name, *([decoded] if decoded else [])]

    def documents(batch: pa.RecordBatch, encoder: Encoder) -> Iterator[pa.RecordBatch]:
        for part in _parts(batch):
            found = encoder.encode(part.column("text").to_pylist())
            ids = _lists(found, pa.array(np.frombuffer(b"".join(found), np.int32)), 4, pa.int32())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, *([encoder.tokens.decode(ids)] if decoded else [])], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary, shared)
        for batch in batches:
            yield from documents(batch, encoder)
            del batch  # before the next one is read

    kinds = ["long", "array<int>", "binary"]
    return docs.select("doc_id", "text").mapInArrow(run, ", ".join(f"`{n}` {kind}" for n, kind in zip(names, kinds, strict=False)))


def encode(docs: DataFrame, ranks: dict[bytes, int], name: str = "ids") -> DataFrame:
    """``doc_id`` and ``name``, the ids of the whole ``text``, of every row of ``docs``."""
    return _encoded(docs, ranks, name, None)


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int], name: str = "ids", decoded: str = "decoded") -> DataFrame:
    """The same as ``decode`` applied to ``encode``'s result, with one Python worker a task instead of two.

    Ids take as much memory as their texts, so a second worker and the batches sent to it are dear.
    """
    return _encoded(docs, ranks, name, decoded)


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids", name: str = "decoded") -> DataFrame:
    """``encoded`` with ``name``, the bytes that its ``ids`` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    fields = T.StructType([*encoded.schema.fields, T.StructField(name, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Tokens(shared.value)
        for batch in batches:
            for part in _parts(batch):
                yield pa.RecordBatch.from_arrays([*part.columns, tokens.decode(part.column(ids))], [*part.schema.names, name])

    return encoded.mapInArrow(run, fields)


def digests(decoded: DataFrame, *more: str) -> DataFrame:
    """Per row of ``decode``'s result the number of ids, and SHA-256 of the ids (in decimal, joined by commas)
    and of the decoded bytes; ``more`` names further columns to keep."""
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), *more)
