"""Finding secrets in texts by patterns, most of which never see most texts.

A text can match a pattern only if it holds certain strings: one of some words,
a fixed prefix.  These are derived from each pattern and taken apart into
trigrams, three bytes in a row.  For every few hundred documents an inverted
index leads from each such trigram to the documents that hold it.  Combining
its postings, "and" within a string and "or" between alternatives, leaves a few
candidates, and only these are searched with the pattern itself.  Patterns that
no trigram is mandatory for are searched in every text.

The index lives as long as its documents are in memory, since they are read
once anyway; nothing is shuffled, and a lost executor costs its own tasks.

Edge cases: null and empty texts hold no secrets; repeated rows give repeated
rows; texts are searched whole, however long; characters that UTF-8 can't carry
match nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import product
from re import _constants as kinds
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Rule(NamedTuple):
    """What ``pattern`` finds, leftmost first and without overlaps, if ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("repository_token", r"gh[opusr]_[A-Za-z0-9]{30,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment_key", r"[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    Rule("model_key", r"\bsk-[A-Za-z0-9_-]{20,}"),
    Rule("map_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url_login", r"[A-Za-z][A-Za-z0-9+.-]{0,20}://[^\s/@:]{1,100}:[^\s/@:]{3,100}@"),
)
#: So many documents are indexed together.
_TOGETHER = 250
_MOST_STRINGS = 64
_MOST_CHARACTERS = 8


def _characters(items: list) -> set[str] | None:
    """The characters of a short class such as [:=]; None for a long or negated one."""
    found: set[str] = set()
    for kind, value in items:
        if kind is kinds.LITERAL:
            found.add(chr(value))
        elif kind is kinds.RANGE and value[1] - value[0] < _MOST_CHARACTERS:
            found.update(map(chr, range(value[0], value[1] + 1)))
        else:
            return None
    return found if len(found) <= _MOST_CHARACTERS else None


def _strings(items) -> tuple[set[str] | None, list[set[str]]]:
    """All strings that a part of a pattern matches, if they are few, and what any match must contain.

    The second result lists sets of strings; a match contains one of each set.
    """
    whole, so_far, needed = True, {""}, []
    for kind, value in items:
        options, inside = None, []
        if kind is kinds.LITERAL:
            options = {chr(value)}
        elif kind is kinds.IN:
            options = _characters(value)
        elif kind is kinds.SUBPATTERN:
            options, inside = _strings(value[3])
        elif kind is kinds.BRANCH:
            ways = [_strings(way) for way in value[1]]
            if all(found is not None for found, _ in ways):
                options = set().union(*[found for found, _ in ways])
            else:  # of each way one set, so that any match holds a string of their union
                sets = [[found] if found else must for found, must in ways]
                inside = [set().union(*[must[0] for must in sets])] if all(sets) else []
        elif kind in (kinds.MAX_REPEAT, kinds.MIN_REPEAT, kinds.POSSESSIVE_REPEAT):
            least, most, part = value
            found, must = _strings(part)
            inside = must if least else []
            if found is not None and most == 1:
                options = found | {""} if least == 0 else found
            elif found is not None and least == most and len(found) == 1:
                options = {found.pop() * least}
        elif kind in (kinds.AT, kinds.ASSERT, kinds.ASSERT_NOT):
            options = {""}
        needed += inside
        joined = None if options is None else {a + b for a, b in product(so_far, options)}
        if joined is None or len(joined) > _MOST_STRINGS:
            needed.append(so_far)
            whole, so_far = False, options if options and len(options) <= _MOST_STRINGS else {""}
        else:
            so_far = joined
    return (so_far, needed) if whole else (None, [*needed, so_far])


def trigram_query(pattern: str) -> list[list[list[bytes]]]:
    """What a text must hold to match: of every clause one alternative, of this all trigrams.

    Letters A to Z are lower-cased.  An empty list means that nothing can be said.
    """
    whole, needed = _strings(parser.parse(pattern))
    clauses = []
    for strings in [whole] if whole is not None else needed:
        raw = sorted({s.encode("utf-8", "replace").lower() for s in strings})
        if raw and all(len(s) >= 3 for s in raw):
            clauses.append([sorted({s[k: k + 3] for k in range(len(s) - 2)}) for s in raw])
    return clauses


class Index:
    """Postings of the rules' trigrams, built anew for each few documents."""

    def __init__(self, rules: Sequence[Rule]):
        self.queries = [trigram_query(rule.pattern) for rule in rules]
        wanted = sorted({t for query in self.queries for clause in query for way in clause for t in way})
        self.slots = {t: n for n, t in enumerate(wanted)}
        self.slot_of = np.full(1 << 24, -1, np.int16)
        for t, n in self.slots.items():
            self.slot_of[int.from_bytes(t, "big")] = n
        lower = np.arange(256, dtype=np.int32)
        lower[65:91] += 32
        self.lower = lower

    def postings(self, texts: list[bytes]) -> np.ndarray:
        """For each trigram, which of ``texts`` hold it."""
        data = self.lower[np.frombuffer(b"\0\0".join(texts), np.uint8)]
        found = np.zeros((len(self.slots), len(texts)), bool)
        if len(data) >= 3:
            slots = self.slot_of[(data[:-2] << 16) | (data[1:-1] << 8) | data[2:]]
            at = np.flatnonzero(slots >= 0)
            ends = np.cumsum([len(t) + 2 for t in texts])
            found[slots[at], np.searchsorted(ends, at, side="right")] = True
        return found

    def candidates(self, texts: list[bytes]) -> list[np.ndarray]:
        """For each rule, the numbers of the texts that can match it."""
        held = self.postings(texts)
        out = []
        for query in self.queries:
            possible = np.ones(len(texts), bool)
            for clause in query:
                possible &= np.logical_or.reduce([held[[self.slots[t] for t in way]].all(0) for way in clause])
            out.append(np.flatnonzero(possible))
        return out


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


def scan(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` of every document: kind, start and end of each secret in code points, end exclusive.

    Spans are sorted by their start, then as ``rules`` are listed.
    """
    rules = list(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, patterns = Index(rules), [rule.compiled() for rule in rules]
        for batch in batches:
            for part in (batch.slice(k, _TOGETHER) for k in range(0, batch.num_rows, _TOGETHER)):
                texts = [text or "" for text in part.column("text").to_pylist()]
                found: list[list[tuple]] = [[] for _ in texts]
                for n, at in enumerate(index.candidates([t.encode("utf-8", "replace") for t in texts])):
                    kind, _, least, group, _ = rules[n]
                    for d in at.tolist():
                        found[d] += [(m.start(), n, m.end(), kind) for m in patterns[n].finditer(texts[d])
                                     if m.end(group) - m.start(group) >= least]
                spans = [[{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(row)] for row in found]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, pa.list_(SPAN))], ["doc_id", "spans"])

    span = T.StructType().add("kind", "string").add("start", "integer").add("end", "integer")
    fields = docs.select("doc_id").schema.add("spans", T.ArrayType(span))
    return docs.select("doc_id", "text").mapInArrow(run, fields)


def listed(spans: Column) -> Column:
    """``spans`` as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, spans: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` (one row for each id) with every secret in ``text`` replaced by ``mark``."""
    @F.pandas_udf("string")
    def cut(text: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for t, row in zip(text, found, strict=True):
            parts, at = [], 0
            for s in row if row is not None and t is not None else ():
                if s["end"] > at:
                    parts += [t[at: s["start"]], mark] if s["start"] >= at else []
                    at = s["end"]
            out.append(t if t is None else "".join(parts) + t[at:])
        return pd.Series(out)

    return docs.join(spans, "doc_id", "left").withColumn("text", cut("text", "spans")).drop("spans")
