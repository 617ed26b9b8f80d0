"""Finding licence notices with a positional index of their words.

The index holds the positions of all words of each licence template, those with
the highest inverse document frequency, counted over all documents, first.  Each
document looks up the rarest of the words that it really holds, and so many of
them that a template can't match well enough without one.  A posting and a
word's place in the document give the place where the template would have to
start, and only there the two are compared word by word.  A template counts when
enough of its words match and its mandatory key phrases stand there in full.

A short phrase is a template that must match entirely, so every place where its
words stand consecutively is found.

Edge cases: null and empty texts have no words, no labels and score 0; repeated
rows give repeated rows; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A word is a run of digits, lower-case letters and non-ASCII characters, here in UTF-8.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


class Template(NamedTuple):
    """A notice: ``label``, its ``text``, and the phrases that must stand in full; none: the whole text must."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


#: Opening or characteristic sentences of widespread licence notices.
NOTICES = (
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache license", "2 0")),
    Template("mit", "Released under the MIT License", ("mit license",)),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
             "and associated documentation files", ("free of charge", "any person obtaining a copy")),
    Template("gpl-3.0", "This work is licensed under the GNU General Public License, version 3",
             ("general public license", "version 3")),
    Template("gpl-2.0", "under the terms of the GNU General Public License as published by the Free Software "
             "Foundation; either version 2", ("general public license", "version 2")),
    Template("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", ("cc by nc", "4 0")),
    Template("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", ("cc by sa", "4 0")),
    Template("cc-by-4.0", "Licensed under CC BY 4.0", ("cc by 4 0",)),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
             "provided that the following conditions are met", ("source and binary forms", "conditions are met")),
    Template("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
             ("mozilla public license", "2 0")),
)
LEAST_MATCH = 0.6


def words(text: str | None) -> list[bytes]:
    return _WORD.findall((text or "").encode("utf-8", "replace").lower())


def document_frequencies(docs: DataFrame, vocabulary: set[bytes], text: str = "text") -> tuple[int, dict[bytes, int]]:
    """How many documents there are, and how many hold each word of ``vocabulary``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, n = Counter(), 0
        for batch in batches:
            for value in batch["text"]:
                found.update(vocabulary.intersection(words(value)))
            n += len(batch)
        yield pd.DataFrame([("", n), *((w.decode(), c) for w, c in found.items())], columns=["word", "n"])

    counts = docs.select(F.col(text).alias("text")).mapInPandas(count, "word string, n long")
    # One row per word of the vocabulary at most comes back.
    by_word = {r["word"].encode(): r["n"] for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return by_word.pop(b"", 0), by_word


class RareWordIndex:
    """Postings of each template, the rarest words first: (word, position in it)."""

    def __init__(self, templates: tuple[Template, ...], frequencies: dict[bytes, int]):
        self.templates = templates
        self.words = [words(t.text) for t in templates]
        self.keys = [[words(p) for p in t.key_phrases] for t in templates]
        self.vocabulary = {w for own in self.words for w in own}
        self.postings = [sorted(((w, q) for q, w in enumerate(own)), key=lambda p: (frequencies.get(p[0], 0), p))
                         for own in self.words]
        #: Words that a document can't lack, and how many of the template's places have to match.
        self.mandatory = [{w for key in keys or [own] for w in key} for own, keys in zip(self.words, self.keys, strict=True)]
        self.needed = [math.ceil(LEAST_MATCH * len(own) - 1e-9) if keys else len(own)
                       for own, keys in zip(self.words, self.keys, strict=True)]

    def matches(self, doc: list[bytes]) -> Iterator[tuple[int, int, float]]:
        """(template, start, share of its words that match) wherever a template stands in ``doc``."""
        held: dict[bytes, list[int]] = defaultdict(list)
        for at, word in enumerate(doc):
            if word in self.vocabulary:
                held[word].append(at)
        for n, start in self._candidates(held):
            own = self.words[n]
            there = doc[max(0, start): start + len(own)]
            if not self.keys[n]:
                if start >= 0 and there == own:
                    yield n, start, 1.0
                continue
            same = sum(a == b for a, b in zip(there, own[max(0, -start):], strict=False)) / len(own)
            if same >= LEAST_MATCH and all(_holds(there, key) for key in self.keys[n]):
                yield n, max(0, start), same

    def _candidates(self, held: dict[bytes, list[int]]) -> Iterator[tuple[int, int]]:
        """(template, start) of all places where enough words can match; ``held`` has the places of a document's words."""
        for n, postings in enumerate(self.postings):
            if self.mandatory[n] <= held.keys():
                there = [(w, q) for w, q in postings if w in held]
                # A match leaves out at most the others, so it has one of these.
                rarest = there[: max(0, len(there) - self.needed[n] + 1)]
                yield from ((n, start) for start in {at - q for w, q in rarest for at in held[w]})


def _holds(there: list[bytes], phrase: list[bytes]) -> bool:
    return any(there[i: i + len(phrase)] == phrase for i in range(len(there) - len(phrase) + 1))


def scan(docs: DataFrame, phrases: tuple[Template, ...], notices: tuple[Template, ...] = NOTICES,
         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its licences, as ``phrases`` that stand in full and as ``notices`` that match well enough.

    Columns: the id, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and ``last_word`` (smallest and
    largest start of a phrase, null if none), ``base_labels`` and ``labels`` (of phrases; of both; comma-joined)
    and ``score`` (the best match, 0 to 1).
    """
    templates = tuple(phrases) + tuple(notices)
    vocabulary = {w for t in templates for w in words(t.text)}
    index = RareWordIndex(templates, document_frequencies(docs, vocabulary, text)[1])
    n_phrases = len(phrases)

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for value in batch["text"]:
                doc = words(value)
                found = list(index.matches(doc))
                starts = [start for n, start, _ in found if n < n_phrases]
                base = {templates[n].label for n, _, _ in found if n < n_phrases}
                rows.append((len(doc), len(starts), min(starts, default=None), max(starts, default=None),
                             ",".join(sorted(base)), ",".join(sorted({templates[n].label for n, _, _ in found})),
                             max((match for _, _, match in found), default=0.0)))
            out = pd.DataFrame(rows, columns=["n_words", "n_base", "first_word", "last_word", "base_labels", "labels",
                                              "score"])
            out[["first_word", "last_word"]] = out[["first_word", "last_word"]].astype("Int64")
            out.insert(0, "doc_id", batch["doc_id"])
            yield out

    kind = docs.schema[doc_id].dataType.simpleString()
    found = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        look_up, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, "
                 "labels string, score double")
    return found.withColumnRenamed("doc_id", doc_id)
