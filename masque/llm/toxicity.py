"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary and one on toxic text.
A text is cut into windows of a few words.  A window that the toxic dictionary
makes shorter than the ordinary one does repeats toxic wording.  The gains of a
text's windows are turned into a probability by a regression on labelled texts
that the dictionaries have not seen.

Labelled texts are marked as a whole, though most of a toxic text is ordinary.
So the toxic dictionary takes the wording that toxic texts share and ordinary
ones lack, in different passages: one that is merely copied from text to text
counts once, however often it stands.  Its content ends with the ordinary
dictionary's, so that ordinary words cost the same with both.

Edge cases: null and empty texts are one empty window and score low; repeated
rows get equal scores; without labels of both kinds every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masque.llm.quality import training_rows
from masque.shared import settled

#: At most so many labelled rows train dictionaries and thresholds, the first in hash order.
TRAINING_ROWS = 24_000
DICTIONARY_BYTES = 8192
WINDOW_WORDS = 8
#: Uses of a word are copies of one another when so many words up to it, or from it on, are the same.
PASSAGE_WORDS = 8
TOXIC_FROM = 0.7
#: A toxic text that is missed counts as much as so many ordinary ones that are blamed.
TOXIC_WEIGHT = 3.0
_LETTERS = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"


class Detector(NamedTuple):
    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


def _content(words: DataFrame, by: str) -> bytes:
    """The most frequent words that fit a dictionary, the most frequent last, where matches are cheapest."""
    chosen, size = [], 0
    for row in words.orderBy(F.desc(by), "word").limit(DICTIONARY_BYTES // 2).select("word").collect():
        word = row["word"].encode()
        if size + len(word) + 1 > DICTIONARY_BYTES - 1:
            break
        chosen.append(word)
        size += len(word) + 1
    return b" " + b"".join(word + b" " for word in reversed(chosen))


def _passages(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """In how many different ``passages`` of ``texts`` (``w``, their words) each ``word`` of ``wanted`` stands."""
    def from_place(start: Column) -> Column:
        # Near an end of the text the passage reaches further the other way, so it's always as long.
        last = F.greatest(F.size("w") - PASSAGE_WORDS, F.lit(0))
        return F.xxhash64(F.slice("w", F.least(F.greatest(start, F.lit(0)), last) + 1, F.lit(PASSAGE_WORDS)))

    uses = texts.select("w", F.posexplode("w").alias("at", "word")).join(F.broadcast(wanted), "word")
    return uses.select("word", from_place(F.col("at") - PASSAGE_WORDS + 1).alias("until"), from_place(F.col("at")).alias("on")
                       ).groupBy("word").agg(F.least(F.count_distinct("until"), F.count_distinct("on")).alias("passages"))


def dictionaries(labelled: DataFrame) -> tuple[bytes, bytes]:
    """Contents of the ordinary and the toxic dictionary from ``doc_id``, ``text`` and ``label`` (1 is toxic)."""
    words = labelled.select("doc_id", "label", F.regexp_extract_all(F.lower("text"), F.lit(_LETTERS), F.lit(0)).alias("w"))
    per_word = settled(words.select("doc_id", "label", F.explode("w").alias("word")).groupBy("word").agg(
        F.count_distinct(F.when(F.col("label") == 0, F.col("doc_id"))).alias("ordinary"),
        F.count_distinct(F.when(F.col("label") == 1, F.col("doc_id"))).alias("texts")))
    n = labelled.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary")).first()

    def distinctive(toxic: str) -> Column:
        lift = (F.col(toxic) / n["toxic"]) / ((F.col("ordinary") + 0.5) / n["ordinary"])
        return (F.col(toxic) >= max(2, n["toxic"] / 200)) & (lift > 20)

    frequent = per_word.where(distinctive("texts"))
    passages = _passages(words.where(F.col("label") == 1).select("w"), frequent.select("word"))
    marked = frequent.join(passages, "word").withColumn("toxic", F.least("texts", "passages")).where(distinctive("toxic"))
    return _content(per_word, "ordinary"), _content(marked, "toxic")


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2, window_log=14, hash_log=14, chain_log=14, search_log=5, min_match=4,
        target_length=16, write_content_size=0, write_checksum=0, write_dict_id=0,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    trained = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    trained.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(compression_params=params, dict_data=trained)


class Distance:
    """Gains of the toxic over the ordinary dictionary on the windows of a text."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self._ordinary, self._toxic = _compressor(ordinary).compress, _compressor(toxic + ordinary).compress

    def features(self, text: str | None) -> list[float]:
        """The largest gains, how many windows gain at least 1 to 8 bytes, as logs and as shares, and the log of
        the number of windows."""
        words = (text or "").lower().encode("utf-8", "replace").split()
        windows = [b" %b " % b" ".join(words[k: k + WINDOW_WORDS]) for k in range(0, len(words), WINDOW_WORDS)] or [b""]
        gains = np.array([len(self._ordinary(w)) - len(self._toxic(w)) for w in windows])
        top = np.append(np.sort(gains)[::-1][:4], [0] * 4)[:4]
        reached = np.array([(gains >= least).sum() for least in range(1, 9)])
        return [*top.tolist(), *np.log1p(reached).tolist(), *(reached / len(gains)).tolist(), float(np.log(len(gains)))]


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Detector | None:
    """Fit dictionaries on one half of the labelled rows and the regression on the other; None unless both
    halves hold texts of either kind."""
    labelled = settled(training_rows(docs, labels, "toxic", rows))
    for_words = F.pmod(F.xxhash64(F.lit("dictionary"), "doc_id"), F.lit(2)) == 0
    first, second = labelled.where(for_words), labelled.where(~for_words)
    if min(len(part.select("label").distinct().take(2)) for part in (first, second)) < 2:
        return None
    ordinary, toxic = dictionaries(first)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        distance = Distance(ordinary, toxic)
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "x": [distance.features(t) for t in batch["text"]]})

    seen = settled(second.select("label", "text").mapInPandas(measure, "label double, x array<double>")
                   .withColumn("x", array_to_vector("x")))
    weighed = seen.withColumn("weight", F.when(F.col("label") == 1, TOXIC_WEIGHT).otherwise(1.0))
    model = LogisticRegression(featuresCol="x", labelCol="label", weightCol="weight", regParam=1e-3).fit(weighed)
    return Detector(ordinary, toxic, (*model.coefficients.toArray().tolist(), float(model.intercept)))


def score(docs: DataFrame, detector: Detector | None, name: str = "score") -> DataFrame:
    """``docs`` with ``name``, the probability that a text is toxic, from its whole ``text``."""
    if detector is None:
        return docs.withColumn(name, F.lit(0.0))
    ordinary, toxic, weights = detector

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        distance = Distance(ordinary, toxic)
        for texts in batches:
            x = np.array([distance.features(t) for t in texts]).reshape(len(texts), -1)
            yield pd.Series(1 / (1 + np.exp(-(x @ np.array(weights[:-1]) + weights[-1]))))

    return docs.withColumn(name, probability(F.col("text")))
