"""Allowing and blocking URLs by rules, and by a model where no rule fits.

A rule names a host, with all its subdomains, and the start of a path.  The
longest rule that fits decides.  URLs that no rule covers go to a logistic
regression on hashed character n-grams of host and path.  It learns from a
small table of labelled URLs, by default the one of ``labelled_urls``.  Scores
are computed from the model's coefficients with built-in functions.

Edge cases: a null URL, or one without ``://``, has an empty host and path; no
rule fits those, and the model judges them by the little that is left.  Without labelled
URLs, or with labels of one kind only, every other URL gets that kind, or
``allow``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masque.llm.common import ascii_lower, unused
from masque.llm.labelled_urls import labelled_urls
from masque.shared import settled


class Rule(NamedTuple):
    """``host`` with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


NGRAMS = (3, 4, 5)
FEATURES = 1 << 14
#: From this probability on, a URL that no rule covers is blocked.
BLOCKED_FROM = 0.5
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    return F.coalesce(ascii_lower(F.regexp_extract(url, _PARTS, 1)), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _first_rule(rules: Sequence[Rule], host: Column, path: Column, value) -> Column:
    """``value`` of the longest rule that fits, or null."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.lit(value(r)))
            for r in sorted(rules, key=lambda r: (-len(r.text), r.text))]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def apply_rules(urls: DataFrame, rules: Sequence[Rule], url: str = "url", verdict: str = "rule_verdict") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null where none fits) and its ``verdict``; same-named columns are replaced."""
    host, path = url_host(F.col(url)), url_path(F.col(url))
    parts = urls.withColumns({"host": host, "path": path})
    return parts.withColumns({"rule": _first_rule(rules, F.col("host"), F.col("path"), lambda r: r.text),
                              verdict: _first_rule(rules, F.col("host"), F.col("path"), lambda r: r.verdict)})


def _ngrams(text: Column, n: int, side: str) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.concat(F.lit(side), text.substr(i, F.lit(n))))


class Model(NamedTuple):
    """``weights`` has one weight for each hashed n-gram."""

    weights: list[float]
    intercept: float


def _buckets() -> Column:
    """The different hashed n-grams of ``host`` and ``path``, marked with the side that they come from."""
    sides = {side: F.concat(F.lit("^"), side, F.lit("$")) for side in ("host", "path")}
    grams = F.concat(*[_ngrams(text, n, side[0]) for side, text in sides.items() for n in NGRAMS])
    return F.array_distinct(F.transform(grams, lambda g: F.pmod(F.xxhash64(g), F.lit(FEATURES)).cast("int")))


def train(labelled: DataFrame) -> Model | None:
    """Fit the regression on ``host``, ``path`` and ``blocked``; None unless both kinds occur."""
    labelled = settled(labelled.coalesce(1))  # small, and each step of the fit is a job over its parts
    if len(labelled.select("blocked").distinct().take(2)) < 2:
        return None
    as_vector = CountVectorizerModel.from_vocabulary([str(n) for n in range(FEATURES)], "buckets", "features")
    rows = as_vector.transform(labelled.select("blocked", _buckets().cast("array<string>").alias("buckets")))
    fitted = LogisticRegression(featuresCol="features", labelCol="blocked", regParam=1e-3, maxIter=50,
                                standardization=False).fit(rows)
    return Model(fitted.coefficients.toArray().tolist(), fitted.intercept)


def blocked_score(urls: DataFrame, model: Model, name: str) -> DataFrame:
    """Add ``name``, the model's probability that a URL with this ``host`` and ``path`` is to be blocked."""
    # One constant array; a literal per weight would make a plan of thousands of expressions.
    weights = F.from_json(F.lit(json.dumps(model.weights)), "array<double>")
    margin = F.aggregate(_buckets(), F.lit(model.intercept), lambda total, n: total + F.get(weights, n))
    return urls.withColumn(name, 1 / (1 + F.exp(-margin)))


def filter_urls(urls: DataFrame, rules: Sequence[Rule], labelled: DataFrame | None = None, url: str = "url") -> DataFrame:
    """Judge every URL: adds ``host``, ``path``, ``rule``, ``blocked_score`` and ``verdict`` (allow or block).

    Columns of those names are replaced.  ``labelled`` (``host``, ``path``, ``blocked``) trains the model.
    """
    (by_rule,) = unused(urls, "_rule_verdict")
    judged = apply_rules(urls, rules, url, by_rule)
    labelled = labelled_urls(urls.sparkSession) if labelled is None else labelled
    model = train(labelled)
    if model is None:
        only = labelled.select("blocked").first()
        scored = judged.withColumn("blocked_score", F.lit(float(only[0]) if only else 0.0))
    else:
        scored = blocked_score(judged, model, "blocked_score")
    by_model = F.when(F.col("blocked_score") >= BLOCKED_FROM, "block").otherwise("allow")
    return scored.withColumn("verdict", F.coalesce(by_rule, by_model)).drop(by_rule)
