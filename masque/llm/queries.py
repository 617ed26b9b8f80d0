"""The text operators over a folder of tables, as ``f(spark, tables) -> DataFrame`` with production settings.

``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url) and
``embeddings`` (vec_id, embedding) are read whole.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from masque.llm import (
    bpe,
    clusters,
    licences,
    mixing,
    neighbours,
    quality,
    secret_scan,
    simhash,
    surrogates,
    toxicity,
    url_filter,
    vector_codes,
)
from masque.llm.common import word_count
from masque.llm.licences import Template
from masque.llm.url_filter import Rule
from masque.shared import session_secret
from masque.sources.tables import read_table

MIX_SEED = "mix-1"
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
URL_RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)
LICENCE_PHRASES = (Template("cc-by", "cc by"), Template("gpl", "general public license"),
                   Template("reserved", "all rights reserved"))


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that the environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def private_data_replaced(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, with surrogates in place of personal data."""
    return surrogates.replace_personal_data(read_table(spark, tables, "documents"), session_secret(spark))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How often the mix takes each document, so that sources come near their target shares of all words."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixing.mix(docs, MIX_SEED).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's URL, allowed or blocked by rule or by the model trained on the URLs that rules cover."""
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "blocked_score")


def licence_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licences.scan(read_table(spark, tables, "documents"), LICENCE_PHRASES)


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, base rules and the trained verdict for every document."""
    docs = read_table(spark, tables, "documents")
    return quality.judge(docs, quality.train(docs, read_table(spark, tables, "labels")))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 5 nearest vectors of every vector whose id is divisible by 50."""
    vectors = read_table(spark, tables, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document; a third of the ids is held out from training."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    detector = toxicity.train(docs, labels.where(fold != 1))
    scored = toxicity.score(docs.select("doc_id", "text"), detector)
    return scored.select("doc_id", F.coalesce(fold == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, tables, "documents"))


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded and decoded again, as digests of ids and bytes."""
    ranks = bpe.read_ranks(vocabulary_path())
    return bpe.digests(bpe.encode_and_decode(read_table(spark, tables, "documents"), ranks))


def vector_compression(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector as four codebook entries, with the error that this makes, and the error over its label."""
    done = vector_codes.compress(read_table(spark, tables, "embeddings"))
    rows = vector_codes.errors_by_label(done.rows)
    code = F.array_join(F.transform("code", lambda n: F.lower(F.lpad(F.hex(n), 2, "0"))), "")
    return rows.select(F.col("id").alias("vec_id"), code.alias("code"), "error", "label_error",
                       F.lit(done.digest).alias("codebooks_sha256"))


#: Kinds of secrets that are counted one by one.
COUNTED_SECRETS = ("assign", "access", "hex")


def secrets_found(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document holds passwords, keys and tokens."""
    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    found = secret_scan.scan(read_table(spark, tables, "documents"))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in COUNTED_SECRETS]
    return found.select("doc_id", *counts, F.sha2(secret_scan.listed(of(*COUNTED_SECRETS)), 256).alias("base_sha256"),
                        secret_scan.listed(F.col("spans")).alias("spans"))


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector's cluster and distance from its centroid, with the sums over the cluster and over all."""
    done = clusters.with_inertia(clusters.cluster(read_table(spark, tables, "embeddings")))
    return done.withColumnRenamed("id", "vec_id").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                                                         "centroid_sha256")
