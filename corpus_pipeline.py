"""From raw documents to token ids: drop toxic texts and near-duplicates, replace personal data, mix, encode.

Each stage reads all that the one before it has kept.  Between stages the
documents are written as Parquet, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masque.llm import bpe, mixing, simhash, surrogates, toxicity
from masque.llm.common import if_small, unused, word_count
from masque.llm.queries import MIX_SEED, vocabulary_path
from masque.shared import fresh_dir, session_secret
from masque.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the detector, trained on all labels, doesn't call toxic."""
    (score,) = unused(docs, "_toxicity")
    detector = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score(docs, detector, score).where(F.col(score) < toxicity.TOXIC_FROM).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Rows are told apart by id and text together: texts without an id, or with one that other texts share,
    stay unless they are near-duplicates themselves.
    """
    one, two = unused(docs, "_row_hash", "_row_hash_2")
    keyed = docs.withColumns({one: F.xxhash64("doc_id", "text"), two: F.xxhash64(F.lit(1), "doc_id", "text")})
    rows = keyed.select("doc_id", F.col(one).alias("one"), F.col(two).alias("two"),
                        simhash.fingerprint_of("text").alias("fingerprint"))
    first = simhash.first_of_groups(rows, F.struct(F.col("doc_id").isNull(), "doc_id", "one", "two"))
    kept = first.select(F.col("first.one").alias(one), F.col("first.two").alias(two))
    return keyed.join(kept, [one, two], "left_semi").dropDuplicates([one, two]).drop(one, two)


def replace_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data; ``n_chars``, where there is one, follows the text."""
    replaced = surrogates.replace_personal_data(docs, session_secret(spark))
    if "n_chars" not in docs.columns:
        return replaced
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; some not at all, some up to three times."""
    # Texts without an id are dealt by their hash; with one place for all, they would be taken or left together.
    known = F.coalesce(F.col("doc_id"), F.xxhash64("text"))
    sizes = docs.select(known.alias("doc_id"), "source", word_count(F.col("text")).alias("size"))
    source, size, place, copies = unused(docs, "_source", "_size", "_place", "_copies")
    plan = mixing.plan(sizes, MIX_SEED).withColumnRenamed("source", source)
    placed = docs.withColumns({size: word_count(F.col("text")), place: mixing.place(known, MIX_SEED)})
    taken = placed.join(if_small(plan), F.col("source").eqNullSafe(F.col(source)))
    taken = taken.withColumn(copies, mixing.copies(F.col(size), F.col(place))).where(F.col(copies) > 0)
    return taken.withColumn(copies, F.explode(F.sequence(F.lit(1), copies))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text they decode to."""
    ranks = bpe.read_ranks(vocabulary_path())
    decoded = bpe.encode_and_decode(docs, ranks)
    return bpe.digests(decoded, "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_private),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{n}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
