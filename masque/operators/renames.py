"""Proposals for renamed source fields, from what their values look like.

Each value is described by a few traits: its shape, length, first and last letters, size as a number, and the value
itself.  A field's signature is the share of its values that fall into each trait's hash buckets, so signatures are
small, show no value and don't depend on how many records there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masque.shared import settled

BUCKETS = 1 << 14


def long_form(records: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``(name, value)`` for each named column or nested field of every record, values as text."""
    return records.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("name"), F.col(path).cast("string").alias("value")) for name, path in columns.items()])))


def signatures(values: DataFrame) -> DataFrame:
    """Share of each name's values per trait bucket, for ``(name, value)`` rows; nulls don't count."""
    text = F.col("value")
    shape = text
    for letters, sign in ((r"\p{Lu}", "A"), (r"[\p{L}&&[^A]]+", "a"), (r"\d", "9")):
        shape = F.regexp_replace(shape, letters, sign)
    size = F.floor(F.expr("try_cast(value AS double)") / 10).cast("string")
    traits = [text, shape, F.length(text).cast("string"), F.substring(text, 1, 3), F.substring(text, -4, 4), size]
    buckets = F.array(*[F.when(trait.isNotNull(), F.struct(F.lit(n).alias("trait"), F.pmod(F.xxhash64(trait), F.lit(BUCKETS)).alias("bucket")))
                        for n, trait in enumerate(traits)])
    # Used twice below, so it is settled first; otherwise all values would be read and described twice.
    counted = settled(values.where(text.isNotNull()).select("name", F.explode(buckets).alias("at")).where("at IS NOT NULL")
                      .groupBy("name", "at").agg(F.count(F.lit(1)).alias("n")))
    # Every value has a length, so the counts of that trait add up to the number of values.
    totals = counted.where("at.trait = 2").groupBy("name").agg(F.sum("n").alias("total"))
    return counted.join(totals, "name").select("name", "at", (F.col("n") / F.col("total")).alias("share"))


def propose(new: DataFrame, known: DataFrame) -> DataFrame:
    """The known field that each new name most likely stands for, given ``(name, value)`` rows of both.

    The most similar pair is matched first, then the most similar of those left, so no field is proposed twice.  A name
    gets null when no field is left that its values resemble at all.  Names without values are left out.
    """
    spark = new.sparkSession
    ours, theirs = signatures(new), signatures(known).select(F.col("name").alias("field"), "at", F.col("share").alias("known_share"))
    alike = ours.join(theirs, "at", "left").groupBy("name", "field").agg(
        F.sum(F.least("share", "known_share")).alias("likeness"))
    matched = {}
    # One row for each pair of fields, however many records there are.
    for pair in sorted(alike.collect(), key=lambda p: (-(p["likeness"] if p["field"] else 0), p["name"], p["field"] or "")):
        matched.setdefault(pair["name"], None)
        if matched[pair["name"]] is None and pair["field"] not in matched.values():
            matched[pair["name"]] = pair["field"]
    return spark.createDataFrame(list(matched.items()), "new_field string, field string")
