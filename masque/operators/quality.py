"""Data-quality checks on stored, landed and recorded data.

Each check is one aggregation: partial counts are computed where the data
lies and only the small per-group results are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masque.operators import envelopes as env
from masque.schemas import INVALID_EMAIL, MASK, MASKED_FIELDS, UNKNOWN_AGE

BAND_PATTERN = r"^\[(-?[0-9]+)-(-?[0-9]+)\]$"


def leak_rules() -> dict[str, F.Column]:
    """Per checked column, the condition a stored value violates."""
    rules = {name: F.col(name).isNotNull() & (F.col(name) != F.lit(MASK)) for name in MASKED_FIELDS}
    rules["email"] = F.col("email").contains("@") & (F.col("email") != F.lit(INVALID_EMAIL))
    lo = F.regexp_extract("birthday", BAND_PATTERN, 1).try_cast("long")
    hi = F.regexp_extract("birthday", BAND_PATTERN, 2).try_cast("long")
    good_band = F.col("birthday").rlike(BAND_PATTERN) & (F.pmod(lo, F.lit(10)) == 0) & (hi == lo + 10)
    rules["birthday"] = ~(F.col("birthday").isNull() | (F.col("birthday") == F.lit(UNKNOWN_AGE))
                          | F.coalesce(good_band, F.lit(False)))
    return rules


def pii_leak_check(persons: DataFrame) -> DataFrame:
    """``(column_name, violations)``: stored values that could still identify someone."""
    rules = leak_rules()
    counts = persons.agg(*[F.count_if(cond).alias(name) for name, cond in rules.items()])
    pairs = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(name).cast("long").alias("violations"))
                      for name in rules])
    return counts.select(F.inline(pairs))


def landing_ledger(records: DataFrame) -> DataFrame:
    """Per landed file: first and last arrival, distinct rows and rows received over all deliveries."""
    return records.groupBy("source_file").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.count_distinct("row_in_file").alias("rows"),
        F.count(F.lit(1)).alias("received_rows"))


def repeated_responses(responses: DataFrame) -> DataFrame:
    """Usable bodies with persons that were recorded more than once, byte for byte.

    Bodies are grouped by a 256-bit digest plus their length rather than by
    the text itself, so the shuffle carries 40 bytes per response instead of
    the whole body.
    """
    parsed = env.parse_responses(responses)
    usable = parsed.where(F.col("usable")).select(
        "response_id", "requested_at",
        env.array_length(env.data_array(parsed)).alias("persons"),
        F.sha2(F.col("body"), 256).alias("digest"),
        F.length("body").alias("body_length"))
    usable = usable.where(F.col("persons") > 0)
    grouped = usable.groupBy("digest", "body_length").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("persons").cast("long").alias("persons"),
        F.array_sort(F.collect_list("response_id")).alias("response_ids"),
        F.min_by("response_id", F.struct("requested_at", "response_id")).alias("first_response_id"))
    return grouped.where(F.col("copies") > 1).select("first_response_id", "copies", "persons", "response_ids")


def short_responses(responses: DataFrame) -> DataFrame:
    """Requests whose final usable response returned fewer persons than asked for."""
    parsed = env.parse_responses(responses)
    meta = parsed.select("run_id", "batch_no", "attempt", "requested_quantity", "usable",
                         env.array_length(env.data_array(parsed)).alias("received"))
    latest = F.max_by(F.struct("requested_quantity", "usable", "received"), F.col("attempt"))
    finals = meta.groupBy("run_id", "batch_no").agg(latest.alias("f")).select("run_id", "batch_no", "f.*")
    return finals.where(F.col("usable") & (F.col("received") < F.col("requested_quantity"))).select(
        "run_id", "batch_no", F.col("requested_quantity").cast("int").alias("requested"),
        F.col("received").cast("int").alias("received"))


QUASI_IDENTIFIERS = ["gender", "country", "city", "birthday"]
# Group-size classes reported by ``reidentification_risk``: (label, lowest size, highest size or None).
SIZE_CLASSES = [("1", 1, 1), ("2", 2, 2), ("3-4", 3, 4), ("5-9", 5, 9), ("10+", 10, None)]


def reidentification_risk(persons: DataFrame, quasi_identifiers=QUASI_IDENTIFIERS) -> DataFrame:
    """How many stored persons share their quasi-identifier values with few others.

    Groups rows by the columns left in the clear (gender, country, city and
    age band by default; NULL is a value), then reports per group-size
    class the number of groups and of persons in them.  Persons in groups
    of size 1 are unique on those columns and the easiest to re-identify.
    Two aggregations: the first shuffles partial counts per group, the
    second only one row per group.
    """
    sizes = persons.groupBy(*quasi_identifiers).agg(F.count(F.lit(1)).alias("k"))
    label = None
    for name, lo, hi in SIZE_CLASSES:
        cond = (F.col("k") >= lo) if hi is None else F.col("k").between(lo, hi)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    per_class = sizes.groupBy(label.alias("group_size")).agg(
        F.count(F.lit(1)).alias("groups"), F.sum("k").alias("persons"))
    order = F.array_position(F.array(*[F.lit(n) for n, _, _ in SIZE_CLASSES]), F.col("group_size"))
    return per_class.select(order.cast("int").alias("position"), "group_size", "groups",
                            F.col("persons").cast("long").alias("persons"))
