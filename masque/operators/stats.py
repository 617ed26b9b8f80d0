"""Distribution statistics over the anonymized persons table.

Every statistic is a count per group.  Spark aggregates partially on the map
side, so a hot group (one domain holding a third of the rows) collapses to
one row per input partition before the shuffle.  Shares of the whole table
use an uncorrelated scalar subquery; shares within a country use a window
over the already-aggregated counts, never over raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from masque.functions.share import share_percent
from masque.operators.ordering import first_rows, number_rows

DEFAULT_PROVIDER = "gmail.example"
DEFAULT_COUNTRY = "Germany"


def group_counts(persons: DataFrame, keys: Sequence[str], name: str = "user_count") -> DataFrame:
    """Rows per distinct key combination; NULL forms its own group."""
    return persons.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def share_of_total(persons: DataFrame, key: str, label: str | None = None) -> DataFrame:
    """``(label, user_count, percentage)``: each group's share of all rows."""
    label = label or key
    counts = group_counts(persons, [key])
    # Summing the group counts reuses their aggregation instead of scanning the table again.
    total = counts.select(F.sum("user_count")).scalar()
    return counts.select(
        F.col(key).alias(label),
        F.col("user_count"),
        share_percent(F.col("user_count"), total).alias("percentage"),
    )


def count_order(label: str) -> list[Column]:
    """Largest group first, then the group value ascending, NULL last."""
    return [F.col("user_count").desc(), F.col(label).asc_nulls_last()]


def ranked_share(persons: DataFrame, key: str, label: str | None = None, limit: int | None = None) -> DataFrame:
    """``share_of_total`` numbered by count descending; the first ``limit`` rows if given."""
    label = label or key
    shares = share_of_total(persons, key, label)
    if limit is not None:
        return first_rows(shares, count_order(label), limit)
    return number_rows(shares, count_order(label))


def email_provider_stats(persons: DataFrame, limit: int | None = None) -> DataFrame:
    return ranked_share(persons, "email", "email_provider", limit)


def country_stats(persons: DataFrame, limit: int | None = None) -> DataFrame:
    return ranked_share(persons, "country", "country", limit)


def age_group_stats(persons: DataFrame, limit: int | None = None) -> DataFrame:
    """Bands ordered by label as text (so ``[100-110]`` precedes ``[20-30]``)."""
    shares = share_of_total(persons, "birthday", "age_group")
    order = [F.col("age_group").asc_nulls_last()]
    if limit is not None:
        return first_rows(shares, order, limit)
    return number_rows(shares, order)


def share_within(persons: DataFrame, keys: Sequence[str], within: str, labels: dict[str, str] | None = None,
                 name: str = "country_percentage") -> DataFrame:
    """Counts per ``keys`` with each group's share of its ``within`` group.

    The denominator is the rows whose ``within`` value equals this one, so
    a NULL ``within`` value gets a NULL share.
    """
    labels = labels or {}
    counts = group_counts(persons, keys)
    denom = F.sum("user_count").over(Window.partitionBy(within))
    share = F.when(F.col(within).isNotNull(), share_percent(F.col("user_count"), denom))
    return counts.select(*[F.col(k).alias(labels.get(k, k)) for k in keys], "user_count", share.alias(name))


def email_by_country(persons: DataFrame) -> DataFrame:
    """Users per (country, domain) with the domain's share within its country, numbered."""
    shares = share_within(persons, ["country", "email"], "country", {"email": "email_provider"})
    order = [F.col("country").asc_nulls_last(), F.col("user_count").desc(), F.col("email_provider").asc_nulls_last()]
    return number_rows(shares, order)


def country_age_share(persons: DataFrame) -> DataFrame:
    """Users per (country, age band) with the band's share within its country."""
    return share_within(persons, ["country", "birthday"], "country", {"birthday": "age_group"})


def provider_age_share(persons: DataFrame) -> DataFrame:
    """Users per (domain, age band) with the band's share within its domain (NULL for a NULL domain)."""
    return share_within(persons, ["email", "birthday"], "email", {"email": "email_provider", "birthday": "age_group"},
                        name="provider_percentage")


def country_provider_percentage(persons: DataFrame, country: str = DEFAULT_COUNTRY,
                                provider: str = DEFAULT_PROVIDER) -> DataFrame:
    """One row: the provider's share of the country's users; 0.0 when none."""
    in_country = persons.where(F.col("country") == F.lit(country))
    agg = in_country.agg(
        F.count_if(F.col("email") == F.lit(provider)).alias("hits"),
        F.count(F.lit(1)).alias("users"),
    )
    pct = F.when(F.col("hits") > 0, share_percent(F.col("hits"), F.col("users"))).otherwise(F.lit(0.0))
    return agg.select(pct.alias("percentage"))


def provider_share_by_country(persons: DataFrame, provider: str = DEFAULT_PROVIDER) -> DataFrame:
    """For one provider, its share within every country that has it, largest first."""
    per_country = (persons.where(F.col("country").isNotNull())
                   .groupBy("country")
                   .agg(F.count_if(F.col("email") == F.lit(provider)).alias("user_count"),
                        F.count(F.lit(1)).alias("country_users"))
                   .where(F.col("user_count") > 0))
    shares = per_country.withColumn("country_percentage",
                                    share_percent(F.col("user_count"), F.col("country_users")))
    order = [F.col("country_percentage").desc(), F.col("country").asc()]
    return number_rows(shares, order).select("position", "country", "user_count", "country_users",
                                             "country_percentage")


def senior_labels(threshold: int = 60, bands: int = 5) -> list[str]:
    """``bands`` consecutive labels from ``[t-(t+10)]`` upward."""
    return [f"[{threshold + 10 * i}-{threshold + 10 * i + 10}]" for i in range(bands)]


def seniors_with_provider(persons: DataFrame, threshold: int = 60, provider: str = DEFAULT_PROVIDER,
                          bands: int | None = 5) -> DataFrame:
    """One row ``senior_count``: provider users in the bands from ``threshold``.

    With ``bands`` (default 5) only those labels count, so a threshold that
    is not a multiple of ten matches nothing; ``bands=None`` counts every
    ``[lo-(lo+10)]`` band with ``lo >= threshold``.
    """
    hits = persons.where(F.col("email") == F.lit(provider))
    if bands is not None:
        hits = hits.where(F.col("birthday").isin(senior_labels(threshold, bands)))
    else:
        pattern = r"^\[(-?[0-9]+)-(-?[0-9]+)\]$"
        lo = F.regexp_extract("birthday", pattern, 1).try_cast("long")
        hi = F.regexp_extract("birthday", pattern, 2).try_cast("long")
        hits = hits.where(F.col("birthday").rlike(pattern) & (lo >= threshold) & (hi == lo + 10))
    return hits.agg(F.count(F.lit(1)).alias("senior_count"))


def top_provider_countries(persons: DataFrame, limit: int = 3, provider: str = DEFAULT_PROVIDER) -> DataFrame:
    """Countries ranked by provider users; ties share a rank, so more than ``limit`` rows can return."""
    counts = group_counts(persons.where(F.col("email") == F.lit(provider)), ["country"])
    ranked = counts.withColumn("rank", F.rank().over(Window.orderBy(F.col("user_count").desc())))
    return ranked.where(F.col("rank") <= limit).select(F.col("rank").cast("long"), "country", "user_count")


def distinct_values(persons: DataFrame, key: str = "country") -> DataFrame:
    """Sorted distinct values (NULL last), numbered."""
    return number_rows(persons.select(key).distinct(), [F.col(key).asc_nulls_last()])


def row_count(persons: DataFrame) -> DataFrame:
    return persons.agg(F.count(F.lit(1)).alias("row_count"))


def counts_cube(persons: DataFrame) -> DataFrame:
    """Rows per (country, domain, band): the shared base of every report part."""
    return group_counts(persons, ["country", "email", "birthday"]).select(
        "country", F.col("email").alias("email_provider"), F.col("birthday").alias("age_group"), "user_count")


def filter_persons(persons: DataFrame, country: str = DEFAULT_COUNTRY,
                   domains: Sequence[str] = ("gmail.example", "hotmail.example")) -> DataFrame:
    """Rows with exactly this country and a domain in the list (case-sensitive)."""
    return persons.where((F.col("country") == F.lit(country)) & F.col("email").isin(list(domains)))
