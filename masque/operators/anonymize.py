"""De-identification of typed person records.

A policy maps each output field to a rule ``Column -> Column`` and lists the
fields to mask.  Fields are resolved from the input schema: a top-level
column wins, else the field of the ``address`` struct, else the field is
absent and comes out NULL.  The whole policy is one ``select`` of built-in
expressions: no shuffle and no Python per row, so it fuses with the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from masque.functions.age import age_band, parse_birthday
from masque.functions.email import email_domain
from masque.functions.jitter import bounded_shift, hash_step_shift, key_sign
from masque.schemas import (
    DEFAULT_RADIUS_KM,
    MASK,
    MASKED_FIELDS,
    PERSON_COLUMNS,
    PERSON_FIELDS,
)

Rule = Callable[[Column], Column]


@dataclass
class Policy:
    """Field rules and masked fields, in output order.

    ``rules`` maps a retained field to its rule; ``masked`` lists fields that
    become ``****`` when present (null values included); ``types`` casts
    outputs to the stored types.  Any table works: fields are looked up by
    name at top level and then inside ``nested``.
    """

    rules: dict[str, Rule]
    masked: list[str]
    order: list[str] | None = None
    types: dict[str, T.DataType] = field(default_factory=dict)
    nested: str | None = "address"

    def columns(self) -> list[str]:
        if self.order is not None:
            return list(self.order)
        return list(self.rules) + [m for m in self.masked if m not in self.rules]


def person_policy(
    as_of=None,
    *,
    seed: str,
    key: Sequence[str] = ("source_file", "row_in_file"),
    radius_km: int = DEFAULT_RADIUS_KM,
    method: str = "hash_steps",
) -> Policy:
    """The standard persons policy.

    gender, country, city and country_code pass through; email keeps its
    domain; birthday becomes a ten-year band as of ``as_of`` (default today);
    coordinates are shifted by ``method`` (``hash_steps`` or ``bounded``),
    with the sign or noise keyed by ``seed``, the ``key`` columns and the
    axis; the nine direct identifiers are masked.
    """
    key_cols = [F.col(k) for k in key]

    def shift(axis: str) -> Rule:
        if method == "hash_steps":
            return lambda c: hash_step_shift(c, key_sign(seed, key_cols, axis), radius_km)
        if method == "bounded":
            return lambda c: bounded_shift(c, axis, seed, key_cols, radius_km)
        raise ValueError(f"unknown coordinate method {method!r}")

    def passthrough(c: Column) -> Column:
        return c

    rules: dict[str, Rule] = {
        "gender": passthrough,
        "country": passthrough,
        "city": passthrough,
        "country_code": passthrough,
        "email": email_domain,
        "birthday": lambda c: age_band(c, as_of),
        "latitude": shift("latitude"),
        "longitude": shift("longitude"),
    }
    types = {name: dtype for name, dtype, _, _ in PERSON_FIELDS}
    return Policy(rules=rules, masked=list(MASKED_FIELDS), order=list(PERSON_COLUMNS), types=types)


def resolve_field(schema: T.StructType, name: str, nested: str | None = "address") -> Column | None:
    """The column holding ``name``: top level first, then the nested struct."""
    top = {f.name: f for f in schema.fields}
    if name in top:
        return F.col(name)
    if nested and nested in top and isinstance(top[nested].dataType, T.StructType):
        if name in top[nested].dataType.fieldNames():
            return F.col(nested).getField(name)
    return None


def policy_columns(df: DataFrame, policy: Policy) -> list[Column]:
    """One output expression per policy column, resolved against ``df``."""
    out = []
    for name in policy.columns():
        src = resolve_field(df.schema, name, policy.nested)
        if src is None:
            expr = F.lit(None)
        elif name in policy.rules and name not in policy.masked:
            expr = policy.rules[name](src)
        else:
            expr = F.lit(MASK)
        dtype = policy.types.get(name)
        if dtype is not None:
            expr = expr.cast(dtype)
        elif src is None:
            expr = expr.cast("string")
        out.append(expr.alias(name))
    return out


def apply_policy(df: DataFrame, policy: Policy, keep: Sequence[str] = ()) -> DataFrame:
    """Apply ``policy`` to every row of ``df``; ``keep`` columns are copied first."""
    return df.select(*[F.col(k) for k in keep], *policy_columns(df, policy))


def drop_null_address(df: DataFrame, nested: str = "address") -> DataFrame:
    """Typed records whose nested address is NULL cannot be anonymized and are dropped."""
    if nested in df.columns:
        return df.where(F.col(nested).isNotNull())
    return df


def anonymize_persons(
    records: DataFrame,
    as_of=None,
    *,
    seed: str,
    key: Sequence[str] = ("source_file", "row_in_file"),
    keep: Sequence[str] = ("source_file", "row_in_file"),
    radius_km: int = DEFAULT_RADIUS_KM,
    method: str = "hash_steps",
) -> DataFrame:
    """De-identify typed person records into the 17-column persons layout.

    Rows with a NULL address are dropped; repeated rows stay repeated.  The
    ``keep`` columns (the row's file identity by default) lead the output.
    """
    policy = person_policy(as_of=as_of, seed=seed, key=key, radius_km=radius_km, method=method)
    return apply_policy(drop_null_address(records), policy, keep=[k for k in keep if k in records.columns])


def retain_columns(records: DataFrame, fields: Sequence[str] = ("gender", "country", "city", "country_code")) -> DataFrame:
    """Allow-list projection of pass-through fields, values unchanged."""
    cols = []
    for name in fields:
        src = resolve_field(records.schema, name)
        cols.append((src if src is not None else F.lit(None).cast("string")).alias(name))
    return records.select(*cols)


def source_filter(records: DataFrame, gender: str | None = None, birthday_start: str | None = None) -> DataFrame:
    """The source's request filters applied to typed records.

    ``gender`` matches exactly (an empty or None value means all);
    ``birthday_start`` keeps parseable birth dates on or after it.
    """
    out = records
    if gender:
        out = out.where(F.col("gender") == F.lit(gender))
    if birthday_start:
        out = out.where(parse_birthday(F.col("birthday")) >= F.lit(birthday_start).cast("date"))
    return out


def policy_from_catalog(catalog: DataFrame, table: str, rules_from: Policy | None = None) -> Policy:
    """A policy for ``table`` from the field catalog.

    Masked fields (``is_masked`` true) are masked; the others use the rule
    of the same name in ``rules_from`` when it has one and pass through
    otherwise.  Output order and types follow the catalog.
    """
    from masque.operators.catalog import catalog_fields
    from masque.schemas import CATALOG_TYPES

    fields = catalog_fields(catalog, table)
    known = rules_from.rules if rules_from is not None else {}
    rules = {name: known.get(name, lambda c: c) for name, _, masked, _ in fields if not masked}
    return Policy(rules=rules, masked=[name for name, _, masked, _ in fields if masked],
                  order=[name for name, _, _, _ in fields],
                  types={name: CATALOG_TYPES[str(t).upper()] for name, t, _, _ in fields
                         if str(t).upper() in CATALOG_TYPES})
