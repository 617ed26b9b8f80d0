"""Recorded REST envelopes: classification, unpacking and record rules.

A response is *usable* when its HTTP status is 200 and its body is a JSON
object whose ``status`` is ``"OK"``.  Its ``data`` array holds the person
records.  Bodies are parsed once into Spark's variant type, which keeps the
difference between a key that is present with a JSON null and a key that
is absent -- the anonymization rules depend on it:

* a field is looked up at top level first (a top-level key wins even when
  its value is null), else inside ``address`` when that is an object, else
  it is absent and comes out NULL;
* a record is rejected when it is not an object (``not_object``), when a
  field must be looked up in an ``address`` that is null, a number or a
  boolean (``address_invalid``), or when a coordinate is a string, array or
  object (``coordinate_invalid``).

Everything here is a narrow transformation (no shuffle): unpacking, rules
and masking run in the same stage as the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masque.functions.age import age_band
from masque.functions.email import email_domain
from masque.functions.jitter import bounded_shift, hash_step_shift, key_sign
from masque.schemas import (
    DEFAULT_RADIUS_KM,
    INVALID_EMAIL,
    MASK,
    MASKED_FIELDS,
    PASS_THROUGH_FIELDS,
    PERSON_COLUMNS,
    PERSON_FIELDS,
    UNKNOWN_AGE,
)

REJECT_REASONS = ["not_object", "address_invalid", "coordinate_invalid"]
ERROR_KINDS = ["http", "parse", "api"]

RESPONSE_META = ["response_id", "run_id", "batch_no", "attempt", "requested_quantity", "requested_at", "http_status"]


# --- envelopes ---------------------------------------------------------------

def _with_envelope(responses: DataFrame) -> DataFrame:
    """Add ``envelope``: the body's only JSON object as a variant, null if there is anything else.

    Spark's parser stops after the first value and ignores the rest.  So the body is parsed as the first element of
    an array that ends with the body's hash: only where that is the second element was the body one whole value.
    Of a repeated key the last value counts; for that, a session setting is turned on and stays on.
    """
    conf, name = responses.sparkSession.conf, "spark.sql.variant.allowDuplicateKeys"
    if conf.get(name, "false").lower() != "true":
        conf.set(name, "true")
    end = F.xxhash64("body")
    both = F.try_parse_json(F.concat(F.lit("["), "body", F.lit(","), end.cast("string"), F.lit("]")))
    parsed = responses.withColumn("envelope", F.when(F.col("http_status") == 200, both))
    whole = F.try_variant_get("envelope", "$[1]", "long") == end
    return parsed.withColumn("envelope", F.when(whole, F.try_variant_get("envelope", "$[0]", "variant")))


def _is_object(v: Column) -> Column:
    # Casting a variant to an empty struct succeeds exactly for objects.
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``envelope`` (variant), ``usable``, error ``kind`` and ``message``.

    ``kind`` is ``http`` for a status other than 200, ``parse`` for a body
    that is not a JSON object (empty, HTML, cut off), ``api`` for an
    envelope whose status is not ``OK``; ``message`` is the API's error text.
    """
    parsed = _with_envelope(responses)
    v = F.col("envelope")
    is_obj = _is_object(v)
    status_ok = F.coalesce(F.try_variant_get(v, "$.status", "string") == F.lit("OK"), F.lit(False))
    usable = (F.col("http_status") == 200) & is_obj & status_ok
    kind = (F.when(F.col("http_status") != 200, F.lit("http"))
            .when(~F.coalesce(is_obj, F.lit(False)), F.lit("parse"))
            .when(~status_ok, F.lit("api")))
    api_message = F.coalesce(F.try_variant_get(v, "$.message", "string"), F.lit("Unknown API error"))
    return (parsed.withColumn("usable", F.coalesce(usable, F.lit(False)))
            .withColumn("kind", kind)
            .withColumn("message", F.when(F.col("kind") == "api", F.concat(F.lit("API error: "), api_message))))


def spread_responses(responses: DataFrame, partitions: int) -> DataFrame:
    """Spread a response table over ``partitions`` tasks.

    Each body holds up to 1,000 records, so a table that arrives as a few row groups would otherwise be parsed
    by a few tasks.  Large tables come in enough parts already and don't need this.
    """
    return responses.repartition(partitions, "response_id")


def envelope_errors(responses: DataFrame) -> DataFrame:
    """One row per unusable response with its error kind and message."""
    parsed = parse_responses(responses)
    return parsed.where(~F.col("usable")).select(
        "response_id", "run_id", "batch_no", "attempt", "http_status", "kind", "message")


def data_array(parsed: DataFrame) -> Column:
    """The ``data`` array of usable envelopes as ``array<variant>``; NULL otherwise."""
    return F.when(F.col("usable"), F.try_variant_get(F.col("envelope"), "$.data", "array<variant>"))


def array_length(arr: Column) -> Column:
    """Elements in ``arr``, 0 when it is NULL (whatever the session's legacy size-of-null setting)."""
    return F.when(arr.isNotNull(), F.size(arr)).otherwise(F.lit(0))


def unpack_records(parsed: DataFrame, meta: Sequence[str] = ("response_id",), outer: bool = False) -> DataFrame:
    """One row per element of every usable ``data`` array: ``meta``, ``pos``, ``record``.

    With ``outer`` each response without elements keeps one row with NULL
    ``pos`` and ``record``, so per-response counts see every response.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    return parsed.select(*meta, "usable", explode(data_array(parsed)).alias("pos", "record"))


# --- records -----------------------------------------------------------------

def top_value(rec: Column, field: str) -> Column:
    """The record's top-level value of ``field``: a variant, JSON null included; NULL when absent."""
    return F.try_variant_get(rec, f"$.{field}", "variant")


def nested_value(rec: Column, field: str, nested: str = "address") -> Column:
    """The value of ``field`` inside an ``address`` object; NULL when absent or not an object."""
    return F.try_variant_get(rec, f"$.{nested}.{field}", "variant")


def field_value(rec: Column, field: str) -> Column:
    return F.coalesce(top_value(rec, field), nested_value(rec, field))


def field_location(rec: Column, field: str) -> Column:
    return (F.when(top_value(rec, field).isNotNull(), F.lit("top"))
            .when(nested_value(rec, field).isNotNull(), F.lit("address")))


def _scalar_type(v: Column) -> Column:
    """Variant type name of ``v``; only call for values that are not objects."""
    return F.schema_of_variant(v)


def reject_reason(rec: Column, fields: Sequence[str] = PERSON_COLUMNS) -> Column:
    """The first reason the record cannot be anonymized, or NULL."""
    address = F.try_variant_get(rec, "$.address", "variant")
    address_type = F.when(address.isNotNull() & ~_is_object(address), _scalar_type(address))
    address_unusable = (address_type.isNotNull() & ~address_type.startswith("ARRAY")
                        & (address_type != F.lit("STRING")))
    needs_address = F.lit(False)
    for f in fields:
        needs_address = needs_address | top_value(rec, f).isNull()

    bad_coordinate = F.lit(False)
    for f in ("latitude", "longitude"):
        v = field_value(rec, f)
        t = F.when(v.isNotNull() & ~F.is_variant_null(v), _scalar_type(v))
        bad_coordinate = bad_coordinate | F.coalesce(
            (t == F.lit("STRING")) | t.startswith("ARRAY") | t.startswith("OBJECT"), F.lit(False))

    return (F.when(~_is_object(rec), F.lit(REJECT_REASONS[0]))
            .when(address_unusable & needs_address, F.lit(REJECT_REASONS[1]))
            .when(bad_coordinate, F.lit(REJECT_REASONS[2])))


TYPED_FIELDS = PASS_THROUGH_FIELDS + ["email", "birthday", "latitude", "longitude"]


def resolve_fields(records: DataFrame, keep: Sequence[str] = ("response_id", "pos"),
                   locations: bool = False) -> DataFrame:
    """Resolve every persons field of each record once, as its own columns.

    Adds ``_obj`` (the record is an object), ``_addr_type`` (variant type of
    an ``address`` that is present but not an object), ``_needs_address``
    (some field is not a top-level key), and per field ``f``: ``_v_f`` (the
    resolved variant value, NULL when absent), with ``locations`` also
    ``_top_f`` (the key is at top level), and for fields with typed rules
    ``_t_f`` (its variant type, NULL for JSON null or absent).  Later rules read these
    columns instead of looking values up again.
    """
    rec = F.col("record")
    address = F.try_variant_get(rec, "$.address", "variant")
    cols = [F.col(k) for k in keep]
    cols.append(_is_object(rec).alias("_obj"))
    cols.append(F.when(address.isNotNull() & ~_is_object(address), _scalar_type(address)).alias("_addr_type"))
    needs_address = F.lit(False)
    for f in PERSON_COLUMNS:
        if locations:
            cols.append(top_value(rec, f).isNotNull().alias(f"_top_{f}"))
        needs_address = needs_address | top_value(rec, f).isNull()
        cols.append(field_value(rec, f).alias(f"_v_{f}"))
    # Carrying one flag instead of 17 keeps the rows between operators narrow.
    cols.append(needs_address.alias("_needs_address"))
    resolved = records.select(*cols)
    types = [F.when(F.col(f"_v_{f}").isNotNull() & ~F.is_variant_null(F.col(f"_v_{f}")),
                    _scalar_type(F.col(f"_v_{f}"))).alias(f"_t_{f}") for f in TYPED_FIELDS]
    return resolved.select("*", *types)


def resolved_reason() -> Column:
    """The rejection reason from resolved columns (see ``reject_reason``)."""
    addr_type = F.col("_addr_type")
    address_unusable = addr_type.isNotNull() & ~addr_type.startswith("ARRAY") & (addr_type != F.lit("STRING"))
    needs_address = F.col("_needs_address")
    bad_coordinate = F.lit(False)
    for f in ("latitude", "longitude"):
        t = F.col(f"_t_{f}")
        bad_coordinate = bad_coordinate | F.coalesce(
            (t == F.lit("STRING")) | t.startswith("ARRAY") | t.startswith("OBJECT"), F.lit(False))
    return (F.when(~F.col("_obj"), F.lit(REJECT_REASONS[0]))
            .when(address_unusable & needs_address, F.lit(REJECT_REASONS[1]))
            .when(bad_coordinate, F.lit(REJECT_REASONS[2])))


def _text(f: str) -> Column:
    return F.try_variant_get(F.col(f"_v_{f}"), "$", "string")


def _present(f: str) -> Column:
    """``''`` when field ``f`` is present, NULL when absent; appended to keep absent fields NULL.

    The value rules themselves run unconditionally rather than inside a CASE
    branch, so Spark evaluates their shared sub-expressions once per row.
    """
    return F.when(F.col(f"_v_{f}").isNotNull(), F.lit(""))


def _string_value(f: str) -> Column:
    """The field's text when it is a JSON string; NULL for other types, JSON null or absent."""
    return F.when(F.col(f"_t_{f}") == F.lit("STRING"), _text(f))


def resolved_email() -> Column:
    """A string as ``email_domain``; any other present value is an invalid address; absent is NULL."""
    return F.concat(email_domain(_string_value("email")), _present("email"))


def resolved_birthday(as_of=None) -> Column:
    """A string as ``age_band``; any other present value is ``[unknown]``; absent is NULL."""
    return F.concat(age_band(_string_value("birthday"), as_of), _present("birthday"))


def anonymized_fields(key: Sequence[Column], as_of, seed: str,
                      radius_km: int = DEFAULT_RADIUS_KM, method: str = "hash_steps") -> list[Column]:
    """The 17 persons columns from resolved fields (see ``resolve_fields``)."""
    types = {name: dtype for name, dtype, _, _ in PERSON_FIELDS}
    out = []
    for name in PERSON_COLUMNS:
        v, t = F.col(f"_v_{name}"), F.col(f"_t_{name}") if name in TYPED_FIELDS else None
        if name in PASS_THROUGH_FIELDS:
            # Strings unchanged, JSON null as NULL, other values as their JSON text.
            expr = F.when(t.isNotNull(), F.when(t == F.lit("STRING"), _text(name)).otherwise(F.to_json(v)))
        elif name == "email":
            expr = resolved_email()
        elif name == "birthday":
            expr = resolved_birthday(as_of)
        elif name in ("latitude", "longitude"):
            x = F.col(f"_x_{name}")
            if method == "hash_steps":
                expr = hash_step_shift(x, key_sign(seed, list(key), name), radius_km)
            else:
                expr = bounded_shift(x, name, seed, list(key), radius_km)
        elif name in MASKED_FIELDS:
            expr = F.when(v.isNotNull(), F.lit(MASK))
        else:
            expr = F.lit(None)
        out.append(expr.cast(types[name]).alias(name))
    return out


def checked_records(records: DataFrame, keep: Sequence[str] = ("response_id", "pos")) -> DataFrame:
    """Resolved records with the rejection ``reason`` (NULL when kept).

    Also adds ``_x_latitude`` and ``_x_longitude``: numbers (booleans count
    as 1 and 0) as doubles, JSON null as NULL, computed once before the shift.
    """
    numbers = [F.when(F.col(f"_t_{f}").isNotNull(), F.try_variant_get(F.col(f"_v_{f}"), "$", "double"))
               .alias(f"_x_{f}") for f in ("latitude", "longitude")]
    return resolve_fields(records, keep).select("*", resolved_reason().alias("reason"), *numbers)


def anonymize_records(records: DataFrame, keep: Sequence[str] = ("response_id", "pos"), as_of=None, *,
                      seed: str, radius_km: int = DEFAULT_RADIUS_KM,
                      method: str = "hash_steps") -> DataFrame:
    """Kept records in the persons layout, keyed by ``keep``; rejected ones are skipped."""
    kept = checked_records(records, keep).where(F.col("reason").isNull())
    key = [F.col("response_id"), F.col("pos")]
    return kept.select(*keep, *anonymized_fields(key, as_of, seed, radius_km, method))


def quarantine(records: DataFrame) -> DataFrame:
    """Rejected records with their reason."""
    return (checked_records(records).where(F.col("reason").isNotNull())
            .select("response_id", "pos", "reason"))


def reject_counts(records: DataFrame) -> DataFrame:
    """Rejected records per reason, every reason listed (0 included)."""
    checked = checked_records(records)
    counts = checked.agg(*[F.count_if(F.col("reason") == F.lit(r)).alias(r) for r in REJECT_REASONS])
    pairs = F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("n")) for r in REJECT_REASONS])
    return counts.select(F.inline(pairs))


def mask_identifiers(records: DataFrame) -> DataFrame:
    """For every object record: ``****`` for each present direct identifier, NULL when absent."""
    objs = resolve_fields(records).where(F.col("_obj"))
    return objs.select("response_id", "pos",
                       *[F.when(F.col(f"_v_{f}").isNotNull(), F.lit(MASK)).alias(f) for f in MASKED_FIELDS])


def flatten_fields(records: DataFrame) -> DataFrame:
    """One row per object record and persons field: where it was found and its JSON text."""
    objs = resolve_fields(records, locations=True).where(F.col("_obj"))
    entries = F.array(*[
        F.struct(F.lit(f).alias("field"),
                 F.when(F.col(f"_top_{f}"), F.lit("top"))
                 .when(F.col(f"_v_{f}").isNotNull(), F.lit("address")).alias("location"),
                 F.to_json(F.col(f"_v_{f}")).alias("value"))
        for f in PERSON_COLUMNS])
    return objs.select("response_id", "pos", F.inline(entries))


ISSUE_ROWS = [(f, "missing") for f in PERSON_COLUMNS] + [
    ("email", "invalid"), ("birthday", "invalid"), ("latitude", "null"), ("longitude", "null")]


def field_issue_counts(records: DataFrame, as_of=None) -> DataFrame:
    """Data-quality counts over kept records: absent fields, bad emails and birthdays, null coordinates."""
    kept = checked_records(records).where(F.col("reason").isNull())
    measures = []
    for field, issue in ISSUE_ROWS:
        v = F.col(f"_v_{field}")
        if issue == "missing":
            cond = v.isNull()
        elif field == "email":
            cond = resolved_email() == F.lit(INVALID_EMAIL)
        elif field == "birthday":
            cond = resolved_birthday(as_of) == F.lit(UNKNOWN_AGE)
        else:
            cond = v.isNotNull() & F.is_variant_null(v)
        measures.append(F.count_if(cond).alias(f"{field}__{issue}"))
    counts = kept.agg(*measures)
    rows = F.array(*[F.struct(F.lit(f).alias("field"), F.lit(i).alias("issue"), F.col(f"{f}__{i}").alias("n"))
                     for f, i in ISSUE_ROWS])
    return counts.select(F.inline(rows))


def records_per_response(parsed: DataFrame) -> DataFrame:
    """Per response: ``received`` records and ``kept`` records, without exploding.

    Works on the data array with higher-order functions, so response-level
    counts need no shuffle of records.
    """
    data = data_array(parsed)
    received = array_length(data)
    # Test the input array for NULL, so the per-element rule is evaluated once.
    kept = F.when(data.isNotNull(), F.size(F.filter(data, lambda r: reject_reason(r).isNull()))).otherwise(0)
    return parsed.withColumn("received", F.when(F.col("usable"), received).cast("long")) \
                 .withColumn("kept", F.when(F.col("usable"), kept).cast("long"))


def schema_profile(responses: DataFrame, catalogued: DataFrame) -> DataFrame:
    """Every field that records have, at top level or in their address, with its JSON type and when it was seen.

    ``catalogued`` lists known names in ``field_name``.  No values are shown.
    """
    spark = responses.sparkSession
    records = unpack_records(parse_responses(responses), meta=["requested_at"]).where(_is_object(F.col("record")))
    top = records.lateralJoin(spark.tvf.variant_explode(F.col("record").outer()))
    address = F.try_variant_get("record", "$.address", "variant")
    nested = records.select("requested_at", address.alias("record")).where(_is_object(F.col("record"))).lateralJoin(
        spark.tvf.variant_explode(F.col("record").outer()))
    fields = top.select(F.lit("top").alias("location"), "key", "value", "requested_at").unionByName(
        nested.select(F.lit("address").alias("location"), "key", "value", "requested_at"))
    kind = F.schema_of_variant("value")
    json_type = (F.when(kind == "VOID", "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
                 .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number"))
    found = fields.groupBy("location", F.col("key").alias("field"), json_type.alias("json_type")).agg(
        F.count(F.lit(1)).alias("records"), F.min("requested_at").alias("first_seen_at"),
        F.max("requested_at").alias("last_seen_at"))
    known = catalogued.select(F.col("field_name").alias("field"), F.lit(True).alias("catalogued")).distinct()
    return found.join(known, "field", "left").select(
        "location", "field", "json_type", "records", "first_seen_at", "last_seen_at",
        F.coalesce("catalogued", F.lit(False)).alias("catalogued"))
