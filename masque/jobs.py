"""Every named query as ``f(spark, tables) -> DataFrame``.

``tables`` is a folder of Parquet tables (``<tables>/<name>.parquet``):
``person_records`` (typed landed records), ``api_responses`` (recorded REST
responses), ``fetch_runs`` (scheduled runs), ``anon_persons`` (the stored
persons table) and ``field_catalog`` (field definitions).  Each function
reads what it needs and returns a lazy DataFrame; jobs that write (tables,
views, reports) write under a fresh folder of the session's shared work
directory and return what reads back.

Parameters are fixed here the way a scheduled deployment fixes them: ages
are computed as of ``AS_OF``, the provider of interest is ``PROVIDER``.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from masque.functions.age import age_band, age_years
from masque.functions.email import email_domain
from masque.functions.jitter import bounded_shift, hash_steps, round_half_even
from masque.operators import anonymize as anon
from masque.operators import catalog as cat
from masque.operators import envelopes as env
from masque.operators import cross_table, exposure, quality, release, slices, stats, tracing
from masque.plans import private_release, report, runs, storage, views
from masque.schemas import KM_PER_DEGREE
from masque.shared import fresh_dir, session_secret
from masque.sources import rest
from masque.sources.requests import plan_requests
from masque.streaming import batches, landing, late_windows, run_alerts
from masque.sources.tables import read_table, table_path

AS_OF = "2026-07-01"
PROVIDER = "gmail.example"
COUNTRY = "Germany"
RADIUS_KM = 10
#: Enough for two releases of the noisy report.
PRIVACY_BUDGET = 1.5

log = logging.getLogger(__name__)


def _persons(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "anon_persons")


def _records(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "person_records")


# --- typed records -----------------------------------------------------------

def anonymize_persons(spark: SparkSession, tables: str) -> DataFrame:
    """Every typed landed record (non-null address) in the persons layout, with its file identity."""
    return anon.anonymize_persons(_records(spark, tables), as_of=AS_OF, seed=session_secret(spark), radius_km=RADIUS_KM)


def retain_columns(spark: SparkSession, tables: str) -> DataFrame:
    """gender, country, city and country_code of every typed record, unchanged."""
    return anon.retain_columns(_records(spark, tables))


def source_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Typed records passing the source filters gender 'female' and born on or after 1950-01-01."""
    kept = anon.source_filter(_records(spark, tables), gender="female", birthday_start="1950-01-01")
    return kept.select("source_file", "row_in_file", "landed_at", "gender", "birthday")


def email_domain_values(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct raw email and the domain the policy keeps."""
    emails = _records(spark, tables).select("email").distinct()
    return emails.select("email", email_domain(F.col("email")).alias("email_domain"))


def age_years_values(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct raw birthday and its completed years as of ``AS_OF``."""
    values = _records(spark, tables).select("birthday").distinct()
    return values.select("birthday", age_years(F.col("birthday"), AS_OF).alias("age"))


def age_band_values(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct raw birthday and its ten-year age band as of ``AS_OF``."""
    values = _records(spark, tables).select("birthday").distinct()
    return values.select("birthday", age_band(F.col("birthday"), AS_OF).alias("age_group"))


def coordinate_jitter_values(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct finite raw coordinate with its hash-step count and both shifted candidates."""
    recs = _records(spark, tables)
    values = (recs.select(F.explode(F.array("address.latitude", "address.longitude")).alias("value"))
              .where(F.col("value").isNotNull() & ~F.isnan("value"))
              .distinct())
    steps = hash_steps(F.col("value"), RADIUS_KM)
    degrees = F.lit(RADIUS_KM / KM_PER_DEGREE)
    return values.select(
        "value",
        steps.alias("steps"),
        round_half_even(F.col("value") + steps.cast("double") * degrees, 6).alias("shifted_up"),
        round_half_even(F.col("value") + (-steps).cast("double") * degrees, 6).alias("shifted_down"),
    )


def bounded_jitter(spark: SparkSession, tables: str) -> DataFrame:
    """Keyed shifts within the 10 km radius, one row per record and axis with a finite value."""
    recs = anon.drop_null_address(_records(spark, tables))
    key = [F.col("source_file"), F.col("row_in_file")]
    values = recs.select(*key, F.explode(F.array(*[
        F.struct(F.lit(axis).alias("axis"), F.col(f"address.{axis}").cast("double").alias("value"))
        for axis in ("latitude", "longitude")])).alias("at")).select("source_file", "row_in_file", "at.*")
    finite = values.where(F.abs("value") < float("inf"))
    secret = session_secret(spark)
    shifted = {axis: bounded_shift(F.col("value"), axis, secret, key, RADIUS_KM) for axis in ("latitude", "longitude")}
    return finite.withColumn("shifted", F.when(F.col("axis") == "latitude", shifted["latitude"]).otherwise(
        shifted["longitude"]))


def email_provider_stats(spark: SparkSession, tables: str) -> DataFrame:
    return stats.email_provider_stats(_persons(spark, tables))


def country_stats(spark: SparkSession, tables: str) -> DataFrame:
    return stats.country_stats(_persons(spark, tables))


def age_group_stats(spark: SparkSession, tables: str) -> DataFrame:
    return stats.age_group_stats(_persons(spark, tables))


def email_by_country(spark: SparkSession, tables: str) -> DataFrame:
    return stats.email_by_country(_persons(spark, tables))


def share_of_total(spark: SparkSession, tables: str) -> DataFrame:
    """Share of the whole table per gender value."""
    return stats.ranked_share(_persons(spark, tables), "gender")


def share_within_group(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each age band within its country."""
    return stats.country_age_share(_persons(spark, tables))


def provider_age_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Users per (mail domain, age band) with each band's share within its domain."""
    return stats.provider_age_share(_persons(spark, tables))


def germany_gmail_percentage(spark: SparkSession, tables: str) -> DataFrame:
    return stats.country_provider_percentage(_persons(spark, tables), COUNTRY, PROVIDER)


def provider_share_by_country(spark: SparkSession, tables: str) -> DataFrame:
    return stats.provider_share_by_country(_persons(spark, tables), PROVIDER)


def seniors_with_gmail(spark: SparkSession, tables: str) -> DataFrame:
    return stats.seniors_with_provider(_persons(spark, tables), 60, PROVIDER, bands=5)


def seniors_with_gmail_open(spark: SparkSession, tables: str) -> DataFrame:
    return stats.seniors_with_provider(_persons(spark, tables), 60, PROVIDER, bands=None)


def top_gmail_countries(spark: SparkSession, tables: str) -> DataFrame:
    return stats.top_provider_countries(_persons(spark, tables), 3, PROVIDER)


def distinct_countries(spark: SparkSession, tables: str) -> DataFrame:
    return stats.distinct_values(_persons(spark, tables), "country")


def row_count(spark: SparkSession, tables: str) -> DataFrame:
    return stats.row_count(_persons(spark, tables))


def report_counts_cube(spark: SparkSession, tables: str) -> DataFrame:
    return stats.counts_cube(_persons(spark, tables))


def filter_persons(spark: SparkSession, tables: str) -> DataFrame:
    return stats.filter_persons(_persons(spark, tables), COUNTRY, ("gmail.example", "hotmail.example"))


def full_report(spark: SparkSession, tables: str) -> DataFrame:
    """The six-part report over the stored persons table, long form."""
    return report.report_long(_persons(spark, tables), COUNTRY, PROVIDER)


def report_json_sink(spark: SparkSession, tables: str) -> DataFrame:
    """Write the report as one indented JSON file and return the text read back from it."""
    path = fresh_dir(spark, "report") + "/report.json"
    runs.write_report(spark, _persons(spark, tables), path, country=COUNTRY, provider=PROVIDER)
    return storage.read_text(spark, path).select(F.col("value").alias("report"))


def pii_leak_check(spark: SparkSession, tables: str) -> DataFrame:
    return quality.pii_leak_check(_persons(spark, tables))


# --- recorded REST responses ------------------------------------------------------

def _responses(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "api_responses")


def _api_records(spark: SparkSession, tables: str) -> DataFrame:
    return env.unpack_records(env.parse_responses(_responses(spark, tables)))


def envelope_unpack(spark: SparkSession, tables: str) -> DataFrame:
    """One row per element of every usable envelope, as JSON text."""
    return _api_records(spark, tables).select("response_id", "pos", F.to_json("record").alias("record"))


def envelope_errors(spark: SparkSession, tables: str) -> DataFrame:
    return env.envelope_errors(_responses(spark, tables))


def anonymize_json_records(spark: SparkSession, tables: str) -> DataFrame:
    """Kept API records in the persons layout, keyed by (response_id, pos)."""
    return env.anonymize_records(_api_records(spark, tables), as_of=AS_OF, seed=session_secret(spark), radius_km=RADIUS_KM)


def invalid_record_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    return env.quarantine(_api_records(spark, tables))


def reject_counts(spark: SparkSession, tables: str) -> DataFrame:
    return env.reject_counts(_api_records(spark, tables))


def flatten_fields(spark: SparkSession, tables: str) -> DataFrame:
    return env.flatten_fields(_api_records(spark, tables))


def mask_pii(spark: SparkSession, tables: str) -> DataFrame:
    return env.mask_identifiers(_api_records(spark, tables))


def field_issue_counts(spark: SparkSession, tables: str) -> DataFrame:
    return env.field_issue_counts(_api_records(spark, tables), as_of=AS_OF)


def repeated_responses(spark: SparkSession, tables: str) -> DataFrame:
    return quality.repeated_responses(_responses(spark, tables))


def short_responses(spark: SparkSession, tables: str) -> DataFrame:
    return quality.short_responses(_responses(spark, tables))


def batched_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """The API calls each scheduled run makes."""
    return plan_requests(read_table(spark, tables, "fetch_runs"))


def run_summary(spark: SparkSession, tables: str) -> DataFrame:
    return runs.run_summary(read_table(spark, tables, "fetch_runs"), _responses(spark, tables))


def run_quality_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Per scheduled run: received, rejected and stored records and invalid-value counts."""
    return runs.run_quality(read_table(spark, tables, "fetch_runs"), _responses(spark, tables))


def _settings(spark: SparkSession, name: str) -> runs.RunSettings:
    base = fresh_dir(spark, name)
    return runs.RunSettings(table_path=f"{base}/persons", report_path=f"{base}/reports/report.json",
                            database="masque_" + base.rsplit("-", 1)[-1], as_of=AS_OF, seed=session_secret(spark),
                            radius_km=RADIUS_KM)


def run_ingest_and_report(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest every run's recorded responses into a table seeded with the stored persons; report over it."""
    settings = _settings(spark, "run-ingest")
    done = runs.ingest_responses(spark, read_table(spark, tables, "fetch_runs"), _responses(spark, tables), settings,
                                 base=_persons(spark, tables))
    counts = done["counts"] if done["completed"] else runs.report_counts(spark, settings.table_path)
    return report.report_from_cube(counts, COUNTRY, PROVIDER)


def _live_runs(spark: SparkSession, tables: str, settings: runs.RunSettings) -> Iterator[tuple[Row, dict]]:
    """Every scheduled run in turn, live, into a table that starts as the stored persons: the run and its outcome.

    The recorded responses stand for the source and answer attempt by attempt.
    """
    storage.create_table(spark, settings.table_path)
    storage.append(_persons(spark, tables), settings.table_path)
    # A folder for each run, so that a run doesn't read what others were answered.
    recorded, path = _responses(spark, tables), fresh_dir(spark, "recorded")
    recorded.repartition("run_id").write.partitionBy("run_id").parquet(path)
    recorded = spark.read.schema(recorded.schema).parquet(path)
    scheduled = read_table(spark, tables, "fetch_runs").orderBy("scheduled_at", "run_id").collect()
    requests = ((runs.LiveRequest(run["total_persons"], run["gender"], run["birthday_start"], run["retry_attempts"], 0.0,
                                  run["run_id"]), recorded.where(F.col("run_id") == run["run_id"])) for run in scheduled)
    yield from zip(scheduled, runs.live_runs(spark, requests, settings), strict=True)


def live_run(spark: SparkSession, tables: str) -> DataFrame:
    """Every scheduled run in turn, live: its requests, then the table and headline figures after it."""
    settings = _settings(spark, "live")
    rows = []
    for position, (run, done) in enumerate(_live_runs(spark, tables, settings), 1):
        figures = json.loads(done["report"]) if done["completed"] else {}
        rows.append((position, run["run_id"], "completed" if done["completed"] else "failed", done["requests"],
                     done["appended"], storage.read_persons(spark, settings.table_path).count(),
                     figures.get("germany_gmail_percentage"), figures.get("seniors_with_gmail")))
    return spark.createDataFrame(rows, "position int, run_id bigint, status string, requests int, stored_records bigint, "
                                       "table_rows bigint, germany_gmail_percentage double, senior_count bigint")


def private_report(spark: SparkSession, tables: str) -> DataFrame:
    """Noisy counts by mail domain, country and age band after each live run, until the privacy budget is spent."""
    settings = _settings(spark, "private")
    released = spark.createDataFrame([], "run_id bigint, dimension string, label string, users bigint")
    for run, done in _live_runs(spark, tables, settings):
        if done["completed"]:
            try:
                counts = private_release.release(spark, settings.table_path, done["counts"], budget=PRIVACY_BUDGET)
            except private_release.BudgetSpent as refused:
                log.warning("run %s publishes nothing: %s", run["run_id"], refused)
            else:
                released = released.unionByName(counts.select(F.lit(run["run_id"]).alias("run_id"), "*"))
    return released


def ingest_person_files(spark: SparkSession, tables: str) -> DataFrame:
    """Append every landed typed record (all deliveries) to a table seeded with the stored persons; report."""
    settings = _settings(spark, "file-ingest")
    new_rows = anon.anonymize_persons(_records(spark, tables), as_of=AS_OF, seed=session_secret(spark), radius_km=RADIUS_KM)
    done = runs.ingest_typed(spark, new_rows, settings, base=_persons(spark, tables))
    return report.report_from_cube(done["counts"], COUNTRY, PROVIDER)


# --- the persons table: storage and views ------------------------------------------------

def create_table(spark: SparkSession, tables: str) -> DataFrame:
    """Create the empty persons table from the catalog and describe the columns read back."""
    schema = cat.catalog_schema(read_table(spark, tables, "field_catalog"), "persons")
    path = fresh_dir(spark, "create") + "/persons"
    storage.create_table(spark, path, schema)
    stored = spark.read.parquet(path).schema
    return spark.createDataFrame(cat.describe_schema(stored), cat.DESCRIBE_SCHEMA)


def append_table(spark: SparkSession, tables: str) -> DataFrame:
    """Append all anonymized landed records to a copy of the stored persons table; report the counts."""
    path = fresh_dir(spark, "append") + "/persons"
    storage.create_table(spark, path)
    storage.append(_persons(spark, tables), path)
    new_rows = anon.anonymize_persons(_records(spark, tables), as_of=AS_OF, seed=session_secret(spark), radius_km=RADIUS_KM)
    appended = storage.append(new_rows, path)
    total = storage.read_persons(spark, path).count()
    return spark.createDataFrame([(appended, total)], "appended_rows bigint, table_rows bigint")


def parquet_export(spark: SparkSession, tables: str) -> DataFrame:
    """Export the stored persons table as a Parquet folder and read it back."""
    out = fresh_dir(spark, "export") + "/persons"
    storage.export_table(spark, table_path(tables, "anon_persons"), out)
    return storage.read_persons(spark, out)


def parquet_import(spark: SparkSession, tables: str) -> DataFrame:
    """Import the stored persons file into a table holding the anonymized landed records."""
    path = fresh_dir(spark, "import") + "/persons"
    storage.create_table(spark, path)
    storage.append(anon.anonymize_persons(_records(spark, tables), as_of=AS_OF, seed=session_secret(spark), radius_km=RADIUS_KM),
                   path)
    imported, total = storage.import_parquet(spark, table_path(tables, "anon_persons"), path)
    return spark.createDataFrame([(imported, total)], "imported_rows bigint, table_rows bigint")


def _views_over_persons(spark: SparkSession, tables: str) -> str:
    settings = _settings(spark, "views")
    views.register_views(spark, settings.database, table_path(tables, "anon_persons"))
    return settings.database


def register_views(spark: SparkSession, tables: str) -> DataFrame:
    """Create the four views over the stored persons table and count their rows."""
    return views.view_sizes(spark, _views_over_persons(spark, tables))


def list_views(spark: SparkSession, tables: str) -> DataFrame:
    return views.list_views(spark, _views_over_persons(spark, tables))


def view_top_n(spark: SparkSession, tables: str) -> DataFrame:
    """First five rows of the email provider view."""
    return views.view_top_n(spark, _views_over_persons(spark, tables), "email_provider_stats", 5)


def parameterized_sql(spark: SparkSession, tables: str) -> DataFrame:
    """Caller SQL joining a view with the table, with bound parameters."""
    database = _views_over_persons(spark, tables)
    query = (
        "SELECT s.country, s.user_count, COALESCE(p.provider_users, 0) AS provider_users "
        "FROM IDENTIFIER(:db || '.country_stats') s "
        "LEFT JOIN (SELECT country, COUNT(*) AS provider_users FROM IDENTIFIER(:persons) WHERE email = :provider "
        "GROUP BY country) p ON p.country = s.country "
        "WHERE s.user_count >= :min_users")
    return views.run_sql(spark, query, {"db": database, "persons": f"parquet.`{table_path(tables, 'anon_persons')}`",
                                        "provider": PROVIDER, "min_users": 1})


# --- the field catalog ------------------------------------------------------------------

def field_sensitivity_lists(spark: SparkSession, tables: str) -> DataFrame:
    return cat.sensitivity_lists(read_table(spark, tables, "field_catalog"))


def select_by_sensitivity(spark: SparkSession, tables: str) -> DataFrame:
    """The stored persons table projected to the catalog's non-masked fields."""
    return cat.select_by_sensitivity(_persons(spark, tables), read_table(spark, tables, "field_catalog"), "persons")


# --- landed files ------------------------------------------------------------------------

def landing_file_once(spark: SparkSession, tables: str) -> DataFrame:
    return quality.landing_ledger(_records(spark, tables))


# --- streaming ingest of landed files ------------------------------------------------------

def _landing_settings(spark: SparkSession, tables: str, name: str, **extra) -> landing.LandingSettings:
    """A landing ingest over the landed records table, with its own sink and checkpoint."""
    base = fresh_dir(spark, name)
    source = table_path(tables, "person_records")
    return landing.LandingSettings(
        landing_path=source, sink_path=f"{base}/sink", checkpoint_path=f"{base}/checkpoint",
        schema=spark.read.parquet(source).schema, as_of=AS_OF, seed=session_secret(spark), radius_km=RADIUS_KM, **extra)


def stream_anonymize_landing(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the landed records through the de-identification sink and read back what it appended."""
    settings = _landing_settings(spark, tables, "stream-anonymize")
    landing.run_available(spark, settings)
    return landing.ingested_rows(spark, settings)


def stream_field_issue_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Running data-quality counts of the landed record stream, once all files are in."""
    settings = _landing_settings(spark, tables, "stream-issues")
    landing.run_available(spark, settings)
    return landing.ingested_issue_counts(spark, settings)


def incremental_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Stream landed records into the persons table (starting as the stored persons); final report."""
    base = fresh_dir(spark, "refresh")
    storage.create_table(spark, f"{base}/persons")
    storage.append(_persons(spark, tables), f"{base}/persons")
    settings = _landing_settings(spark, tables, "refresh", report_path=f"{base}/report.json", base_table=f"{base}/persons",
                                 report_params={"country": COUNTRY, "provider": PROVIDER})
    landing.run_available(spark, settings)
    return report.report_from_cube(landing.cumulative_cube(spark, settings), COUNTRY, PROVIDER)


# --- policies and sources ---------------------------------------------------------------------

def custom_policy(spark: SparkSession, tables: str) -> DataFrame:
    """Landed records under a policy built from the field catalog.

    The catalog's masked fields of ``persons`` are masked; the others keep
    the standard rule of their name when there is one and pass through
    otherwise.  Editing the catalog (or the rule map) changes the output
    without code changes.
    """
    catalog = read_table(spark, tables, "field_catalog")
    policy = anon.policy_from_catalog(catalog, "persons", anon.person_policy(as_of=AS_OF, seed=session_secret(spark)))
    records = anon.drop_null_address(_records(spark, tables))
    return anon.apply_policy(records, policy, keep=["source_file", "row_in_file"])


def rest_source(spark: SparkSession, tables: str) -> DataFrame:
    """Every run's planned requests fetched through the REST reader, replayed from recorded responses.

    Each request is answered with the recorded attempts of that (run, batch)
    in attempt order, so retries and the final status follow what was recorded.  Output: one row per attempt made.
    """
    plan = plan_requests(read_table(spark, tables, "fetch_runs"))
    fetched = rest.fetch_requests(plan, _responses(spark, tables), retry_attempts=3)
    parsed = env.parse_responses(fetched)
    return parsed.select("run_id", "batch_no", "attempt", "http_status", "usable",
                         env.array_length(env.data_array(parsed)).alias("persons"))


def reidentification_risk(spark: SparkSession, tables: str) -> DataFrame:
    """Stored persons per group-size class over gender, country, city and age band."""
    return quality.reidentification_risk(_persons(spark, tables))


# --- publishing, monitoring and repair ----------------------------------------------------------

def k_anonymous_release(spark: SparkSession, tables: str) -> DataFrame:
    """The stored persons released so that every combination of values occurs at least five times."""
    path = fresh_dir(spark, "release") + "/persons"
    release.k_anonymous_release(_persons(spark, tables), k=5).write.parquet(path)
    return spark.read.parquet(path)


def landing_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Each day's landed persons compared with the stored table."""
    return release.landing_drift(_records(spark, tables), _persons(spark, tables), AS_OF)


def rebuild_persons(spark: SparkSession, tables: str) -> DataFrame:
    """The persons table rebuilt from landed files and recorded responses, each counted once."""
    return runs.rebuild_persons(read_table(spark, tables, "fetch_runs"), _responses(spark, tables), _records(spark, tables),
                                fresh_dir(spark, "rebuilt") + "/persons", AS_OF, session_secret(spark), RADIUS_KM)


def source_schema_profile(spark: SparkSession, tables: str) -> DataFrame:
    """All fields that the source sends, with their types and first and last sighting."""
    catalog = read_table(spark, tables, "field_catalog").where(F.col("table_name") == "persons")
    return env.schema_profile(_responses(spark, tables), catalog)


def coordinate_exposure(spark: SparkSession, tables: str) -> DataFrame:
    """For each landed person, how many others could stand behind the same published coordinates."""
    return exposure.coordinate_exposure(_records(spark, tables), AS_OF, session_secret(spark), RADIUS_KM)


def suppressed_cross_table(spark: SparkSession, tables: str) -> DataFrame:
    """Users per country and age group with totals, small counts hidden beyond recovery."""
    return cross_table.suppressed_cross_table(_persons(spark, tables))


def density_map(spark: SparkSession, tables: str) -> DataFrame:
    """Where the stored persons live, in cells that hold at least five each."""
    return release.density_map(_persons(spark, tables), k=5)


def landing_run_as_of(spark: SparkSession, tables: str) -> DataFrame:
    """Each delivery of a landed file with the run in force then, and its persons whom that run's filters exclude."""
    return tracing.landing_run_as_of(_records(spark, tables), read_table(spark, tables, "fetch_runs"))


def slice_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Mail domains that any two age groups share, estimated from summaries kept with each append."""
    base = fresh_dir(spark, "slices")
    storage.create_table(spark, f"{base}/persons")
    landed = anon.anonymize_persons(_records(spark, tables), as_of=AS_OF, seed=session_secret(spark), radius_km=RADIUS_KM)
    for rows in (_persons(spark, tables), landed):
        storage.append(rows, f"{base}/persons")
        slices.summaries(rows).write.mode("append").parquet(f"{base}/summaries")
    return slices.overlap(spark.read.parquet(f"{base}/summaries"))


# --- watching the feeds ---------------------------------------------------------------------------

def _table_stream(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return batches.parquet_stream(spark, table_path(tables, name), read_table(spark, tables, name).schema)


def late_landing_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Persons per day of fetching, with those whose files landed more than 48 hours later counted apart."""
    base = fresh_dir(spark, "late-windows")
    windows = late_windows.DayWindows(f"{base}/days")
    batches.run_available(_table_stream(spark, tables, "person_records"), windows.add, f"{base}/checkpoint")
    return windows.counts(spark)


def missing_run_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """One alert for each half-hour in which a scheduled run was due and none came."""
    base = fresh_dir(spark, "run-alerts")
    watch = run_alerts.RunWatch(f"{base}/alerts")
    batches.run_available(_table_stream(spark, tables, "fetch_runs"), watch.add, f"{base}/checkpoint")
    return watch.alerts(spark)
