"""Whole runs: fetch results to stored rows, views and the report.

A run asks for its total in batches (``plan_requests``).  Each batch may be
attempted several times; the attempt with the largest number is final.  A
run *completes* when the final attempt of every batch is usable, otherwise
it stores nothing.  Completed runs' records are anonymized, rejected
records skipped (and counted), and the rows appended to the persons table.

The cumulative report is computed from count cubes kept next to the table
(``<table>_report_counts``): each append adds the cube of its own rows, so
a run's report does not rescan the whole table.  Rows that reached the table
in another way, or a job that died between rows and counts, show as a
different total; the table is then counted afresh.

Response bodies are parsed once: the job stages the anonymized rows of every
usable response (never raw values) with their response key, decides which
responses belong to completed runs from small per-response counts, and
appends only those rows.  The staging folder also cuts the lineage, so a
lost executor does not force a re-parse of every body.
"""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masque.operators import envelopes as env
from masque.operators.anonymize import anonymize_persons
from masque.operators.release import first_deliveries
from masque.plans import report, storage, views
from masque.schemas import INVALID_EMAIL, UNKNOWN_AGE, persons_schema
from masque.shared import fresh_dir, settled
from masque.sources.requests import plan_requests
from masque.sources.rest import fetch_requests

ATTEMPT_KEYS = ["run_id", "batch_no"]


def final_attempts(per_response: DataFrame) -> DataFrame:
    """Per (run_id, batch_no): the attempt with the largest number and its counts."""
    latest = F.max_by(F.struct("response_id", "attempt", "usable", "received", "kept"), F.col("attempt"))
    return (per_response.groupBy(*ATTEMPT_KEYS).agg(latest.alias("f"))
            .select(*ATTEMPT_KEYS, "f.*"))


def run_outcomes(runs: DataFrame, per_response: DataFrame) -> DataFrame:
    """Per run: ``status`` and the received/kept totals of its final attempts.

    ``per_response`` has one small row per response: keys, ``usable``,
    ``received`` and ``kept``.  A run without planned calls completes empty.
    """
    planned = plan_requests(runs).select("run_id", "batch_no")
    finals = final_attempts(per_response)
    joined = planned.join(finals, ATTEMPT_KEYS, "left")
    per_run = joined.groupBy("run_id").agg(
        F.bool_and(F.coalesce(F.col("usable"), F.lit(False))).alias("ok"),
        F.sum("received").alias("received"),
        F.sum("kept").alias("kept"))
    out = runs.select("run_id", "report_path").join(per_run, "run_id", "left")
    completed = F.coalesce(F.col("ok"), F.lit(True))
    return out.select(
        "run_id",
        F.when(completed, F.lit("completed")).otherwise(F.lit("failed")).alias("status"),
        F.when(completed, F.coalesce(F.col("received"), F.lit(0))).cast("long").alias("total_persons"),
        F.when(completed, F.coalesce(F.col("kept"), F.lit(0))).cast("long").alias("anonymized_records"),
        F.when(completed, F.coalesce(F.col("kept"), F.lit(0))).cast("long").alias("stored_records"),
        F.when(completed, F.col("report_path")).alias("report_path"),
    )


def accepted_responses(runs: DataFrame, per_response: DataFrame) -> DataFrame:
    """``response_id`` of the final attempts of completed runs."""
    outcomes = run_outcomes(runs, per_response).where(F.col("status") == "completed").select("run_id")
    planned = plan_requests(runs).select("run_id", "batch_no")
    finals = final_attempts(per_response)
    return (planned.join(outcomes, "run_id", "left_semi")
            .join(finals, ATTEMPT_KEYS).select("response_id"))


def run_summary(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Per run: status and the counts of received, anonymized and stored records.

    Counts come from the data arrays with higher-order functions, so no
    record is exploded or shuffled.
    """
    parsed = env.parse_responses(responses)
    per_response = env.records_per_response(parsed).select(
        "response_id", "run_id", "batch_no", "attempt", "usable", "received", "kept")
    return run_outcomes(runs, per_response)


@dataclass
class RunSettings:
    """Settings of one ingest: where the table, views and report go."""

    table_path: str
    report_path: str
    seed: str
    database: str = "persons_reports"
    as_of: str | None = None
    radius_km: int = 10


def stage_records(spark: SparkSession, responses: DataFrame, staging_path: str, settings: RunSettings) -> DataFrame:
    """Parse every usable response once and stage its anonymized rows and reasons."""
    parsed = env.parse_responses(responses)
    meta = ["response_id", "run_id", "batch_no", "attempt"]
    records = env.unpack_records(parsed, meta=meta, outer=True)
    checked = env.checked_records(records, keep=[*meta, "usable", "pos"])
    key = [F.col("response_id"), F.col("pos")]
    values = env.anonymized_fields(key, settings.as_of, settings.seed, settings.radius_km)
    staged = checked.select(*meta, "usable", "pos", "reason", *values)
    staged.write.mode("errorifexists").parquet(staging_path)
    return spark.read.parquet(staging_path)


def stage_run(spark: SparkSession, runs: DataFrame, responses: DataFrame, settings: RunSettings) -> dict:
    """What there is to store of ``responses``, without touching the table.

    Returns ``completed`` (False if every run failed), the counts ``per_response`` and the anonymized ``rows`` of
    completed runs.
    """
    staged = stage_records(spark, responses, fresh_dir(spark, "staging"), settings)
    per_response = settled(staged.groupBy("response_id", "run_id", "batch_no", "attempt", "usable").agg(
        F.count("pos").alias("received"),
        F.count_if(F.col("pos").isNotNull() & F.col("reason").isNull()).alias("kept")))
    if run_outcomes(runs, per_response).where(F.col("status") == "completed").isEmpty():
        return {"completed": False, "per_response": per_response}
    accepted = settled(accepted_responses(runs, per_response))
    rows = (staged.where(F.col("pos").isNotNull() & F.col("reason").isNull())
            .join(accepted, "response_id", "left_semi"))
    return {"completed": True, "per_response": per_response, "rows": rows}


def _store_run(spark: SparkSession, staged: dict, settings: RunSettings) -> dict:
    """Store what ``stage_run`` returned, unless every run failed."""
    done = {k: v for k, v in staged.items() if k != "rows"}
    if not staged["completed"]:
        return done | {"appended": 0, "view_errors": {}}
    return done | store_and_report(spark, staged["rows"], settings)


def ingest_responses(spark: SparkSession, runs: DataFrame, responses: DataFrame, settings: RunSettings,
                     base: DataFrame | None = None) -> dict:
    """Fetch results to the persons table, views and the JSON report.

    Creates the table if absent (seeded with ``base`` when given), appends
    the rows of completed runs by column name, replaces the four views and
    writes the cumulative report.  If every run failed, table and report stay as they are.
    """
    if storage.create_table(spark, settings.table_path) and base is not None:
        storage.append(base, settings.table_path)
    return _store_run(spark, stage_run(spark, runs, responses, settings), settings)


def store_and_report(spark: SparkSession, rows: DataFrame, settings: RunSettings) -> dict:
    """Append ``rows``, replace the views and the report.

    Returns the rows ``appended``, the ``view_errors``, ``counts``, the cube that the report was made from, and the
    ``report`` as JSON text.
    """
    appended = append_with_counts(spark, rows, settings.table_path)
    view_errors = views.register_views(spark, settings.database, settings.table_path)
    counts = report_counts(spark, settings.table_path)
    text = write_report_from_cube(spark, counts, settings.report_path)
    return {"appended": appended, "view_errors": view_errors, "counts": counts, "report": text}


@dataclass
class LiveRequest:
    """What one live run asks of the source."""

    total_persons: int = 30_000
    gender: str = ""
    birthday_start: str = "1900-01-01"
    retry_attempts: int = 3
    backoff_factor: float = 0.5
    run_id: int = 0


def _fetch_run(spark: SparkSession, request: LiveRequest, transport, settings: RunSettings, parallelism: int | None) -> dict:
    """Request a run's persons and stage them: what ``stage_run`` returns, and the number of planned ``requests``."""
    run = spark.createDataFrame(
        [(request.run_id, request.total_persons, request.gender, request.birthday_start, settings.report_path)],
        "run_id long, total_persons int, gender string, birthday_start string, report_path string")
    plan = plan_requests(run)
    path = fresh_dir(spark, "responses")
    fetch_requests(plan, transport, request.retry_attempts, request.backoff_factor, parallelism).write.parquet(path)
    return stage_run(spark, run, spark.read.parquet(path), settings) | {"requests": plan.count()}


def live_runs(spark: SparkSession, requests: Iterable[tuple[LiveRequest, object]], settings: RunSettings,
              parallelism: int | None = None, ahead: int = 3) -> Iterator[dict]:
    """Whole runs, one after the other: what ``live_run`` returns for each request and its transport.

    While a run is stored and reported, up to ``ahead`` of the following ones are already fetched.  Table, views and
    report change strictly in turn.
    """
    storage.create_table(spark, settings.table_path)
    with ThreadPoolExecutor(max(1, ahead)) as pool:
        waiting: deque = deque()
        for request, transport in requests:
            waiting.append(pool.submit(_fetch_run, spark, request, transport, settings, parallelism))
            if len(waiting) > ahead:
                yield _store_run(spark, waiting.popleft().result(), settings)
        while waiting:
            yield _store_run(spark, waiting.popleft().result(), settings)


def live_run(spark: SparkSession, request: LiveRequest, transport, settings: RunSettings,
             parallelism: int | None = None) -> dict:
    """One whole run: request persons, anonymize, append, replace views and report.

    The responses are fetched once and written to the shared folder; everything else reads them there.
    Returns what ``ingest_responses`` returns and ``requests``, the number of planned requests.
    """
    [done] = live_runs(spark, [(request, transport)], settings, parallelism)
    return done


def write_report(spark: SparkSession, persons: DataFrame, report_path: str, **params) -> str:
    """Compute the report, write it as one JSON file and return its text."""
    return write_report_from_cube(spark, report.counts_cube(persons), report_path, **params)


def write_report_from_cube(spark: SparkSession, cube: DataFrame, report_path: str, **params) -> str:
    """Write the report computed from a counts cube as one JSON file and return its text."""
    text = report.report_json(report.report_from_cube(cube, **params)).first()["report"]
    storage.write_text(spark, report_path, text, replace=True)
    return text


# --- report counts kept next to the table ------------------------------------------------

def counts_path(table_path: str) -> str:
    """Folder of the table's report counts: partial cubes, one per append, in a folder for each full count."""
    return table_path.rstrip("/") + "_report_counts"


def _current_counts(spark: SparkSession, table_path: str) -> str | None:
    """The folder that the latest full count began; None before the first."""
    pointer = counts_path(table_path) + "/current"
    if not storage.path_exists(spark, pointer):
        return None
    return f"{counts_path(table_path)}/{storage.read_text(spark, pointer).first()['value']}"


def report_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The table's report counts, partial cubes added up.

    Their total is compared with the table's row count, which Parquet keeps in its footers.  Where they
    differ, the table is counted afresh into a new folder, which later appends go on with.
    """
    path = _current_counts(spark, table_path)
    table = storage.read_persons(spark, table_path)
    counted = spark.read.parquet(path).agg(F.sum("n")).first()[0] or 0 if path else None
    if counted != table.count():
        name = uuid.uuid4().hex
        path = f"{counts_path(table_path)}/{name}"
        report.counts_cube(table).write.mode("errorifexists").parquet(path)
        storage.write_text(spark, counts_path(table_path) + "/current", name, replace=True)
    return report.merge_cubes(spark.read.parquet(path))


def append_with_counts(spark: SparkSession, rows: DataFrame, table_path: str) -> int:
    """Append ``rows`` to the table and, at the same time, their counts cube to the report counts.

    If only one of them succeeds, totals differ and the table is counted afresh.  Nothing is cached: counting needs
    three columns of ``rows`` only, so these are worked out again.
    """
    path = _current_counts(spark, table_path)
    with ThreadPoolExecutor(1) as pool:
        cube = report.counts_cube(storage.conform(rows, persons_schema()))
        counted = pool.submit(cube.write.mode("append").parquet, path) if path else None
        appended = storage.append(rows, table_path)
        if counted:
            counted.result()
    return appended


def ingest_typed(spark: SparkSession, anonymized: DataFrame, settings: RunSettings,
                 base: DataFrame | None = None) -> dict:
    """Append anonymized typed records, replace the views and write the report; returns what ``store_and_report`` does."""
    if storage.create_table(spark, settings.table_path) and base is not None:
        storage.append(base, settings.table_path)
    return store_and_report(spark, anonymized, settings)


def run_quality(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Per run, in schedule order: outcome and data quality of the records its final attempts returned.

    Columns: ``run_id, scheduled_at, status, received, rejected, stored,
    invalid_emails, invalid_birthdays, null_coordinates, rejected_percent``.
    Counts cover the usable final attempts, so a failed run still shows what
    its good batches contained; ``stored`` is 0 for failed runs.  Bodies are
    parsed once, into one settled row of counts per response.
    """
    meta = ["response_id", "run_id", "batch_no", "attempt"]
    records = env.unpack_records(env.parse_responses(responses), meta=meta, outer=True)
    checked = env.checked_records(records, keep=[*meta, "usable", "pos"])
    there = F.col("pos").isNotNull()
    kept = there & F.col("reason").isNull()
    null_coordinate = (F.col("_v_latitude").isNotNull() & F.is_variant_null(F.col("_v_latitude"))) | (
        F.col("_v_longitude").isNotNull() & F.is_variant_null(F.col("_v_longitude")))
    counts = {"received": there, "kept": kept, "rejected": there & F.col("reason").isNotNull(),
              "invalid_emails": kept & (env.resolved_email() == F.lit(INVALID_EMAIL)),
              "invalid_birthdays": kept & (env.resolved_birthday() == F.lit(UNKNOWN_AGE)),
              "null_coordinates": kept & null_coordinate}
    per_response = settled(checked.groupBy(*meta, "usable").agg(*[F.count_if(c).alias(n) for n, c in counts.items()]))
    shown = [n for n in counts if n != "kept"]
    per_run = (per_response.where("usable").join(final_attempts(per_response).select("response_id"), "response_id", "left_semi")
               .groupBy("run_id").agg(*[F.sum(n).alias(n) for n in shown]))
    outcomes = run_outcomes(runs, per_response).select("run_id", F.col("stored_records").alias("stored"), "status")
    base = runs.select("run_id", "scheduled_at").join(outcomes, "run_id", "left").join(per_run, "run_id", "left")
    columns = ["received", "rejected", "stored", "invalid_emails", "invalid_birthdays", "null_coordinates"]
    return base.select(
        "run_id", "scheduled_at", "status", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in columns],
        F.round(F.try_divide(F.col("rejected") * F.lit(100.0), F.col("received")), 2).alias("rejected_percent"))


def rebuild_persons(runs: DataFrame, responses: DataFrame, records: DataFrame, path: str, as_of, seed: str,
                    radius_km: int = 10) -> DataFrame:
    """Write the persons table afresh at ``path`` from all raw input and read it back.

    Each landed row counts once, by its first delivery, and each fetched body once, by the first of the final
    responses that carry it.  ``source`` and the row's identity there lead the 17 persons columns.
    """
    files = anonymize_persons(first_deliveries(records), as_of, seed=seed, radius_km=radius_km)
    parsed = env.parse_responses(responses)
    accepted = accepted_responses(runs, env.records_per_response(parsed))
    final = responses.join(accepted, "response_id", "left_semi")
    first = final.groupBy(F.sha2("body", 256).alias("digest"), F.length("body").alias("length")).agg(
        F.min(F.struct("requested_at", "response_id")).alias("first")).select("first.response_id")
    once = env.unpack_records(env.parse_responses(responses.join(first, "response_id", "left_semi")))
    fetched = env.anonymize_records(once, as_of=as_of, seed=seed, radius_km=radius_km)
    rows = files.withColumn("source", F.lit("file")).unionByName(fetched.withColumn("source", F.lit("api")),
                                                                 allowMissingColumns=True)
    rows.select("source", "source_file", "row_in_file", "response_id", "pos", *persons_schema().names).write.parquet(path)
    return runs.sparkSession.read.parquet(path)
