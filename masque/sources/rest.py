"""The REST person source.

Requests are planned per run (``plan_requests``) and fetched on the
executors, at most 1,000 persons per call.  A call is retried on 429, 500,
502, 503 and 504 with exponential backoff (``backoff_factor * 2**(n-1)``
seconds); every attempt is returned as a row shaped like the recorded
responses table, so the envelope operators parse fetched and recorded
responses alike.  Network errors propagate and fail the task, which Spark
retries.  Since the source may answer differently on a retried task, write
the fetched responses once and report from the written data.

Two entry points:

* ``fetch_requests(plan, transport)`` -- a distributed fetch of any request
  plan (many runs) with ``mapInPandas``; ``parallelism`` caps concurrent calls.
* ``PersonsRestSource`` -- ``spark.read.format("persons_rest")`` for one run,
  one input partition per call, options as reader options.

The transport is injectable: ``HttpTransport`` calls the API.  For tests and
backfills ``replay_requests`` answers a whole plan from a table of recorded
responses, and ``RecordedTransport`` a single call from a Parquet file.
"""

from __future__ import annotations

import datetime as _dt
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

try:
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
except ImportError:  # older Spark without the Python data source API
    DataSource = DataSourceReader = InputPartition = object

RETRY_STATUSES = frozenset({429, 500, 502, 503, 504})
FETCH_SCHEMA = ("run_id long, batch_no int, attempt int, requested_quantity int, "
                "requested_at timestamp, http_status int, body string")
FETCH_COLUMNS = ["run_id", "batch_no", "attempt", "requested_quantity", "requested_at", "http_status", "body"]


class HttpTransport:
    """GET ``{base_url}/persons`` with ``_quantity``, ``_gender`` (when given) and ``_birthday_start``."""

    def __init__(self, base_url: str, timeout: float = 30.0):
        self.base_url = base_url.rstrip("/")
        self.timeout = timeout

    def get(self, request: dict, attempt: int):
        params = {"_quantity": int(request["quantity"])}
        if request.get("gender"):
            params["_gender"] = request["gender"]
        if request.get("birthday_start"):
            params["_birthday_start"] = request["birthday_start"]
        url = f"{self.base_url}/persons?{urllib.parse.urlencode(params)}"
        sent = _dt.datetime.now(_dt.timezone.utc)
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace"), sent
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace"), sent


class RecordedTransport:
    """Replays recorded responses: attempt ``n`` of a (run, batch) gets its ``n``-th recorded attempt.

    Only the answers to the request at hand are held.
    """

    def __init__(self, path: str):
        self.path = path
        self._request, self._answers = None, []

    def get(self, request: dict, attempt: int):
        import pyarrow.parquet as pq

        key = int(request["run_id"]), int(request["batch_no"])
        if key != self._request:
            recorded = pq.read_table(self.path, columns=["attempt", "requested_at", "http_status", "body"],
                                     filters=[("run_id", "=", key[0]), ("batch_no", "=", key[1])])
            self._request, self._answers = key, recorded.sort_by("attempt").to_pylist()
        if attempt > len(self._answers):
            return None
        row = self._answers[attempt - 1]
        return row["http_status"], row["body"], row["requested_at"]


def fetch_one(transport, request: dict, retry_attempts: int = 3, backoff_factor: float = 0.5,
              sleep=time.sleep) -> list[dict]:
    """All attempts of one request: retried on retryable statuses, up to ``retry_attempts`` retries."""
    rows = []
    for attempt in range(1, retry_attempts + 2):
        answer = transport.get(request, attempt)
        if answer is None:
            break
        status, body, sent = answer
        rows.append({"run_id": int(request.get("run_id") or 0), "batch_no": int(request["batch_no"]),
                     "attempt": attempt, "requested_quantity": int(request["quantity"]),
                     "requested_at": sent, "http_status": int(status), "body": body})
        if int(status) not in RETRY_STATUSES:
            break
        if attempt <= retry_attempts and backoff_factor > 0:
            sleep(backoff_factor * (2 ** (attempt - 1)))
    return rows


def replay_requests(plan: DataFrame, recorded: DataFrame, retry_attempts: int = 3) -> DataFrame:
    """What ``fetch_requests`` returns, answered from ``recorded`` responses in one join.

    Attempt n gets the n-th recorded attempt of its run and batch, as long as the ones before it had to be retried.
    Retries are decided on the small columns; only the responses that count are joined with their bodies.
    """
    in_turn = Window.partitionBy("run_id", "batch_no").orderBy("attempt", "response_id")
    final = (~F.col("http_status").isin(*RETRY_STATUSES)).cast("int")
    known = recorded.select("run_id", "batch_no", "response_id", "attempt", "http_status").join(
        plan.select("run_id", "batch_no", "quantity"), ["run_id", "batch_no"])
    turns = known.select("response_id", "quantity", F.row_number().over(in_turn).alias("turn"),
                         (F.sum(final).over(in_turn) - final).alias("ended"))
    made = turns.where((F.col("ended") == 0) & (F.col("turn") <= retry_attempts + 1))
    return recorded.join(made, "response_id").select(
        "run_id", "batch_no", F.col("turn").cast("int").alias("attempt"), F.col("quantity").cast("int").alias("requested_quantity"),
        "requested_at", "http_status", "body").withColumn("response_id", F.xxhash64("run_id", "batch_no", "attempt"))


def _ship_by_value() -> None:
    """Pickle this module's functions and classes by value, so Python workers
    need not have the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fetch_requests(plan: DataFrame, transport, retry_attempts: int = 3, backoff_factor: float = 0.5,
                   parallelism: int | None = None) -> DataFrame:
    """Fetch every planned request on the executors; one output row per attempt.

    ``transport`` may also be a table of recorded responses, see ``replay_requests``.

    ``plan`` has ``run_id, batch_no, quantity, gender, birthday_start``.
    The plan is spread over ``parallelism`` partitions (by default as many as
    the cluster has cores), which bounds concurrent calls; the shuffle moves
    only the small request rows.  Each answer is passed on as it arrives.
    """
    import pandas as pd

    parallelism = parallelism or plan.sparkSession.sparkContext.defaultParallelism
    if isinstance(transport, DataFrame):
        # Spread like fetched answers: a recorded table may come in few parts, and each body holds up to 1,000 persons.
        return replay_requests(plan, transport, retry_attempts).repartition(parallelism, "run_id", "batch_no")
    plan = plan.repartition(parallelism, "run_id", "batch_no")

    def fetch(batches):
        for pdf in batches:
            for request in pdf.to_dict("records"):
                yield pd.DataFrame(fetch_one(transport, request, retry_attempts, backoff_factor), columns=FETCH_COLUMNS)

    _ship_by_value()
    cols = plan.select("run_id", "batch_no", "quantity", "gender", "birthday_start")
    fetched = cols.mapInPandas(fetch, FETCH_SCHEMA)
    return fetched.withColumn("response_id", F.xxhash64("run_id", "batch_no", "attempt"))


class _CallPartition(InputPartition):
    def __init__(self, batch_no: int, quantity: int):
        self.batch_no = batch_no
        self.quantity = quantity


class PersonsRestReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        total = int(self.options.get("total_persons", "30000"))
        size = min(1000, total) if total > 0 else 0
        parts, remaining, batch_no = [], total, 0
        while remaining > 0:
            quantity = min(size, remaining)
            parts.append(_CallPartition(batch_no, quantity))
            remaining -= quantity
            batch_no += 1
        return parts

    def read(self, partition):
        opts = self.options
        if opts.get("recorded_path"):
            transport = RecordedTransport(opts["recorded_path"])
        else:
            transport = HttpTransport(opts["base_url"], float(opts.get("timeout", "30")))
        request = {"run_id": int(opts.get("run_id", "0")), "batch_no": partition.batch_no,
                   "quantity": partition.quantity, "gender": opts.get("gender") or None,
                   "birthday_start": opts.get("birthday_start", "1900-01-01")}
        for row in fetch_one(transport, request, int(opts.get("retry_attempts", "3")),
                             float(opts.get("backoff_factor", "0.5"))):
            yield tuple(row[c] for c in FETCH_COLUMNS)


class PersonsRestSource(DataSource):
    """``spark.read.format("persons_rest")``: one run's requests, one partition per call.

    Options: ``base_url``, ``total_persons`` (30000), ``gender`` ('' = all),
    ``birthday_start`` (1900-01-01), ``retry_attempts`` (3),
    ``backoff_factor`` (0.5), ``timeout`` (30 s), ``run_id``; or
    ``recorded_path`` to replay recorded responses instead of calling.
    """

    @classmethod
    def name(cls):
        return "persons_rest"

    def schema(self):
        return FETCH_SCHEMA

    def reader(self, schema):
        return PersonsRestReader(dict(self.options))


def register(spark) -> None:
    """Make ``spark.read.format("persons_rest")`` available in this session."""
    _ship_by_value()
    spark.dataSource.register(PersonsRestSource)
