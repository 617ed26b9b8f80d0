import datetime as dt
import json
import random
from collections import Counter

from masque.operators import envelopes as env
from masque.plans import runs
from masque.sources.tables import read_table


def brute_release(rows, k):
    left, out = list(rows), []
    for level in range(5):
        def shown(r):
            return (r[0], *("*" if n < level else v for n, v in enumerate(r[1:])))

        sizes = Counter(map(shown, left))
        out += [(level, *shown(r)) for r in left if sizes[shown(r)] >= k]
        left = [r for r in left if sizes[shown(r)] < k]
    return Counter(out)


def test_schema_profile(spark):
    # Made-up responses of a source that has begun to send new fields.
    def response(n, *records):
        return n, dt.datetime(2026, 1, n), 200, json.dumps({"status": "OK", "data": records})

    rows = [response(1, {"email": "a", "id": 1, "address": {"city": "x", "geo": {}}}, "text"),
            response(2, {"email": None, "address": "x", "tags": []}, {"email": "b", "id": 2.5, "old": True}),
            (3, dt.datetime(2026, 1, 3), 500, '{"status": "OK", "data": [{"lost": 1}]}')]
    responses = spark.createDataFrame(rows, "response_id long, requested_at timestamp, http_status int, body string")
    catalog = spark.createDataFrame([("email",), ("city",), ("city",)], "field_name string")
    found = {(r[0], r[1], r[2]): (r[3], r[4].day, r[5].day, r[6]) for r in env.schema_profile(responses, catalog).collect()}
    assert found == {
        ("top", "email", "string"): (2, 1, 2, True), ("top", "email", "null"): (1, 2, 2, True), ("top", "id", "number"): (2, 1, 2, False),
        ("top", "address", "object"): (1, 1, 1, False), ("top", "address", "string"): (1, 2, 2, False), ("top", "tags", "array"): (1, 2, 2, False),
        ("top", "old", "boolean"): (1, 2, 2, False), ("address", "city", "string"): (1, 1, 1, True), ("address", "geo", "object"): (1, 1, 1, False)}


def test_rebuilding_ignores_repeated_input(spark, data_root, tmp_dir):
    tables = [read_table(spark, f"{data_root}/sf0.001", t) for t in ("fetch_runs", "api_responses", "person_records")]
    once = runs.rebuild_persons(*tables, f"{tmp_dir}/once", "2026-07-01", "test")
    later = tables[2].withColumn("landed_at", tables[2]["landed_at"] + dt.timedelta(hours=6))
    again = runs.rebuild_persons(tables[0], tables[1], tables[2].unionByName(later), f"{tmp_dir}/again", "2026-07-01", "test")
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, again.collect()))
    keys = once.select("source", "source_file", "row_in_file", "response_id", "pos")
    assert keys.distinct().count() == once.count() > 0
    assert {r[0] for r in keys.select("source").distinct().collect()} == {"file", "api"}
