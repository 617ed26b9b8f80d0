"""JSON record queries against a brute-force pass over the same bodies with Python's json module."""

import datetime as dt
import json
import os
import re

import pytest

from masque import jobs
from masque.schemas import MASKED_FIELDS, PERSON_COLUMNS

MISSING = object()
BIRTHDAY = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}")
AS_OF = dt.date(2026, 7, 1)
DEGREES = 10 / 111.139


def _responses(folder):
    import pyarrow.parquet as pq
    return pq.read_table(f"{folder}/api_responses.parquet").to_pylist()


def _envelope(row):
    if row["http_status"] != 200:
        return None
    try:
        obj = json.loads(row["body"])
    except (ValueError, TypeError):
        return None
    return obj if isinstance(obj, dict) else None


def _usable(row):
    env = _envelope(row)
    return env is not None and env.get("status") == "OK"


def _records(folder):
    for row in _responses(folder):
        if _usable(row):
            data = _envelope(row).get("data")
            if isinstance(data, list):
                for pos, rec in enumerate(data):
                    yield row["response_id"], pos, rec


def _lookup(rec, field):
    if field in rec:
        return rec[field]
    addr = rec.get("address")
    if isinstance(addr, dict) and field in addr:
        return addr[field]
    return MISSING


def _reason(rec):
    if not isinstance(rec, dict):
        return "not_object"
    if "address" in rec:
        addr = rec["address"]
        bad = addr is None or isinstance(addr, (bool, int, float))
        if bad and any(f not in rec for f in PERSON_COLUMNS):
            return "address_invalid"
    for f in ("latitude", "longitude"):
        v = _lookup(rec, f)
        if isinstance(v, (str, list, dict)):
            return "coordinate_invalid"
    return None


def _band(v):
    if not isinstance(v, str) or not BIRTHDAY.fullmatch(v):
        return "[unknown]"
    y, m, d = (int(p) for p in v.split("-"))
    try:
        born = dt.date(y, m, d)
    except ValueError:
        return "[unknown]"
    age = AS_OF.year - born.year - (1 if (AS_OF.month, AS_OF.day) < (born.month, born.day) else 0)
    lo = (age // 10) * 10
    return f"[{lo}-{lo + 10}]"


def _email(v):
    if isinstance(v, str) and v.count("@") == 1:
        return v.split("@")[1]
    return "****@****"


def _folders(data_root):
    out = []
    for name in ("sf0.01", "odd"):
        path = os.path.join(data_root, name)
        if os.path.isdir(path):
            out.append(path)
    return out


@pytest.fixture(scope="module")
def folders(data_root):
    return _folders(data_root)


def test_quarantine_and_counts(spark, folders):
    for folder in folders:
        expected = {(rid, pos): _reason(rec) for rid, pos, rec in _records(folder)}
        got = {(r.response_id, r.pos): r.reason for r in jobs.invalid_record_quarantine(spark, folder).collect()}
        assert got == {k: v for k, v in expected.items() if v is not None}
        counts = {r.reason: r.n for r in jobs.reject_counts(spark, folder).collect()}
        for reason in ("not_object", "address_invalid", "coordinate_invalid"):
            assert counts[reason] == sum(1 for v in expected.values() if v == reason)


def test_anonymized_records(spark, folders):
    for folder in folders:
        kept = {(rid, pos): rec for rid, pos, rec in _records(folder) if _reason(rec) is None}
        got = {(r.response_id, r.pos): r for r in jobs.anonymize_json_records(spark, folder).collect()}
        assert set(got) == set(kept)
        for key, rec in kept.items():
            row = got[key]
            for f in ("gender", "country", "city", "country_code"):
                v = _lookup(rec, f)
                if v is MISSING or v is None:
                    assert getattr(row, f) is None
                elif isinstance(v, str):
                    assert getattr(row, f) == v
                else:
                    assert json.loads(getattr(row, f)) == v
            email = _lookup(rec, "email")
            assert row.email == (None if email is MISSING else _email(email))
            birthday = _lookup(rec, "birthday")
            assert row.birthday == (None if birthday is MISSING else _band(birthday))
            for f in MASKED_FIELDS:
                assert getattr(row, f) == (None if _lookup(rec, f) is MISSING else "****")
            for f in ("latitude", "longitude"):
                v = _lookup(rec, f)
                if v is MISSING or v is None:
                    assert getattr(row, f) is None
                    continue
                x = float(v)
                k = hash(x) % 10
                import struct
                cands = {struct.unpack("f", struct.pack("f", round(x + s * k * DEGREES, 6)))[0] for s in (1, -1)}
                assert getattr(row, f) in cands, (key, f, v)


def test_issue_counts_and_mask(spark, folders):
    for folder in folders:
        kept = [rec for _, _, rec in _records(folder) if _reason(rec) is None]
        got = {(r.field, r.issue): r.n for r in jobs.field_issue_counts(spark, folder).collect()}
        for f in PERSON_COLUMNS:
            assert got[(f, "missing")] == sum(1 for r in kept if _lookup(r, f) is MISSING), f
        emails = [_lookup(r, "email") for r in kept]
        assert got[("email", "invalid")] == sum(1 for e in emails if e is not MISSING and _email(e) == "****@****")
        bdays = [_lookup(r, "birthday") for r in kept]
        assert got[("birthday", "invalid")] == sum(1 for b in bdays if b is not MISSING and _band(b) == "[unknown]")
        for f in ("latitude", "longitude"):
            assert got[(f, "null")] == sum(1 for r in kept if _lookup(r, f) is None)
        objects = {(rid, pos): rec for rid, pos, rec in _records(folder) if isinstance(rec, dict)}
        masked = {(r.response_id, r.pos): r for r in jobs.mask_pii(spark, folder).collect()}
        assert set(masked) == set(objects)


def test_envelopes_runs_and_repeats(spark, folders):
    for folder in folders:
        rows = _responses(folder)
        errors = {r.response_id: r.kind for r in jobs.envelope_errors(spark, folder).collect()}
        for row in rows:
            if row["http_status"] != 200:
                assert errors[row["response_id"]] == "http"
            elif _envelope(row) is None:
                assert errors[row["response_id"]] == "parse"
            elif not _usable(row):
                assert errors[row["response_id"]] == "api"
            else:
                assert row["response_id"] not in errors
        finals = {}
        for row in rows:
            key = (row["run_id"], row["batch_no"])
            if key not in finals or row["attempt"] > finals[key]["attempt"]:
                finals[key] = row
        short = {(r.run_id, r.batch_no): (r.requested, r.received) for r in jobs.short_responses(spark, folder).collect()}
        expected = {}
        for key, row in finals.items():
            if _usable(row):
                data = _envelope(row).get("data")
                n = len(data) if isinstance(data, list) else 0
                if n < row["requested_quantity"]:
                    expected[key] = (row["requested_quantity"], n)
        assert short == expected
        bodies = {}
        for row in rows:
            if _usable(row):
                data = _envelope(row).get("data")
                if isinstance(data, list) and data:
                    bodies.setdefault(row["body"], []).append(row)
        repeats = {r.first_response_id: (r.copies, r.persons, list(r.response_ids))
                   for r in jobs.repeated_responses(spark, folder).collect()}
        want = {}
        for body, group in bodies.items():
            if len(group) > 1:
                first = min(group, key=lambda r: (r["requested_at"], r["response_id"]))
                want[first["response_id"]] = (len(group), len(json.loads(body)["data"]),
                                              sorted(r["response_id"] for r in group))
        assert repeats == want


def test_run_summary(spark, folders):
    import pyarrow.parquet as pq

    for folder in folders:
        rows = _responses(folder)
        finals = {}
        for row in rows:
            key = (row["run_id"], row["batch_no"])
            if key not in finals or row["attempt"] > finals[key]["attempt"]:
                finals[key] = row
        got = {r.run_id: tuple(r)[1:] for r in jobs.run_summary(spark, folder).collect()}
        for run in pq.read_table(f"{folder}/fetch_runs.parquet").to_pylist():
            total, size, batches = run["total_persons"], min(1000, run["total_persons"]), []
            remaining = total
            while remaining > 0:
                batches.append(len(batches))
                remaining -= min(size, remaining)
            picked = [finals.get((run["run_id"], b)) for b in batches]
            if all(p is not None and _usable(p) for p in picked):
                recs = []
                for p in picked:
                    data = _envelope(p).get("data")
                    recs.extend(data if isinstance(data, list) else [])
                kept = sum(1 for r in recs if _reason(r) is None)
                want = ("completed", len(recs), kept, kept, run["report_path"])
            else:
                want = ("failed", None, None, None, None)
            assert got[run["run_id"]] == want


def test_run_quality_trend(spark, folders):
    for folder in folders:
        rows = _responses(folder)
        finals = {}
        for row in rows:
            key = (row["run_id"], row["batch_no"])
            if key not in finals or row["attempt"] > finals[key]["attempt"]:
                finals[key] = row
        per_run = {}
        for row in finals.values():
            if not _usable(row):
                continue
            data = _envelope(row).get("data")
            for rec in data if isinstance(data, list) else []:
                c = per_run.setdefault(row["run_id"], [0, 0, 0, 0])
                c[0] += 1
                if _reason(rec) is not None:
                    c[1] += 1
                    continue
                e, b = _lookup(rec, "email"), _lookup(rec, "birthday")
                c[2] += e is not MISSING and _email(e) == "****@****"
                c[3] += b is not MISSING and _band(b) == "[unknown]"
        got = {r.run_id: r for r in jobs.run_quality_trend(spark, folder).collect()}
        summary = {r.run_id: r for r in jobs.run_summary(spark, folder).collect()}
        for run_id, r in got.items():
            want = per_run.get(run_id, [0, 0, 0, 0])
            assert (r.received, r.rejected, r.invalid_emails, r.invalid_birthdays) == tuple(want)
            assert r.status == summary[run_id].status
            assert r.stored == (summary[run_id].stored_records or 0)
