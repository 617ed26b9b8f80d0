"""Typed record anonymization against a brute-force pass in plain Python over the same rows."""

import math
import os
import struct

import pytest

from masque import jobs
from masque.schemas import MASKED_FIELDS
from tests.test_json_bruteforce import DEGREES, _band, _email


def _float32(x):
    return struct.unpack("f", struct.pack("f", x))[0]


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_anonymize_persons(spark, data_root, name):
    import pyarrow.parquet as pq

    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables")
    rows = pq.read_table(f"{folder}/person_records.parquet").to_pylist()
    kept = [r for r in rows if r["address"] is not None]
    got = jobs.anonymize_persons(spark, folder).collect()
    assert len(got) == len(kept)
    by_key = {}
    for r in got:
        by_key.setdefault((r.source_file, r.row_in_file), []).append(r)
    for src in kept:
        candidates = by_key[(src["source_file"], src["row_in_file"])]
        addr = src["address"]
        expect = {"gender": src["gender"], "country": addr["country"], "city": addr["city"],
                  "country_code": addr["country_code"], "email": _email(src["email"]),
                  "birthday": _band(src["birthday"])}
        match = [c for c in candidates if all(getattr(c, k) == v for k, v in expect.items())]
        assert match, (src["source_file"], src["row_in_file"])
        out = match[0]
        assert all(getattr(out, f) == "****" for f in MASKED_FIELDS)
        for axis in ("latitude", "longitude"):
            x = addr[axis]
            if x is None or math.isnan(x):
                assert getattr(out, axis) is None
                continue
            k = hash(x) % 10
            allowed = {_float32(round(x + s * k * DEGREES, 6)) for s in (1, -1)}
            assert getattr(out, axis) in allowed
