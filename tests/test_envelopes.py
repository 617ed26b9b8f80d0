import json

from masque.operators import envelopes as env

# Made-up API envelopes for the tests; no real people.
PERSON = {"id": 41, "firstname": "Tuuli", "lastname": "Okafor", "email": "tuuli.o@post.example", "phone": "+999 20 11",
          "birthday": "1957-11-30", "gender": "other",
          "address": {"id": 902, "street": "7 Harbour Steps", "streetName": "Harbour Steps", "buildingNumber": "7",
                      "city": "Velmora", "zipcode": "QX-88", "country": "Chile", "country_code": "CL",
                      "latitude": -33.25, "longitude": -70.5},
          "website": "https://tuuli.example", "image": "https://tuuli.example/me.png"}


def _variant(change):
    p = json.loads(json.dumps(PERSON))
    change(p)
    return p


def _responses(spark, bodies):
    rows = [(i, 1, 0, 1, 1000, None, status, body) for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id bigint, run_id bigint, batch_no int, attempt int, "
                                       "requested_quantity int, requested_at timestamp, http_status int, body string")


def _records(spark, persons):
    body = json.dumps({"status": "OK", "code": 200, "total": len(persons), "data": persons})
    return env.unpack_records(env.parse_responses(_responses(spark, [(200, body)])))


CASES = [
    ("plain", lambda p: None),
    ("no_address", lambda p: p.pop("address")),
    ("null_address", lambda p: p.update(address=None)),
    ("top_country_null", lambda p: p.update(country=None)),
    ("phone_null", lambda p: p.update(phone=None)),
    ("no_phone", lambda p: p.pop("phone")),
    ("no_email", lambda p: p.pop("email")),
    ("lat_string", lambda p: p["address"].update(latitude="1.5")),
    ("lat_null", lambda p: p["address"].update(latitude=None)),
    ("extra_key", lambda p: p.update(extra="long text")),
    ("email_number", lambda p: p.update(email=5)),
    ("birthday_number", lambda p: p.update(birthday=19900101)),
    ("address_string", lambda p: p.update(address="somewhere")),
    ("county_code", lambda p: p["address"].update(county_code=p["address"].pop("country_code"))),
    ("address_zero_all_top", lambda p: p.update(address=0, **{k: v for k, v in p["address"].items() if k != "id"})),
]


def test_irregular_records(spark):
    persons = [_variant(c) for _, c in CASES] + [None, "text", 7]
    records = _records(spark, persons)
    kept = {r.pos: r for r in env.anonymize_records(records, as_of="2025-06-01", seed="test").collect()}
    rejected = {r.pos: r.reason for r in env.quarantine(records).collect()}
    names = [n for n, _ in CASES]
    pos = {n: i for i, n in enumerate(names)}
    assert rejected == {pos["null_address"]: "address_invalid", pos["lat_string"]: "coordinate_invalid",
                        len(CASES): "not_object", len(CASES) + 1: "not_object", len(CASES) + 2: "not_object"}
    assert len(kept) + len(rejected) == len(persons)
    assert kept[pos["plain"]].email == "post.example" and kept[pos["plain"]].birthday == "[60-70]"
    no_addr = kept[pos["no_address"]]
    assert no_addr.country is None and no_addr.street is None and no_addr.latitude is None
    assert no_addr.firstname == "****"
    assert kept[pos["top_country_null"]].country is None
    assert kept[pos["phone_null"]].phone == "****"
    assert kept[pos["no_phone"]].phone is None
    assert kept[pos["no_email"]].email is None
    assert kept[pos["lat_null"]].latitude is None
    assert kept[pos["email_number"]].email == "****@****"
    assert kept[pos["birthday_number"]].birthday == "[unknown]"
    assert kept[pos["address_string"]].city is None
    assert kept[pos["county_code"]].country_code is None
    assert kept[pos["address_zero_all_top"]].city == "Velmora"


def test_reject_counts_and_issue_counts(spark):
    persons = [_variant(c) for _, c in CASES] + [None]
    records = _records(spark, persons)
    counts = {r.reason: r.n for r in env.reject_counts(records).collect()}
    assert counts == {"not_object": 1, "address_invalid": 1, "coordinate_invalid": 1}
    issues = {(r.field, r.issue): r.n for r in env.field_issue_counts(records, as_of="2025-06-01").collect()}
    assert len(issues) == 21
    assert issues[("phone", "missing")] == 1
    assert issues[("email", "missing")] == 1
    assert issues[("email", "invalid")] == 1
    assert issues[("birthday", "invalid")] == 1
    assert issues[("latitude", "null")] == 1
    assert issues[("country_code", "missing")] == 3


def test_flatten_and_mask(spark):
    persons = [_variant(lambda p: p.update(country=None)), _variant(lambda p: p.pop("phone")), 3]
    records = _records(spark, persons)
    flat = {(r.pos, r.field): (r.location, r.value) for r in env.flatten_fields(records).collect()}
    assert flat[(0, "country")] == ("top", "null")
    assert flat[(0, "city")] == ("address", '"Velmora"')
    assert flat[(1, "phone")] == (None, None)
    assert len(flat) == 34
    masked = {r.pos: r for r in env.mask_identifiers(records).collect()}
    assert masked[1].phone is None and masked[0].phone == "****" and 2 not in masked
    assert "Tuuli" not in str(list(masked.values()))


def test_envelope_errors_and_unpack(spark):
    ok = json.dumps({"status": "OK", "data": [PERSON, PERSON]})
    bodies = [(429, ""), (200, "<html>oops</html>"), (200, ok[:50]), (200, ""),
              (200, json.dumps({"status": "ERROR", "code": 400, "message": "Invalid parameters"})),
              (200, json.dumps({"status": "ERROR", "code": 400})), (200, ok), (200, json.dumps({"status": "OK"})),
              (200, "[1, 2]")]
    responses = _responses(spark, bodies)
    errors = {r.response_id: (r.kind, r.message) for r in env.envelope_errors(responses).collect()}
    assert errors == {0: ("http", None), 1: ("parse", None), 2: ("parse", None), 3: ("parse", None),
                      4: ("api", "API error: Invalid parameters"), 5: ("api", "API error: Unknown API error"),
                      8: ("parse", None)}
    rows = env.unpack_records(env.parse_responses(responses)).collect()
    assert [(r.response_id, r.pos) for r in rows] == [(6, 0), (6, 1)]
    counts = {r.response_id: (r.received, r.kept)
              for r in env.records_per_response(env.parse_responses(responses)).collect()}
    assert counts[6] == (2, 2) and counts[7] == (0, 0) and counts[0] == (None, None)


def test_bodies_with_repeated_keys_or_more_than_one_value(spark):
    one = '{"status": "OK", "data": [{"email": "a@old.example", "email": "b@new.example"}], "status": "OK"}'
    bodies = [(200, one), (200, one + " <html>"), (200, one + one), (200, one + ", {}"), (200, one + ","), (200, f"  {one}\n")]
    parsed = env.parse_responses(_responses(spark, bodies))
    assert [(r.usable, r.kind) for r in parsed.orderBy("response_id").collect()] == [
        (True, None), (False, "parse"), (False, "parse"), (False, "parse"), (False, "parse"), (True, None)]
    kept = env.anonymize_records(env.unpack_records(parsed), seed="test").collect()
    assert [r.email for r in kept] == ["new.example"] * 2


def test_text_after_the_object_is_never_ignored(spark):
    good = '{"status":"OK","data":[{"a":1}]}'
    tails = ["] junk }", "]", "]}", ", 0]}", ",{}", " {}", "}", "\u0000"]
    parsed = env.parse_responses(_responses(spark, [(200, good + t) for t in tails] + [(200, f" {good}\n")]))
    kinds = [r["kind"] for r in parsed.orderBy("response_id").collect()]
    assert kinds == ["parse"] * len(tails) + [None]
