import json

from pyspark.sql import functions as F

from masque.operators import anonymize as anon
from masque.schemas import PERSON_COLUMNS

# Made-up person records for the tests; no real people.
RECORD_SCHEMA = (
    "id bigint, firstname string, lastname string, email string, phone string, birthday string, gender string, "
    "address struct<id: bigint, street: string, streetName: string, buildingNumber: string, city: string, "
    "zipcode: string, country: string, country_code: string, latitude: double, longitude: double>, "
    "website string, image string, source_file string, row_in_file int")


def _record(**over):
    base = dict(id=41, firstname="Tuuli", lastname="Okafor", email="tuuli.o@post.example", phone="+999 20 11",
                birthday="1957-11-30", gender="other",
                address=dict(id=902, street="7 Harbour Steps", streetName="Harbour Steps", buildingNumber="7",
                             city="Velmora", zipcode="QX-88", country="Chile", country_code="CL", latitude=-33.25,
                             longitude=-70.5),
                website="https://tuuli.example", image="https://tuuli.example/me.png", source_file="f1", row_in_file=0)
    base.update(over)
    return base


def test_main_record(spark):
    df = spark.createDataFrame([_record(), _record(row_in_file=1), _record(row_in_file=2)], RECORD_SCHEMA)
    out = anon.anonymize_persons(df, as_of="2025-06-01", seed="test").collect()
    assert len(out) == 3
    r = out[0]
    assert out[0].__fields__ == ["source_file", "row_in_file"] + PERSON_COLUMNS
    assert (r.gender, r.country, r.city, r.country_code) == ("other", "Chile", "Velmora", "CL")
    assert r.email == "post.example" and r.birthday == "[60-70]"
    for shifted, raw in ((r.latitude, -33.25), (r.longitude, -70.5)):
        steps = hash(raw) % 10
        assert any(abs(shifted - (raw + sign * steps * 10 / 111.139)) < 1e-4 for sign in (1, -1))
    for f in ["firstname", "lastname", "phone", "street", "streetName", "buildingNumber", "zipcode", "image",
              "website"]:
        assert getattr(r, f) == "****"


def test_null_address_dropped_and_null_values_masked(spark):
    rows = [_record(), _record(address=None, row_in_file=1), _record(phone=None, row_in_file=2)]
    out = anon.anonymize_persons(spark.createDataFrame(rows, RECORD_SCHEMA), as_of="2025-06-01", seed="test").collect()
    assert [r.row_in_file for r in out] == [0, 2]
    assert out[1].phone == "****"


def test_nan_latitude_is_null_and_types(spark):
    rec = _record()
    rec["address"]["latitude"] = float("nan")
    out = anon.anonymize_persons(spark.createDataFrame([rec], RECORD_SCHEMA), as_of="2025-06-01", seed="test")
    assert dict(out.dtypes)["latitude"] == "float"
    assert out.first().latitude is None


def test_no_raw_identifier_in_output(spark):
    df = spark.createDataFrame([_record(row_in_file=i) for i in range(20)], RECORD_SCHEMA)
    text = json.dumps([r.asDict() for r in anon.anonymize_persons(df, seed="test").collect()], default=str)
    for raw in ["Tuuli", "Okafor", "+999", "Harbour Steps", "QX-88", "tuuli"]:
        assert raw not in text


def test_missing_column_gives_null(spark):
    df = spark.createDataFrame([_record()], RECORD_SCHEMA).drop("phone")
    r = anon.anonymize_persons(df, seed="test").first()
    assert r.phone is None and r.firstname == "****"


def test_plan_has_no_exchange_and_no_python(spark):
    df = spark.createDataFrame([_record()], RECORD_SCHEMA)
    plan = anon.anonymize_persons(df, seed="test")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_partitioning_does_not_change_result(spark):
    rows = [_record(row_in_file=i, email=f"u{i}@d{i % 3}.example") for i in range(50)]
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    a = sorted(anon.anonymize_persons(df.coalesce(1), seed="test").collect())
    b = sorted(anon.anonymize_persons(df.repartition(7), seed="test").collect())
    assert a == b


def test_source_filter(spark):
    rows = [_record(gender="female", birthday="1960-01-01"), _record(gender="Female", birthday="1960-01-01"),
            _record(gender="female", birthday="1949-12-31"), _record(gender="female", birthday="bad"),
            _record(gender=None, birthday="1960-01-01")]
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    assert anon.source_filter(df, "female", "1950-01-01").count() == 1
    assert anon.source_filter(df, "", None).count() == 5


def test_custom_policy_on_any_table(spark):
    df = spark.createDataFrame([(1, "Ann", 30, "x")], "id int, name string, age int, notes string")
    policy = anon.Policy(rules={"id": lambda c: c, "age": lambda c: (F.floor(c / 10) * 10).cast("int")},
                         masked=["name"], order=["id", "name", "age", "notes"])
    r = anon.apply_policy(df, policy).first()
    assert (r.id, r.name, r.age, r.notes) == (1, "****", 30, "****")


def test_plans_do_not_show_the_secret(spark):
    records = spark.createDataFrame([(1.5, 2.5, "f", 1)], "latitude double, longitude double, source_file string, row_in_file int")
    for method in ("hash_steps", "bounded"):
        rows = anon.anonymize_persons(records, "2026-07-01", seed="made-up-secret", method=method)
        assert rows.count() == 1
        assert "made-up-secret" not in rows._jdf.queryExecution().toString()
