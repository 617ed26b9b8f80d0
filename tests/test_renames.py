import random

from masque.operators import renames


def test_renamed_fields_are_told_by_their_values(spark):
    rng = random.Random(4)

    def records(n):
        return [(f"{rng.choice('ABC')}{rng.choice(['ora', 'enk'])}{rng.choice(['ville', 'burg'])}", f"{rng.randint(0, 99999):05d}",
                 f"+{rng.randint(10 ** 9, 10 ** 10 - 1)}", rng.uniform(-90, 90), rng.choice(["m", "f", None]), None) for _ in range(n)]

    known = spark.createDataFrame(records(1500), "city string, zip string, phone string, latitude double, gender string, unused string")
    fields = known.columns
    # The other side has fewer records, its fields in another order, and repeated rows.
    other = spark.createDataFrame(records(400) * 2, "x0 string, x1 string, x2 string, x3 double, x4 string, x5 string")
    new = renames.long_form(other, {f"x{n}": f"x{n}" for n in (5, 3, 0, 4, 2, 1)})
    found = {r["new_field"]: r["field"] for r in renames.propose(new, renames.long_form(known, {f: f for f in fields})).collect()}
    assert found == {f"x{n}": fields[n] for n in range(5)}


def test_names_that_resemble_nothing(spark):
    def values(rows):
        return spark.createDataFrame(rows, "name string, value string")

    known = values([("code", "AB"), ("code", "CD")])
    found = renames.propose(values([("x", "AB"), ("y", "a long text, with 9 signs"), ("z", None)]), known)
    assert {tuple(r) for r in found.collect()} == {("x", "code"), ("y", None)}
    assert renames.propose(values([]), known).count() == 0


def test_values_are_described_once(spark):
    values = spark.range(20).selectExpr("'code' AS name", "CAST(id AS string) AS value")
    described = renames.signatures(values)
    assert "Generate" not in described._jdf.queryExecution().executedPlan().toString()
    assert described.where("at.trait = 2").groupBy().sum("share").first()[0] == 1.0
