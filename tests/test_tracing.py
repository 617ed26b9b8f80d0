import datetime as dt
import random

from masque.operators import tracing

START = dt.datetime(2026, 3, 1)


def test_run_in_force_equals_brute_force(spark):
    rng = random.Random(3)
    runs = [(n, START + dt.timedelta(minutes=rng.choice([30 * rng.randint(0, 99), rng.randint(0, 9000)])), rng.choice(["", "f", "m"]),
             rng.choice(["1980-01-01", "1900-1-1", "soon"])) for n in range(60)] + [(77, START, "f", "1980-01-01"), (78, START, "m", "1980-01-01")]
    rows = []
    for n in range(50):
        at = rng.choice([r[1] for r in runs] + [START - dt.timedelta(days=2), START + dt.timedelta(minutes=rng.randint(0, 20_000))])
        own = [(f"file{n % 40}", at, k, rng.choice(["f", "m", "F", None]), rng.choice(["1990-05-05", "1970-1-1", "1980-01-01", "", None]))
               for k in range(rng.randint(1, 9))]
        rows += own + own[:2]
    records = spark.createDataFrame(rows, "source_file string, landed_at timestamp, row_in_file int, gender string, birthday string")
    table = spark.createDataFrame(runs, "run_id long, scheduled_at timestamp, gender string, birthday_start string")
    got = {(r["source_file"], r["landed_at"]): tuple(r)[2:] for r in tracing.landing_run_as_of(records, table).collect()}

    def date(text):
        try:
            return dt.date(*map(int, text.split("-")))
        except (AttributeError, ValueError, TypeError):
            return None

    expected = {}
    for delivery in {r[:2] for r in rows}:
        run = max((r for r in runs if r[1] <= delivery[1]), key=lambda r: (r[1], r[0]), default=None)
        own = {r[2]: r for r in rows if r[:2] == delivery}
        out = [r for r in own.values() if run and ((run[2] and r[3] != run[2]) or (
            date(run[3]) and not (date(r[4]) and date(r[4]) >= date(run[3]))))]
        expected[delivery] = (run and run[0], len(own), len(out) if run else None)
    assert got == expected
    assert any(v[0] is None for v in got.values())
    assert tracing.landing_run_as_of(records, table.limit(0)).where("run_id is not null or filtered_rows is not null").count() == 0
