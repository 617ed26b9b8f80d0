"""Daily counts of late files and alerts for missing runs, with streams cut, stopped and repeated in several ways."""

import datetime as dt
import random

import pytest

from masque.operators import slices
from masque.streaming.late_windows import DayWindows
from masque.streaming.run_alerts import RunWatch

START = dt.datetime(2026, 3, 1, 12)
LANDED = "source_file string, row_in_file int, fetched_at timestamp, landed_at timestamp"
RUNS = "run_id long, scheduled_at timestamp"
HOUR = dt.timedelta(hours=1)


def _days(windows, spark):
    return {r["day"]: tuple(r)[1:] for r in windows.counts(spark).collect()}


@pytest.fixture(scope="module")
def deliveries():
    """Rows in landing order: late files, one on the limit, exact copies, and repeats that come days later."""
    rng = random.Random(5)
    rows = []
    for n in range(30):
        fetched = START + rng.randint(0, 200) * HOUR
        delay = rng.choice([0, 1, 47, 48, 49, 70]) * HOUR
        own = [(f"file{n}", k, fetched, fetched + delay) for k in range(rng.randint(1, 5))]
        rows += own
        if n % 4 == 0:
            rows += own[:1] + [(f, k, at, landed + 60 * HOUR) for f, k, at, landed in own]
    rows.append(("limit", 0, START, START + 48 * HOUR + dt.timedelta(microseconds=1)))
    return sorted(rows, key=lambda r: r[3])


def _expected_days(rows):
    first = {}
    for f, k, fetched, landed in rows:
        first.setdefault((f, k), (fetched, landed))
    out = {}
    for fetched, landed in first.values():
        n, late, last = out.get(fetched.date(), (0, 0, None))
        in_time = landed - fetched <= 48 * HOUR
        out[fetched.date()] = (n + in_time, late + (not in_time), max(filter(None, [last, landed if in_time else None]), default=None))
    return out


@pytest.mark.parametrize("cuts", [1, 6])
def test_late_rows_never_change_a_published_day(spark, tmp_dir, deliveries, cuts):
    windows = DayWindows(tmp_dir + "/days")
    size = -(-len(deliveries) // cuts)
    published = {}
    for n in range(cuts):
        batch = spark.createDataFrame(deliveries[n * size:(n + 1) * size], LANDED)
        windows.add(batch, n)
        windows.add(batch, n)  # run again after a stop
        now = {r["day"]: tuple(r) for r in windows.published(spark).collect()}
        assert windows.published(spark).count() == len(now)
        assert published.items() <= now.items()
        published = now
    assert _days(windows, spark) == _expected_days(deliveries)
    reached = deliveries[-1][3]
    assert set(published) == {d for d, v in _expected_days(deliveries).items()
                              if v[0] and dt.datetime.combine(d, dt.time()) + 72 * HOUR <= reached}
    assert windows.late_rows(spark).count() == sum(v[1] for v in _expected_days(deliveries).values()) > 0


def _alerts(watch, spark):
    rows = [tuple(r) for r in watch.alerts(spark).orderBy("expected_at").collect()]
    assert len({r[0] for r in rows}) == len(rows)
    return rows


@pytest.mark.parametrize("cuts", [1, 5])
def test_each_missed_half_hour_gives_one_alert(spark, tmp_dir, cuts):
    rng = random.Random(8)
    runs = sorted({(START + rng.choice([30, 30, 7]) * rng.randint(0, 60) * dt.timedelta(minutes=1), n) for n in range(25)})
    runs.append((runs[-1][0], 99))  # two runs at the same time
    watch = RunWatch(tmp_dir + "/alerts")
    size = -(-len(runs) // cuts)
    for n in range(cuts):
        batch = spark.createDataFrame([(i, at) for at, i in runs[n * size:(n + 1) * size]], RUNS)
        watch.add(batch, n)
        watch.add(batch, n)
    expected, slot, missed = [], START + (runs[0][0] - START) // (HOUR / 2) * (HOUR / 2), 0
    while slot <= runs[-1][0] - HOUR / 2:
        if any(slot <= at < slot + HOUR / 2 for at, _ in runs):
            missed = 0
        else:
            missed += 1
            expected.append((slot, max(r for r in runs if r[0] < slot)[1], missed))
        slot += HOUR / 2
    assert _alerts(watch, spark) == expected and expected


def test_shared_domains_from_stored_summaries(spark, tmp_dir):
    rng = random.Random(2)
    groups = {f"[{n}0-{n + 1}0]": {f"d{rng.randint(0, 3000 * n)}.example" for _ in range(4000)} for n in range(1, 4)} | {"[unknown]": {""}}
    groups["[10-20]"].add("")
    rows = [(g, e) for g, emails in groups.items() for e in emails] + [(None, "x.example"), ("[90-100]", None)]
    rng.shuffle(rows)
    for part in (rows[:5000], rows[4000:], rows[:100]):  # repeated rows change nothing
        slices.summaries(spark.createDataFrame(part, "birthday string, email string")).write.mode("append").parquet(tmp_dir + "/kept")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in slices.overlap(spark.read.parquet(tmp_dir + "/kept")).collect()}
    assert set(found) == {(a, b) for a in groups for b in groups if a < b}
    for (a, b), (shared, either) in found.items():
        allowed = max(1, 0.05 * len(groups[a] | groups[b]))
        assert abs(shared - len(groups[a] & groups[b])) <= allowed and abs(either - len(groups[a] | groups[b])) <= allowed
    assert found["[10-20]", "[unknown]"][0] == 1
