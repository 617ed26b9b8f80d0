import hashlib
import math
import random

import numpy as np

from masque.llm import clusters


def table(spark, n=900, width=8):
    rng = random.Random(2)
    centres = [[rng.uniform(-9, 9) for _ in range(width)] for _ in range(12)]
    rows = [(k, [c + rng.gauss(0, 0.3) for c in rng.choice(centres)], "clash") for k in range(n)]
    rows += [(10_000 + k, rows[5][1], "") for k in range(n // 2)]  # a third of all rows are copies
    odd = [None, [], [1.0], [None] * width, [math.nan] * width, [-math.inf] + [0.0] * (width - 1)]
    rows += [(20_000 + k, v, "") for k, v in enumerate(odd)]
    rng.shuffle(rows)
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string").repartition(4)


def brute(rows, k, rounds, width):
    good = [r for r in rows if r[1] and len(r[1]) == width and all(v is not None and math.isfinite(v) for v in r[1])]
    good.sort(key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    x = np.floor(64 * np.array([r[1] for r in good])).astype(int)
    centroids = x[:k].copy()
    for turn in range(rounds + 1):
        apart = ((x[:, None] - centroids[None]) ** 2).sum(2)
        best = apart.argmin(1)
        if turn < rounds:
            for c in set(best.tolist()):
                centroids[c] = [int(s) // int((best == c).sum()) for s in x[best == c].sum(0)]
    return {r[0]: (int(b), int(a)) for r, b, a in zip(good, best, apart.min(1), strict=True)}, centroids


def test_clusters_equal_brute_force(spark):
    rows, vectors = table(spark)
    expected, centroids = brute(rows, 10, 3, 8)
    found = clusters.cluster(vectors, k=10, width=8)
    assert (found.centroids == centroids).all()
    summed = clusters.with_inertia(found).collect()
    assert {r["id"]: (r["cluster"], r["distance"]) for r in summed} == expected and len(summed) == len(expected)
    total = sum(d for _, d in expected.values())
    for r in summed:
        assert r["inertia"] == total
        assert r["cluster_inertia"] == sum(d for c, d in expected.values() if c == r["cluster"])
        text = ",".join(map(str, centroids[r["cluster"]].tolist()))
        assert r["centroid_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for sides, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * sides), -1).reshape(-1, sides)
        keys = clusters.curve_keys(cells, bits)
        assert len(set(keys)) == len(cells)
        path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
        assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_boxes_exclude_far_centroids_only():
    rng = np.random.default_rng(1)
    for _ in range(300):
        rows, centroids = rng.integers(0, 9, (6, 3)) + rng.integers(0, 40, 3), rng.integers(0, 50, (20, 3))
        left = clusters.candidates(np.concatenate([rows.min(0), rows.max(0)]), centroids)
        assert set(((rows[:, None] - centroids[None]) ** 2).sum(2).argmin(1)) <= set(left.tolist())
    assert len(left) < 20


def test_odd_tables(spark):
    _, vectors = table(spark)
    assert clusters.with_inertia(clusters.cluster(vectors.limit(0), width=8)).count() == 0
    few = clusters.cluster(vectors.where("vec_id < 3"), width=8).rows.collect()
    assert len(few) == 3 and all(r["distance"] == 0 for r in few)
