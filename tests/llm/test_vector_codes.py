import math
import random

import numpy as np

from masque.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def table(spark, n=700, width=16, seed=1):
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(width)] for _ in range(9)]
    rows = [(k * 3, [c + rng.gauss(0, 0.1) for c in rng.choice(centres)], rng.choice([None, 1, 2]), "clash", "clash")
            for k in range(n)]
    rows += [(90_000 + k, rows[0][1], 1, "", "") for k in range(n // 2)]  # a third of all rows are copies
    odd = [None, [None] * width, [math.nan] + [0.0] * (width - 1), [math.inf] * width]
    rows += [(99_000 + k, v, 1, "", "") for k, v in enumerate(odd)]
    rng.shuffle(rows)
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5)


def brute(rows, parts, entries, rounds):
    good = sorted((r[0], r[1], r[2]) for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1]))
    x = np.floor(1024 * np.array([r[1] for r in good], np.float32).astype(float)).astype(int)
    x = x.reshape(len(x), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()

    def assign():
        apart = [((x[:, p, None] - books[p][None]) ** 2).sum(2) for p in range(parts)]
        return np.stack([a.argmin(1) for a in apart], 1), sum(a.min(1) for a in apart)

    for _ in range(rounds):
        code, _ = assign()
        for p in range(parts):
            for e in range(len(books[p])):
                own = x[code[:, p] == e, p]
                if len(own):
                    books[p, e] = [int(s) // len(own) for s in own.sum(0)]
    code, error = assign()
    return {r[0]: (c, e, r[2]) for r, c, e in zip(good, code.tolist(), error.tolist(), strict=True)}, books


def test_codes_equal_brute_force(spark):
    for entries, rounds in ((100, 4), (7, 6)):
        rows, vectors = table(spark)
        found = vector_codes.compress(vectors, entries=entries, rounds=rounds)
        expected, books = brute(rows, 4, entries, rounds)
        got = {r["id"]: (r["code"], r["error"], r["label"]) for r in found.rows.collect()}
        assert got == expected
        assert (found.codebooks == books).all()
        by_label = {}
        for _, error, label in expected.values():
            by_label[label] = by_label.get(label, 0) + error
        summed = vector_codes.errors_by_label(found.rows).collect()
        assert len(summed) == len(expected) and all(r["label_error"] == by_label[r["label"]] for r in summed)


def test_remembered_distances_save_comparisons():
    rng = np.random.default_rng(3)
    book = np.sort(rng.integers(-5000, 5000, 128))[:, None] * np.ones((1, 4), int)
    x = (book[rng.integers(0, 128, 500)] + rng.integers(-3, 3, (500, 4))).astype(float)
    far, since = np.zeros((500, 4)), np.zeros((500, 4), int)
    best, _ = vector_codes.nearest_entries(x, np.zeros(500, int), far, since, book[None].astype(float))
    moved = np.stack([book, book + 1, book + 2]).astype(float)
    again, apart = vector_codes.nearest_entries(x, best, far, since, moved)
    brute_force = ((x[:, None] - moved[-1][None]) ** 2).sum(2)
    assert (again == brute_force.argmin(1)).all() and (apart == brute_force.min(1)).all()
    assert (since == 0).mean() > 0.6  # these groups were not measured again


def test_vectors_come_back_nearly_the_same(spark):
    rows, vectors = table(spark)
    found = vector_codes.compress(vectors)
    back = {r["id"]: r["vector"] for r in vector_codes.restore(found.rows, found.codebooks).collect()}
    apart = [np.abs(np.array(back[r[0]]) - r[1]).mean() for r in rows if r[0] in back]
    assert np.mean(apart) < 0.08


def test_odd_tables(spark):
    _, vectors = table(spark)
    assert vector_codes.compress(vectors.limit(0)).rows.count() == 0
    assert vector_codes.compress(vectors.where("vec_id >= 99000")).rows.count() == 0
    mixed = spark.createDataFrame([(1, [0.5], 1), (2, [0.5, 1.0, 1.0, 1.0, 1e30], None), (3, [], None), (3, [], None)],
                                  "vec_id long, embedding array<double>, label int")
    rows = vector_codes.compress(mixed).rows.collect()
    assert sorted(r["id"] for r in rows) == [1, 2, 3, 3] and all(r["error"] == 0 for r in rows)
