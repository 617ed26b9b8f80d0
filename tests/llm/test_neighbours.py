import numpy as np

from masque.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score string, block int"


def brute(rows, k, every):
    usable = [(i, np.array(v, np.float64)) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    out = {}
    for i, q in usable:
        if i % every == 0:
            scored = sorted((-float((q * v).sum() / np.sqrt((q * q).sum()) / np.sqrt((v * v).sum())), j) for j, v in usable if j != i)
            out[i] = scored[:k]
    return out


def collect(spark, rows, k=5, every=7, **more):
    vectors = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA)
    found = {}
    for r in neighbours.nearest(vectors, vectors.where(f"vec_id % {every} = 0"), k, **more).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    return {q: sorted(v) for q, v in found.items()}


def test_recall_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_BLOCK_ROWS", 150)  # several blocks in each tree
    monkeypatch.setattr(neighbours, "_AROUND", 40)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 24))
    rows = [(n, (centres[n % 12] + rng.normal(size=24)).astype(np.float32).tolist()) for n in range(2500)]
    found, expected = collect(spark, rows), brute(rows, 5, 7)
    hits = sum(len({j for _, j in expected[q]} & {j for _, j, _ in found.get(q, [])}) for q in expected)
    assert hits >= 0.9 * 5 * len(expected)
    for q, near in found.items():
        assert [r for r, _, _ in near] == [1, 2, 3, 4, 5] and q not in {j for _, j, _ in near}
        assert [s for _, _, s in near] == sorted((s for _, _, s in near), reverse=True)


def test_copies_ties_and_vectors_without_direction(spark):
    one, two = [1.0, 0.0, 2.0], [0.5, 1.0, 0.0]
    rows = [(n, one) for n in range(0, 40)] + [(50, two), (51, [2.0, 0.0, 4.0]), (60, None), (61, [0.0] * 3), (62, [1.0, None, 2.0]),
                                               (63, [float("nan"), 1.0, 1.0]), (70, [float("inf"), 1.0, 1.0]), (77, []), (84, [1.0])]
    found, expected = collect(spark, rows), brute([r for r in rows if r[0] != 84], 5, 7)
    assert {q: [j for _, j, _ in near] for q, near in found.items()} == {q: [j for _, j in near] for q, near in expected.items()}
    assert [j for _, j, _ in found[0]] == [1, 2, 3, 4, 5] and [j for _, j, _ in found[7]] == [0, 1, 2, 3, 4]


def test_few_vectors(spark):
    assert collect(spark, [(0, [1.0, 2.0]), (1, [2.0, 1.0])]).keys() == {0}
    assert collect(spark, [(0, [1.0, 2.0])]) == collect(spark, []) == {}


def test_neighbours_found_on_the_first_descent_stay(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(110, 24))
    # The first descent compares all of so few vectors, so nothing may be missing.
    rows = [(n, (centres[n % 110] + 0.3 * rng.normal(size=24)).astype(np.float32).tolist()) for n in range(660)]
    found, expected = collect(spark, rows, every=2), brute(rows, 5, 2)
    assert {q: [j for _, j, _ in near] for q, near in found.items()} == {q: [j for _, j in near] for q, near in expected.items()}
