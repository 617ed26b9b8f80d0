import random
import re
from collections import Counter

from pyspark.sql import Observation
from pyspark.sql import functions as F

from masque.llm import quality

WORD = "[^\x20\x09-\x0d]+"


def brute(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(WORD, line):
            dup += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def good(rng):
    return " ".join(rng.choice("river stone quiet morning letter garden window table people answer".split()) + rng.choice("abcdefgh")
                    for _ in range(120))


def junk(rng):
    return " ".join(rng.choice("win free click now $$$ ### best deal".split()) + rng.choice("!*&%") * 2 for _ in range(120))


def test_counts_equal_brute_force(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "a b c a b c", "x\n\nx\nx \n x", "ü\x85é  a\x0bb\x1cc", "a a a a a", "long" * 60_000,
             "\n".join(["one two three"] * 40), "#*$%&|<> ü" * 30]
    texts += ["".join(rng.choices(["a", "b", "ab ", " ", "\n", "é", "#"], k=rng.randint(0, 400))) for _ in range(300)]
    docs = spark.createDataFrame([(n, t, 1) for n, t in enumerate(texts)], "doc_id long, text string, n_words int")
    rows = quality.judge(docs, None).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r)[1:6] + (r["base_failed"],) == brute(texts[r["doc_id"]]), texts[r["doc_id"]]
        assert not (r["base_failed"] and r["kept"])


def test_held_out_rows_are_judged_right(spark):
    # Observed metrics leave objects in the session that fitted models must not carry to the executors.
    spark.range(3).observe(Observation("rows"), F.count(F.lit(1)).alias("n")).collect()
    rng = random.Random(4)
    rows = [(n, junk(rng) if n % 4 == 0 else good(rng)) for n in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n % 4 != 0)) for n in range(400)] + [(None, 1), (5, None)], "doc_id long, quality int")
    weights = quality.train(docs, labels)
    held_out = [r for r in quality.judge(docs, weights).collect() if r["doc_id"] >= 400]
    assert sum(r["kept"] == (r["doc_id"] % 4 != 0) for r in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r["quality"] <= 1 for r in held_out)


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "word " * 3 + " ".join(map(str, range(60))))], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.train(docs, labels) is None
    assert quality.judge(docs, None).first()["kept"]
    assert quality.judge(docs.limit(0), None).count() == 0
