import random

from masque.llm import toxicity

SYLLABLES = "the ing and ent ion ough ble ish ter ward ness low sun mer".split()
# Made-up insults for the test.
INSULTS = "grumblefink snotwaffle dunderbrick slimegoblin".split()


def text(rng, toxic):
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(rng.randint(40, 200))]
    for _ in range(4 if toxic else 0):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def test_held_out_accuracy(spark):
    rng = random.Random(6)
    rows = [(n, text(rng, n % 4 == 0)) for n in range(900)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(600)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    detector = toxicity.train(docs, labels)
    held_out = [r for r in toxicity.score(docs, detector).collect() if r["doc_id"] >= 600]
    assert len(held_out) == 300
    caught = [r["score"] >= toxicity.TOXIC_FROM for r in held_out if r["doc_id"] % 4 == 0]
    blamed = [r["score"] >= toxicity.TOXIC_FROM for r in held_out if r["doc_id"] % 4]
    assert sum(caught) >= 0.9 * len(caught) and sum(blamed) <= 0.02 * len(blamed)

    odd = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "fine " * 90_000), (4, "fine " * 90_000)], "doc_id long, text string")
    scores = [r["score"] for r in toxicity.score(odd, detector).orderBy("doc_id").collect()]
    assert all(0 <= s < toxicity.TOXIC_FROM for s in scores) and scores[3] == scores[4]
    assert toxicity.score(odd.limit(0), detector).count() == 0


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    assert toxicity.train(docs, labels) is None
    assert toxicity.score(docs, None).first()["score"] == 0.0


def test_set_phrases_count_however_many_labels_there_are(spark):
    rng = random.Random(8)
    copied = " ".join(f"copied{chr(97 + k)}" for k in range(25))

    def made_up(n, toxic):
        words = rng.choices(SYLLABLES, k=40)  # few different words, so those before an insult soon repeat
        if toxic:
            words.insert(rng.randrange(41), INSULTS[0])
            words.insert(rng.randrange(len(words) + 1), "utter snotwaffle")
            words.insert(0 if n % 2 else len(words), "dunderbrick")
            words.insert(rng.randrange(1, len(words)), copied if n % 20 == 0 else "")
        return " ".join(words)

    for size in (120, 6000):
        rows = [(n, made_up(n, n % 4 == 0), float(n % 4 == 0)) for n in range(size)]
        toxic = toxicity.dictionaries(spark.createDataFrame(rows, "doc_id long, text string, label double"))[1].decode().split()
        assert {"grumblefink", "utter", "snotwaffle", "dunderbrick"} == set(toxic)
