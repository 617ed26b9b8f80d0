import hashlib
import os
import random

import pytest
import tiktoken

import corpus_pipeline
from masque.llm import bpe

LIBRARY_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = ["", None, " ", "\n\n  x", "a" * 4000, "ab" * 900, "it's we'll", "Ünï cödé 漢字かな", "👩‍👩‍👧 ok", "<|endoftext|>", "1234567890", "\x85\x1c x"]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=LIBRARY_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_librarys(spark, ranks, library):
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choices("etaoin shrdlu\n\t.,'0129éßñ中–", k=rng.randint(1, 60))) for _ in range(800)]
    docs = spark.createDataFrame([(n, t, "clash", 1) for n, t in enumerate(texts)],
                                 "doc_id long, text string, ids string, decoded int")
    rows = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_digests_and_empty_table(spark, ranks, library):
    docs = spark.createDataFrame([(1, "the same row"), (1, "the same row"), (2, None)], "doc_id long, text string")
    rows = sorted(bpe.digests(bpe.decode(bpe.encode(docs, ranks), ranks)).collect())
    ids = library.encode_ordinary("the same row")
    joined = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert tuple(rows[0]) == (1, len(ids), joined, hashlib.sha256(b"the same row").hexdigest())
    assert rows[0] == rows[1]
    assert tuple(rows[2]) == (2, 0, hashlib.sha256(b"").hexdigest(), hashlib.sha256(b"").hexdigest())
    assert bpe.encode(docs.limit(0), ranks).count() == 0


def test_pieces_are_forgotten_and_learnt_again(ranks, library, monkeypatch):
    monkeypatch.setattr(bpe, "KNOWN_PIECES", 3)
    encoder = bpe.Encoder(ranks)
    for text in ["some words to know", "other words again", "some words to know"]:
        assert memoryview(encoder.encode([text])[0]).cast("i").tolist() == library.encode_ordinary(text)


def test_one_worker_encodes_and_decodes(spark, ranks):
    docs = spark.createDataFrame([(n, t) for n, t in enumerate(ODD * 30)], "doc_id long, text string").coalesce(1)
    together = bpe.encode_and_decode(docs, ranks, "a b", "text back")
    assert together.columns == ["doc_id", "a b", "text back"]
    assert together.collect() == bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    # A second worker for each task, and the ids sent to it, would take as much memory again.
    assert corpus_pipeline.encode(spark, docs, "")._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
