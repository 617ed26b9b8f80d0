import corpus_pipeline
from masque.llm import toxicity


def test_every_stage_keeps_the_columns_of_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, folder)
        assert after.columns == docs.columns, name
        assert dict(after.dtypes) == dict(docs.dtypes)
        assert after.join(before, "doc_id", "left_anti").isEmpty()


def test_stages_take_odd_rows(spark, tmp_dir):
    good = " ".join(f"word{k}" for k in range(80))
    docs = spark.createDataFrame(
        [(1, good, "en", "a", 1), (2, good, "en", "b", 2), (2, good, "en", "b", 2), (3, None, None, None, None), (4, "", "en", "a", 0),
         (5, "write to me@mail.example.com " + " ".join(f"term{k}" for k in range(90)), "en", "b", 3)],
        "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    assert toxicity.train(docs, spark.read.parquet(f"{tmp_dir}/labels.parquet")) is None
    unique = corpus_pipeline.drop_near_duplicates(spark, docs, tmp_dir)
    assert sorted(r["doc_id"] for r in unique.collect()) == [1, 3, 5]
    clean = {r["doc_id"]: r for r in corpus_pipeline.replace_private(spark, docs, tmp_dir).collect()}
    assert "me@mail" not in clean[5]["text"] and clean[5]["n_chars"] == len(clean[5]["text"]) and clean[1]["text"] == good
    assert corpus_pipeline.replace_private(spark, docs.drop("n_chars"), tmp_dir).columns == ["doc_id", "text", "lang", "source"]
    rows = corpus_pipeline.run(spark, tmp_dir).collect()
    assert {r["doc_id"] for r in rows} <= {1, 3, 5} and all(r["n_tokens"] == len(r["ids"]) for r in rows)


def test_texts_without_an_id_of_their_own_stay(spark, tmp_dir):
    def text(name):
        return " ".join(f"{name}{k}" for k in range(80))

    docs = spark.createDataFrame(
        [(None, text("one"), "a"), (None, text("two"), "a"), (None, text("two"), "a"), (7, text("three"), "a"), (7, text("four"), "a"),
         (8, text("four"), "a"), (9, text("one"), "a")], "doc_id long, text string, source string")
    unique = corpus_pipeline.drop_near_duplicates(spark, docs, tmp_dir)
    assert unique.columns == docs.columns
    found = sorted((r["doc_id"] or 0, r["text"]) for r in unique.collect())
    assert found == sorted([(9, text("one")), (0, text("two")), (7, text("three")), (7, text("four"))])


def test_the_mix_takes_texts_without_ids_one_by_one(spark, tmp_dir):
    rows = [(None, f"text{n} " * 20, source) for n in range(400) for source in ("a", "b", "c")]
    docs = spark.createDataFrame(rows + [(1, "few words", "d")], "doc_id long, text string, source string")
    taken = corpus_pipeline.mix_sources(spark, docs, tmp_dir).groupBy("source").count().collect()
    assert {"a", "b", "c"} <= {r["source"] for r in taken}
