"""Every stage over the table with repeated rows and nulls, and the whole pipeline."""

import random

import corpus_pipeline


def test_stages_on_odd_rows(spark, data_dir):
    root = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, root).schema.names == docs.schema.names


def test_pipeline(spark, data_dir):
    out = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert 0 < out.count() == out.select("doc_id").distinct().count()


def test_what_each_stage_keeps(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rng = random.Random(41)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)) + "."

    item = next(r.text for r in spark.read.parquet(f"{root}/benchmark.parquet").orderBy("item_id").collect()
                if len(r.text or "") > 100)
    first, shared = prose(200), prose(60)
    texts = {1: first, 2: first + " end", 3: prose(90) + shared, 4: shared + prose(90), 5: f"{prose(80)} {item} {prose(80)}",
             6: None, 7: ""}
    docs = spark.createDataFrame([(k, t, "en", "x", len(t or ""), 0.5) for k, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long, _score double")
    assert corpus_pipeline.keep_good_texts(spark, docs, root).columns == docs.columns
    apart = {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, root).collect()}
    assert apart == {1, 3, 4, 5, 6}
    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, root).collect()}
    assert cut[3].text == texts[3] and cut[4].text == texts[4][len(shared):] and cut[4].n_chars == len(cut[4].text)
    clean = {r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, root).collect()}
    assert clean == {1, 2, 3, 4, 6, 7}
    coded = {r.doc_id: r.n_tokens for r in corpus_pipeline.encode(spark, docs, root).collect()}
    assert coded[6] == coded[7] == 0 < coded[1]
