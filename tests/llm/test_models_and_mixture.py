"""Classifiers on held-out rows, and the budgets of the source mixture."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartwheel.llm import jobs
from cartwheel.llm.mixture import leaf_budgets, mix, mix_sources
from cartwheel.llm.quality import score_quality
from cartwheel.llm.toxicity import score_toxicity


@pytest.mark.parametrize("job, label, least", [(jobs.quality_scores, "quality", 0.97), (jobs.toxicity_scores, "toxic", 0.94)])
def test_held_out_accuracy(spark, data_dir, job, label, least):
    base = f"{data_dir}/sf0.1"
    scored = job(spark, base).where("held_out").join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id")
    row = scored.agg(F.avg((F.col("predicted") == F.col(label)).cast("int")), F.min("score"), F.max("score")).first()
    assert row[0] >= least and 0 <= row[1] <= row[2] <= 1


@pytest.mark.parametrize("score", [score_quality, score_toxicity])
def test_scores_without_labels_or_texts(spark, score):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "some text", "c"), (None, "x", "d")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    assert all(0 <= r.score <= 1 for r in score(docs, labels).collect())
    one = spark.createDataFrame([(i, 1, 1) for i in range(9)], "doc_id long, quality int, toxic int")
    assert score(docs, one).count() == 4 and score(docs.limit(0), one).count() == 0


def test_shortages_go_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000), ("b", "y", 1000)],
                                   "domain string, lang string, tokens long")

    def budgets(total):
        rows = leaf_budgets(leaves, ["domain", "lang"], {"domain": {"a": 3.0}}, total, 1).collect()
        return {r.domain + r.lang: round(r.budget, 6) for r in rows}

    assert budgets(400) == {"ax": 10, "ay": 290, "bx": 50, "by": 50}
    assert budgets(2000) == {"ax": 10, "ay": 1000, "bx": 495, "by": 495}
    assert budgets(10 ** 6) == {"ax": 10, "ay": 1000, "bx": 1000, "by": 1000}


def test_mixture_takes_the_longest_seeded_prefix(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'hot', 'cold') AS source", "id % 7 AS size",
                                        "'clash' AS epoch", "1 AS budget")
    levels = {"source": F.col("source")}
    rows = mix(docs, F.col("size"), levels, {"source": {"hot": 5.0}}, budget=9000, max_epochs=3).collect()
    used = {s: sum(r["size"] for r in rows if r.source == s) for s in ("hot", "cold")}
    assert 7500 - 6 <= used["hot"] <= 7500 and 1500 - 6 <= used["cold"] <= 1500
    assert {r.epoch for r in rows if r.source == "hot"} == {1, 2, 3}
    again = mix(docs.repartition(7), F.col("size"), levels, {"source": {"hot": 5.0}}, budget=9000, max_epochs=3).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


def test_mixture_of_odd_documents(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "", "en", "src0"), (3, "a b", "en", None), (None, "c", None, "s")],
                                 "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in mix_sources(docs).collect()} >= {1, 2}
    assert mix_sources(docs.limit(0)).count() == 0


def test_near_copies_leave_one_document_and_all_without_an_id(spark):
    words = " ".join(f"w{i}" for i in range(50))
    texts = [(1, words), (2, words), (3, "other text"), (3, words), (4, "other text"), (None, words), (None, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in texts],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [
        (0, ""), (0, words), (1, words), (3, "other text"), (3, words), (5, "")]


def test_length_follows_the_text_without_repeated_lines(spark):
    line = "the same line of words in both"
    docs = spark.createDataFrame([(1, line, 30), (2, f"own\n{line}", 34), (3, None, None)],
                                 "doc_id long, text string, n_chars long")
    found = corpus_pipeline.drop_repeated_lines(spark, docs, "").orderBy("doc_id").collect()
    assert [(r.text, r.n_chars) for r in found] == [(line, 30), ("own", 3), (None, None)]


def test_pipeline_keeps_columns_and_applies_each_stage(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    documents = spark.read.parquet(f"{base}/documents.parquet")
    result = corpus_pipeline.run(spark, base)
    assert set(documents.columns) <= set(result.columns)
    assert 0 < result.select("doc_id").distinct().count() < documents.count()
