"""The whole corpus pipeline over odd tables; all texts are made up for the tests."""

import tempfile

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, predicted string, epoch int"


def folder_with(spark, docs):
    folder = tempfile.mkdtemp(prefix="cartwheel-test-")
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, None), (2, "a")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_pipeline_runs_over_odd_and_empty_tables(spark):
    texts = [None, "", "a short text", "a short text", "words " * 200_000, "İ ß ￿", "own words in a text that nobody else has"]
    docs = [(i, t, None, None, None, "clash", None, 5) for i, t in enumerate(texts)] + [(None, "no id", "en", "s", 5, "clash", "x", 5)]
    found = corpus_pipeline.run(spark, folder_with(spark, docs)).collect()
    # Which documents the budget leaves depends on the seed, but exact copies never stay together.
    ids = {r.doc_id for r in found}
    assert ids and not {2, 3} <= ids and {r.score for r in found} == {"clash"}
    assert set(found[0].asDict()) == set(COLUMNS.replace(",", "").split()[::2])
    assert corpus_pipeline.run(spark, folder_with(spark, [])).count() == 0
