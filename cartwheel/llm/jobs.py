"""Corpus jobs over a folder of tables.

Each takes (spark, folder) and returns a DataFrame over whole tables:
``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import is_held_out, table
from cartwheel.llm.decontaminate import benchmark_matches
from cartwheel.llm.exact_copies import exact_copies
from cartwheel.llm.license_scan import license_report
from cartwheel.llm.line_templates import drop_recurring_lines
from cartwheel.llm.mixture import mix_sources
from cartwheel.llm.quality import score_quality
from cartwheel.llm.search import best_documents
from cartwheel.llm.secret_scan import secret_report
from cartwheel.llm.simhash import near_duplicates
from cartwheel.llm.token_counts import token_report
from cartwheel.llm.toxicity import score_toxicity
from cartwheel.llm.whitening import whiten

TOKENIZER_FILE = "word_bpe_49k.json"


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines that repeat an earlier document's, variable fields aside."""
    return drop_recurring_lines(table(spark, folder, "documents"))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for its group of equal texts."""
    return exact_copies(table(spark, folder, "documents"))


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and its class of near-duplicates."""
    return near_duplicates(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every place where a document holds a benchmark item, small edits included."""
    return benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and keys in every document, with their places."""
    return secret_report(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being good, learned from the labels outside the held-out fifth."""
    scored = score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, learned from the labels outside the held-out fifth."""
    scored = score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", "predicted")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per epoch of a training set with the target shares of domains, languages and sources."""
    return mix_sources(table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document; ``tokenizer_dir`` defaults to the variable TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return token_report(table(spark, folder, "documents"), path)


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document names a license, and which license texts and notices it holds."""
    return license_report(table(spark, folder, "documents"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return best_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 32 leading principal components, scaled to variance 1.

    A ``deviation`` beyond the range of long is null.
    """
    return whiten(table(spark, folder, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS long)"))


def reference_sql(name: str) -> str:
    """The DuckDB SQL that states what a job returns, for comparison in tests."""
    with open(os.path.join(os.path.dirname(__file__), "sql", f"{name}.sql"), encoding="utf-8") as file:
        return file.read()
