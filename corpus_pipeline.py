"""A text corpus from raw documents to a training mixture, in five stages.

Each stage takes (spark, docs, folder) and returns the documents it keeps.
``run`` stores every stage's result as Parquet in the shared folder and reads
it back, so a stage works on exactly what the one before kept, and a lost
executor costs no more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import table, text_of
from cartwheel.llm.decontaminate import without_benchmark
from cartwheel.llm.line_templates import drop_recurring_lines
from cartwheel.llm.mixture import mix_sources
from cartwheel.llm.simhash import near_duplicates
from cartwheel.llm.toxicity import toxicity, train
from cartwheel.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = train(docs, table(spark, folder, "labels"))
    return docs.where(toxicity(model, text_of()) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines and sentences that an earlier document has; ``n_chars`` follows what is left."""
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return drop_recurring_lines(docs).withColumn("n_chars", n_chars)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates, the one with the smallest id.

    Rows that share an id count as one document, which goes only if none of
    them stands for its class. Documents without an id all stay.
    """
    gone = near_duplicates(docs).groupBy("doc_id").agg(F.max("component_id").alias("component_id"))
    return docs.join(gone.where("component_id < doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark(docs, table(spark, folder, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A row per document and epoch of the training mixture."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mixture of the ``documents`` table in ``folder``."""
    docs = table(spark, folder, "documents")
    out = run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{out}/stage_{number}")
        docs = spark.read.parquet(f"{out}/stage_{number}")
    return docs
