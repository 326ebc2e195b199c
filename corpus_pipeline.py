"""From raw documents to packed training sequences, stage by stage.

Each stage gets the documents that its predecessor kept and returns those it keeps, with the same
columns; the last one returns where every piece of them lies in the training sequences. Results are
written as Parquet after each stage, so lost executors never set the pipeline back by more than one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.llm import decontamination, language, line_dedup, near_duplicates, packing
from fleetcare.session import run_dir


def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in some language; texts without a letter go. If no document is labelled, there is
    nothing to learn languages from, and every text with a letter stays."""
    model = language.fit(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs.select(F.struct("*").alias("doc"), "text"), model, ["doc"])
    return found.filter(F.col("lang_pred") != "und").select("doc.*")


def without_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the long lines that many of them share."""
    return line_dedup.drop_common_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of the documents lies in sequences of 4096 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", in_a_language),
    ("line deduplication", without_common_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("sequence packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs, root = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
