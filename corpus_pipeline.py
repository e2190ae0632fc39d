"""From raw documents to a training mix, in five stored steps.

``run`` applies STAGES in order.  Each stage takes the documents that the one before
it kept, and its result is written to the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import decontaminate, jobs, line_dedup, quality, simhash_dedup
from shoplens.llm.texts import table
from shoplens.session import new_run_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled ones among them."""
    labels = table(spark, folder, "labels")
    return quality.drop_low_quality(docs, quality.fit(docs, labels, F.lit(True)))


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that recur across them."""
    return line_dedup.drop_template_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash_dedup.drop_near_copies(docs, shingle=3, bits=2)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no phrase of a benchmark item."""
    return decontaminate.drop_contaminated(docs, table(spark, folder, "benchmark"), window=10)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or thinned out to the target weights, with their epoch."""
    return jobs.mixed_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("line_dedup", without_boilerplate),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmarks),
    ("mixing", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of the documents in ``folder``."""
    docs, out = table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
