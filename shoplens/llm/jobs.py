"""The corpus operators applied to the tables of a folder, with production settings.

Each function takes a session and the folder that holds the tables, and covers
all rows and whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import chat, decontaminate, divergence, line_dedup, main_text, mixing, quality, simhash_dedup, substring_dedup, suffix_dedup, toxicity, vector_search
from shoplens.llm.texts import table


def substring_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that an earlier one already has, in windows of 13."""
    return substring_dedup.repeat_report(table(spark, folder, "documents"), window=13)


def repeated_bytes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document inside strings of 100 bytes that start earlier in the corpus."""
    return suffix_dedup.repeated_bytes_report(table(spark, folder, "documents"), length=100)


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose SimHash fingerprints are linked by at most 2 differing bits."""
    return simhash_dedup.near_components(table(spark, folder, "documents"), shingle=3, bits=2)


def benchmark_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document inside 10-word phrases of benchmark items."""
    return decontaminate.contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"), window=10)


def template_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines whose template at least 10 documents share."""
    cleaned = line_dedup.drop_template_lines(table(spark, folder, "documents"), dropped_col="n_dropped")
    return cleaned.select("doc_id", "n_dropped", "text")


#: The crawl is one large source; all others are curated.
MIX_LEVELS = {"domain": "if(source = 'src0', 'crawl', 'curated')", "lang": "lang", "source": "source"}
MIX_WEIGHTS = {"domain": {"crawl": 0.4, "curated": 0.6}, "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}}


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` mixed to the production weights, as many tokens as before, each document up to four times."""
    return mixing.mix_sources(docs, MIX_LEVELS, MIX_WEIGHTS, share=1.0, max_epochs=4, seed=20240101)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents and epochs that bring the corpus to its target weights."""
    return mixed_documents(table(spark, folder, "documents")).select("doc_id", "epoch", "lang", "source", "n_chars")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by its nearest labelled neighbours."""
    return quality.quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by its worst word."""
    return toxicity.toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others."""
    return vector_search.nearest(table(spark, folder, "embeddings"), "id % 100 = 0", k=10)


def chat_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Rendered conversations, without saves that a longer one contains."""
    return chat.chat_examples(table(spark, folder, "conversations"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's word use departs from the other sources of its language, and by which terms."""
    return divergence.divergence(table(spark, folder, "documents"), min_docs=3, top_terms=200)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, with its length."""
    return main_text.main_texts(table(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
