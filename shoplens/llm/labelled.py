"""A bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from its id alone; NULL for a NULL id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def training_texts(docs: DataFrame, labels: DataFrame, label: str, usable: Column, limit: int, balanced: bool = False) -> DataFrame:
    """(id, body, label) of at most ``limit`` labelled documents, chosen by a hash
    of their ids; if ``balanced``, at most half of them from each label."""
    known = labels.where(usable & F.col(label).isNotNull()).groupBy(F.col("doc_id").alias("id")).agg(F.max(label).cast("int").alias("label"))
    draw = lambda rows, n: rows.orderBy(F.xxhash64("id"), "id").limit(n)
    chosen = draw(known.where("label = 0"), limit // 2).union(draw(known.where("label = 1"), limit // 2)) if balanced else draw(known, limit)
    texts = docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    return texts.join(F.broadcast(chosen), "id").select("id", "body", "label")
