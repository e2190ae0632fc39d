"""Text quality by the votes of the nearest labelled documents.

A text is counted as hashed terms: sequences of three character classes, and
words that repeat a recent one.  Latent-semantic analysis of a bounded labelled
sample (``max_labelled`` documents) gives a space of ``dimensions``.  The sample's
vectors go to every task, which computes the exact cosine of each document with
all of them, block by block.  The ``neighbours`` closest vote, weighted by
similarity.

A NULL text counts as empty.  Without labelled documents every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.labelled import fold, training_texts
from shoplens.llm.texts import Block, RollingHash, broadcast_if_small, settled, text_blocks, word_bounds

TERMS = 1024
RECENT = 8


def _classes() -> np.ndarray:
    """Letters by case and kind, digits and blanks share a class; every other ASCII character has its own."""
    out = np.arange(256) % 32 + 16
    out[128:] = 1
    for k, group in enumerate((b"aeiouy", b"bcdfghjklmnpqrstvwxz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\f\v", b"\n")):
        out[list(group)] = k + 2
    return out


_CLASS = _classes().astype(np.int64)


def counts(block: Block) -> np.ndarray:
    """Logarithmic term counts per row of a block, scaled to length 1."""
    rows = len(block.starts) - 1
    row = np.repeat(np.arange(rows), np.diff(block.starts))
    c = _CLASS[block.data]
    out = np.zeros(rows * TERMS)
    if len(c) > 2:
        term = ((c[:-2] * 48 + c[1:-1]) * 48 + c[2:]) * 2654435761 >> 11
        same = row[2:] == row[:-2]
        out += np.bincount((row[2:] * TERMS + term % (TERMS - RECENT))[same], minlength=len(out))
    starts, ends, firsts = word_bounds(block)
    words, owner = RollingHash(block.data + np.uint64(1)).of(starts, ends), np.repeat(np.arange(rows), np.diff(firsts))
    for back in range(1, RECENT + 1):
        again = (words[back:] == words[:-back]) & (owner[back:] == owner[:-back])
        out += np.bincount(owner[back:][again] * TERMS + TERMS - back, minlength=len(out))
    out = np.log1p(out.reshape(rows, TERMS))
    return (out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)).astype(np.float32)


@dataclass
class Neighbours:
    """Labelled vectors in the latent space."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(cls, terms: np.ndarray, labels: np.ndarray, dimensions: int, neighbours: int) -> Neighbours:
        weights = np.log((1 + len(terms)) / (1 + (terms > 0).sum(0))) + 1
        weighted = terms * weights
        values, axes = np.linalg.eigh(weighted.T @ weighted)
        out = cls(weights, axes[:, np.argsort(values)[::-1][:dimensions]], np.zeros((0, 0)), labels, neighbours)
        out.vectors = out.project(terms)
        return out

    def project(self, terms: np.ndarray) -> np.ndarray:
        v = (terms * self.weights) @ self.axes
        return (v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)).astype(np.float32)

    def scores(self, terms: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(terms), 0.5)
        k = min(self.neighbours, len(self.labels))
        parts = []
        for at in range(0, len(terms), 512):
            near = self.project(terms[at : at + 512]) @ self.vectors.T
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            votes = np.maximum(np.take_along_axis(near, best, 1).astype(float), 1e-6) ** 8
            parts.append((votes * self.labels[best]).sum(1) / votes.sum(1))
        return np.concatenate(parts).clip(0, 1)


def _term_rows(batches):
    for batch in batches:
        for block in text_blocks(batch.column(0)):
            terms = counts(block)
            yield pa.RecordBatch.from_arrays([pa.array([t.tobytes() for t in terms], pa.binary()), batch.column(1)[block.rows]], names=["terms", "label"])


def fit(docs: DataFrame, labels: DataFrame, usable: Column, max_labelled: int = 4000, dimensions: int = 64, neighbours: int = 15) -> Neighbours:
    sample = training_texts(docs, labels, "quality", usable, max_labelled).select("body", "label")
    rows = sample.mapInArrow(_term_rows, "terms binary, label int").collect()
    terms = np.frombuffer(b"".join(r.terms for r in rows), np.float32).reshape(-1, TERMS)
    return Neighbours.fit(terms, np.array([r.label for r in rows], float), dimensions, neighbours)


def score(docs: DataFrame, model: Neighbours) -> DataFrame:
    """(doc_id, score): 0 to 1, higher for better text."""

    def run(batches):
        for batch in batches:
            found = [model.scores(counts(block)) for block in text_blocks(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.zeros(0), *found]), pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("body")).mapInArrow(run, "doc_id long, score double")


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """Scores of all documents from labels outside the held-out fold."""
    model = fit(docs, labels, fold(F.col("doc_id"), folds) != held_out)
    scored = score(docs, model)
    return scored.select("doc_id", F.coalesce(fold(F.col("doc_id"), folds) == held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, model: Neighbours) -> DataFrame:
    """``docs`` without those that score below 0.5."""
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")
    low = settled(score(keyed, model).where("score < 0.5").select(F.col("doc_id").alias("low_doc")).distinct())
    low = broadcast_if_small(low, F.lit(16))
    return docs.join(low, F.xxhash64(docs["doc_id"], docs["text"]) == low["low_doc"], "left_anti")
