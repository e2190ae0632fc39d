"""Toxic texts by a support vector machine over a string subsequence kernel.

The kernel of two words sums over the sequences of four letters that both
contain in order.  A sequence may skip one letter, at a discount, so an insult
with an inserted or missing letter stays close to the plain one.  Other characters
inside a word are ignored, and letters set apart by blanks are read as one word.

Labels belong to whole texts, so training looks for the words that carry them:

1. Each toxic text starts with the word whose letter sequences are most typical of
   toxic texts, each clean text with some of its words.
2. A linear support vector machine is trained on the kernel's Nystroem features,
   the similarities to a bounded set of landmark words.
3. Each text then offers the word that the machine scores highest, and training
   repeats on those.

A decision is a weighted sum of kernels, and so a sum of one weight per letter
sequence.  Tasks look these weights up, which gives the same value without comparing
every word with every landmark.  A text scores as its highest word.

A NULL text counts as empty.  Without labels of both kinds every score is 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.labelled import fold, training_texts
from shoplens.llm.texts import Block, text_blocks, word_bounds

ORDER = 4
DISCOUNT = 0.5
#: Distances between the letters of a sequence: all adjacent, or one letter skipped.
STEPS = ((1, 1, 1), (2, 1, 1), (1, 2, 1), (1, 1, 2))


def _letters() -> np.ndarray:
    """Letters without case from 1 to 26, digits as the letters they resemble, other scripts from 27."""
    out = np.zeros(256, np.int32)
    for c in range(26):
        out[[65 + c, 97 + c]] = c + 1
    for digit, letter in zip("013457", "oieast", strict=True):
        out[ord(digit)] = ord(letter) - 96
    out[0x80:0xC0] = 27 + np.arange(64) % 5
    return out


_LETTER = _letters()


@dataclass
class Words:
    """The letters of a block's words end to end; ``starts`` and ``row`` have one entry per word."""

    letters: np.ndarray
    starts: np.ndarray
    row: np.ndarray

    @classmethod
    def of(cls, block: Block) -> Words:
        starts, _, firsts = word_bounds(block)
        code = _LETTER[block.data]
        before = np.concatenate(([0], np.cumsum(code > 0, dtype=np.int64)))
        begin = before[starts]
        size = np.diff(np.append(begin, before[-1]))
        row = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        alone = size == 1
        joined = np.concatenate(([False], alone[1:] & alone[:-1] & (row[1:] == row[:-1])))[: len(size)]
        new = ~joined & (size > 0)
        return cls(code[code > 0], begin[new], row[new])

    def sizes(self) -> np.ndarray:
        return np.diff(np.append(self.starts, len(self.letters)))

    def norms(self) -> np.ndarray:
        """Length of each word's kernel vector if no sequence occurs twice in it."""
        n = self.sizes()
        return np.sqrt(np.maximum(n - 3, 0) + DISCOUNT**2 * 3 * np.maximum(n - 4, 0)).clip(1)

    def sequences(self):
        """(word, sequence, weight) for each way to step through the letters."""
        word = np.repeat(np.arange(len(self.starts), dtype=np.int32), self.sizes())
        c = self.letters
        for steps in STEPS:
            a, b, d = np.cumsum(steps)
            at = np.flatnonzero(word[d:] == word[:-d]) if len(c) > d else np.zeros(0, np.int64)
            yield word[at], ((c[at] * 32 + c[at + a]) * 32 + c[at + b]) * 32 + c[at + d], DISCOUNT ** (d - 3)

    def values(self, weights: np.ndarray) -> np.ndarray:
        out = np.zeros(len(self.starts))
        for word, sequence, weight in self.sequences():
            out += np.bincount(word, weights[sequence] * weight, len(out))
        return out / self.norms()

    def take(self, index: np.ndarray) -> Words:
        sizes = self.sizes()[index]
        ends = np.cumsum(sizes)
        at = np.repeat(self.starts[index] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
        return Words(self.letters[at], ends - sizes, self.row[index])

    def vectors(self, columns: np.ndarray) -> np.ndarray:
        """Kernel vectors over the sorted sequences ``columns``."""
        out = np.zeros((len(self.starts), len(columns)), np.float32)
        for word, sequence, weight in self.sequences():
            at = np.minimum(np.searchsorted(columns, sequence), len(columns) - 1)
            known = columns[at] == sequence
            np.add.at(out, (word[known], at[known]), weight)
        return out / self.norms()[:, None]


def best_words(values: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Index of the highest value in each row that has words."""
    order = np.lexsort((-values, row))
    return order[np.concatenate(([True], np.diff(row[order]) != 0))] if len(order) else order


def _machine(x: np.ndarray, y: np.ndarray, cost: float, rounds: int = 30) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps; classes weigh the same."""
    weight = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)) * cost
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        inside = y * (x @ w) < 1
        a, b = x[inside], y[inside]
        new = np.linalg.solve((a * weight[inside, None]).T @ a + np.eye(len(w)), (a * weight[inside, None]).T @ b)
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w


@dataclass
class Toxicity:
    weights: np.ndarray
    slope: float
    shift: float

    def scores(self, block: Block) -> np.ndarray:
        words = Words.of(block)
        out = np.full(len(block.starts) - 1, -1.0)
        np.maximum.at(out, words.row, words.values(self.weights))
        return 1 / (1 + np.exp(-np.clip(self.slope * out + self.shift, -50, 50)))


def train(block: Block, labels: np.ndarray, landmarks: int = 400, rounds: int = 4, cost: float = 200.0) -> Toxicity:
    """Fit to the texts of a block with one label each."""
    none = Toxicity(np.zeros(32**ORDER, np.float32), 0.0, -50.0)
    if labels.min(initial=1) == labels.max(initial=1):
        return none
    words, rng = Words.of(block), np.random.default_rng(0)
    toxic = labels[words.row] > 0
    # Log-odds of a letter sequence being in a toxic rather than a clean text.
    word, sequence, _ = next(words.sequences())
    seen = np.unique(words.row[word] * 32**ORDER + sequence)
    del word, sequence
    per = [np.bincount(seen[(labels[seen // 32**ORDER] > 0) == t] % 32**ORDER, minlength=32**ORDER) for t in (False, True)]
    clean_texts, toxic_texts = (labels == 0).sum(), (labels > 0).sum()
    odds = np.log((per[1] + 0.1) / (toxic_texts + 0.2)) - np.log((per[0] + 0.5) / (clean_texts + 1))
    odds[per[1] < 2] = 0
    values = words.values(np.maximum(odds, 0) * np.log1p(per[1]))
    weights = none.weights
    for _ in range(rounds):
        best = best_words(values, words.row)
        chosen = np.concatenate((best, rng.choice(np.flatnonzero(~toxic), min(1500, int((~toxic).sum())), replace=False) if (~toxic).any() else best[:0]))
        sample = words.take(chosen)
        y = np.where(labels[sample.row] > 0, 1.0, -1.0)
        marks = np.concatenate([rng.permutation(np.flatnonzero(y == side))[: landmarks // 2] for side in (1, -1)])
        marked = sample.take(marks)
        columns = np.unique(np.concatenate([s for _, s, _ in marked.sequences()]))
        if not len(columns):
            return none
        features, base = sample.vectors(columns), marked.vectors(columns)
        values_, axes = np.linalg.eigh((base @ base.T).astype(float))
        keep = values_ > 1e-4
        root = axes[:, keep] / np.sqrt(values_[keep])
        x = np.hstack((features @ base.T @ root, np.ones((len(features), 1))))
        w = _machine(x, y, cost * 10)
        weights = np.zeros(32**ORDER, np.float32)
        weights[columns] = base.T @ (root @ w[:-1])
        values = words.values(weights)
    top = np.full(len(labels), -1.0)
    np.maximum.at(top, words.row, values)
    slope, shift = _calibrated(top, labels)
    return Toxicity(weights, slope, shift)


def _calibrated(top: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic curve through the cut with the fewest mistakes."""
    order = np.argsort(top)
    wrong = np.concatenate(([0], np.cumsum(labels[order] > 0))) + np.concatenate(([0], np.cumsum((labels[order] == 0)[::-1])))[::-1]
    best = np.flatnonzero(wrong == wrong.min())
    sorted_top = np.concatenate(([top.min() - 1], top[order], [top.max() + 1]))
    middle = best[len(best) // 2]
    cut = (sorted_top[middle] + sorted_top[middle + 1]) / 2
    return 6.0, -6.0 * float(cut)


def as_block(texts: list[bytes]) -> Block:
    starts = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64)
    return Block(slice(0, len(texts)), starts, np.frombuffer(b"".join(texts), np.uint8))


def fit(docs: DataFrame, labels: DataFrame, usable: Column, max_labelled: int = 3000) -> Toxicity:
    rows = training_texts(docs, labels, "toxic", usable, max_labelled, balanced=True).orderBy("id").collect()
    return train(as_block([bytes(r.body) for r in rows]), np.array([r.label for r in rows], int))


def score(docs: DataFrame, model: Toxicity) -> DataFrame:
    """(doc_id, score): 0 to 1, higher for more toxic text."""

    def run(batches):
        for batch in batches:
            found = [model.scores(block) for block in text_blocks(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.zeros(0), *found]), pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("body")).mapInArrow(run, "doc_id long, score double")


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """Scores of all documents from labels outside the held-out fold."""
    model = fit(docs, labels, fold(F.col("doc_id"), folds) != held_out)
    scored = score(docs, model)
    return scored.select("doc_id", F.coalesce(fold(F.col("doc_id"), folds) == held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
