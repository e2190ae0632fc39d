"""Held-out accuracy of the two classifiers on text made up for the test."""

from __future__ import annotations

import random

import pytest

from shoplens.llm.quality import drop_low_quality, fit, quality_scores
from shoplens.llm.toxicity import toxicity_scores

INSULTS = ["dumbhead", "nastyface"]


@pytest.fixture(scope="module")
def corpus(spark, documents):
    rng = random.Random(8)
    syllables = [a + b for a in "bdfglmnprst" for b in ("a", "en", "i", "or", "u")]
    rows, labels = [], []
    for i in range(600):
        words = ["".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(20, 80))]
        toxic, good = i % 4 == 0, i % 3 != 0
        if toxic:
            insult = rng.choice(INSULTS)
            at = rng.randrange(2, len(insult) - 2)
            words[rng.randrange(len(words))] = rng.choice([insult, insult, insult[:at] + "x" + insult[at:], insult[:at] + "-" + insult[at:], " ".join(insult)])
        text = " ".join(words) + "." if good else " ".join(w.upper() + "$$%" for w in words)
        rows.append((i, text))
        labels.append((i, int(good), int(toxic)))
    rows += [(1000, None), (1001, ""), (None, "Some words."), (1002, "ab " * 30000)]
    return documents(rows), spark.createDataFrame([*labels, (5000, None, None)], "doc_id long, quality int, toxic int"), labels


def accuracy(found, truth):
    held = [r for r in found if r.held_out and r.doc_id in truth]
    assert len(held) > 80 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    return sum(r.predicted == truth[r.doc_id] for r in held) / len(held)


def test_quality(corpus):
    docs, labels, rows = corpus
    found = quality_scores(docs, labels).collect()
    assert len(found) == 604
    assert accuracy(found, {i: q for i, q, _ in rows}) > 0.98
    kept = {r.doc_id for r in drop_low_quality(docs, fit(docs, labels, labels.doc_id.isNotNull())).collect()}
    assert len(kept & {i for i, q, _ in rows if q}) > 395 and not kept & {i for i, q, _ in rows if not q}


def test_toxicity(corpus):
    docs, labels, rows = corpus
    found = toxicity_scores(docs, labels).collect()
    assert len(found) == 604
    assert accuracy(found, {i: t for i, _, t in rows}) > 0.95


def test_without_labels_or_documents(corpus):
    docs, labels, _ = corpus
    assert {r.score for r in quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert all(r.score < 0.01 for r in toxicity_scores(docs, labels.limit(0)).collect())
    assert quality_scores(docs.limit(0), labels).count() == 0
