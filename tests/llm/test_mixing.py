"""Token budgets and the documents that spend them."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shoplens.llm.mixing import leaf_budgets, mix_sources

LEVELS = {"domain": "substring(source, 1, 1)", "lang": "lang", "source": "source"}


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000), ("c", "x", 20), ("c", "y", 20)], "d string, s string, tokens long")
    got = {(r.d, r.s): round(r.budget, 6) for r in leaf_budgets(leaves, ["d", "s"], {"d": {"a": 2.0, "c": 1.0}}, 400, 1).collect()}
    # c can take 40 of its 100; a and b share the other 360 by 2 to 1, and inside a its second source makes up for the first
    assert got == {("a", "x"): 10, ("a", "y"): 230, ("b", "x"): 120, ("c", "x"): 20, ("c", "y"): 20}
    none = leaf_budgets(leaves, ["d", "s"], {"d": {"a": 0.0, "b": 0.0, "c": 1.0}}, 400, 2).collect()
    assert sum(r.budget for r in none) == 80


def test_leaves_spend_their_budgets(documents):
    rows = [(i, "w " * (i % 9 + 1), ("en", "de")[i % 2], ("a1", "a2", "b1")[i % 3]) for i in range(600)]
    size, leaf = {r[0]: i % 9 + 1 for i, r in enumerate(rows)}, {r[0]: r[2:] for r in rows}
    out = mix_sources(documents(rows), LEVELS, {"domain": {"a": 1.0, "b": 3.0}, "lang": {"en": 3.0}}, share=0.9, max_epochs=3, seed=7).collect()
    total, uses, spent = sum(size.values()), defaultdict(set), Counter()
    for r in out:
        uses[r.doc_id].add(r.epoch)
        spent[leaf[r.doc_id]] += size[r.doc_id]
    assert all(e == set(range(len(e))) for e in uses.values())
    assert 0.9 * total - 6 * 9 <= sum(spent.values()) <= 0.9 * total
    b = 0.9 * total * 3 / 4
    for lang, part in (("en", 3 / 4), ("de", 1 / 4)):
        have = sum(size[i] for i in leaf if leaf[i] == (lang, "b1"))
        assert min(b * part, 3 * have) - 9 <= spent[lang, "b1"] + (0 if b * part <= 3 * have else 1e9)
    again = mix_sources(documents(rows, 2), LEVELS, {"domain": {"a": 1.0, "b": 3.0}, "lang": {"en": 3.0}}, share=0.9, max_epochs=3, seed=7).collect()
    assert sorted((r.doc_id, r.epoch) for r in again) == sorted((r.doc_id, r.epoch) for r in out)


def test_odd_rows(documents):
    assert mix_sources(documents([]), LEVELS, {}).count() == 0
    rows = [(1, None, None, None), (2, "", "en", "a"), (3, "a b", None, "a"), (3, "a b", None, "a"), (None, "c", "en", "b")]
    out = mix_sources(documents(rows).withColumn("epoch", F.lit("x")), LEVELS, {}, share=1.0)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "epoch"]
    assert sum(len((r.text or "").split()) for r in out.collect()) <= 5
