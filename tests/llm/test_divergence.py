"""Source divergence against a term-by-term computation."""

from __future__ import annotations

import random
import re
from collections import Counter

from shoplens.llm.divergence import divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text):
    return [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def by_hand(rows, min_docs=3, top=200):
    docs, counts = {}, {}
    for _, text, lang, source in rows:
        lang, source, terms = lang or "", source or "", terms_of(text)
        docs.setdefault(lang, Counter()).update(set(terms))
        counts.setdefault(lang, {}).setdefault(source, Counter()).update(terms)
    out = []
    for lang, sources in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1000000000 * (count[t] + 1) // (total + len(kept)) for t in kept}

        whole = shares(sum(sources.values(), Counter()))
        share = {s: shares(c) for s, c in sources.items()}
        for s, p in share.items():
            pairs = [(o, sum((p[t] - q[t]) ** 2 // q[t] for t in kept)) for o, q in share.items() if o != s]
            used = [(t, (p[t] - whole[t]) ** 2 // whole[t]) for t in kept if sources[s][t] and p[t] > whole[t]]
            for part, items in (("pair", pairs), ("term", used)):
                items.sort(key=lambda i: (-i[1], i[0].encode()))
                out += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(items, 1) if part == "pair" or rank <= top]
    return sorted(out)


def found(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "1 as number", "2 as terms")
    return sorted(tuple(r) for r in divergence(docs.repartition(4), **options).collect())


def test_odd_texts_and_groups(spark):
    rows = [
        (1, "Red red, BLUE été ÉTÉ x2y", "en", "a"), (2, "red blue\x00blue été", "en", "b"), (3, "red_red Blue été", "en", "b"),
        (3, "red_red Blue été", "en", "b"), (None, "x y y red", "en", None), (5, None, "en", "silent"), (6, "", "en", "silent"),
        (7, "rare words", "de", "a"), (8, None, None, "c"), (9, "only one source", "fr", "a"),
    ]
    assert found(spark, rows) == by_hand(rows)


def test_many_terms_with_many_counts(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefghij") for _ in range(4)) for _ in range(3000)]
    pick = lambda n: " ".join(words[min(2999, int(rng.paretovariate(0.5)))] for _ in range(n))
    rows = [(i, pick(rng.randint(0, 400)), rng.choice(["en", "en", "de"]), "hot" if i % 3 else f"s{i % 7}") for i in range(300)]
    assert found(spark, rows, top_terms=50) == by_hand(rows, top=50)


def test_no_documents(spark):
    assert found(spark, []) == []


def test_a_long_text_is_read_whole(spark):
    text = "alpha beta " * 120_000 + "omega"
    rows = [(i, text if i else "omega alpha", "en", f"s{i}") for i in range(3)]
    assert found(spark, rows) == by_hand(rows)
