"""Phrase matching against a direct search."""

from __future__ import annotations

import random
import re

from shoplens.llm.decontaminate import contamination, drop_contaminated


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items, window=10):
    out = {}
    for i, t in docs:
        w, hit, met = words(t), set(), set()
        for item, text in items:
            v = words(text)
            for s in range(max(1, len(v) - window + 1)) if v else []:
                part = v[s : s + window]
                for p in range(len(w) - len(part) + 1):
                    if w[p : p + len(part)] == part:
                        hit.update(range(p, p + len(part)))
                        met.add(str(item))
        out[i] = (len(w), len(hit), sorted(met), bool(hit))
    return out


def test_matches_a_direct_search(spark, documents):
    rng = random.Random(4)
    vocabulary = ["the", "of", "É", "a1", "Zebra", "and", "x" * 9]
    sentence = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, sentence(n)) for i, n in enumerate([30, 12, 10, 4, 1, 0])] + [(9, None), (10, "unseen words only here")]
    rows = []
    for i in range(40):
        text = sentence(rng.randint(0, 40))
        if i % 3 == 0:
            v = items[rng.randrange(3)][1].split()
            a = rng.randint(0, 3)
            text += ", " + rng.choice([" ", "-", "!\n"]).join(v[a : a + rng.randint(7, 20)]).upper().replace("É", "É") + ". " + sentence(3)
        rows.append((i, text))
    rows += [(50, None), (51, ""), (52, items[0][1] * 3), (53, "...")]
    table = spark.createDataFrame(items, "item_id long, text string")
    want = by_hand(rows, items)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in contamination(documents(rows), table).collect()}
    assert got == want
    assert sum(w[3] for w in want.values()) > 10
    kept = {r.doc_id for r in drop_contaminated(documents(rows), table).collect()}
    assert kept == {i for i, w in want.items() if not w[3]}


def test_proximity_and_odd_rows(spark, documents):
    items = spark.createDataFrame([(1, "alpha beta gamma delta"), (None, "one two")], "item_id long, text string")
    rows = [(1, "alpha beta extra gamma delta"), (None, "one two"), (3, "delta gamma"), (3, "one two")]
    exact = sorted((str(r.doc_id), r["items"]) for r in contamination(documents(rows), items).collect())
    assert exact == [("1", []), ("3", []), ("3", [""]), ("None", [""])]
    near = {str(r.doc_id): r.n_items for r in contamination(documents(rows[:1]), items, slop=1).collect()}
    assert near == {"1": 1}
    assert contamination(documents([]), items).count() == 0
    assert contamination(documents(rows), items.limit(0)).where("contaminated").count() == 0
