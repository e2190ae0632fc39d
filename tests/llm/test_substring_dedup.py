"""Word-window removal against a direct reading of its rule."""

from __future__ import annotations

import hashlib
import random
import re

from shoplens.llm.substring_dedup import remove_repeats, repeat_report

WINDOW = 13


def by_hand(rows, window=WINDOW):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    least = {}
    for i, w in sorted(words.items()):
        for s in range(len(w) - window + 1):
            least.setdefault(tuple(w[s : s + window]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for s in range(len(w) - window + 1):
            if least[tuple(w[s : s + window])] < i:
                gone.update(range(s, s + window))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out[i] = (len(w), len(gone), kept)
    return out


def made_up_rows(seed=5):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcé") for _ in range(rng.randint(1, 4)))
    passage = [word() for _ in range(40)]
    rows = []
    for i in range(60):
        text = [word() for _ in range(rng.randint(0, 60))]
        if i % 3 == 0:
            a = rng.randint(0, 20)
            text[5:5] = passage[a : a + rng.randint(8, 20)]
        rows.append((i * 7 % 61, rng.choice([" ", "\n", "\t "]).join(text)))
    rows += [(100, rows[0][1]), (101, None), (102, ""), (103, "x " * 500), (104, "x " * 40), (105, " ".join(passage * 30))]
    return rows


def test_matches_a_direct_reading(documents):
    rows = made_up_rows()
    want = by_hand(rows)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeats(documents(rows)).collect()}
    assert got == want
    assert sum(w[1] for w in want.values()) > 300


def test_report_hashes_what_stays(documents):
    rows = made_up_rows(6)
    got = {r.doc_id: r.kept_sha256 for r in repeat_report(documents(rows)).collect()}
    assert got == {i: hashlib.sha256(w[2].encode()).hexdigest() for i, w in by_hand(rows).items()}


def test_odd_rows(documents):
    assert remove_repeats(documents([])).count() == 0
    text = " ".join(map(str, range(20)))
    got = sorted((r.doc_id is None, r.n_removed) for r in remove_repeats(documents([(None, text), (4, text), (4, text)])).collect())
    assert got == [(False, 20), (False, 20), (True, 0)]
