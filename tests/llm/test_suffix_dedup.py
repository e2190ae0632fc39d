"""Repeated-string removal against a direct reading of its rule."""

from __future__ import annotations

import random

import pytest

from shoplens.llm.suffix_dedup import remove_repeated_bytes


def by_hand(rows, length):
    seen, out = set(), {}
    for i, t in sorted(rows):
        b = (t or "").encode()
        gone = bytearray(len(b))
        for s in range(len(b) - length + 1):
            x = b[s : s + length]
            if x in seen:
                gone[s : s + length] = b"\1" * length
            seen.add(x)
        runs = sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))
        out[i] = (len(b), sum(gone), runs, bytes(c for c, g in zip(b, gone) if not g))
    return out


def made_up_rows(seed):
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choice("abcdeé \n") for _ in range(n))
    passage = text(400)
    rows = []
    for i in range(40):
        t = text(rng.randint(0, 300))
        for _ in range(i % 3):
            a, n = rng.randint(0, 200), rng.randint(90, 200)
            t += passage[a : a + n] + text(rng.randint(0, 4))
        rows.append((i * 7 % 41, t))
    copy = rows[5][1]
    rows += [(50, copy), (51, copy[:150] + "x" + copy[150:]), (52, None), (53, ""), (54, "a" * 700), (55, "ab" * 300), (56, "a" * 99), (57, passage * 6)]
    return rows


@pytest.mark.parametrize("length", [100, 37])
def test_matches_a_direct_reading(documents, length):
    rows = made_up_rows(length)
    want = by_hand(rows, length)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.body)) for r in remove_repeated_bytes(documents(rows), length).collect()}
    assert got == want
    assert sum(w[1] for w in want.values()) > 2000


def test_odd_rows(documents):
    assert remove_repeated_bytes(documents([])).count() == 0
    text = "".join(map(str, range(90)))
    got = sorted((r.doc_id is None, r.n_removed) for r in remove_repeated_bytes(documents([(None, text), (4, text), (4, text)])).collect())
    assert got == [(False, len(text)), (False, len(text)), (True, 0)]
