"""SimHash components against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from shoplens.llm.simhash_dedup import anchors, drop_near_copies, fingerprint, near_components


def mark_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_by_hand(rows, bits=2):
    marks = {i: mark_by_hand(t) for i, t in rows}
    group = {i: i for i in marks}
    for _ in marks:
        for i in marks:
            for j in marks:
                if (marks[i] ^ marks[j]).bit_count() <= bits:
                    group[i] = group[j] = min(group[i], group[j])
    return {i: (f"{marks[i]:016x}", group[i]) for i in marks}


def made_up_rows():
    rng = random.Random(3)
    rows, n = [], 0
    for _ in range(12):
        words = ["".join(rng.choice("abÉc") for _ in range(5)) for _ in range(rng.choice([2, 30, 300]))]
        for _ in range(rng.randint(1, 6)):
            changed = list(words)
            if rng.random() < 0.7:
                changed[rng.randrange(len(words))] = "New"
            rows.append((n * 11 % 97, rng.choice([" ", "\n"]).join(changed)))
            n += 1
    return rows + [(200, None), (201, ""), (202, " \t"), (203, "One"), (204, "one")]


def test_matches_all_pairs(documents):
    rows = made_up_rows()
    want = components_by_hand(rows)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_components(documents(rows)).collect()}
    assert got == want
    assert len({c for _, c in want.values()}) < len(rows) - 10
    kept = [r.doc_id for r in drop_near_copies(documents(rows)).collect()]
    assert sorted(kept) == sorted({c for _, c in want.values()})


def test_close_fingerprints_meet_at_the_smaller_ones_nearest_anchor():
    rng = np.random.default_rng(1)
    marks = rng.integers(-(1 << 63), 1 << 63, 300)
    for flips in (1, 2):
        other = marks.copy()
        for _ in range(flips):
            other ^= np.int64(1) << rng.integers(0, 63, len(marks))
        i, at, home = anchors(marks, 2)
        j, there, _ = anchors(other, 2)
        nearest = {(int(a), int(b)) for a, b, h in zip(i, at, home) if h}
        assert len(nearest) == len(marks)
        assert nearest <= {(int(a), int(b)) for a, b in zip(j, there)}


def test_odd_rows(documents):
    assert near_components(documents([])).count() == 0
    got = sorted((str(r.doc_id), str(r.component_id)) for r in near_components(documents([(None, "a b"), (4, "a b"), (4, "a b"), (None, "other words here now")])).collect())
    assert got == [("4", "4"), ("4", "4"), ("None", "4"), ("None", "None")]
    assert fingerprint(b"", 3) == 0


def test_one_row_stays_of_each_component(documents):
    kept = lambda rows: sorted((str(r.doc_id), r.text) for r in drop_near_copies(documents(rows)).collect())
    assert kept([(None, "a b"), (4, "a b"), (4, "a b"), (None, "other words here now")]) == [("4", "a b"), ("None", "other words here now")]
    assert kept([(7, "a b"), (7, "quite another text"), (3, "a b"), (None, "x y"), (None, "x y")]) == [("3", "a b"), ("7", "quite another text"), ("None", "x y")]
