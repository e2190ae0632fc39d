"""The exchange of repeated strings for corpora of any size."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from test_substring_dedup import by_hand as windows_by_hand
from test_substring_dedup import made_up_rows as window_rows
from test_suffix_dedup import by_hand as bytes_by_hand
from test_suffix_dedup import made_up_rows as byte_rows

from shoplens.llm import substring_dedup, suffix_dedup
from shoplens.llm.firsts import MOST_RANGES, _bundle, packets, range_counts, unpack


@pytest.mark.parametrize("size", [0, 1 << 30, 1 << 35, 1 << 36, 1 << 40, 100 << 40])
def test_blocks_are_cut_into_a_bounded_number_of_ranges(size):
    coarse, finer = range_counts(size)
    assert coarse <= MOST_RANGES and finer <= MOST_RANGES
    assert coarse * finer * (8 << 20) >= size


@pytest.mark.parametrize("counts", [(5, 7), (1, 3)])
def test_bundles_give_the_same_windows(documents, monkeypatch, counts):
    monkeypatch.setattr(substring_dedup, "range_counts", lambda _: counts)
    rows = window_rows(8)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in substring_dedup.remove_repeats(documents(rows, 11)).collect()}
    assert got == windows_by_hand(rows)


def test_bundles_give_the_same_bytes(documents, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "range_counts", lambda _: (4, 3))
    rows = byte_rows(9)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.body)) for r in suffix_dedup.remove_repeated_bytes(documents(rows, 11)).collect()}
    assert got == bytes_by_hand(rows, 100)


def test_a_bundle_sends_a_string_of_every_block_once():
    key, place = np.array([77], np.uint64), np.array([3])
    sent = pd.concat([packets(f"b{i}", 4, key, place, np.array([i]), b"").to_pandas() for i in range(50)])
    out = _bundle(4, 8)((0, 0), sent)
    entries = out[out["note"].isna()]
    assert [len(unpack(x)) for x in entries["at"]] == [1]
    assert entries["base"].tolist() == [0]
