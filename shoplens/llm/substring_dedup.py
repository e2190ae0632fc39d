"""Removal of word sequences that an earlier document already has.

Every window of ``window`` words gets a Rabin-Karp hash.  Spark counts the
hashes over the corpus, and windows that a smaller document id also has are
merged into maximal intervals, which are removed.  All windows are judged on
the input.

A NULL or empty text has no words.  Rows with equal ids do not count as earlier
for one another.  Hashes have 64 bits: among n different windows a false match
has a chance of about n * n / 2^65.
"""

from __future__ import annotations

import hashlib
import pickle

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.firsts import PACKETS, first_in_block, packets, per_document, range_counts, resolve
from shoplens.llm.texts import RollingHash, broadcast_if_small, id_or_none, keyed_texts, merged_runs, row_spans, settled, text_blocks, text_bytes, word_bounds

SPANS = "id long, digest long, spans binary"


def _index(window: int, buckets: int):
    def run(batches):
        count = 0
        for batch in batches:
            ids, digests = (np.asarray(batch.column(i)) for i in (0, 1))
            for block in text_blocks(batch.column(2)):
                starts, ends, firsts = word_bounds(block)
                words = RollingHash(block.data + np.uint64(1)).of(starts, ends)
                length = np.diff(firsts)
                row = np.repeat(np.arange(len(length)), np.maximum(length - window + 1, 0))
                at = np.flatnonzero(np.arange(len(words)) + window <= np.repeat(firsts[1:], length))
                keys = RollingHash(words).of(at, at + window)
                own = ids[block.rows]
                order, repeat = first_in_block(keys, own[row], row, within=False)
                here = np.sort(order[repeat])
                known = merged_runs(at[here], at[here] + window, row[here])
                order = order[~repeat]
                note = pickle.dumps((own, digests[block.rows], firsts, *known))
                yield packets(f"{TaskContext.get().partitionId()}-{count}", buckets, keys[order], at[order], own[row[order]], note)
                count += 1

    return run


def _spans(window: int):
    def finish(note, earlier, _):
        ids, digests, firsts, known_start, known_end = pickle.loads(note)
        starts, ends = np.concatenate((known_start, earlier)), np.concatenate((known_end, earlier + window))
        order = np.argsort(starts, kind="stable")
        yield from row_spans(ids, digests, firsts, starts[order], ends[order])

    return finish


def repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """The removal intervals of ``keyed_texts`` rows that have any: pairs of 64-bit word numbers, end exclusive."""
    counts = range_counts(text_bytes(texts))
    sent = texts.mapInArrow(_index(window, counts[0]), PACKETS)
    found = per_document(resolve(sent, *counts), _spans(window), SPANS)
    return found.groupBy("id", "digest").agg(F.first("spans").alias("spans"))


def _apply(batches):
    for batch in batches:
        rows = []
        for i, body, spans in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
            words = body.split()
            kept, last, spans = [], 0, np.frombuffer(spans or b"", np.int64).reshape(-1, 2).tolist()
            for a, b in spans:
                kept += words[last:a]
                last = b
            kept += words[last:]
            rows.append((i, len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace")))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.string()), strict=True)], names=["id", "n_words", "n_removed", "text"]) if rows else batch.slice(0, 0)


def _digest(batches):
    for batch in _apply(batches):
        text = batch.column(3).to_pylist()
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([hashlib.sha256(t.encode()).hexdigest() for t in text], pa.string())], names=["id", "n_words", "n_removed", "kept_sha256"])


def _with_spans(docs: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    texts = keyed_texts(docs, id_col, text_col)
    spans = broadcast_if_small(settled(repeated_spans(texts, window)), F.octet_length("spans") + 40)
    return texts.join(spans, ["id", "digest"], "left").select("id", "body", "spans")


def remove_repeats(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, word counts and the words that stay, joined by one space."""
    found = _with_spans(docs, window, id_col, text_col).mapInArrow(_apply, "id long, n_words long, n_removed long, text string")
    return found.select(id_or_none().alias("doc_id"), "n_words", "n_removed", "text")


def repeat_report(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``remove_repeats`` with the SHA-256 of the words that stay instead of the words."""
    found = _with_spans(docs, window, id_col, text_col).mapInArrow(_digest, "id long, n_words long, n_removed long, kept_sha256 string")
    return found.select(id_or_none().alias("doc_id"), "n_words", "n_removed", "kept_sha256")
