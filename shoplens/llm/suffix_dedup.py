"""Removal of byte strings that start earlier in the corpus, by prefix doubling.

A suffix array ranks all suffixes.  Here only their first ``length`` bytes
matter, and only whether an equal string starts earlier, so positions take part
in as few rounds as possible:

1. Positions are sampled so that equal strings of ``length`` bytes hold a sample
   at the same offset (the smallest hash among their inner strings).  Spark
   ranks the samples by their first ``length / 4`` bytes.  One whose rank is
   unique drops out with every string around it.
2. The strings around a sample overlap into one stretch.  Where the whole
   stretch occurs earlier, all of them do, and whole copies end here.
3. For the positions left, ranks double: the rank of 2h bytes is the pair of the
   ranks at p and at p + h.  At ``length`` bytes Spark sorts them by rank, and
   each one that is not the first of its rank is repeated.

Ranks are 64-bit fingerprints, so that they need no renumbering between rounds.
A repeated position removes ``length`` bytes.  Everything is judged on the input.

A NULL text is empty; texts shorter than ``length`` keep every byte.  Rows with
equal ids do not count as earlier for one another.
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
from shoplens.llm.texts import Block, RollingHash, broadcast_if_small, id_or_none, keyed_texts, merged_runs, mixed, ranges, row_spans, settled, text_blocks, text_bytes

MARKS = "id long, digest long, repeated binary, open binary"


def _samples(block: Block, length: int) -> tuple[np.ndarray, ...]:
    """Samples of a block: their rank at ``length / 4`` bytes, the first and last
    string start around each, the rank of the whole stretch, and the row."""
    first = length // 4
    hashes = RollingHash(block.data + np.uint64(1))
    n = len(block.data)
    empty = np.zeros(0, np.int64)
    if n < length:
        return empty.view(np.uint64), empty, empty, empty.view(np.uint64), empty
    at = np.arange(n - first + 1)
    ranks = hashes.of(at, at + first)
    # The offset of the smallest rank sits in the low bits: ties go to the left.
    reach = length - first + 1
    low = np.uint64(reach.bit_length())
    least, width = ranks >> low << low, 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[: len(least) - step], least[step:] + np.uint64(step))
        width += step
    sample = np.arange(len(least)) + (least & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
    sizes = np.maximum(np.diff(block.starts) - length + 1, 0)
    row = np.repeat(np.arange(len(sizes)), sizes)
    start = np.repeat(block.starts[:-1], sizes) + ranges(sizes)
    if not len(start):
        return empty.view(np.uint64), empty, empty, empty.view(np.uint64), empty
    sample = sample[start]
    new = np.concatenate(([True], (sample[1:] != sample[:-1]) | (row[1:] != row[:-1])))
    begin = np.flatnonzero(new)
    lo, hi = start[begin], start[np.append(begin[1:], len(start)) - 1]
    return ranks[sample[begin]], lo, hi, hashes.of(lo, hi + length), row[begin]


def _rank_samples(length: int, buckets: int):
    def run(batches):
        count = 0
        for batch in batches:
            ids, digests = (np.asarray(batch.column(i)) for i in (0, 1))
            for block in text_blocks(batch.column(2), 1 << 20):
                rank, lo, hi, stretch, row = _samples(block, length)
                own = ids[block.rows]
                n = len(rank)
                # one representative of each rank tells the other blocks of it
                order = np.argsort(rank, kind="stable")
                new = np.concatenate(([True], np.diff(rank[order]) != 0))[:n]
                size = np.diff(np.append(np.flatnonzero(new), n))
                shared = np.zeros(n, bool)
                shared[order] = np.repeat(size > 1, size)
                heads = order[new]
                order, repeat = first_in_block(stretch, own[row], row, within=True)
                repeated = np.zeros(n, bool)
                repeated[order[repeat]] = True
                kept = order[~repeat]
                # both kinds of string go on together; stretches have odd places
                keys = np.concatenate((rank[heads], mixed(stretch[kept])))
                at = np.concatenate((heads * 2, kept * 2 + 1))
                who = own[row[np.concatenate((heads, kept))]]
                both = np.argsort(keys, kind="stable")
                note = pickle.dumps((own, digests[block.rows], block.starts, *(x.astype(np.int32) for x in (lo, hi, row)), shared, repeated))
                yield packets(f"{TaskContext.get().partitionId()}-{count}", buckets, keys[both], at[both], who[both], note)
                count += 1

    return run


def _mark(note, earlier, shared):
    ids, digests, starts, lo, hi, row, is_shared, repeated = pickle.loads(note)
    repeated[earlier[earlier % 2 == 1] // 2] = True
    is_shared[shared[shared % 2 == 0] // 2] = True
    is_open = is_shared & ~repeated
    marked = np.flatnonzero(repeated | is_open)
    cuts = np.flatnonzero(np.diff(row[marked])) + 1
    for part in np.split(marked, cuts):
        if len(part):
            r, own = row[part[0]], [part[x[part]] for x in (repeated, is_open)]
            yield int(ids[r]), int(digests[r]), *((np.stack(merged_runs(lo[x], hi[x] + 1), 1).astype(np.int64) - starts[r]).tobytes() for x in own)


def _pairs(packed: bytes | None) -> np.ndarray:
    return np.frombuffer(packed or b"", np.int64).reshape(-1, 2)


def _double(length: int, buckets: int):
    """Rank the open positions at ``length`` bytes, from a quarter of it upwards."""

    def run(batches):
        count = 0
        for batch in batches:
            ids, digests = (np.asarray(batch.column(i)) for i in (0, 1))
            marks = [batch.column(i).to_pylist() for i in (3, 4)]
            for block in text_blocks(batch.column(2)):
                rows = range(block.rows.start, block.rows.stop)
                repeated, still = ([_pairs(m[r]) + s for r, s in zip(rows, block.starts, strict=False)] for m in marks)
                spans = np.concatenate(still)
                sizes = spans[:, 1] - spans[:, 0]
                at = np.repeat(spans[:, 0], sizes) + ranges(sizes)
                row = np.repeat(np.repeat(np.arange(len(still)), [len(x) for x in still]), sizes)
                hashes, h = RollingHash(block.data + np.uint64(1)), length // 4
                offsets = np.arange(0, length, h)
                ranks = [hashes.of(at + o, at + min(o + h, length)) for o in offsets]
                while len(ranks) > 1:
                    ranks = [mixed(a * np.uint64(3) + b) if b is not None else a for a, b in zip(ranks[::2], [*ranks[1::2], None], strict=False)]
                own = ids[block.rows]
                order, repeat = first_in_block(ranks[0], own[row], row, within=True)
                known = np.concatenate((np.concatenate(repeated), np.stack((at[order[repeat]],) * 2, 1) + [0, 1]))
                order = order[~repeat]
                note = pickle.dumps((own, digests[block.rows], block.starts, known))
                yield packets(f"{TaskContext.get().partitionId()}-{count}", buckets, ranks[0][order], at[order], own[row[order]], note)
                count += 1

    return run


def _spans(length: int):
    def finish(note, earlier, _):
        ids, digests, starts, known = pickle.loads(note)
        begin, end = np.concatenate((known[:, 0], earlier)), np.concatenate((known[:, 1], earlier + 1)) + length - 1
        order = np.argsort(begin, kind="stable")
        yield from row_spans(ids, digests, starts, begin[order], end[order])

    return finish


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """The removal intervals, in bytes, of ``keyed_texts`` rows that have any."""
    counts = range_counts(text_bytes(texts))
    sampled = per_document(resolve(texts.mapInArrow(_rank_samples(length, counts[0]), PACKETS), *counts), _mark, MARKS)
    marks = settled(sampled.groupBy("id", "digest").agg(F.first("repeated").alias("repeated"), F.first("open").alias("open")))
    marks = broadcast_if_small(marks, F.octet_length("repeated") + F.octet_length("open") + 56)
    doubled = texts.join(marks, ["id", "digest"]).select("id", "digest", "body", "repeated", "open").mapInArrow(_double(length, counts[0]), PACKETS)
    found = per_document(resolve(doubled, *counts), _spans(length), "id long, digest long, spans binary")
    return found.groupBy("id", "digest").agg(F.first("spans").alias("spans"))


def _removed(column: list[bytes], spans: list[bytes | None]):
    for body, packed in zip(column, spans, strict=True):
        runs, kept, last = _pairs(packed).tolist(), [], 0
        for a, b in runs:
            kept.append(body[last:a])
            last = b
        yield len(body), b"".join([*kept, body[last:]]), len(runs)


def _apply(digest: bool):
    def run(batches):
        for batch in batches:
            found = list(_removed(batch.column(1).to_pylist(), batch.column(2).to_pylist()))
            sizes = [[n for n, _, _ in found], [n - len(kept) for n, kept, _ in found], [runs for _, _, runs in found]]
            last = pa.array([hashlib.sha256(kept).hexdigest() for _, kept, _ in found], pa.string()) if digest else pa.array([kept for _, kept, _ in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.int64()) for x in sizes), last], names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256" if digest else "body"])

    return run


def _with_spans(docs: DataFrame, length: int, id_col: str, text_col: str) -> DataFrame:
    texts = keyed_texts(docs, id_col, text_col)
    spans = broadcast_if_small(settled(repeated_spans(texts, length)), F.octet_length("spans") + 40)
    return texts.join(spans, ["id", "digest"], "left").select("id", "body", "spans")


def remove_repeated_bytes(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, sizes and the bytes that stay (an interval may cut a character)."""
    found = _with_spans(docs, length, id_col, text_col).mapInArrow(_apply(False), "id long, n_bytes long, n_removed long, n_spans long, body binary")
    return found.select(id_or_none().alias("doc_id"), "n_bytes", "n_removed", "n_spans", "body")


def repeated_bytes_report(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``remove_repeated_bytes`` with the SHA-256 of the bytes that stay instead of the bytes."""
    found = _with_spans(docs, length, id_col, text_col).mapInArrow(_apply(True), "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return found.select(id_or_none().alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256")
