"""Which strings of a corpus also occur in an earlier document.

Both substring operators reduce their strings to 64-bit hashes, several per
word of text.  Shuffling each as a Spark row would cost many times the corpus,
so a task packs the hashes of a block of documents into arrays, one per hash
range, and Spark shuffles the arrays:

1. In a block, only the first occurrence of a string goes on.  A string that a
   third of all documents share therefore costs one entry per block.
2. ``resolve`` gathers one hash range and answers each block which of its
   strings another block has in a smaller document.
3. ``per_document`` gathers the answers of a block and gives them to its rows.

The number of hash ranges grows with the corpus, and cutting each block into all
of them would cost the square of it.  Past ``MOST_RANGES`` a block is cut into
about the square root of that number.  The packets of many blocks for one such
range are then joined to a bundle, which is compared with other bundles as a
block is with other blocks, over finer ranges.  A bundle sends each string once,
so a string that every block has does not fill a task.

The input must give the same rows in the same order when a lost task reads it
again, as a stored table does.
"""

from __future__ import annotations

import math
import pickle
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.texts import narrow, pack, packed, unpack

PACKETS = "bucket int, block string, keys binary, at binary, ids binary, base long, note binary"
ANSWERS = "block string, earlier binary, shared binary, note binary"


#: Hash ranges that a block is cut into at most.
MOST_RANGES = 4096


def range_counts(total_bytes: int, per_range: int = 8 << 20, most: int = MOST_RANGES) -> tuple[int, int]:
    """Ranges that blocks are cut into, and finer ranges within each of them (1: none are needed)."""
    count = max(16, -(-total_bytes // per_range))
    if count <= most:
        return count, 1
    coarse = math.isqrt(count - 1) + 1
    return coarse, -(-count // coarse)


def first_in_block(keys: np.ndarray, ids: np.ndarray, rows: np.ndarray, within: bool) -> tuple[np.ndarray, np.ndarray]:
    """Order by key, and which entries, in that order, repeat one of a smaller id.

    ``within`` also counts a repeat inside the same row.  Rows that share an id
    never count as earlier for one another.
    """
    order = np.argsort(keys, kind="stable")
    if not len(order):
        return order, np.zeros(0, bool)
    k, d, r = keys[order], ids[order], rows[order]
    new = np.concatenate(([True], k[1:] != k[:-1]))
    first = np.flatnonzero(new)
    least = np.repeat(np.minimum.reduceat(d, first), np.diff(np.append(first, len(k))))
    repeat = d > least
    if within:
        repeat |= ~new & np.concatenate(([False], r[1:] == r[:-1]))
    return order, repeat


def packets(block: str, buckets: int, keys: np.ndarray, at: np.ndarray, ids: np.ndarray, note: bytes, within: range | None = None) -> pa.RecordBatch:
    """Sorted ``keys`` with their places and ids, cut by hash range, and a row that carries ``note`` to the answers.

    ``within`` names the ranges that the keys lie in, if not all."""
    within = within or range(buckets)
    edges = [-(-(i << 64) // buckets) for i in within[1:]]
    cuts = np.concatenate(([0], np.searchsorted(keys, np.array(edges, np.uint64)), [len(keys)]))
    base = int(ids.min()) if len(ids) else 0
    steps, places, offsets = narrow(np.diff(keys)), narrow(at), narrow(ids.view(np.uint64) - np.int64(base).astype(np.uint64))
    rows = [(zlib.crc32(block.encode()) % buckets, block, None, None, None, 0, note)]
    for b, i, j in zip(within, cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        if i < j:
            rows.append((b, block, keys[i].tobytes() + packed(steps[i : j - 1]), packed(places[i:j]), packed(offsets[i:j]), base, None))
    kinds = [pa.int32(), pa.string(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=[c.split()[0] for c in PACKETS.split(", ")])


class _Received:
    """The entries of several packets: which strings (``keys``) they tell of, from which packet and document."""

    def __init__(self, sent: pd.DataFrame):
        self.blocks = list(sent["block"])
        self.at = [unpack(x) for x in sent["at"]]
        none = np.zeros(0, np.uint64)
        self.keys = np.concatenate([none, *(np.cumsum(np.concatenate((np.frombuffer(k, np.uint64, 1), unpack(k[8:])))) for k in sent["keys"])])
        ids = [unpack(x) + np.int64(b).astype(np.uint64) for x, b in zip(sent["ids"], sent["base"], strict=True)]
        self.ids = np.concatenate([none, *ids]).view(np.int64)
        self.order = np.argsort(self.keys, kind="stable")
        k = self.keys[self.order]
        self.new = np.concatenate(([True], k[1:] != k[:-1]))[: len(k)]

    def compared(self) -> tuple[np.ndarray, np.ndarray]:
        """Entries whose string a smaller document has, and those whose string another packet has."""
        earlier, shared = np.zeros(len(self.keys), bool), np.zeros(len(self.keys), bool)
        size = np.diff(np.append(np.flatnonzero(self.new), len(self.keys)))
        several = np.flatnonzero(np.repeat(size > 1, size))  # all others are the only one of their key
        if len(several):
            order, run = self.order[several], np.repeat(np.arange(len(size)), size)[several]
            part = np.repeat(np.arange(len(self.at)), [len(x) for x in self.at])[order]
            begin = np.flatnonzero(np.concatenate(([True], run[1:] != run[:-1])))
            each = np.diff(np.append(begin, len(order)))
            earlier[order] = self.ids[order] > np.repeat(np.minimum.reduceat(self.ids[order], begin), each)
            shared[order] = np.repeat(np.maximum.reduceat(part, begin) > np.minimum.reduceat(part, begin), each)
        return earlier, shared


def _by_block(blocks: list[str], at: list[np.ndarray], earlier: np.ndarray, shared: np.ndarray) -> Iterator[tuple]:
    stop = 0
    for block, places in zip(blocks, at, strict=True):
        here = slice(stop, stop := stop + len(places))
        if shared[here].any() or earlier[here].any():
            yield block, pack(places[earlier[here]]), pack(places[shared[here]]), None


def _answer(group: pd.DataFrame) -> pd.DataFrame:
    noted = group["note"].notna()
    received = _Received(group[~noted])
    out = [(b, None, None, n) for b, n in zip(group["block"][noted], group["note"][noted], strict=True)]
    out += _by_block(received.blocks, received.at, *received.compared())
    return pd.DataFrame(out, columns=["block", "earlier", "shared", "note"])


def _bundle(coarse: int, finer: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Join packets of one range; the note keeps what is needed to answer their blocks."""

    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        bucket, bundle = map(int, key)
        noted = group["note"].notna()
        received = _Received(group[~noted])
        first = np.flatnonzero(received.new)
        string = np.zeros(len(received.keys), np.int32)
        string[received.order] = np.cumsum(received.new) - 1
        least = np.minimum.reduceat(received.ids[received.order], first) if len(first) else received.ids
        notes = list(zip(group["block"][noted], group["note"][noted], strict=True))
        note = pickle.dumps((received.blocks, received.at, string, *received.compared(), notes))
        within = range(bucket * finer, (bucket + 1) * finer)
        return packets(f"{bucket}-{bundle}", coarse * finer, received.keys[received.order][first], np.arange(len(first)), least, note, within).to_pandas()

    return run


def _unbundle(note: bytes, earlier: np.ndarray, shared: np.ndarray) -> Iterator[tuple]:
    blocks, at, string, is_earlier, is_shared, notes = pickle.loads(note)
    yield from ((block, None, None, own) for block, own in notes)
    yield from _by_block(blocks, at, is_earlier | np.isin(string, earlier), is_shared | np.isin(string, shared))


def resolve(sent: DataFrame, coarse: int, finer: int) -> DataFrame:
    """For each block: places whose string a smaller document of another block has, and places whose string another block has at all."""
    if finer == 1:
        return sent.groupBy("bucket").applyInPandas(_answer, ANSWERS)
    bundles = sent.groupBy("bucket", F.pmod(F.xxhash64("block"), F.lit(finer)).alias("bundle")).applyInPandas(_bundle(coarse, finer), PACKETS)
    return per_document(bundles.groupBy("bucket").applyInPandas(_answer, ANSWERS), _unbundle, ANSWERS)


def per_document(answers: DataFrame, finish: Callable[[bytes, np.ndarray, np.ndarray], Iterator[tuple]], schema: str) -> DataFrame:
    """``finish(note, earlier, shared)`` of each block gives its documents' rows."""
    columns = [c.split()[0] for c in schema.split(", ")]

    def gather(group: pd.DataFrame) -> pd.DataFrame:
        found = [np.concatenate([np.zeros(0, np.uint64), *map(unpack, group[c].dropna())]).astype(np.int64) for c in ("earlier", "shared")]
        return pd.DataFrame(list(finish(group["note"].dropna().iloc[0], *found)), columns=columns)

    return answers.groupBy("block").applyInPandas(gather, schema)
