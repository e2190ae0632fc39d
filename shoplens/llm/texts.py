"""Whole texts as numpy arrays inside Spark tasks, and small shared steps.

Texts reach Python as Arrow batches.  ``text_blocks`` lays several of them out
as one byte array, so that hashing and splitting are array operations, and
keeps each block small whatever the batch size.  A single longer text forms a
block of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import shared_dir

#: Stands for a NULL id inside the operators; given back as NULL.
NO_ID = -(1 << 63)

_U = np.uint64


def id_or_none(name: str = "id") -> Column:
    return F.when(F.col(name) != F.lit(NO_ID), F.col(name))


def keyed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, digest, body): the id, a hash telling apart rows that share an id, and the text's UTF-8 bytes (NULL: empty)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
        F.xxhash64(text).alias("digest"),
        text.cast("binary").alias("body"),
    )


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder."""
    sc = df.sparkSession.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, size: Column, limit: int = 32 << 20) -> DataFrame:
    """``df`` marked for broadcast when the measured sum of ``size`` (bytes per
    row) is within ``limit``; otherwise unchanged, so that Spark shuffles it.
    ``df`` should be stored, since it is read once for the measurement."""
    total = df.agg(F.sum(size)).first()[0] or 0
    return F.broadcast(df) if total <= limit else df


def text_bytes(texts: DataFrame) -> int:
    """Bytes of all texts of ``keyed_texts``, from which bucket counts follow."""
    return texts.agg(F.sum(F.octet_length("body"))).first()[0] or 0


@dataclass
class Block:
    """Neighbouring rows of a batch: their position, and their texts end to end.
    ``starts`` has one more entry than there are rows."""

    rows: slice
    starts: np.ndarray
    data: np.ndarray


def binary_parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of an Arrow binary column, without copying the bytes."""
    wide = pa.types.is_large_binary(column.type) or pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return at.astype(np.int64), np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def text_blocks(column: pa.Array, limit: int = 2 << 20) -> Iterator[Block]:
    if not len(column):
        return
    at, data = binary_parts(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield Block(slice(first, last), at[first : last + 1] - at[first], data[at[first] : at[last]])
        first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a bucket."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class RollingHash:
    """Polynomial hashes, modulo 2^64, of any stretch of a sequence in constant time."""

    BASE = 0x9E3779B97F4A7C15
    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray):
        n = len(values) + 1
        if len(RollingHash._powers) < n:
            for name, base in (("_powers", self.BASE), ("_inverses", pow(self.BASE, -1, 1 << 64))):
                steps = np.full(n + (n >> 2), base, np.uint64)
                steps[0] = 1
                setattr(RollingHash, name, np.multiply.accumulate(steps))
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(values.astype(np.uint64) * RollingHash._powers[: n - 1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * RollingHash._inverses[start])


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def word_bounds(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word (a run without spaces and line breaks),
    and the index of each row's first word, with one more entry at the end."""
    word = ~_SPACE[block.data]
    edge = np.zeros(len(word) + 1, bool)
    edge[block.starts] = True
    before = np.concatenate(([False], word))
    after = np.concatenate((word, [False]))
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return starts, ends, np.searchsorted(starts, block.starts)


def narrow(values: np.ndarray) -> np.ndarray:
    """Whole numbers from 0 up as rows of as few bytes each as the largest needs."""
    values = np.ascontiguousarray(values, dtype="<u8")
    width = max(1, (int(values.max()).bit_length() + 7) // 8) if len(values) else 1
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :width])


def packed(rows: np.ndarray) -> bytes:
    """Rows of ``narrow``, or some of them, for ``unpack``."""
    return bytes([rows.shape[1]]) + rows.tobytes()


def pack(values: np.ndarray) -> bytes:
    return packed(narrow(values))


def unpack(packed: bytes) -> np.ndarray:
    raw = np.frombuffer(packed, np.uint8, offset=1).reshape(-1, packed[0])
    out = np.zeros((len(raw), 8), np.uint8)
    out[:, : packed[0]] = raw
    return out.view("<u8").ravel()


def ranges(lengths: np.ndarray) -> np.ndarray:
    """0..n-1 for each n of ``lengths``, end to end."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)


def merged_runs(starts: np.ndarray, ends: np.ndarray, rows: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping or touching intervals of a row, sorted by start, as maximal runs."""
    if not len(starts):
        return starts, ends
    reach = np.maximum.accumulate(ends)
    new = np.concatenate(([True], starts[1:] > reach[:-1]))
    if rows is not None:
        new[1:] |= rows[1:] != rows[:-1]
    return starts[new], reach[np.concatenate((np.flatnonzero(new)[1:] - 1, [len(ends) - 1]))]


def row_spans(ids: np.ndarray, digests: np.ndarray, firsts: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """Sorted intervals over a block as maximal runs per row, counted from the
    row's first item: (id, digest, pairs of 64-bit numbers)."""
    row = np.searchsorted(firsts, starts, "right") - 1
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(row)) + 1, [len(row)])) if len(row) else [0]
    for i, j in zip(cuts[:-1], cuts[1:], strict=True):
        runs = np.stack(merged_runs(starts[i:j], ends[i:j]), 1) - firsts[row[i]]
        yield int(ids[row[i]]), int(digests[row[i]]), runs.astype(np.int64).tobytes()


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
