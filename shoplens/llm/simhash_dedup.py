"""Near copies by SimHash fingerprints, compared around the points of a covering code.

A fingerprint has 64 bits.  Two blocks of 23 bits each are read as words of the
binary Golay code, whose code words lie within 3 bits of every word.  A pair of
code words is an anchor.  A fingerprint goes to every anchor whose distance,
summed over what exceeds 3 bits in each block, is within the threshold.  If two
fingerprints differ in no more bits than the threshold, the larger one therefore
meets the smaller one at the smaller one's own nearest anchor, where they are
compared.  No pair is missed, and each is found once.

Equal fingerprints are one node.  A node can have at most as many neighbours as
there are bit patterns within the threshold (2,080 for 2 bits), so the links grow
with the documents, however large a group of copies is.

A text without words has fingerprint zero.  A NULL id counts as the largest.
Rows that share an id but not a text are different documents.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import components
from shoplens.llm.texts import broadcast_if_small, settled

LAST_ID = (1 << 63) - 1
BLOCK_BITS, RADIUS = 23, 3
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the Golay code.
GENERATOR = 0b101011100011


def fingerprint(body: bytes, shingle: int) -> int:
    words = body.lower().split()  # bytes: only A-Z change, only ASCII blanks split
    if not words:
        return 0
    text = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    n = min(shingle, len(words)) - 1
    spans = zip(starts[: len(words) - n].tolist(), (ends[n:] - 1).tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(text[a:b], 42) for a, b in spans], "<u8")
    ones = sum(np.unpackbits(hashes[i : i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64) for i in range(0, len(hashes), 4096))
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprints(shingle: int):
    def run(batches):
        for batch in batches:
            marks = pa.array([fingerprint(b.as_py(), shingle) for b in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), marks], names=["id", "digest", "mark"])

    return run


def row_key(id_col: str, text_col: str) -> list[Column]:
    """The id and a hash of the text, which together tell documents apart."""
    return [F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("digest")]


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, digest, mark): the 64-bit SimHash of each text's word shingles, as a signed number."""
    texts = docs.select(*row_key(id_col, text_col), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("body"))
    return texts.mapInArrow(_fingerprints(shingle), "id long, digest long, mark long")


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of each word, as a polynomial, by the generator."""
    words = words.copy()
    for bit in range(BLOCK_BITS - 1, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


@cache
def _differences(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """By syndrome: what a word differs in from each code word within RADIUS +
    ``bits``, and by how much that exceeds RADIUS (padded with 99)."""
    near = np.array([sum(1 << b for b in c) for n in range(RADIUS + bits + 1) for c in combinations(range(BLOCK_BITS), n)])
    by = _syndrome(near)
    order = np.argsort(by, kind="stable")
    near, by = near[order], by[order]
    column = np.arange(len(by)) - np.searchsorted(by, by)
    words, excess = np.zeros((2048, column.max() + 1), np.int64), np.full((2048, column.max() + 1), 99, np.int64)
    words[by, column] = near
    excess[by, column] = np.maximum(np.bitwise_count(near).astype(np.int64) - RADIUS, 0)
    return words, excess


def anchors(marks: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the fingerprint, anchor, and whether it is the nearest one."""
    words, excess = _differences(bits)
    mask = (1 << BLOCK_BITS) - 1
    left, right = marks & mask, marks >> BLOCK_BITS & mask
    s, t = _syndrome(left), _syndrome(right)
    over = excess[s][:, :, None] + excess[t][:, None, :]
    i, j, k = np.nonzero(over <= bits)
    return i, (left[i] ^ words[s[i], j]) | (right[i] ^ words[t[i], k]) << BLOCK_BITS, over[i, j, k] == 0


def _replicate(bits: int):
    def run(batches):
        for batch in batches:
            marks = np.asarray(batch.column(0))
            for at in range(0, len(marks), 1000):
                part = marks[at : at + 1000]
                i, anchor, home = anchors(part, bits)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(part[i]), pa.array(home)], names=["anchor", "mark", "home"])

    return run


def _compare(bits: int):
    """Links among rows sorted by anchor.  The last anchor of a batch waits for the next batch."""

    def links(anchor, mark, home):
        lag = 1
        at = np.flatnonzero(anchor[1:] == anchor[:-1])
        while len(at):
            a, b = mark[at], mark[at + lag]
            close = (np.bitwise_count(a ^ b) <= bits) & np.where(a < b, home[at], home[at + lag])
            if close.any():
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)[close]), pa.array(np.maximum(a, b)[close])], names=["a", "b"])
            lag += 1
            at = at[at + lag < len(anchor)]
            at = at[anchor[at + lag] == anchor[at]]

    def run(batches):
        rest = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)]
        for batch in batches:
            if batch.num_rows:
                rest = [np.concatenate((r, batch.column(i).to_numpy(zero_copy_only=False))) for i, r in enumerate(rest)]
                cut = int(np.searchsorted(rest[0], rest[0][-1]))
                yield from links(*(r[:cut] for r in rest))
                rest = [r[cut:] for r in rest]
        yield from links(*rest)

    return run


def near_links(marks: DataFrame, bits: int) -> DataFrame:
    """(a, b), a < b: distinct fingerprints of ``marks`` that differ in at most ``bits`` bits."""
    placed = marks.select("mark").distinct().mapInArrow(_replicate(bits), "anchor long, mark long, home boolean")
    return placed.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare(bits), "a long, b long")


def grouped(docs: DataFrame, shingle: int, bits: int, id_col: str, text_col: str) -> DataFrame:
    """(id, digest, mark, first): ``first`` is the smallest (id, digest) of the row's component, or NULL if the row is alone."""
    marks = settled(fingerprints(docs, shingle, id_col, text_col))
    nodes = marks.groupBy("mark").agg(F.min(F.struct("id", "digest")).alias("least"), F.count("*").alias("n"))
    roots = components(near_links(marks, bits)).withColumnRenamed("node", "mark")
    rooted = settled(nodes.join(roots, "mark", "left").select("mark", "least", "n", F.coalesce("root", "mark").alias("root")))
    groups = rooted.groupBy("root").agg(F.min("least").alias("first"), F.sum("n").alias("size")).where("size > 1")
    shared = broadcast_if_small(settled(rooted.join(groups, "root").select("mark", "first")), F.lit(48))
    return marks.join(shared, "mark", "left").select("id", "digest", "mark", "first")


def near_components(docs: DataFrame, shingle: int = 3, bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id): documents linked directly or through others share the smallest id among them."""
    whole = lambda c: F.when(c != LAST_ID, c)
    return grouped(docs, shingle, bits, id_col, text_col).select(
        whole(F.col("id")).alias("doc_id"),
        F.lpad(F.lower(F.hex("mark")), 16, "0").alias("fingerprint"),
        whole(F.coalesce("first.id", "id")).alias("component_id"),
    )


def drop_near_copies(docs: DataFrame, shingle: int = 3, bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row from each component: the document of the smallest id, and of its repeated rows one."""
    found = grouped(docs, shingle, bits, id_col, text_col).where("first is not null")
    rows = found.groupBy("id", "digest").agg(F.count("*").alias("n"), F.first("first").alias("first"))
    stays = (F.col("first.id") == F.col("id")) & (F.col("first.digest") == F.col("digest"))
    spare = settled(rows.select("id", "digest", "n", stays.alias("stays")).where("n > 1 or not stays").select("id", "digest", "stays"))
    key = row_key(id_col, text_col)
    among = lambda keys: (key[0] == keys["id"]) & (key[1] == keys["digest"])
    kept = docs.join(broadcast_if_small(spare, F.lit(24)), among(spare), "left_anti")
    repeated = spare.where("stays")
    if repeated.isEmpty():
        return kept
    copies = docs.join(broadcast_if_small(repeated, F.lit(24)), among(repeated), "left_semi")
    once = copies.withColumns({"__id": key[0], "__digest": key[1]}).dropDuplicates(["__id", "__digest"])
    return kept.unionByName(once.drop("__id", "__digest"))
