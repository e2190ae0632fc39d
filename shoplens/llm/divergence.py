"""How far the word use of each source departs from the other sources of its language.

A language keeps the terms that occur in enough of its documents.  In each source and in
the language as a whole, a kept term has a smoothed share p of a billion, and the
distance of one share from another, q, is f = floor((p - q)^2 / q).

A term's share follows from its count alone.  So a source is stored as one bitmap of term
numbers for each count that occurs, in words of 64 terms.  For two sources, AND and a bit
count of their bitmaps give how many terms have count a in one and b in the other; f is
computed once for each such cell and multiplied by that number.  Terms that a source
lacks are the complement of its bitmaps.  Terms are numbered by falling frequency, which
leaves few counts per word but in the most frequent ones.

NULL texts, languages and sources count as empty.  Repeated rows are documents of their
own.  All numbers are exact whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.texts import broadcast_if_small, settled
from shoplens.plans.conform import number_rows

#: Bytes as terms are read: letters in lower case, all other ASCII as spaces, the rest as it is.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

#: Terms that are counted together before they leave a task, and bytes read at a time.
_HELD = 200_000
_PIECE = 1 << 20

_BITS = 64
#: Bitmap words that one group of a task compares at a time.
_WORDS = 16


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, some at a time."""
    text = text.translate(_LETTERS)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + _PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and term; each source also has a row for the empty term."""
    counts: dict[tuple, tuple[Counter, Counter]] = {}

    def emptied() -> pa.RecordBatch:
        rows = [(*group, term, n, docs[term]) for group, (total, docs) in counts.items() for term, n in total.items()]
        counts.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()))],
                                          names=["lang", "source", "term", "n", "docs"])

    held = 0
    for batch in batches:
        langs, sources = batch.column("lang").to_pylist(), batch.column("source").to_pylist()
        for lang, source, body in zip(langs, sources, batch.column("body")):
            total, docs = counts.setdefault((lang, source), (Counter({b"": 0}), Counter()))
            held -= len(total)
            seen: set[bytes] = set()
            for terms in _terms(body.as_py()):
                total.update(terms)
                seen.update(terms)
            docs.update(seen)
            held += len(total)
            if held > _HELD:
                yield emptied()
                held = 0
    if counts:
        yield emptied()


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs), with a row for the empty term wherever a source occurs."""
    texts = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")), F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    found = texts.mapInArrow(_count_terms, "lang string, source string, term binary, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: str, total: str) -> Column:
    """A term's smoothed share of a billion, from its count, the sum of all counts and the number of terms."""
    return F.expr(f"1 + cast(1000000000 as decimal(19,0)) * ({count} + 1) div ({total} + terms)")


def _word_distances(source: np.ndarray, share: np.ndarray, bits: np.ndarray, absent: np.ndarray) -> np.ndarray:
    """Summed distances between all sources over one word of bitmaps, given for each source and count, by source.

    ``absent`` is the share of a missing term in each source.
    """
    size = len(absent)
    present = np.zeros(size, np.uint64)
    np.bitwise_or.at(present, source, bits)
    missing = np.bitwise_or.reduce(bits) & ~present
    order = np.argsort(np.concatenate((source, np.arange(size))), kind="stable")
    share = np.concatenate((share, absent))[order]
    bits = np.concatenate((bits, missing))[order]
    ends = np.cumsum(np.bincount(source, minlength=size) + 1)
    starts = ends - np.diff(ends, prepend=0)
    out = np.zeros((size, size), np.int64)
    for a in range(size):  # one source against all, so that memory stays in proportion to them
        mine = slice(starts[a], ends[a])
        cells = np.bitwise_count(bits[mine, None] & bits).astype(np.int64)
        distances = (share[mine, None] - share) ** 2 // share
        out[a] = np.add.reduceat((cells * distances).sum(0), starts)
    return out


def _compare_range(table: pa.Table) -> pa.Table:
    """Distances of all pairs of sources of a language over a range of its bitmaps.

    Rows without a word name the sources and the share of a term they lack.
    """
    rows = {c: table[c].to_numpy() for c in ("word", "share", "bits")}
    named = rows["word"] < 0
    sources = table["source"].combine_chunks()
    names = sources.filter(pa.array(named))
    rows["source"] = pc.index_in(sources, names).to_numpy()
    absent = rows["share"][named]
    at = np.flatnonzero(~named)
    at = at[np.lexsort((rows["source"][at], rows["word"][at]))]
    out = np.zeros((len(names), len(names)), np.int64)
    for word in np.split(at, np.flatnonzero(np.diff(rows["word"][at])) + 1):
        out += _word_distances(rows["source"][word], rows["share"][word], rows["bits"][word].view(np.uint64), absent)
    a, b = np.indices(out.shape).reshape(2, -1)
    return pa.table({"lang": pa.repeat(table["lang"][0], len(a)), "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": out.ravel()})


def divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Part ``pair`` has a row for every other source of the language, with the summed distance
    over all kept terms.  Part ``term`` has the terms that the source uses more than its
    language does, by distance, up to rank ``top_terms``.  Ties go to the smaller item.
    """
    counts = settled(term_counts(docs))
    kept = counts.where("octet_length(term) > 0").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    kept = number_rows(settled(kept.where(F.col("docs") >= min_docs)), ["lang", F.desc("lang_n"), "term"], "number")
    langs = settled(kept.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("terms")))
    uses = settled(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "number", "n", "lang_n"))
    sources = settled(
        counts.where("octet_length(term) = 0").select("lang", "source")
        .join(uses.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .na.fill(0, ["total", "lang_total", "terms"])
    )
    uses = uses.join(broadcast_if_small(sources, F.octet_length("lang") + F.octet_length("source") + 40), ["lang", "source"])
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (
        uses.select("lang", "source", F.col("term").cast("string").alias("item"), _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q"))
        .where("p > q")
        .select("lang", "source", F.lit("term").alias("part"), "item", F.expr("(p - q) * (p - q) div q").alias("value"))
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= top_terms)
    )
    distances = _pair_distances(uses, sources, kept)
    others = sources.select("lang", F.col("source").alias("item"))
    pairs = (
        sources.select("lang", "source").join(others, "lang").where("source != item")
        .join(distances, ["lang", "source", "item"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
        .withColumn("rank", F.row_number().over(ranked))
    )
    return pairs.union(terms)


def _pair_distances(uses: DataFrame, sources: DataFrame, kept: DataFrame) -> DataFrame:
    """(lang, source, item, value) from the bitmaps of all sources, one range of terms at a time."""
    bitmaps = (
        uses.groupBy("lang", "source", F.expr(f"number div {_BITS}").alias("word"), _share("n", "total").alias("share"))
        .agg(F.expr(f"bit_or(shiftleft(1L, int(number % {_BITS})))").alias("bits"))
        .withColumn("range", F.expr(f"word div {_WORDS}"))
    )
    ranges = kept.select("lang", F.expr(f"number div {_BITS * _WORDS}").alias("range")).distinct()
    absent = sources.where("terms > 0").join(ranges, "lang").select(
        "lang", "source", F.lit(-1).cast("long").alias("word"), _share("0", "total").alias("share"), F.lit(0).cast("long").alias("bits"), "range"
    )
    compared = bitmaps.unionByName(absent).groupBy("lang", "range").applyInArrow(_compare_range, "lang string, source string, item string, value long")
    return compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
