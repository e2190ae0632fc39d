"""Benchmark passages in training documents, by a positional inverted index.

Every ``window`` consecutive words of an item (all of a shorter item) are a
phrase.  The index maps a benchmark term to its postings: documents and word
positions.  Matching goes from rare to frequent terms:

1. Count how often each benchmark term occurs in the corpus.
2. The postings of each phrase's two rarest terms, moved back by the term's offset
   in the phrase, are intersected: the places where the phrase can start.
3. The postings of all its other terms, in the documents left, are intersected
   with these places.  A phrase occurs where every term is at its offset.

With ``slop`` above 0 each term may lie up to that many words from its offset,
which gives proximity matches.

Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
case.  NULL and empty texts have none.  A NULL item id is written as an empty
string.  Rows that share an id are told apart by their text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.texts import broadcast_if_small, settled

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Lower-case words; an empty string may stand at either end."""
    return F.split(F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase), NO_WORD)


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))


def postings(keyed: DataFrame) -> DataFrame:
    """(doc, pos, term) of every word."""
    return keyed.select("doc", F.posexplode(words(F.col("text"))).alias("pos", "term")).where("term != ''")


def phrases(items: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """(item, phrase, terms) of every window of every item."""
    found = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), F.filter(words(F.col(text_col)), lambda w: w != "").alias("w")).where("size(w) > 0")
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("w") - (window - 1), F.lit(1)))).alias("at")
    cut = found.select("item", "w", starts).select("item", F.slice("w", F.col("at"), F.lit(window)).alias("terms"))
    return cut.select("item", F.xxhash64("terms").alias("phrase"), "terms").distinct()


def occurrences(keyed: DataFrame, cut: DataFrame, slop: int = 0) -> DataFrame:
    """(doc, start, phrase, n): where each phrase starts, and its length in words."""
    # One row per phrase and term offset; the phrase table has the size of the benchmark.
    offsets = settled(cut.select("phrase", "terms").distinct().select("phrase", F.size("terms").alias("n"), F.posexplode("terms").alias("k", "term")))
    terms = broadcast_if_small(settled(offsets.select("term").distinct()), F.octet_length("term") + 24)
    frequency = postings(keyed).join(terms, "term").groupBy("term").agg(F.count("*").alias("df"))
    known = offsets.join(frequency, "term", "left")
    ranked = known.withColumns({"rank": F.row_number().over(Window.partitionBy("phrase").orderBy("df", "k")), "least": F.min(F.coalesce("df", F.lit(0))).over(Window.partitionBy("phrase"))})
    # A phrase with a term that no document has cannot occur.
    first = 1 if slop else 2
    rarest = settled(ranked.where((F.col("least") > 0) & (F.col("rank") <= first)).select("phrase", "n", "k", "term", F.col("rank").alias("bit")))
    moved = postings(keyed).join(broadcast_if_small(rarest, F.octet_length("term") + 60), "term")
    places = moved.groupBy("doc", (F.col("pos") - F.col("k")).alias("start"), "phrase", "n").agg(F.bit_or("bit").alias("bits"))
    places = settled(places.where(F.col("bits") == F.when((F.col("n") > 1) & (F.lit(first) > 1), 3).otherwise(1)).drop("bits"))
    left = broadcast_if_small(settled(places.select("doc").distinct()), F.lit(16))
    within = postings(keyed.join(left, "doc", "left_semi")).join(terms, "term", "left_semi")
    expected = places.join(broadcast_if_small(offsets.drop("n"), F.octet_length("term") + 120), "phrase").withColumn("due", F.col("start") + F.col("k"))
    if slop:
        met = expected.join(within, ["doc", "term"]).where(F.abs(F.col("pos") - F.col("due")) <= slop)
    else:
        met = expected.withColumnRenamed("due", "pos").join(within, ["doc", "pos", "term"])
    return met.groupBy("doc", "start", "phrase", "n").agg(F.count_distinct("k").alias("met")).where("met = n").drop("met")


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 0, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document: its words, those inside an occurrence, and the items met."""
    keyed = _keyed(docs, id_col, text_col)
    cut = settled(phrases(items, window, item_col, item_text))
    found = settled(occurrences(keyed, cut, slop))
    hit = found.select("doc", F.explode(F.sequence("start", F.col("start") + F.col("n") - 1)).alias("pos")).distinct().groupBy("doc").agg(F.count("*").alias("n_hit"))
    owners = broadcast_if_small(cut.select("phrase", "item"), F.octet_length("item") + 100)
    met = found.select("doc", "phrase").distinct().join(owners, "phrase").groupBy("doc").agg(F.sort_array(F.collect_set("item")).alias("items"))
    marks = broadcast_if_small(settled(hit.join(met, "doc")), F.lit(48) + F.size("items") * 16)
    counted = keyed.select("doc_id", "doc", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(ANY_WORD)).cast("long").alias("n_words"))
    return counted.join(marks, "doc", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
    )


def contamination_report(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``contamination`` with the items as one SHA-256 of their comma-joined ids."""
    found = contamination(docs, items, window)
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a phrase of an item."""
    keyed = _keyed(docs, id_col, text_col)
    found = settled(occurrences(keyed, settled(phrases(items, window, "item_id", "text"))).select(F.col("doc").alias("hit_doc")).distinct())
    found = broadcast_if_small(found, F.lit(16))
    return docs.join(found, F.xxhash64(docs[id_col], docs[text_col]) == found["hit_doc"], "left_anti")
