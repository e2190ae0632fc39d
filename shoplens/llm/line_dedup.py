"""Removal of boilerplate lines by a log-template tree.

Lines are parsed as log lines are: down a tree of fixed depth, by token count and
then by leading tokens, where a token with a digit counts as a variable field.
In a leaf, a token that a large enough share of the lines have at its position is
part of the template; the others are variable fields as well.  A template recurs
if enough of its tokens are fixed, also among those after the leading ones that all
lines of the leaf share, and at least ``min_docs`` documents have it.  A line that
is rare in its leaf, but which ``min_docs`` documents have with the same tokens, is
a template by itself.  The lines of a template stay in the document with the
smallest id and go from all others.

A line without tokens after the leading ones must have all of them fixed.  Blank
lines always stay.  A NULL text becomes an empty one.  A NULL id counts as the
largest; rows that share an id keep the same lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.texts import broadcast_if_small, settled

FIELD = "<*>"
LAST_ID = (1 << 63) - 1


def parsed_lines(docs: DataFrame, depth: int, id_col: str, text_col: str) -> DataFrame:
    """(doc, id, line_no, tokens, leaf, line) of each line that is not blank."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = docs.select(
        F.xxhash64(id_col, text_col).alias("doc"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("id"),
        F.posexplode(F.split(text, "\n")).alias("line_no", "raw"),
    )
    line = F.btrim("raw", F.lit(" \t\r"))
    # Most lines have no digit, and finding that out is much cheaper than replacing.
    masked = F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*", FIELD)).otherwise(line)
    tokens = lines.where(line != "").select("doc", "id", "line_no", F.split(masked, " ").alias("tokens"))
    return tokens.withColumns({"leaf": F.xxhash64(F.size("tokens"), F.slice("tokens", 1, depth)), "line": F.xxhash64("tokens")})


def template_lines(docs: DataFrame, min_docs: int, depth: int, fixed: float, share: float, id_col: str, text_col: str) -> DataFrame:
    """(doc, line_no) of every line that goes."""
    parsed = parsed_lines(docs, depth, id_col, text_col)
    lines = settled(parsed.drop("tokens"))
    # Copies of a line collapse here, so a line on every page costs one row.
    variants = settled(lines.select("leaf", "line", "doc").distinct().groupBy("leaf", "line").agg(F.count("*").alias("docs")))
    busy = settled(variants.groupBy("leaf").agg(F.sum("docs").alias("leaf_docs")).where(F.col("leaf_docs") >= min_docs))
    texts = parsed.join(broadcast_if_small(busy.select("leaf"), F.lit(16)), "leaf", "left_semi").groupBy("leaf", "line").agg(F.first("tokens").alias("tokens"))
    texts = settled(texts.join(variants, ["leaf", "line"]))
    # The leading tokens are the same in the whole leaf, so only later ones are counted.
    later = texts.where(F.size("tokens") > depth).select("leaf", "line", "docs", F.posexplode(F.slice("tokens", depth + 1, F.size("tokens"))).alias("at", "token"))
    later = later.where(F.col("token") != FIELD).withColumn("token", F.xxhash64("token"))
    counts = later.groupBy("leaf", "at", "token").agg(F.sum("docs").alias("n")).where(F.col("n") >= min_docs)
    common = counts.join(broadcast_if_small(busy, F.lit(24)), "leaf").where(F.col("n") >= F.col("leaf_docs") * share).select("leaf", "at", "token")
    # A template is the set of its fixed tokens with their positions.
    pattern = F.sum(F.xxhash64("at", "token").cast("decimal(38,0)")).alias("pattern")
    patterns = later.join(common, ["leaf", "at", "token"]).groupBy("leaf", "line").agg(F.count("*").alias("n_later"), pattern)
    size, n_words = F.size("tokens"), lambda tokens: F.size(F.array_remove(tokens, FIELD))
    least = F.when(size <= depth, size).otherwise(size * fixed)
    enough = (n_words(F.slice("tokens", 1, depth)) + F.col("n_later") >= least) & (F.col("n_later") >= (size - depth) * fixed)
    template = F.when(enough, F.xxhash64("leaf", "pattern")).when((F.col("docs") >= min_docs) & (n_words(F.col("tokens")) >= least), F.col("line"))
    templates = texts.join(patterns, ["leaf", "line"], "left").select("leaf", "line", template.alias("template")).where("template is not null")
    templates = broadcast_if_small(settled(templates), F.lit(32))
    matched = settled(lines.join(templates, ["leaf", "line"]).select("doc", "id", "line_no", "template"))
    first = matched.groupBy("template", "doc").agg(F.min("id").alias("id")).groupBy("template").agg(F.count("*").alias("docs"), F.min("id").alias("first"))
    first = broadcast_if_small(settled(first.where(F.col("docs") >= min_docs).select("template", "first")), F.lit(32))
    return matched.join(first, "template").where("id > first").select("doc", "line_no")


def drop_template_lines(
    docs: DataFrame,
    min_docs: int = 10,
    depth: int = 3,
    fixed: float = 0.6,
    share: float = 0.2,
    id_col: str = "doc_id",
    text_col: str = "text",
    dropped_col: str | None = None,
) -> DataFrame:
    """``docs`` with recurring lines taken out of its texts; ``dropped_col``, if given, gets their number."""
    gone = template_lines(docs, min_docs, depth, fixed, share, id_col, text_col)
    gone = gone.distinct().groupBy(F.col("doc").alias("__doc")).agg(F.sort_array(F.collect_list("line_no")).alias("__gone"))
    gone = broadcast_if_small(settled(gone), F.size("__gone") * 4 + 40)
    joined = docs.join(gone, F.xxhash64(docs[id_col], docs[text_col]) == F.col("__doc"), "left")
    # What stays are the stretches between the lines that go.
    lines = F.split(F.col(text_col), "\n")
    ends = F.concat(F.col("__gone"), F.array(F.size(lines)))
    starts = F.concat(F.array(F.lit(0)), F.transform("__gone", lambda i: i + 1))
    stretches = F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")), lambda s: F.slice(lines, s["a"] + 1, s["b"] - s["a"]))
    kept = F.when(F.col("__gone").isNull(), F.coalesce(F.col(text_col), F.lit(""))).otherwise(F.array_join(F.flatten(stretches), "\n"))
    columns = {text_col: kept} | ({dropped_col: F.coalesce(F.size("__gone"), F.lit(0))} if dropped_col else {})
    return joined.withColumns(columns).drop("__doc", "__gone")
