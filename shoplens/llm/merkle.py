"""A Merkle manifest: one digest for a dataset, and a short proof for each document.

Each document's fields make a leaf digest.  The leaves of a source, by ascending id,
form a tree in which every 16 neighbours (the last run may hold fewer, even one) give
their parent; the sources' roots form a last tree in the same way.  Whoever holds the
root can check one document from the sibling digests on its way up.

A tree is built in aligned blocks of 256 nodes, two levels at a time.  A block keeps a
level as one string of fixed-width hex digests, so parents are hashes of substrings
and siblings are the substrings beside a node.  The tops of all blocks are the nodes
of the next stage, and the way back down hands each block what lies above it.  A
source of any size is thus spread over many blocks.

Documents with one id are ordered by their digest; repeated rows are leaves of their
own.  NULL fields have a mark of their own, NULL ids and sources come first, and an
empty table gives an empty manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.texts import broadcast_if_small, settled
from shoplens.plans.conform import number_rows

FAN = 16
BLOCK = FAN * FAN
WIDTH = 64  # characters of a digest

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its UTF-8 length, ``:`` and value, or ``-`` for NULL."""
    texts = [f.cast("string") for f in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per aligned block of (tree, size, pos, digest, payload): its nodes, the level above them and its top."""
    blocks = nodes.groupBy("tree", "size", F.expr(f"pos div {BLOCK}").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("pos", "digest", "payload"))).alias("nodes")
    )
    run = f"sha2(substring(level, i * {WIDTH} + 1, {FAN * WIDTH}), 256)"
    return (
        blocks.withColumn("level", F.expr("cast(array_join(nodes.digest, '') as binary)"))
        .withColumn("parents", F.expr(f"array_join(transform(sequence(0, size(nodes) - 1, {FAN}), i -> {run}), '')"))
        # A lone node is its tree's root already; up to 16 nodes need one level only.
        .withColumn("top", F.expr(f"case when size = 1 then nodes[0].digest when size <= {FAN} then parents else sha2(parents, 256) end"))
        .drop("level")
    )


def _climb(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """The stored blocks of each stage, and one root per tree; ``largest`` is the size of the largest tree."""
    stages = []
    while True:
        stages.append(settled(_blocks(nodes)))
        nodes = stages[-1].select(
            "tree", F.expr(f"(size + {BLOCK - 1}) div {BLOCK}").alias("size"), F.col("block").alias("pos"),
            F.col("top").alias("digest"), F.lit(None).alias("payload"),
        )
        largest = -(-largest // BLOCK)
        if largest <= 1:
            return stages, nodes


def _beside(level: str, place: str) -> str:
    """The digests left and right of a place within its run of a level."""
    left = f"substring({level}, ({place} - {place} % {FAN}) * {WIDTH} + 1, {place} % {FAN} * {WIDTH})"
    right = f"substring({level}, ({place} + 1) * {WIDTH} + 1, ({FAN - 1} - {place} % {FAN}) * {WIDTH})"
    return f"struct(cast({left} as string) as left, cast({right} as string) as right)"


def _descend(stages: list[DataFrame], above: DataFrame, known: list[str]) -> DataFrame:
    """Every node with its siblings up to the root; ``above`` holds (tree, pos, proof) of the trees' own roots."""
    for blocks in reversed(stages):
        placed = blocks.join(above.withColumnRenamed("pos", "block"), ["tree", "block"]).select(
            "tree", "size", "proof", *known,
            F.expr("cast(array_join(nodes.digest, '') as binary)").alias("level"), F.col("parents").cast("binary").alias("parents"),
            F.explode("nodes").alias("node"),
        )
        first, second = _beside("level", f"int(node.pos % {BLOCK})"), _beside("parents", f"int(node.pos % {BLOCK} div {FAN})")
        own = f"case when size = 1 then array() when size <= {FAN} then array({first}) else array({first}, {second}) end"
        above = placed.select("tree", "node.*", F.expr(f"concat({own}, proof)").alias("proof"), *known)
        leaves, above = above, above.drop("digest", "payload")
    return leaves


def proofs(leaves: DataFrame) -> DataFrame:
    """(payload, leaf, subroot, root, proof) for ``leaves`` (source, id, leaf, payload).

    ``proof`` lists, from the leaf up, the sibling digests to the left and to the right.
    """
    ranked = number_rows(settled(leaves), [F.col("source").asc_nulls_first(), F.col("id").asc_nulls_first(), "leaf"], "rank")
    # A source is known by the rank of its first document, which also gives the order of sources.
    sources = settled(ranked.groupBy(F.col("source").alias("of")).agg(F.min("rank").alias("tree"), F.count("*").alias("size")))
    largest, count = sources.agg(F.max("size"), F.count("*")).first()
    nodes = ranked.join(broadcast_if_small(sources, F.coalesce(F.octet_length("of"), F.lit(0)) + 40), F.col("source").eqNullSafe(F.col("of"))).select(
        "tree", "size", (F.col("rank") - F.col("tree")).alias("pos"), F.col("leaf").alias("digest"), "payload"
    )
    stages, subroots = _climb(nodes, largest or 1)
    ordered = number_rows(subroots.select(F.col("tree").alias("payload"), "digest"), ["payload"], "rank")
    upper, root = _climb(ordered.select(F.lit(0).alias("tree"), F.lit(count).alias("size"), (F.col("rank") - 1).alias("pos"), "digest", "payload"), count)
    top = root.select("tree", "pos", F.expr("cast(array() as array<struct<left: string, right: string>>)").alias("proof"), F.col("digest").alias("root"))
    tops = _descend(upper, top, ["root"]).select(F.col("payload").alias("tree"), F.lit(0).alias("pos"), "proof", F.col("digest").alias("subroot"), "root")
    return _descend(stages, settled(tops), ["subroot", "root"]).select("payload", F.col("digest").alias("leaf"), "subroot", "root", "proof")


def siblings_digest(proof: Column) -> Column:
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded(proof: Column, leaf: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, s: digest(s["left"], node, s["right"]))


def verified(docs: DataFrame, received: Column, fields=FIELDS) -> DataFrame:
    """The manifest of ``docs``, and whether each document as received still gives its root.

    ``received`` is the text that arrived.  One row per document: doc_id, leaf, subroot, root,
    proof, folded_root and verified.
    """
    kept = [F.col(c) for c in fields]
    leaves = docs.select(
        F.col(fields[1]).alias("source"),
        F.col(fields[0]).alias("id"),
        leaf_digest(*kept).alias("leaf"),
        F.struct(F.col(fields[0]).alias("doc_id"), leaf_digest(*kept[:-1], received).alias("received")).alias("payload"),
    )
    found = proofs(leaves).withColumn("folded_root", folded(F.col("proof"), F.col("payload.received")))
    return found.select("payload.doc_id", "leaf", "subroot", "root", "proof", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
