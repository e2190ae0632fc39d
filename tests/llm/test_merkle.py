"""The Merkle manifest against a recursive computation, at tree sizes around each change of height."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from shoplens.llm import merkle


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root, and for each node the sibling digests (left, right) on its way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for leaf, i in enumerate(at):
            run = runs[i // 16]
            paths[leaf].append(("".join(run[: i % 16]), "".join(run[i % 16 + 1 :])))
        nodes, at = [h(*run) for run in runs], [i // 16 for i in at]
    return nodes[0], paths


def leaf(doc_id, text, lang, source, n_chars):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def by_hand(rows):
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = []
    for s in sources:
        # an id may occur twice or be missing
        group = sorted((r[0] is not None, r[0] or 0, leaf(*r)) for r in rows if r[3] == s)
        groups.append((group, *tree([g[2] for g in group])))
    root, upper = tree([g[1] for g in groups])
    out = []
    for (group, subroot, paths), above in zip(groups, upper):
        out += [(i if known else None, digest, subroot, root, path + above) for (known, i, digest), path in zip(group, paths)]
    return sorted(out, key=str)


SIZES = {"one": 1, "run": 16, "next": 17, "block": 256, "é": 257, "Z": 300, "": 2}


def made_up_rows():
    rows = [(n * 1000 + i, f"text {i} é", "en", source, 5) for n, (source, size) in enumerate(SIZES.items()) for i in range(size)]
    rows += [(None, None, None, None, None), (5, "no source", None, None, 9), (1, "again", "en", "run", 5), (1, "again", "en", "run", 5)]
    return rows + [(90000 + i, "t", "en", f"s{i}", 1) for i in range(20)]


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def manifest(docs, received="text"):
    return merkle.verified(docs, F.col(received)).collect()


def test_manifest_equals_the_recursive_computation(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("leaf", F.lit("clash")).withColumn("tree", F.lit(1))
    got = manifest(docs)
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got), key=str) == by_hand(rows)
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_trees_of_more_than_one_stage(spark):
    rows = [(i, f"t{i}", "en", "big" if i % 10 else "small", 2) for i in range(4500)]
    got = manifest(spark.createDataFrame(rows, SCHEMA))
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got), key=str) == by_hand(rows)


def test_only_changed_texts_fail(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA).withColumn("arrived", F.when(F.col("doc_id") % 7 == 0, F.upper("text")).otherwise(F.col("text")))
    for r in manifest(docs, "arrived"):
        assert r.verified == (r.doc_id is None or r.doc_id % 7 != 0)


@pytest.mark.parametrize("rows", [[], [(1, "alone", "en", "web", 5)]])
def test_tiny_tables(spark, rows):
    got = manifest(spark.createDataFrame(rows, SCHEMA))
    assert [(r.root, r.proof) for r in got] == [(leaf(*r), []) for r in rows]
