"""Small document tables for the corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text[, lang, source]) rows."""

    def build(rows, partitions: int = 3):
        full = [(r[0], r[1], *(r[2:] or ("en", "web")), len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long").repartition(partitions, "doc_id")

    return build
