"""Shared fixtures: one local Spark session and the test-table folders.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01, sf0.1 and odd
table folders; it has no default.
"""

from __future__ import annotations

import os
import re
import tempfile

import pytest

from shoplens.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    s = build_session(master="local[4]", shuffle_partitions=8, extra={"spark.checkpoint.dir": f"{scratch}/checkpoints"})
    yield s
    s.stop()


@pytest.fixture()
def out_dir(scratch, request) -> str:
    """A new folder for one test's written outputs."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "-", request.node.name)[:40]
    return tempfile.mkdtemp(prefix=f"{safe}-", dir=scratch)
