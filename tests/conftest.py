"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def _session():
    from tagweave.session import build_session
    return build_session


def data_dir(name: str) -> str:
    """A folder under TEST_DATA_DIR (the folder holding sf0.001, sf0.01, sf0.1 and odd)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1")
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = _session()(master="local[*]", shuffle_partitions=8, checkpoint_dir=f"{scratch}/checkpoints")
    yield session
    session.stop()
