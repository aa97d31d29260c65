"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def _data_dir() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return _data_dir()


@pytest.fixture(scope="session")
def spark():
    from fieldlog.session import build_session

    session = build_session("local[4]", 4, "fieldlog-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fieldlog-tests-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    odd = data_dir / "odd"
    return str(odd if odd.exists() else data_dir.parent / "odd")
