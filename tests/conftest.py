"""Shared fixtures: one local Spark session and the folder of landed test tables (``TEST_DATA_DIR``)."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

ROOT = str(Path(__file__).resolve().parents[1])
sys.path.insert(0, ROOT)
# Python workers import the library as well.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

from kestrel.session import local_session  # noqa: E402

TABLES = ["log_lines", "log_checkpoints", "http_logs", "access_keys", "owners", "account_owners",
          "daily_balances", "bar_responses", "daily_bars"]


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def spark():
    session = local_session(4, shuffle_partitions=8, app="kestrel-tests")
    yield session


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
