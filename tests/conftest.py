from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def spark():
    from lacuna.session import build_session

    s = build_session("local[8]", 8)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
