import os
import tempfile
from pathlib import Path

import pytest

from pathoflow.session import build_session


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    session = build_session("local[*]", shuffle_partitions=8,
                            checkpoint_dir=f"{scratch}/checkpoints",
                            warehouse_dir=f"{scratch}/warehouse")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    odd = data_root() / "odd"
    return str(odd) if odd.exists() else None
