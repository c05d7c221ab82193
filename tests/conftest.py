import os
import tempfile

import pytest

from starmart.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="starmart-test-")
    session = build_session("local[4]", "starmart-tests", shuffle_partitions=8,
                            checkpoint_dir=f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def sf_medium() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf_large() -> str:
    return f"{data_root()}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"
