import os
import sys
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parents[1]
if str(REPO) not in sys.path:
    sys.path.insert(0, str(REPO))


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from visitlens.runtime import build_session

    session = build_session("local[4]", app_name="visitlens-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()
