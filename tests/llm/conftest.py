import os
from pathlib import Path

import pytest

# Python workers import the operators too, wherever the tests are started from.
REPO = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [REPO, os.environ.get("PYTHONPATH")]))

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, node long"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes documents from texts, numbered from 0, with extra columns whose names operators use."""

    def make(*texts, ids=None):
        rows = [(i, t, "en", None, len(t or ""), 0.5, 1) for i, t in zip(ids or range(len(texts)), texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make
