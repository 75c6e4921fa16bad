import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, (ROOT, os.environ.get("PYTHONPATH"))))


@pytest.fixture
def documents(spark):
    """Documents from (doc_id, text) pairs, with columns whose names the operators use themselves."""
    def build(rows):
        return spark.createDataFrame([(i, t, "a", 1) for i, t in rows],
                                     "doc_id long, text string, section string, score int")

    return build


@pytest.fixture
def prose():
    """Made-up sentences of distinct words, different for each seed."""
    def write(seed, words=60):
        return " ".join(f"w{(seed * 7919 + k * k * 31 + k) % 99991}" for k in range(words))

    return write
