"""Fixtures for small corpora. All text generated by these tests is synthetic."""

from __future__ import annotations

import pytest

from crossfoot.llm import scratch
from tests.support import read_table_rows


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="session")
def corpus(frame):
    """Return a factory that builds documents from texts (IDs start at 0) or a dict keyed by ID."""

    def create_corpus(texts):
        pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
        return frame("doc_id long, text string", *pairs)

    return create_corpus


@pytest.fixture(scope="session")
def sample_texts(data_dir):
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }


@pytest.fixture
def no_broadcasts(monkeypatch, settings):
    """Disable broadcast joins to exercise the code path used for large tables."""
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", -1)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
