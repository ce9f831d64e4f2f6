"""Helpers for tests of the training-data operators."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Rows of ``(doc_id, text)`` as a documents table, in several partitions."""
    def make(rows, source="a", lang="en"):
        rows = [(i, t, lang, source, None if t is None else len(t)) for i, t in rows]
        return spark.createDataFrame(rows, DOCUMENTS).repartition(3)
    return make
