"""Rows that the corpus tests build themselves."""

from __future__ import annotations

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """``documents(texts)``: a table of documents numbered from 0; pairs give (id, text) instead."""
    def build(texts, source="s"):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en", source, len(t or "")) for i, t in rows], DOCUMENT)

    return build
