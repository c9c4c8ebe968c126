"""Fixtures for the corpus tests."""

from __future__ import annotations

import pytest

from tests.llm.support import NO_BROADCAST_CONF, create_corpus_df
from tests.support import settings


@pytest.fixture
def nothing_fits(spark):
    """Disable broadcasting to force the query plans used for very large, skewed corpora."""
    with settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture
def no_documents(spark):
    return create_corpus_df(spark, {}, lang=[], source=[])
