"""Corpus fixtures shared across test modules."""

import pytest

from tapewatch.sources.storage import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    with_clashing_columns,
)


@pytest.fixture(scope="session")
def odd_documents(spark):
    return with_clashing_columns(
        materialize(make_documents_df(spark, EDGE_CASE_DOCUMENTS))
    )


@pytest.fixture(scope="session")
def no_documents(spark):
    return materialize(make_documents_df(spark, []))
