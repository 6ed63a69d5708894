"""Corpus fixtures shared by the operator tests."""

import pyarrow as pa
import pytest

from tests.helpers import stored
from tests.llm.corpus import documents, edge_case_documents, with_conflicting_columns


@pytest.fixture(scope="session", autouse=True)
def warm_arrow():
    """Trigger Arrow's lazy pandas import up front so it does not count against a test's deadline."""
    pa.array([""])


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, edge_case_documents()))


@pytest.fixture(scope="session")
def no_docs(spark):
    return with_conflicting_columns(documents(spark, []))


@pytest.fixture(scope="session")
def usual_docs(usual_data):
    return stored(usual_data, "documents")
