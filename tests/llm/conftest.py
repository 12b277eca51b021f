import os

import pytest

from deedmill.workspace import materialize
from tests.llm.corpus import SCHEMA, as_rows, edge_case_documents
from tests.support import create_df


@pytest.fixture(scope="session")
def documents():
    return edge_case_documents()


@pytest.fixture(scope="session")
def docs(spark, documents):
    return materialize(create_df(spark, SCHEMA, as_rows(documents)).repartition(3))


@pytest.fixture(scope="session")
def corpus_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
