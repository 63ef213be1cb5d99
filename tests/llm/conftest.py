import os
from pathlib import Path

import pytest

from tests.llm.corpora import create_documents_df, read_texts, generate_edge_case_texts


@pytest.fixture(scope="session")
def sample_dir(pytestconfig):
    return str(Path(os.environ["TEST_DATA_DIR"]) / pytestconfig.getoption("sample"))


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    return read_texts(sample_dir)


@pytest.fixture(scope="session")
def tangled():
    return generate_edge_case_texts()


@pytest.fixture(scope="session")
def tangled_docs(spark, tangled):
    return create_documents_df(spark, tangled)


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_documents_df(spark, [])
