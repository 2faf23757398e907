import pytest

from crowdtone.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from crowdtone.llm.subwords import resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return resolve_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return resolve_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory) -> str:
    """Write ``EDGE_CASE_ROWS`` as the documents table and return the data directory."""
    data_dir = tmp_path_factory.mktemp("odd-documents")
    documents(spark, EDGE_CASE_ROWS).repartition(3).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_docs(spark, odd_data):
    return spark.read.parquet(f"{odd_data}/documents.parquet")
