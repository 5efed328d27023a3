import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from siftmill.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS
from siftmill.llm.tokenizer import WordTokenizer, default_tokenizer_file
from tests.llm import texts


@pytest.fixture(scope="session")
def documents() -> list[dict]:
    return texts.edge_case_documents()


@pytest.fixture(scope="session")
def corpus(spark, documents, tmp_path_factory) -> str:
    """Return the path of a warehouse containing the edge-case documents."""
    warehouse_dir = tmp_path_factory.mktemp("corpus")
    texts.write_table(warehouse_dir, DOCUMENTS, documents)
    return str(warehouse_dir)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    warehouse_dir = tmp_path_factory.mktemp("empty_corpus")
    for table in (DOCUMENTS, LABELS, EMBEDDINGS):
        texts.write_table(warehouse_dir, table, [])
    return str(warehouse_dir)


@pytest.fixture(scope="session")
def cluttered(spark, corpus) -> DataFrame:
    """Return the edge-case documents with extra columns that collide with operator column names."""
    return DOCUMENTS.load(spark, corpus).withColumns(
        {name: lit(name) for name in texts.CONFLICTING_COLUMN_NAMES}
    )


@pytest.fixture(scope="session")
def tokenizer() -> WordTokenizer:
    return WordTokenizer(default_tokenizer_file())


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_file())
