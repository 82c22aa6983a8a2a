import pytest
from sentencepiece import SentencePieceProcessor

from loanlens.llm import queries
from loanlens.llm.vocabulary import PieceVocabulary, tokenizer_file
from tests.llm.corpus import create_docs_df, edge_case_rows, with_clashing_columns
from tests.support import settings


@pytest.fixture(scope="session")
def piece_model():
    return tokenizer_file(queries.PIECE_MODEL)


@pytest.fixture(scope="session")
def piece_vocabulary(piece_model):
    return PieceVocabulary.load(piece_model)


@pytest.fixture(scope="session")
def sentencepiece(piece_model):
    return SentencePieceProcessor(model_file=piece_model)


@pytest.fixture
def odd_docs(spark):
    return with_clashing_columns(create_docs_df(spark, edge_case_rows()))


@pytest.fixture
def no_docs(spark):
    return create_docs_df(spark, [])


@pytest.fixture
def many_partitions(spark, large_plans):
    """Preserve the input partitioning of small tables and disable broadcast joins."""
    partition_conf = {
        "spark.sql.files.maxPartitionBytes": "1k",
        "spark.sql.files.maxPartitionNum": "4",
    }
    with settings(spark, partition_conf):
        yield
