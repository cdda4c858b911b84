import pytest
from pyspark.sql import DataFrame, SparkSession

from gaugeflow.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from gaugeflow.llm.tokenization import Vocabulary
from tests.llm.corpus import documents


@pytest.fixture(scope="session")
def byte_vocabulary() -> Vocabulary:
    return Vocabulary.from_file(BYTE_VOCABULARY)


@pytest.fixture(scope="session")
def word_vocabulary() -> Vocabulary:
    return Vocabulary.from_file(WORD_VOCABULARY)


@pytest.fixture
def no_documents(spark: SparkSession) -> DataFrame:
    return documents(spark, [])
