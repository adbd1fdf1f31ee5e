import pytest
from pyspark.sql import DataFrame

from tests.llm import corpus


@pytest.fixture
def odd(spark) -> DataFrame:
    return corpus.add_conflicting_columns(
        corpus.table(spark, corpus.make_edge_case_rows())
    )


@pytest.fixture
def nothing(spark) -> DataFrame:
    return corpus.add_conflicting_columns(corpus.table(spark, []))
