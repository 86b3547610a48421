import pytest

from tests.llm.texts import edge_case_rows, make_documents_df


@pytest.fixture
def awkward(spark):
    return make_documents_df(spark, edge_case_rows())


@pytest.fixture
def tiny_batches(spark):
    """Use small Arrow batches, so that groups span batch boundaries as they do in a large corpus."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
