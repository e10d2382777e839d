import pytest


@pytest.fixture
def documents(spark):
    """Builds documents from (id, text) with a column whose name the operators use themselves."""

    def build(rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, row string")

    return build
