import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, create_df

# Column names that the operators use internally.
CLASHING_COLUMNS = """
    row count kept score ids blob findings text_hash label lines digest n_words redacted shard a.b
    keys kind match before spans address item rank
""".split()


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return the edge-case documents with extra columns that collide with the operators' column names."""
    return (
        create_df(spark, EDGE_CASE_ROWS)
        .coalesce(2)
        .withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_df(spark, [])
