import pytest


@pytest.fixture(scope="session")
def spark():
    from tidepool.session import build_session

    session = build_session("corpus-tests", master="local[4]", partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def documents(spark):
    """A function that makes a documents table of (doc_id, text) with an extra column named like a result."""

    def make(rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")

    return make
