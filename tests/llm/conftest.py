import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """Documents from texts: ids in order, one of three sources each, and a column whose name operators might use."""

    def build(rows, sources=("a", "b", None)):
        data = [(i, text, "en", sources[i % len(sources)], i) for i, text in enumerate(rows)]
        return spark.createDataFrame(data, "doc_id long, text string, lang string, source string, row long")

    return build
