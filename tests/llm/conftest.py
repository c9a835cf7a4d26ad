import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, size string"


@pytest.fixture(scope="session")
def corpus(spark):
    """Builds documents from (doc_id, text) or (doc_id, text, source); ``size`` is an extra column."""
    def build(rows):
        return spark.createDataFrame([(r[0], r[1], None, r[2] if len(r) > 2 else "s", "kept") for r in rows], DOCUMENTS)
    return build
