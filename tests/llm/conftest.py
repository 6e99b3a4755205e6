import pytest

COLUMNS = "doc_id long, text string, lang string, source string"


@pytest.fixture
def docs(spark):
    """Makes a documents table from (doc_id, text) or (doc_id, text, lang) rows."""

    def make(rows):
        return spark.createDataFrame([(*row, None, "web")[:4] if len(row) == 3 else (*row, None, "web") for row in rows], COLUMNS)

    return make
