import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from (doc_id, text) pairs, with columns whose names the operators use too."""
    def build(rows):
        return spark.createDataFrame(
            [(i, t, "en", "s", None, 7, 8, "x") for i, t in rows],
            "doc_id long, text string, lang string, source string, n_chars long, row long, part long, words string")
    return build
