import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture()
def make_docs(spark):
    """Builds a documents table from texts, numbered from 0, or from (doc_id, text) rows."""

    def build(texts, extra: bool = False):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        df = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)
        if extra:  # columns whose names operators might use themselves
            df = df.selectExpr("*", "1 AS score", "2 AS key", "3 AS words", "4 AS host", "5 AS depth", "'x' AS label")
        return df

    return build
