"""Small document tables that the tests build themselves."""

from __future__ import annotations


import pytest

from mailsieve.llm import queries


@pytest.fixture
def documents(spark):
    """Makes a documents table from texts or (text, source) pairs, with columns whose names clash with internal ones."""

    def make(rows):
        rows = [r if isinstance(r, tuple) else (r, "web") for r in rows]
        data = [(i, t, "en", s, len(t or ""), 7, "x") for i, (t, s) in enumerate(rows)]
        return spark.createDataFrame(
            data, "doc_id bigint, text string, lang string, source string, n_chars bigint, size int, _found string"
        )

    return make


@pytest.fixture
def run(tmp_path, documents):
    """Runs a job over a folder of tables that holds the given documents and other tables."""

    def over(name, spark, docs=None, **tables):
        if docs is not None:
            tables["documents"] = documents(docs)
        for table, df in tables.items():
            df.write.mode("overwrite").parquet(f"{tmp_path}/{table}.parquet")
        return [r.asDict() for r in getattr(queries, name)(spark, str(tmp_path)).collect()]

    return over


