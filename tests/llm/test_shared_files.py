from __future__ import annotations

import pytest
from pyarrow.fs import LocalFileSystem

from mailsieve.llm import shared_files


@pytest.mark.parametrize("spark_form, arrow_form", [
    ("s3a://bucket/a/b", "s3://bucket/a/b"),
    ("wasbs://box@account.blob.core.example.net/a", "abfss://box@account.dfs.core.example.net/a"),
    ("dbfs:/tmp/a", "/dbfs/tmp/a"),
    ("hdfs://name:8020/a", "hdfs://name:8020/a"),
    ("/plain/a b", "/plain/a b"),
])
def test_addresses_of_connectors(spark_form, arrow_form):
    assert shared_files.arrow_address(spark_form) == arrow_form


def test_places_that_tasks_cannot_reach_are_refused_at_once():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_files.check_shared("strange://store/a")
    assert shared_files.check_shared("file:///tmp/a") == "file:///tmp/a"
    files, path = shared_files.locate("dbfs:/tmp/a")
    assert isinstance(files, LocalFileSystem) and path == "/dbfs/tmp/a"
