"""Intermediate tables of a session."""

from __future__ import annotations

import os

from mailsieve import session


def test_only_own_tables_are_removed(spark, monkeypatch):
    monkeypatch.setattr(session, "_SCRATCH", [])
    other = session.scratch_path(spark, "other")
    spark.range(3).write.parquet(other)
    session._SCRATCH.clear()  # as if another process had made it
    own = session.materialize(spark.range(5), "own")
    assert own.count() == 5
    session.scratch_path(spark, "never-written")
    assert session.remove_scratch(spark) == 1 and session.remove_scratch(spark) == 0
    assert spark.read.parquet(other).count() == 3
    assert not any(name.startswith("own-") for name in os.listdir(os.path.dirname(other).removeprefix("file:")))


def test_new_columns_get_free_names(spark):
    df = spark.createDataFrame([(1, 2)], "Copies int, copies_ int")
    assert session.free_name(df, "copies") == "copies__" and session.free_name(df, "shard") == "shard"
