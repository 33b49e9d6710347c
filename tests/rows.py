"""Small tables for tests."""

from __future__ import annotations


def one_column(spark, values, name="text", type_="string"):
    """A DataFrame (id int, <name>) of the given values, in order."""
    return spark.createDataFrame(list(enumerate(values)), f"id int, {name} {type_}")
