"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsieve.session import materialize


def _stars(links: DataFrame) -> DataFrame:
    """Stored table of the smallest neighbour (or the node itself) of every node ``a``."""
    return materialize(links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least")), "stars")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every linked node.

    ``links`` has bigint columns ``a`` and ``b``. In turn, each node hands its
    smallest neighbour to its larger neighbours and then to its smaller ones
    (Kiveris et al., 2014), which keeps the components and ends with one star
    for each. Rounds are stored tables: the driver sees a count and a checksum.
    Loops and repeated links change nothing. No links give no rows.
    """
    forward = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars, seen = materialize(forward.distinct(), "links"), None
    while seen != (now := _state(stars)):
        seen = now
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_stars(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = materialize(large.filter("a != b").distinct(), "links")
        small = large.join(_stars(large), "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        stars = materialize(small.filter("a != b").distinct(), "links")
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
