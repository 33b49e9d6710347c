"""Running totals over a distributed order, without a window over a whole group."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from mailsieve.session import materialize


def _within_partition(group: str, weight: str, out: str):
    """A pandas step adding, per sorted partition, the exclusive running sum of ``weight`` within ``group``."""

    def add(batches):
        last, carried = None, 0
        for pdf in batches:
            if not len(pdf):
                continue
            groups = pdf[group].to_numpy()
            weights = pdf[weight].to_numpy()
            before = np.cumsum(weights) - weights
            starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
            base = np.repeat(before[starts], np.diff(np.r_[starts, len(groups)]))
            sums = before - base
            if groups[0] == last:
                sums[: starts[1] if len(starts) > 1 else None] += carried
            last, carried = groups[-1], int(sums[-1] + weights[-1])
            yield pdf.assign(**{out: sums})

    return add


def running_totals(df: DataFrame, group: str, order: list[str], weight: str, out: str = "before") -> DataFrame:
    """Adds ``out``: the sum of ``weight`` over the earlier rows of the same ``group``.

    ``group`` and ``weight`` are non-null bigint columns; ``order`` should name
    a total order, since rows equal in it are numbered in any order. Rows are
    dealt out in key ranges, so a group holding most rows spreads over many
    tasks. ``df`` should be a narrow stored table: finding the ranges reads it
    once more. An empty table stays empty.
    """
    keys = [group, *order]
    schema = T.StructType([*df.schema.fields, T.StructField(out, T.LongType()), T.StructField("_range", T.IntegerType())])
    summed = materialize(
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_range", F.spark_partition_id())
        .mapInPandas(_within_partition(group, weight, out), _reordered(schema, df.columns, out)),
        "running",
    )
    # One row for each range and the groups in it; a range's offset is the sum of the earlier ones.
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(
        summed.groupBy(group, "_range")
        .agg(F.sum(weight).alias("_sum"))
        .select(group, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset")),
        "offsets",
    )
    return (
        summed.join(offsets, [group, "_range"])
        .withColumn(out, (F.col(out) + F.col("_offset")).cast("bigint"))
        .select(*df.columns, out)
    )


def _reordered(schema: T.StructType, columns: list[str], out: str) -> T.StructType:
    """The column order that the pandas step returns: the input's, then ``_range``, then ``out``."""
    return T.StructType([schema[c] for c in [*columns, "_range", out]])
