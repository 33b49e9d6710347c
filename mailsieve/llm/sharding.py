"""Sharding by jump consistent hashing.

A key's shard follows from the key and the number of shards alone (Lamping and
Veach, 2014): no table of ring positions is kept, and when a shard is appended
only the rows that the new shard takes move.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsieve.llm.ordering import running_totals
from mailsieve.session import materialize

LCG_MULTIPLIER = np.uint64(2862933555777941757)  # the generator's constant in the published algorithm


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard (0 to ``shards`` - 1) of each unsigned 64-bit key."""
    state = keys.astype(np.uint64, copy=True)
    shard = np.full(len(state), -1, dtype=np.int64)
    jump = np.zeros(len(state), dtype=np.int64)
    moving = np.arange(len(state))
    with np.errstate(over="ignore"):
        while len(moving):
            shard[moving] = jump[moving]
            state[moving] = state[moving] * LCG_MULTIPLIER + np.uint64(1)
            step = float(1 << 31) / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1.0)
            jump[moving] = np.minimum((shard[moving] + 1) * step, shards).astype(np.int64)
            moving = moving[jump[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Column with the shard of ``key``. Keys are compared as text; a null key counts as one key of its own."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    @F.pandas_udf("int")
    def jump(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy().astype(np.int64).view(np.uint64), shards).astype(np.int32))

    return jump(key_hash(key))


def key_hash(key: Column) -> Column:
    """A stable 64-bit hash of a key's text form."""
    return F.xxhash64(F.coalesce(F.concat(F.lit("k"), key.cast("string")), F.lit("")))


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", out: str = "shard") -> DataFrame:
    """Adds ``out``, the shard, to whole documents, in the scan itself: no row is shuffled.

    A column of the documents that is called like ``out`` is an error, not replaced.
    """
    if out in docs.columns:
        raise ValueError(f"the documents have a column {out!r} already; name another one for the shard")
    return docs.withColumn(out, shard_of(F.col(key), shards))


def place_in_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Where every document goes: one narrow row per document, for writing or checking shards.

    Columns: the key; ``size`` (UTF-8 bytes of the text plus 1 for a separator);
    ``text_crc32``; ``shard``; ``slot``, the document's gapless position in its
    shard from 0 in hash order; ``grown_shard``, its shard if one more is
    appended. A null text counts as empty. Rows that repeat a key share its
    shard and get a slot each. Other columns are ignored; an empty table gives
    no rows.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    narrow = materialize(
        docs.select(
            F.col(key).alias(key),
            (F.octet_length(body) + 1).cast("bigint").alias("size"),
            F.crc32(body).alias("text_crc32"),
        )
        .withColumn("shard", shard_of(F.col(key), shards).cast("bigint"))
        .withColumn("grown_shard", shard_of(F.col(key), shards + 1))
        .withColumn("_order", key_hash(F.col(key)))
        .withColumn("_one", F.lit(1).cast("bigint")),
        "shards",
    )
    placed = running_totals(narrow, "shard", ["_order", key, "text_crc32"], "_one", out="slot")
    return placed.select(key, "size", "text_crc32", F.col("shard").cast("int").alias("shard"), "slot", "grown_shard")
