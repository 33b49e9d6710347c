"""From raw documents to sharded training data.

Each stage takes the documents that the one before kept and returns them with
the columns of the ``documents`` table; the last one adds their shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.llm import decontamination, language_id, mixing, sharding, simhash
from mailsieve.llm.queries import MAX_REPEATS, SHARDS, rising_weights, table
from mailsieve.session import free_name, materialize

#: Short texts are often right at low scores; below this no language stands out.
LEAST_LANGUAGE_SCORE = 0.3


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language is found."""
    return language_id.keep_identified(docs, language_id.train(docs), least_score=LEAST_LANGUAGE_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    return simhash.keep_representatives(docs, shingle=4, radius=4)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts, and drop documents that are mostly such passages."""
    clean = decontamination.decontaminate(docs, table(spark, folder, "benchmark"))
    return clean.withColumn("n_chars", F.char_length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their target weights: a document appears as often as the mix takes it."""
    copies = free_name(docs, "copies")
    sources = F.array("source")
    size = mixing.word_count(F.col("text"))
    sized = materialize(docs.select("doc_id", sources.alias("sources"), size.alias("size")), "sizes")
    patterns, _ = mixing.plan_mix(sized, rising_weights, max_repeats=MAX_REPEATS)
    mixed = mixing.apply_mix(docs, sources, size, patterns, out=copies).filter(F.col(copies) > 0)
    return mixed.withColumn(copies, F.explode(F.sequence(F.lit(1), copies))).drop(copies)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's shard, in a column ``shard`` or, if there is one already, ``shard_``."""
    return sharding.shard_documents(docs, SHARDS, out=free_name(docs, "shard"))


STAGES = [
    ("language ID", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; each stage's result is stored before the next reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
