"""Drop lines that many documents share, with an index that follows added and deleted documents.

An exact table counts the documents that hold each line. Lines in at least
``widespread`` documents are also in cuckoo filters, one for each shard of the
lines' digests. They are small enough to travel to the texts, so that no line
is shuffled when texts are cleaned. Documents can be taken out again: their
lines count less, and those that fall below the limit leave the filters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsieve.llm import cuckoo
from mailsieve.session import bounded_rows, materialize

#: Filters of up to this size in all are sent to the workers. With larger ones, the lines are joined with the counts.
SENT_BYTES = 64 << 20
MOST_CORRECTIONS = 1_000_000
DIGEST = "high bigint, low bigint"
CLEANED = T.StructType().add("text", "string").add("n_lines", "long").add("n_dropped", "long")


@dataclass(frozen=True)
class LineIndex:
    """Stored tables of an index. Updates write new ones and leave these as they are.

    ``counts``: ``high`` and ``low``, the digest of a line, and ``docs``, the
    number of documents that hold it. ``filters``: the ``slots`` of each
    ``shard``'s filter.
    """

    counts: DataFrame
    filters: DataFrame
    widespread: int
    shard_bits: int


def create(spark: SparkSession, widespread: int = 10, shard_bits: int = 8) -> LineIndex:
    """An index without documents. ``2 ** shard_bits`` filters should leave each with some million lines at most."""
    counts = spark.createDataFrame([], f"{DIGEST}, docs bigint")
    return LineIndex(counts, spark.createDataFrame([], "shard int, slots binary"), widespread, shard_bits)


def save(index: LineIndex, folder: str) -> None:
    """Write the index to a new folder."""
    settings = [(index.widespread, index.shard_bits)]
    index.counts.write.parquet(f"{folder}/counts")
    index.filters.write.parquet(f"{folder}/filters")
    index.counts.sparkSession.createDataFrame(settings, "widespread int, shard_bits int").write.parquet(f"{folder}/settings")


def load(spark: SparkSession, folder: str) -> LineIndex:
    """An index that ``save`` has written."""
    counts, filters, settings = (spark.read.parquet(f"{folder}/{name}") for name in ("counts", "filters", "settings"))
    return LineIndex(counts, filters, *settings.first())


def lines_of(text: str | None) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The lines of a text, which of them are not blank, and the digests of those.

    Lines are compared with A-Z in lower case and without ASCII white space at
    both ends. A null text is one empty line.
    """
    lines = (text or "").encode("utf-8", "surrogatepass").split(b"\n")
    keys = [line.strip().lower() for line in lines]
    digests = b"".join([xxhash.xxh3_128_digest(k) for k in keys if k])
    return lines, np.fromiter(map(len, keys), np.int64, len(keys)) > 0, np.frombuffer(digests, ">i8").astype(np.int64).reshape(-1, 2)


def _lines_held(docs: DataFrame, text: str) -> DataFrame:
    """The digest of every line that is not blank, once for each row of ``docs`` that holds it."""

    def held(batches):
        for pdf in batches:
            found = [np.zeros((0, 2), np.int64), *(np.unique(lines_of(t)[2], axis=0) for t in pdf["text"])]
            yield pd.DataFrame(np.concatenate(found), columns=["high", "low"])

    return docs.select(F.col(text).alias("text")).mapInPandas(held, DIGEST)


def add(index: LineIndex, docs: DataFrame, text: str = "text") -> LineIndex:
    """The index with more documents. Each row counts as a document of its own; null and blank texts hold no line."""
    return _updated(index, _lines_held(docs, text).groupBy("high", "low").agg(F.count("*").alias("docs")))


def delete(index: LineIndex, docs: DataFrame, text: str = "text") -> LineIndex:
    """The index without documents added earlier, given with the same texts. Others raise an error if their lines were not counted."""
    return _updated(index, _lines_held(docs, text).groupBy("high", "low").agg((-F.count("*")).alias("docs")))


def _fill(key: tuple, old: pd.DataFrame, lines: pd.DataFrame) -> pd.DataFrame:
    """A shard's filter after its changes, or a new one for all its lines if no old one is given."""
    digests, enters = lines[["high", "low"]].to_numpy(np.int64), lines["enters"].to_numpy(bool)
    if len(old):
        slots = np.frombuffer(old["slots"][0], np.uint32).reshape(-1, cuckoo.SLOTS)
    else:
        slots = cuckoo.sized(int(enters.sum()))
    return pd.DataFrame({"shard": [key[0]], "slots": [cuckoo.changed(slots, digests[~enters], digests[enters]).tobytes()]})


def _updated(index: LineIndex, change: DataFrame) -> LineIndex:
    """The index after the change in ``docs`` of some lines."""
    shard = F.shiftrightunsigned("high", 64 - index.shard_bits).cast("int") if index.shard_bits else F.lit(0)
    both = index.counts.withColumn("before", F.col("docs")).unionByName(change.withColumn("before", F.lit(0).cast("bigint")))
    summed = both.groupBy("high", "low").agg(F.sum("docs").alias("docs"), F.sum("before").alias("before"))
    counts = materialize(summed, "line-counts")
    if not counts.filter("docs < 0").isEmpty():
        raise ValueError("documents to delete hold lines that the index has not counted")
    stays, was = F.col("docs") >= index.widespread, F.col("before") >= index.widespread
    lines = counts.filter(stays | was).select(shard.alias("shard"), "high", "low", stays.alias("enters"), was.alias("was"))
    # A filter that would get over 90 % full is made anew from all lines of its shard.
    needed = lines.groupBy("shard").agg(F.count_if("enters").alias("needed"))
    kept = index.filters.join(needed, "shard", "left").filter(F.coalesce("needed", F.lit(0)) <= 0.9 / 4 * F.octet_length("slots"))
    kept = materialize(kept.select("shard", "slots"), "kept-filters")
    has_filter = lines.join(kept.select("shard", F.lit(True).alias("kept")), "shard", "left")
    changes = has_filter.filter(F.when(F.col("kept"), F.col("enters") != F.col("was")).otherwise(F.col("enters")))
    filters = kept.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(_fill, "shard int, slots binary")
    counts = counts.filter("docs > 0").select("high", "low", "docs")
    return LineIndex(counts, materialize(filters, "filters"), index.widespread, index.shard_bits)


class _Sent:
    """The filters, and the counted lines for which they give the wrong answer."""

    def __init__(self, index: LineIndex):
        filters = {r["shard"]: np.frombuffer(r["slots"], np.uint32).reshape(-1, cuckoo.SLOTS) for r in index.filters.collect()}
        self.filters, self.wrong = cuckoo.FilterSet(filters, index.shard_bits), set()
        sent, least = index.counts.sparkSession.sparkContext.broadcast(self), index.widespread

        def mistaken(batches):
            for pdf in batches:
                yield pdf[sent.value.widespread(pdf[["high", "low"]].to_numpy(np.int64)) != (pdf["docs"] >= least)]

        rows = index.counts.mapInPandas(mistaken, index.counts.schema).select("high", "low")
        self.wrong = {tuple(r) for r in bounded_rows(rows, MOST_CORRECTIONS, "the list of lines that the filters mistake")}

    def widespread(self, digests: np.ndarray) -> np.ndarray:
        """Whether each line is widespread: exact for all counted lines; of others, one in some hundred million is mistaken."""
        found = self.filters.holds(digests)
        if self.wrong:
            found ^= np.fromiter((tuple(d) in self.wrong for d in digests.tolist()), bool, len(digests))
        return found


def _cleaned(texts: pd.Series, widespread) -> pd.DataFrame:
    """``CLEANED`` rows of the texts; ``widespread`` tells for the digests of the i-th text which lines go."""
    rows = []
    for i, text in enumerate(texts):
        lines, filled, digests = lines_of(text)
        goes = np.zeros(len(lines), bool)
        goes[filled] = widespread(i, digests)
        dropped = int(goes.sum())
        if dropped:
            text = b"\n".join([line for line, gone in zip(lines, goes.tolist()) if not gone]).decode("utf-8", "surrogatepass")
        rows.append((text, len(lines), dropped))
    return pd.DataFrame(rows, columns=CLEANED.names)


def drop_widespread_lines(docs: DataFrame, index: LineIndex, text: str = "text", found: str = "cleaned") -> DataFrame:
    """``docs`` with a struct column ``found``: the ``text`` without widespread lines, its ``n_lines`` before and how many were dropped.

    The other lines stay as they are, joined by line feeds; a null text stays
    null and counts as one line. Blank lines are never dropped. The documents
    should have been added to the index before.
    """
    size = index.filters.agg(F.coalesce(F.sum(F.octet_length("slots")), F.lit(0))).first()[0]
    if size > SENT_BYTES:
        return _joined_with_counts(docs, index, text, found)
    sent = docs.sparkSession.sparkContext.broadcast(_Sent(index))

    @F.pandas_udf(CLEANED)
    def clean(texts: pd.Series) -> pd.DataFrame:
        return _cleaned(texts, lambda _, digests: sent.value.widespread(digests))

    return docs.withColumn(found, clean.asNondeterministic()(F.col(text)))  # else each use of a field would clean once more


def _joined_with_counts(docs: DataFrame, index: LineIndex, text: str, found: str) -> DataFrame:
    """The same by joins: equal texts share one list of the digests to drop."""

    def lines(batches):
        for pdf in batches:
            held = [np.unique(lines_of(t)[2], axis=0) for t in pdf["text"]]
            owner = pdf[["copy", "size"]].to_numpy(np.int64).repeat([len(h) for h in held], axis=0)
            yield pd.DataFrame(np.c_[owner, np.concatenate(held)] if held else [], columns=["copy", "size", "high", "low"])

    @F.pandas_udf(CLEANED)
    def clean(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
        listed = [set() if g is None else {(d["high"], d["low"]) for d in g} for g in gone]
        return _cleaned(texts, lambda i, digests: np.fromiter((tuple(d) in listed[i] for d in digests.tolist()), bool, len(digests)))

    same = [F.xxhash64(text).alias("copy"), F.octet_length(text).cast("bigint").alias("size")]
    texts = docs.filter(F.col(text).isNotNull()).select(F.col(text).alias("text"), *same)
    held = texts.mapInPandas(lines, f"copy bigint, size bigint, {DIGEST}").distinct()
    goes = held.join(index.counts.filter(F.col("docs") >= index.widespread), ["high", "low"])
    goes = materialize(goes.groupBy("copy", "size").agg(F.collect_list(F.struct("high", "low")).alias("gone")), "lines-to-drop")
    return (
        docs.select(F.struct(*docs.columns).alias("doc"), *same)
        .join(goes, ["copy", "size"], "left")
        .select("doc.*", clean.asNondeterministic()(F.col("doc")[text], F.col("gone")).alias(found))
    )
