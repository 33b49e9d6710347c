"""Exact top-k inner-product search with block-at-a-time pruning.

Vectors are stored in blocks of neighbouring ids, each with its forward index
(the vectors themselves) and the largest and smallest value of every
dimension. Summing, per query, the best that each dimension can add bounds the
score of a whole block. A task goes through its blocks from the highest bound
down and stops for a query once no bound reaches its k-th best score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyarrow.fs import FileSelector
from pyarrow.parquet import ParquetFile
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mailsieve.llm.shared_files import check_shared, locate
from mailsieve.session import materialize, scratch_path

BLOCK_ROWS = 1024
QUERY_BLOCK = 4096
BLOCK_SCHEMA = "width int, ids binary, forward binary, most binary, least binary"
FOUND_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantised(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of every component as bigint; null if the vector or a component is null or not finite."""
    exact = F.transform(vector, lambda x: x.cast("double"))
    odd = F.exists(exact, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(exact, lambda x: F.floor(scale * x).cast("bigint")))


def _blocks(rows: int):
    """Packs the rows of a partition into blocks of vectors of one length."""

    def pack(batches):
        for pdf in batches:
            widths = pdf["vector"].map(len)
            for width, same in pdf.groupby(widths, sort=True):
                for i in range(0, len(same), rows):
                    part = same.iloc[i : i + rows]
                    values = np.stack(part["vector"].to_list()).astype(np.int64).reshape(len(part), width)
                    yield pd.DataFrame({
                        "width": [width], "ids": [part["id"].to_numpy(np.int64).tobytes()], "forward": [values.tobytes()],
                        "most": [values.max(axis=0).tobytes()], "least": [values.min(axis=0).tobytes()],
                    })

    return pack


def build_blocks(vectors: DataFrame) -> DataFrame:
    """Stored table of document-range blocks from columns ``id`` (bigint) and ``vector`` (array of bigint)."""
    ranged = vectors.repartitionByRange("id").sortWithinPartitions("id")
    return materialize(ranged.mapInPandas(_blocks(BLOCK_ROWS), BLOCK_SCHEMA), "blocks")


def store_queries(queries: DataFrame) -> str:
    """Queries in blocks of up to QUERY_BLOCK, in a folder that tasks can read by themselves."""
    folder = check_shared(scratch_path(queries.sparkSession, "queries"))
    queries.mapInPandas(_blocks(QUERY_BLOCK), BLOCK_SCHEMA).write.parquet(folder)
    return folder


def read_queries(folder: str):
    """Length, ids and vectors of one block of queries after the other."""
    files, path = locate(folder)
    for info in files.get_file_info(FileSelector(path)):
        if info.path.endswith(".parquet"):
            with files.open_input_file(info.path) as file:
                for batch in ParquetFile(file).iter_batches(batch_size=1, columns=["width", "ids", "forward"]):
                    for r in batch.to_pylist():
                        ids = np.frombuffer(r["ids"], np.int64)
                        yield r["width"], ids, np.frombuffer(r["forward"], np.int64).reshape(len(ids), -1)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer product; by the fast floating-point routine where every sum fits its 53 bits."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64) if largest < 2**53 else a @ b.T


def _better(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best by score, ties to smaller ids."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = scores >= least
        ids, scores = ids[near], scores[near]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def search_blocks(queries: tuple[np.ndarray, np.ndarray], blocks: list, k: int) -> list:
    """(query ids, ids, scores) of the k best of ``blocks`` for each query, leaving its own id out."""
    query_ids, values = queries
    most = np.stack([np.frombuffer(b.most, np.int64) for b in blocks])
    least = np.stack([np.frombuffer(b.least, np.int64) for b in blocks])
    bounds = _product(np.maximum(values, 0), most) + _product(np.minimum(values, 0), least)
    order = np.argsort(-bounds, axis=1, kind="stable")
    best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(query_ids)
    kth = np.full(len(query_ids), np.iinfo(np.int64).min)
    going = np.arange(len(query_ids))
    for rank in range(len(blocks)):
        going = going[bounds[going, order[going, rank]] >= kth[going]]  # later blocks have lower bounds still
        for b in np.unique(order[going, rank]):
            asking = going[order[going, rank] == b]
            ids = np.frombuffer(blocks[b].ids, np.int64)
            forward = np.frombuffer(blocks[b].forward, np.int64).reshape(len(ids), -1)
            for q, scores in zip(asking, _product(values[asking], forward)):
                near = (scores >= kth[q]) & (ids != query_ids[q])
                if near.any():
                    best[q] = _better(np.r_[best[q][0], ids[near]], np.r_[best[q][1], scores[near]], k)
                    if len(best[q][0]) == k:
                        kth[q] = best[q][1][-1]
    return [(np.full(len(ids), q), ids, scores) for q, (ids, scores) in zip(query_ids, best)]


def _searcher(queries: str, k: int):
    def search(batches):
        for pdf in batches:
            blocks = list(pdf.itertuples(index=False))
            for width, ids, values in read_queries(queries):
                if same := [b for b in blocks if b.width == width]:
                    found = search_blocks((ids, values), same, k)
                    yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the k best vectors for each query, exactly.

    ``vectors`` has ``id`` (bigint) and ``vector`` (array of bigint). Rows in
    which either is null take no part; a query is compared with vectors of its
    own length, and not with rows of its own id. Equal scores go to the smaller
    id. Queries that repeat an id are asked once. Every task takes its share of
    the vectors through all queries, which it reads block by block from shared
    storage; none of them passes through the driver.
    """
    usable = vectors.filter(F.col("id").isNotNull() & F.col("vector").isNotNull())
    queries = store_queries(usable.filter(is_query).dropDuplicates(["id"]))
    return best_of(build_blocks(usable).mapInPandas(_searcher(queries, k), FOUND_SCHEMA), k)


def best_of(found: DataFrame, k: int) -> DataFrame:
    """Merge the k best of every task into the k best of each query: k rows from each task, not all candidates, are ranked."""
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
