"""Passages that repeat a phrase over and over: maximal runs of a text's words.

Every maximal run is found from its Lyndon root. For two opposite orders of
the words, the longest Lyndon word at each position ends where the next smaller
suffix begins; it is extended to both sides by longest common extensions, from
the suffix trees of the text and of its reversal (Bannai et al., 2017).
"""

from __future__ import annotations

from collections import Counter
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsieve.llm.suffix_tree import SuffixTree

RUN = T.StructType().add("start", "long").add("length", "long").add("period", "long")
FOUND = T.StructType().add("n_words", "long").add("runs", T.ArrayType(RUN)).add("collapsed", "string")
#: Words that cannot be in a run are set aside in so many passes at most; more would only save time.
PASSES = 8


def _lyndon_ends(ranks: np.ndarray) -> np.ndarray:
    """For each suffix but the terminal, the next one that is smaller."""
    rank, ends = ranks.tolist(), [0] * len(ranks)
    for i in range(len(rank) - 2, -1, -1):
        j, own = i + 1, rank[i]
        while rank[j] > own:
            j = ends[j]
        ends[i] = j
    return np.array(ends[:-1])


def maximal_runs(symbols: list[int], repeats: int) -> np.ndarray:
    """Rows of start, length and smallest period of every maximal run of at least ``repeats`` periods, in that order."""
    size = len(symbols)
    ahead, behind = SuffixTree(symbols), SuffixTree(symbols[::-1])
    starts = np.arange(size)
    roots = [np.c_[starts, _lyndon_ends(ranks) - starts] for ranks in (ahead.ranks, ahead.tour(descending=True)[0])]
    start, period = np.unique(np.concatenate(roots), axis=0).T
    start, period = start[short := period * repeats <= size], period[short]
    before = behind.common(size - start, size - start - period)
    length = before + period + ahead.common(start, start + period)
    runs = np.unique(np.c_[start - before, period, length][length >= repeats * period], axis=0)
    return runs[:, [0, 2, 1]]


def _repeating_part(words: list[bytes], least: int, repeats: int) -> np.ndarray:
    """A number for each word, 0 for those that no run can hold.

    A run holds each of its words ``repeats`` times. So words that are rarer
    within their stretch are set aside, and the stretches between them looked
    at again. The first word after each stretch gets a number of its own.
    """
    often = [w for w, n in Counter(words).items() if n >= repeats]
    numbers = dict(zip(often, range(1, len(often) + 1)))
    ids = np.fromiter(map(numbers.get, words, repeat(0)), np.int64, len(words))
    for _ in range(PASSES):
        edges = np.flatnonzero(np.diff(np.r_[False, ids > 0, False].astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        for a, b in zip(starts[ends - starts < least].tolist(), ends[ends - starts < least].tolist()):
            ids[a:b] = 0
        places = np.flatnonzero(ids)
        stretch = np.searchsorted(starts, places, side="right")
        _, which, count = np.unique(stretch * (len(often) + 1) + ids[places], return_inverse=True, return_counts=True)
        rare = places[count[which] < repeats]
        if not len(rare):
            break
        ids[rare] = 0
    after = np.flatnonzero((ids[1:] == 0) & (ids[:-1] > 0)) + 1
    ids[after] = len(often) + 1 + np.arange(len(after))
    return ids


def runs_in(words: list[bytes], least: int = 6, repeats: int = 4) -> np.ndarray:
    """Start, length and smallest period of every maximal run of at least ``least`` words and ``repeats`` periods."""
    ids = _repeating_part(words, least, repeats) if len(words) >= least else np.zeros(0, np.int64)
    places = np.flatnonzero(ids)
    if not len(places):
        return np.zeros((0, 3), np.int64)
    runs = maximal_runs(ids[places].tolist(), repeats)
    runs[:, 0] = places[runs[:, 0]]
    return runs[runs[:, 1] >= least]


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run holds after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def find_runs(text: Column, least: int = 6, repeats: int = 4) -> Column:
    """``n_words``, the periodic ``runs`` in order of start and period, and the text ``collapsed`` to the first period of each.

    Words are separated by ASCII white space and numbered from 0; equal words
    are equal byte for byte. A run is as long as its smallest ``period``
    allows, and has at least ``least`` words and ``repeats`` periods. The
    collapsed text joins the other words by single blanks. A null or empty text
    has no words and collapses to an empty one. The trees take some hundred
    bytes for each word of a repetitive passage.
    """

    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = text.encode("utf-8", "surrogatepass").split() if text else []
            runs = runs_in(words, least, repeats)
            kept = without_repeats(words, runs) if len(runs) else words
            found = [dict(zip(RUN.names, run)) for run in runs.tolist()]
            rows.append((len(words), found, b" ".join(kept).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=FOUND.names)

    return find.asNondeterministic()(text)  # else each use of a field would search once more


def most_periodic(runs: Column) -> Column:
    """The run with the most periods, compared exactly; of equal ones the first. Null without runs."""
    none = F.lit(None).cast(RUN)
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    return F.aggregate(runs, none, lambda best, run: F.when(more(best, run), run).otherwise(best))


def collapse(docs: DataFrame, text: str = "text", least: int = 6, repeats: int = 4) -> DataFrame:
    """The documents with each periodic passage cut down to its first period.

    Texts without such a passage, null ones among them, stay as they are, white
    space included. All other columns stay.
    """
    # Nested, so that no column of the documents can clash with the one added here.
    found = docs.select(F.struct(*docs.columns).alias("doc"), find_runs(F.col(text), least, repeats).alias("found"))
    own = F.col("doc")[text]
    shorter = F.when(F.size("found.runs") > 0, F.col("found.collapsed")).otherwise(own)
    return found.select(F.col("doc").withField(text, shorter).alias("doc")).select("doc.*")
