"""Benchmark decontamination: find and cut passages that repeat test items.

The normalised items go into a generalised suffix automaton. Tasks stream the
words of each text through it, tracking the longest run that also occurs in an
item, and report every run of at least ``window`` words.
"""

from __future__ import annotations

import pickle
import re
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsieve.llm.shared_files import NewFile, check_shared, locate
from mailsieve.llm.suffix_automaton import SuffixAutomaton
from mailsieve.session import scratch_path

#: Item words for which one automaton is built; larger benchmarks take several, one after the other.
BLOCK_WORDS = 500_000
PAIR_BITS = 22
SPANS = T.ArrayType(T.StructType().add("first", "long").add("last", "long"))
FOUND = T.StructType().add("n_words", "long").add("spans", SPANS).add("items", T.ArrayType(T.StringType()))

# Lower-cases A-Z and blanks every other ASCII character that is neither letter nor digit.
_FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters; none for null."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split() if text else []


class ItemIndex:
    """The automaton of a block of items, with a quick test for passages worth streaming through it."""

    def __init__(self, items: dict, window: int):
        self.ids: dict[bytes, int] = {}
        coded = {k: [self.ids.setdefault(w, len(self.ids)) for w in words] for k, words in items.items()}
        self.automaton = SuffixAutomaton(window).build(coded)
        self.shortest = min((min(window, len(w)) for w in coded.values() if w), default=window)
        self.pairs = np.zeros(1 << PAIR_BITS, dtype=bool)
        for words in coded.values():
            self.pairs[self._slot(np.array(words[:-1], np.int64), np.array(words[1:], np.int64))] = True

    @staticmethod
    def _slot(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return (first * 1_000_003 + second) & ((1 << PAIR_BITS) - 1)

    def passages(self, ids: np.ndarray):
        """Stretches in which each pair of neighbours may occur in an item, long enough to hold a window."""
        known = ids >= 0
        if self.shortest > 1:
            near = known[:-1] & known[1:]
            near[near] = self.pairs[self._slot(ids[:-1][near], ids[1:][near])]
            edges = np.flatnonzero(np.diff(np.r_[False, near, False].astype(np.int8)))
            starts, ends = edges[::2], edges[1::2] + 1
        else:
            edges = np.flatnonzero(np.diff(np.r_[False, known, False].astype(np.int8)))
            starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= self.shortest
        return zip(starts[long].tolist(), ends[long].tolist())

    def scan(self, text: str | None) -> tuple[int, list, set]:
        """Number of words, hit word spans (first, end exclusive; merged) and the items found."""
        words = words_of(text)
        ids = np.fromiter(map(self.ids.get, words, [-1] * len(words)), np.int64, len(words))
        spans, found = [], set()
        for start, end in self.passages(ids):
            state = matched = 0
            for at, word in enumerate(ids[start:end].tolist(), start + 1):
                state, matched = self.automaton.step(state, matched, word)
                if matched >= self.shortest:
                    for length, items in self.automaton.windows(state, matched):
                        spans.append((at - length, at))
                        found |= items
        return len(words), merged(spans), found


def merged(spans: list) -> list:
    """Overlapping or touching spans joined, in order."""
    out: list = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _blocks(items: DataFrame, item_id: str, text: str):
    """Items as id -> words, in blocks of about BLOCK_WORDS words. Equal ids with other texts get a key each."""
    block, held = {}, 0
    for r in items.select(F.col(item_id).cast("string").alias("id"), F.col(text).alias("text")).toLocalIterator():
        if words := words_of(r["text"]):
            block[(r["id"], len(block))] = words
            held += len(words)
        if held >= BLOCK_WORDS:
            yield block
            block, held = {}, 0
    if block:
        yield block


def find_items(text: Column, items: DataFrame, item_id: str = "item_id", item_text: str = "text", window: int = 10) -> Column:
    """What of each text occurs in the items: ``n_words``, hit word ``spans`` and the ids of the ``items`` found.

    A window is ``window`` consecutive words of an item; a shorter item is one
    window. Items without words match nothing, and a null text has no words.
    Rows that repeat an item id count as one item; a null id is reported as no
    item, but its passages count as hit. Each automaton holds a bounded block
    of items. A single one is sent to the tasks; several are stored, and a task
    loads one after the other for each batch of texts, so its memory doesn't
    grow with the items.
    """
    spark = items.sparkSession
    blocks = _blocks(items, item_id, item_text)
    first, second = next(blocks, {}), next(blocks, None)
    if second is None:
        index = spark.sparkContext.broadcast(ItemIndex(first, window))
        return _scanner(lambda: [index.value])(text)
    folder = check_shared(scratch_path(spark, "items"))
    stored = []
    for number, block in enumerate(chain([first, second], blocks)):
        stored.append(f"{folder}/{number}")
        with NewFile(stored[-1], 0) as file:
            file.write(pickle.dumps(ItemIndex(block, window)))
    return _scanner(lambda: map(_loaded, stored))(text)


def _loaded(uri: str) -> ItemIndex:
    files, path = locate(uri)
    with files.open_input_stream(path) as file:
        return pickle.loads(file.read())


def _scanner(indexes):
    """Scans texts with all that ``indexes`` gives, one after the other."""

    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series) -> pd.DataFrame:
        found: list = [(0, [], set())] * len(texts)
        for index in indexes():
            for i, text in enumerate(texts):
                n, spans, items = index.scan(text)
                found[i] = (n, merged(found[i][1] + spans) if found[i][1] else spans, found[i][2] | {item for item, _ in items})
        rows = [(n, [{"first": a, "last": b} for a, b in spans], sorted(items - {None})) for n, spans, items in found]
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return scan.asNondeterministic()  # else a filter on the result would scan every text once more


def hit_words(found: Column) -> Column:
    """Number of words inside the spans of ``find_items``."""
    return F.aggregate(found["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"])


@F.pandas_udf(T.StringType())
def cut_spans(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """The texts without the given word spans; a span's separators inside go with it."""

    def cut(text, gone):
        if text is None or not len(gone):
            return text
        places = [m.span() for m in _WORD.finditer(text)]
        kept, at = [], 0
        for s in gone:
            kept.append(text[at : places[s["first"]][0]])
            at = places[s["last"] - 1][1]
        return "".join([*kept, text[at:]])

    return pd.Series([cut(t, s) for t, s in zip(texts, spans)], dtype=object)


def decontaminate(docs: DataFrame, items: DataFrame, text: str = "text", window: int = 10, max_share: float = 0.5) -> DataFrame:
    """Documents without the passages of ``find_items``; those hit in over ``max_share`` of their words go altogether.

    Clean documents, null texts among them, come back unchanged; so do all
    columns but the text.
    """
    # Nested, so that no column of the documents can clash with the one added here.
    scanned = docs.select(F.struct(*docs.columns).alias("doc"), find_items(F.col(text), items, window=window).alias("found"))
    own, hit = F.col("doc")[text], hit_words(F.col("found"))
    cleaned = F.when(hit > 0, cut_spans(own, F.col("found.spans"))).otherwise(own)
    few = scanned.filter(hit <= max_share * F.col("found.n_words"))
    return few.select(F.col("doc").withField(text, cleaned).alias("doc")).select("doc.*")
