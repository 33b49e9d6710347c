"""Group spelling variants: words one edit apart, found over a reduced alphabet.

Letters are hashed to a few symbols. Every word makes the full one-edit
neighbourhood of its reduced form, which is small because there are few symbols
to put in, and meets the reduced words in it; those are then compared letter by
letter. Two words one edit apart share their beginning or their end, so words
travel under their halves, and neighbourhoods are made where they arrive.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsieve.session import materialize

SYMBOLS = 8
BUCKET_WORDS = 50_000  # words that arrive in one bucket, on average
BLOCK = 1 << 21  # neighbours made at a time
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)


def letter_runs(text: Column) -> Column:
    """Runs of Latin letters (code points up to U+00FF), with A-Z in lower case. A null text has none."""
    folded = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(F.regexp_extract_all(folded, F.lit("[a-zÀ-ÿ]+"), F.lit(0)), F.array().cast("array<string>"))


def count_words(docs: DataFrame, words: Column, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """``word`` and ``n``, its occurrences over all rows, for words that are long and frequent enough."""
    long = F.filter(words, lambda w: F.char_length(w) >= least_length)
    # One null more, which is then left out: an exploded array without it is computed once for each element.
    each = docs.select(F.explode(F.concat(long, F.array(F.lit(None).cast("string")))).alias("word")).filter("word is not null")
    return each.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count)


def _codes(words: np.ndarray, length: int) -> np.ndarray:
    """Code points of words of one length, a row for each."""
    return words.astype(f"U{length}").view(np.uint32).reshape(len(words), length)


def _reduced(codes: np.ndarray) -> np.ndarray:
    """Symbols 1 to SYMBOLS in place of code points."""
    return (codes * np.uint64(_BASE) >> np.uint64(40)) % np.uint64(SYMBOLS) + np.uint64(1)


def _powers(count: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(count, _BASE, np.uint64)])


def _hashes(symbols: np.ndarray) -> np.ndarray:
    return (symbols * _powers(symbols.shape[1])[:-1]).sum(axis=1, dtype=np.uint64)


def _neighbourhood(symbols: np.ndarray, length: int, places: slice) -> np.ndarray:
    """Hashes of all forms of ``length`` that the reduced words get by an edit at some places; unchanged ones included."""
    own, power = symbols.shape[1], _powers(symbols.shape[1] + 1)
    before = np.c_[np.zeros(len(symbols), np.uint64), np.cumsum(symbols * power[:own], axis=1, dtype=np.uint64)]
    whole, at = before[:, -1:], np.arange(own + 1)[places]
    if length < own:
        return before[:, at] + (whole - before[:, at + 1]) * np.uint64(_BACK)
    put = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    if length > own:
        made = (before[:, at] + (whole - before[:, at]) * np.uint64(_BASE))[:, :, None] + put * power[at][:, None]
    else:
        other = (symbols[:, at, None] + put[:-1] - np.uint64(1)) % np.uint64(SYMBOLS) + np.uint64(1)
        made = whole[:, :, None] + (other - symbols[:, at, None]) * power[at][:, None]
    made = made.reshape(len(symbols), -1)
    return np.c_[whole, made] if length == own else made


def _one_edit(a: np.ndarray, b: np.ndarray, half: int, at_end: bool) -> np.ndarray:
    """Which rows of code points differ by exactly one edit, made after the first ``half`` letters of ``b`` or within them."""
    short, long = (a, b) if a.shape[1] <= b.shape[1] else (b, a)
    common = np.cumprod(short == long[:, : short.shape[1]], axis=1).sum(axis=1)
    shifted = np.cumprod((short == long[:, long.shape[1] - short.shape[1] :])[:, ::-1], axis=1).sum(axis=1)
    one = common + shifted >= long.shape[1] - 1
    if a.shape[1] == b.shape[1]:
        one &= common < a.shape[1]
    return one & ((common >= half) == at_end)


def _meet(pdf: pd.DataFrame) -> pd.DataFrame:
    """Pairs of near words in a bucket: ``word`` with each ``near`` one."""
    found = [pd.DataFrame({"word": [], "near": [], "near_n": []}).astype({"near_n": "int64"})]
    for (length, at_end), sent in pdf.groupby(["length", "at_end"]):
        words, counts = sent["word"].to_numpy(object), sent["n"].to_numpy()
        sizes = sent["size"].to_numpy()
        own = np.flatnonzero(sizes == length)
        if not len(own):
            continue
        targets = _codes(words[own], length)
        hashes = _hashes(_reduced(targets))
        order = np.argsort(hashes)
        own, targets, hashes = own[order], targets[order], hashes[order]
        seen = np.zeros(1 << 20, bool)
        seen[hashes >> np.uint64(44)] = True
        half = length // 2
        for size in np.unique(sizes).tolist():
            mine = np.flatnonzero(sizes == size)
            codes = _codes(words[mine], size)
            places = slice(half, max(size, length)) if at_end else slice(0, half)
            step = max(1, BLOCK // (SYMBOLS * (length + 1)))
            for i in range(0, len(mine), step):
                made = _neighbourhood(_reduced(codes[i : i + step]), length, places)
                row, column = np.nonzero(seen[made >> np.uint64(44)])
                made = made[row, column]
                first, last = np.searchsorted(hashes, made), np.searchsorted(hashes, made, side="right")
                met = last - first
                source = np.repeat(row, met)
                target = np.arange(len(source)) - np.repeat(np.cumsum(met) - met - first, met)
                source, target = np.divmod(np.unique(source * len(own) + target), len(own))
                near = _one_edit(codes[i + source], targets[target], half, at_end)
                source, target = mine[i + source[near]], own[target[near]]
                found.append(pd.DataFrame({"word": words[source], "near": words[target], "near_n": counts[target]}))
    return pd.concat(found)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for any two words that differ by one inserted, deleted or replaced code point.

    ``vocabulary`` is a stored table with distinct non-empty words in ``word``
    and their counts in ``n``. Each pair comes in both directions, once.
    """
    size = F.char_length("word")
    buckets = 1 + vocabulary.count() * 6 // BUCKET_WORDS
    # For each length that a near word may have: the letters that both share if they differ behind, or else within, its first half.
    lengths = F.explode(F.sequence(size - 1, size + 1)).alias("length")
    sides = vocabulary.select("word", "n", size.alias("size"), lengths).withColumn("at_end", F.explode(F.array(F.lit(True), F.lit(False))))
    half = F.floor(F.col("length") / 2).cast("int")
    rest = F.col("length") - half
    shared = F.when(F.col("at_end"), F.substring("word", F.lit(1), half)).otherwise(
        F.substring("word", F.col("size") - rest + 1, rest)
    )
    sent = sides.filter("length > 0").withColumn("bucket", F.pmod(F.xxhash64("length", "at_end", shared), F.lit(buckets)))
    return sent.groupBy("bucket").applyInPandas(_meet, "word string, near string, near_n bigint")


def group_variants(vocabulary: DataFrame, ratio: int = 10) -> DataFrame:
    """The vocabulary with ``n_near``, ``form``, ``form_n`` and ``root`` for every word.

    A word's ``form`` is its near word of largest count (of equals the first in
    code-point order), if that is at least ``ratio`` times the word's own
    count, else null. ``root`` is where the forms lead to in the end, or the
    word itself. Counts rise by the ratio with each step, so there are few.
    """
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    strong = -F.col("best.n") >= ratio * F.col("n")
    formed = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(strong, F.col("best.word")).alias("form"), F.when(strong, -F.col("best.n")).alias("form_n"),
    )
    formed = materialize(formed, "forms")
    steps = formed.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        on = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = materialize(steps.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        steps = further.drop("next")
        if further.filter("next is not null").isEmpty():
            break
    return formed.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))
