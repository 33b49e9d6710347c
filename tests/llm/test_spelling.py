from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mailsieve.llm import spelling


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def slow_groups(counts, ratio=10):
    """Form and root of every word, by comparing all pairs."""
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    root = {}
    for w in counts:
        root[w] = w
        while form[root[w]]:
            root[w] = form[root[w]]
    return {w: (counts[w], len(near[w]), form[w], counts.get(form[w]), root[w]) for w in counts}


@pytest.mark.parametrize("bucket", [50_000, 100])
def test_groups_equal_all_pairs(spark, monkeypatch, bucket):
    """Dense short words, letters outside the basic plane, and very long words."""
    monkeypatch.setattr(spelling, "BUCKET_WORDS", bucket)
    rng = random.Random(8)
    words = {"".join(rng.choice("abé\U0001f600") for _ in range(rng.randrange(1, 7))) for _ in range(700)}
    words |= {"x" * 2999, "x" * 3000, "x" * 1500 + "y" + "x" * 1500, "x" * 3001}
    counts = {w: rng.choice([2, 3, 25, 40, 300, 5000]) for w in sorted(words)}
    table = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    rows = [tuple(r) for r in spelling.group_variants(table).select("word", "n", "n_near", "form", "form_n", "root").collect()]
    want = slow_groups(counts)
    assert len({r[4] for r in want.values()}) < len(words) - 100
    assert len(rows) == len(words) and {r[0]: r[1:] for r in rows} == want


def test_words_are_counted_over_all_rows(spark, documents):
    texts = ["Überfluß überfluß ÜBERFLUSS letters, LETTERS; let-ters", None, "", "12 lettersé letters\nabcdefgh", "abcdefg×h " * 3]
    texts += ["word" * 50_000] * 2
    folded = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    want = Counter(w for t in folded for w in re.findall("[a-zÀ-ÿ]+", t) if len(w) >= 7)
    got = spelling.count_words(documents(texts), spelling.letter_runs(F.col("text")))
    assert {r["word"]: r["n"] for r in got.collect()} == {w: n for w, n in want.items() if n > 1}


def test_empty_vocabulary(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n bigint")).collect() == []
