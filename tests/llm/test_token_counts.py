from __future__ import annotations

import os
import random

import pytest

from mailsieve.llm import token_counts
from tests_prose import prose


@pytest.fixture(scope="module")
def ranks():
    return token_counts.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_counts_follow_every_edit(ranks):
    count = token_counts.Counter(ranks)
    rng = random.Random(3)
    inserts = ["", " ", "\n\n", "x", " word", "word ", "it's 12 é😀", "   ", "a\x1c", "\x1f\x1eb", prose(rng, 900)]
    for start in ["", "a", "  \n ", "no_blank" * 300, prose(rng, 2000), "a  b\t\tc\n\n" * 200]:
        text, tree = start, token_counts.TokenTree.build(start, count)
        assert tree.tokens[1] == count(text)
        for _ in range(60):
            a = rng.randrange(len(text) + 2)
            b = a + rng.choice([0, 1, 5, 40, 700])
            insert = rng.choice(inserts)
            want = text[:a] + insert + text[b:]
            text, tree, _ = token_counts.apply_edit(text, tree, a, b, insert, count)
            assert text == want and tree.chars[1] == len(text) and tree.tokens[1] == count(text)


def test_only_the_touched_region_is_encoded(ranks):
    count = token_counts.Counter(ranks)
    text = prose(random.Random(1), 50_000)
    tree = token_counts.TokenTree.build(text, count)
    _, _, encoded = token_counts.apply_edit(text, tree, 100_000, 100_003, "new", count)
    assert encoded < 4 * token_counts.LEAF_CHARS


def test_columns(spark, ranks):
    from pyspark.sql import functions as F

    rows = [("one two three", [(4, 7, "2")]), (None, [(0, 0, "new text")]), ("same", None), ("", [(5, 9, None)])]
    df = spark.createDataFrame(rows, f"text string, edits {token_counts.EDITS}")
    df = df.withColumn("tree", token_counts.count_tokens(spark, F.col("text"), ranks))
    got = df.select(token_counts.recount(spark, F.col("text"), F.col("tree"), F.col("edits"), ranks).alias("r")).select("r.*").collect()
    count = token_counts.Counter(ranks)
    assert [r["text"] for r in got] == ["one 2 three", "new text", "same", ""]
    assert [r["tree"]["tokens"][1] for r in got] == [count(r["text"]) for r in got]
