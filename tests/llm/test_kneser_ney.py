from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from mailsieve.llm import kneser_ney
from tests_prose import prose


def tokens(text):
    return (text or "").encode().lower().split() + [None]


def sequences(text, order):
    own = tokens(text)
    padded = ["start"] * (order - 1) + own
    return [tuple(padded[i : i + order]) for i in range(len(own))]


def slow_model(texts, order):
    """The same model in dictionaries, from its definition."""
    counts = {order: Counter(s for t in texts for s in sequences(t, order))}
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(s[1:] for s in counts[k + 1])
    follow = defaultdict(list)
    for k in range(1, order + 1):
        for s, n in counts[k].items():
            follow[s[:-1]].append(n)
    cut = {k: kneser_ney.discounts(np.array([sum(c == i for c in own.values()) for i in range(1, 5)])) for k, own in counts.items()}

    def probability(*words):
        k, seen = len(words), follow[words[:-1]]
        less = probability(*words[1:]) if k > 1 else 1 / (len(counts[1]) + 1)
        if not seen:
            return less
        n = counts[k][words]
        return (max(n - cut[k][min(n, 3)], 0) + sum(cut[k][min(c, 3)] for c in seen) * less) / sum(seen)

    return probability, [w for w, in counts[1]]


def test_scores_equal_the_definition(spark, run, monkeypatch):
    rng = random.Random(8)
    texts = [prose(rng, rng.randrange(80), 60) for _ in range(150)] + [None, "", "The  the\nTHE", "w1 w2 " * 600, "never seen words"]
    learn = [t for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 7 != 2]
    probability, places = slow_model(learn, 3)
    count = Counter(x for t in learn for x in tokens(t))
    size, words = sum(count.values()), len(count)
    for a in (("start", "start"), (b"w1", b"w2"), (b"unheard", b"w1"), (b"w1", b"unheard")):
        assert sum(probability(*a, b) for b in [*places, "unknown"]) == pytest.approx(1)
    for bucket, flush, frequent in ((20_000_000, 2_000_000, 1000), (900, 700, 5)):
        monkeypatch.setattr(kneser_ney, "BUCKET_BYTES", bucket)
        monkeypatch.setattr(kneser_ney, "FLUSH_TOKENS", flush)
        monkeypatch.setattr(kneser_ney, "FREQUENT", frequent)
        rows = run("scored_documents", spark, texts)
        assert len(rows) == len(texts)
        for r in rows:
            own = tokens(texts[r["doc_id"]])
            assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 7 == 2)
            assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(count[x] > 0 for x in own), size)
            assert r["base_score"] == pytest.approx(sum(math.log10((count[x] + 1) / (size + words + 1)) for x in own))
            assert r["score"] == pytest.approx(sum(math.log10(probability(*s)) for s in sequences(texts[r["doc_id"]], 3)))


@pytest.mark.parametrize("order", [2, 4])
def test_other_orders(spark, documents, order):
    rng = random.Random(order)
    texts = [prose(rng, rng.randrange(40), 20) for _ in range(60)]
    docs = documents(texts)
    model = kneser_ney.train(docs["text"], docs, order)
    probability, _ = slow_model(texts, order)
    for r in docs.select("text", kneser_ney.score(spark, docs["text"], model)["score"].alias("score")).collect():
        assert r["score"] == pytest.approx(sum(math.log10(probability(*s)) for s in sequences(r["text"], order)))


def test_longer_phrases_count(spark, documents):
    """Both texts have only known pairs, but one has no known phrase of three words."""
    docs = documents(["a b c", "d b e"] * 20)
    model = kneser_ney.train(docs["text"], docs)
    asked = documents(["a b c", "a b e"])
    usual, odd = [r[0] for r in asked.orderBy("doc_id").select(kneser_ney.score(spark, asked["text"], model)["score"]).collect()]
    assert usual > odd + 0.5


def test_many_words_after_the_same_ones(spark, run):
    """Every text starts with a word of its own, and each of these counts for itself."""
    texts = [f"Word{i}" for i in range(30_000)]
    learn = [i for i in range(len(texts)) if zlib.crc32(str(i).encode()) % 7 != 2]
    size, words = 2 * len(learn), len(learn) + 1
    known = math.log10(2 / (size + words + 1)) + math.log10((len(learn) + 1) / (size + words + 1))
    rows = [r for r in run("scored_documents", spark, texts) if not r["held_out"]]
    assert len(rows) == len(learn)
    assert {r["n_known"] for r in rows} == {2}
    assert [r["base_score"] for r in rows] == pytest.approx([known] * len(rows), rel=1e-9)


def test_without_training_text(spark, run):
    assert run("scored_documents", spark, []) == []
