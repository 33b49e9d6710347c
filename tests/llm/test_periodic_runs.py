from __future__ import annotations

import random

from mailsieve.llm import periodic_runs


def slow_runs(words, least, repeats):
    """Every period tried at every place; a period that a shorter one explains is left out."""
    runs = []
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if len(run) >= max(least, repeats * period) and not smaller:
                runs.append((start, len(run), period))
            start = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def looping(rng):
    words = [str(rng.randrange(rng.choice([2, 9]))) for _ in range(rng.randrange(50))]
    for _ in range(rng.randrange(3)):
        start, period = rng.randrange(len(words) + 1), rng.randrange(1, 7)
        end = start + rng.randrange(40)
        words = words[:start] + (words[start : start + period] * 40)[: end - start] + words[end:]
    return words


def test_runs_equal_those_of_every_period():
    rng = random.Random(5)
    for _ in range(3000):
        words, least, repeats = looping(rng), rng.choice([1, 6]), rng.choice([2, 3, 4])
        got = periodic_runs.runs_in([w.encode() for w in words], least, repeats)
        assert list(map(tuple, got.tolist())) == slow_runs(words, least, repeats)


def test_texts_are_collapsed_to_one_period(spark, documents):
    rng = random.Random(6)
    texts = [" ".join(looping(rng)) for _ in range(200)]
    texts += [None, "", " \n ", "go " * 5, "Go go " * 4 + "é", "no loop\n in  here", "la " * 60_000, "a b c " * 9 + "x"]
    found = documents(texts).select("doc_id", periodic_runs.find_runs("text").alias("f"), "size")
    rows = {r["doc_id"]: r for r in found.withColumn("top", periodic_runs.most_periodic(found["f.runs"])).collect()}
    for i, text in enumerate(texts):
        words, f = (text or "").split(), rows[i]["f"]
        runs = [tuple(r) for r in f["runs"]]
        assert f["n_words"] == len(words)
        if len(words) < 1000:
            assert runs == slow_runs(words, 6, 4)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert f["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert rows[i]["top"] == (max(f["runs"], key=lambda r: r["length"] / r["period"]) if runs else None)
    assert [tuple(r) for r in rows[len(texts) - 2]["f"]["runs"]] == [(0, 60_000, 1)]


def test_other_texts_and_columns_stay(spark, documents):
    docs = documents(["one\n two", None, "go  on " * 7 + "now", "go  on " * 7 + "now"])
    got = sorted(periodic_runs.collapse(docs).collect())
    assert [r["text"] for r in got] == ["one\n two", None, "go on now", "go on now"]
    assert got[0].asDict() | {"text": None} == docs.first().asDict() | {"text": None}
    assert periodic_runs.collapse(docs.limit(0)).count() == 0
