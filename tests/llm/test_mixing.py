from __future__ import annotations

import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from mailsieve.llm.mixing import apply_mix, capped_targets, plan_mix, route, word_count
from mailsieve.llm.ordering import running_totals
from tests_prose import prose


def test_targets_are_capped_and_reshared():
    got = capped_targets({"a": 100, "b": 100, "c": 10}, {"a": 1, "b": 2, "c": 3}, 3)
    assert got == {"a": 60.0, "b": 120.0, "c": 30.0}
    assert capped_targets({"a": 0}, {"a": 1}, 3) == {"a": 0.0}


def test_route_meets_quotas_at_least_cost():
    """Against every possible flow of a small overlapping case."""
    capacity, members = [2, 2, 1], [["a"], ["a", "b"], ["b"]]
    quotas = {"a": 5, "b": 4}

    def cost(taken):
        return sum(sum(min(n, max(0, t - k * n)) * (k + 1) for k in range(3)) for t, n in zip(taken, capacity))

    flow = route(capacity, members, quotas, 3)
    for s, quota in quotas.items():
        assert sum(f.get(s, 0) for f in flow) == quota
    best = min(
        cost([x, y + z, w])
        for x, y, z, w in product(range(7), range(7), range(7), range(4))
        if x + y == 5 and z + w == 4 and x <= 6 and y + z <= 6 and w <= 3
    )
    assert cost([sum(f.values()) for f in flow]) == best


def test_route_reroutes_through_a_shared_pattern():
    flow = route([10, 10], [["a", "b"], ["a"]], {"a": 10, "b": 10}, 1)
    assert flow == [{"a": 0, "b": 10}, {"a": 10}]


def test_running_totals_equal_a_window(spark):
    rng = random.Random(5)
    rows = [(rng.choice([1, 1, 1, 2, 3]), i, rng.randrange(50)) for i in range(500)]
    df = spark.createDataFrame(rows, "g bigint, i bigint, w bigint")
    got = {r["i"]: r["before"] for r in running_totals(df, "g", ["i"], "w").collect()}
    sums = defaultdict(int)
    for g, i, w in sorted(rows):
        assert got[i] == sums[g]
        sums[g] += w


def test_mix_comes_near_every_target(spark, run):
    rng = random.Random(2)
    sources = ["s1"] * 200 + ["s2"] * 60 + ["s3"] * 10 + [None] * 30
    docs = [(prose(rng, rng.randrange(1, 60)), s) for s in sources] + [(None, "s1"), ("", "s2"), (" \n", None)]
    rows = run("mixed_documents", spark, docs)
    assert len(rows) == len(docs)
    taken, info = defaultdict(int), {}
    for r in rows:
        assert r["size"] == len((docs[r["doc_id"]][0] or "").split())
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        info[r["source"]] = (r["source_size"], r["target"])
    for source, (size, target) in info.items():
        assert size == sum(r["size"] for r in rows if r["source"] == source)
        assert taken[source] == pytest.approx(target, abs=15)
    assert sum(t for _, t in info.values()) == pytest.approx(sum(r["size"] for r in rows))
    again = run("mixed_documents", spark, docs)
    assert {r["doc_id"]: r["taken"] for r in rows} == {r["doc_id"]: r["taken"] for r in again}
    assert run("mixed_documents", spark, []) == []


def test_a_very_long_document_does_not_end_the_selection(spark):
    """Whatever the order, the source comes near its target although one document alone exceeds it."""
    rng = random.Random(4)
    sizes = [rng.randrange(10, 90) for _ in range(200)] + [30_000]
    rows = [(i, [s], n) for i, (s, n) in enumerate([("a", n) for n in sizes] + [("b", 100)] * 500)]
    sized = spark.createDataFrame(rows, "doc_id bigint, sources array<string>, size bigint").cache()
    for seed in range(2):
        patterns, sources = plan_mix(sized, lambda names: [1, 9], max_repeats=1, seed=seed)
        mixed = apply_mix(sized, sized["sources"], sized["size"], patterns, seed=seed).collect()
        target = {r["source"]: r["target"] for r in sources.collect()}
        for s in ("a", "b"):
            assert sum(r["size"] * r["copies"] for r in mixed if r["sources"] == [s]) == pytest.approx(target[s], rel=0.01)


def test_columns_called_copies_and_documents_without_words(spark, documents):
    docs = documents([("some words here", "a"), ("", "a"), (None, "b"), ("few", "b")]).withColumn("copies", F.lit("own"))
    size = word_count(F.col("text"))
    sized = docs.select("doc_id", F.array("source").alias("sources"), size.alias("size")).cache()
    patterns, _ = plan_mix(sized, lambda names: [3, 1])
    with pytest.raises(ValueError, match="copies"):
        apply_mix(docs, F.array("source"), size, patterns)
    rows = apply_mix(docs, F.array("source"), size, patterns, out="taken").collect()
    assert {r["doc_id"]: r["taken"] > 0 for r in rows} == {0: True, 1: False, 2: False, 3: True}
    assert all(r["copies"] == "own" for r in rows)
