from __future__ import annotations

import random

import pytest
import xxhash

from mailsieve.llm import simhash
from mailsieve.llm.components import connected_components
from tests_prose import prose


def slow_fingerprint(text, size=4):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, radius):
    """Components over all pairs."""
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def edited(rng, text, changes):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(99)}"
    return " ".join(words)


def test_groups_equal_all_pairs(spark, run):
    rng = random.Random(3)
    bases = [prose(rng, 300) for _ in range(12)]
    texts = [edited(rng, b, rng.randrange(4)) for b in bases for _ in range(12)]
    texts += [None, "", " \n", "one two", "One  TWO", "a b c d", prose(rng, 70_000), bases[0].upper()]
    rows = {r["doc_id"]: r for r in run("near_duplicate_documents", spark, texts)}
    prints = [slow_fingerprint(t) for t in texts]
    assert [rows[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    want = groups(prints, 4)
    assert len(set(want)) < 0.7 * len(texts)
    assert [rows[i]["component_id"] for i in range(len(texts))] == want
    assert run("near_duplicate_documents", spark, []) == []


@pytest.mark.parametrize("bucket", [1_000_000, 9_000, 200])
@pytest.mark.parametrize("radius", [3, 4])
def test_links_join_what_all_pairs_join(spark, monkeypatch, bucket, radius):
    """Pairs 1 to 6 bits apart and a dense cluster, over one bucket, over many, and with crowded buckets to split."""
    monkeypatch.setattr(simhash, "BUCKET_VARIANTS", bucket)
    rng = random.Random(9)
    changed = lambda a, n: a ^ sum(1 << bit for bit in rng.sample(range(64), n))
    prints = []
    for distance in list(range(1, 7)) * 4:
        prints.append(rng.getrandbits(64))
        prints.append(changed(prints[-1], distance))
    center = rng.getrandbits(64)
    prints += sorted({changed(center, rng.randrange(5)) for _ in range(40)})
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    table = spark.createDataFrame([(signed(p),) for p in prints], "bits bigint")
    links = [tuple(r) for r in simhash.link_fingerprints(table, radius).collect()]
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= radius for a, b in links)
    place = {signed(p): i for i, p in enumerate(prints)}
    root = list(range(len(prints)))
    for a, b in links:
        low, high = sorted((root[place[a]], root[place[b]]))
        root = [low if r == high else r for r in root]
    assert root == groups(prints, radius)


def test_one_document_of_each_group_stays(spark, documents):
    docs = documents(["a b c d e", "a b c d e", None, "", "other words that stand alone"])
    assert sorted(r["doc_id"] for r in simhash.keep_representatives(docs).collect()) == [0, 2, 4]


def test_rows_with_repeated_or_missing_keys(spark):
    one, two, three = "first text of some words", "quite another one stands here", "a third with no key"
    rows = [(1, one), (5, one), (5, two), (5, two), (None, three), (None, three), (None, two)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [tuple(r) for r in simhash.keep_representatives(docs).collect()]
    assert sorted(kept, key=str) == [(1, one), (5, two), (None, three)]


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 200), (200, 100), (7, 7), (300, 300)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 200: 100}
