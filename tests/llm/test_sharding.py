from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np

from mailsieve.llm.sharding import jump_hash, shard_documents


def jump_reference(key: int, shards: int) -> int:
    """The published loop, one key at a time, in Python integers."""
    shard, jump = -1, 0
    while jump < shards:
        shard = jump
        key = (key * 2862933555777941757 + 1) % 2**64
        jump = int((shard + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return shard


def test_jump_hash_equals_the_loop_and_moves_only_to_the_new_shard():
    keys = np.random.default_rng(1).integers(0, 2**64, 4000, dtype=np.uint64)
    before = None
    for shards in (1, 2, 3, 8, 9, 10):
        got = jump_hash(keys, shards)
        assert got.tolist() == [jump_reference(int(k), shards) for k in keys]
        assert np.bincount(got, minlength=shards).min() > 0.8 * len(keys) / shards
        if before is not None and shards in (2, 3, 9, 10):
            assert set(got[got != before]) <= {shards - 1}
        before = got


def test_places_are_gapless_and_sizes_count_bytes(spark, run):
    texts = ["", None, "é" * 3, "same", "same", "x" * 200_000] + [f"text {i}" for i in range(200)]
    rows = run("sharded_documents", spark, texts)
    assert len(rows) == len(texts)
    slots = defaultdict(list)
    for r in rows:
        body = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(body) + 1, zlib.crc32(body))
        assert r["grown_shard"] in (r["shard"], 8)
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert rows and {r["doc_id"]: r for r in rows} == {r["doc_id"]: r for r in run("sharded_documents", spark, texts)}


def test_empty_table_and_null_keys(spark, run, documents):
    assert run("sharded_documents", spark, []) == []
    keyless = spark.createDataFrame([(None, "a"), (None, "b")], "doc_id bigint, text string")
    assert len({r["shard"] for r in shard_documents(keyless, 8).collect()}) == 1
