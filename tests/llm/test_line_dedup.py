from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from mailsieve.llm import cuckoo, line_dedup


def keys(text):
    strip = lambda line: line.strip(" \t\n\v\f\r")
    return ["".join(c.lower() if c < "\x7f" else c for c in strip(line)) for line in (text or "").split("\n")]


def kept(text, counts, least):
    return [line for line, key in zip((text or "").split("\n"), keys(text)) if not (key and counts[key] >= least)]


def held(texts):
    return Counter(key for t in texts for key in set(keys(t)))


def made(rng, count):
    """Texts that share some lines in other spellings and with other white space."""
    shared = [f"Shared line {i} É" for i in range(12)]
    line = lambda: rng.choice([rng.choice(shared), rng.choice(shared).upper().replace("É", "é"), f"\t{rng.choice(shared)} ", "", f"own {rng.random()}"])
    return ["\n".join(line() for _ in range(rng.randrange(1, 7))) for _ in range(count)]


def odd():
    return [None, "", "\n", " \n\t\n", " Shared line 1 É", "same\nsame\nsame", "\n".join(["Shared line 1 É"] * 3000), "x" * 300_000]


def test_widespread_lines_go(spark, run):
    texts = made(random.Random(2), 60) + odd() + ["license line"] * 10 + ["nine times"] * 9
    counts, rows = held(texts), run("deduplicated_lines", spark, texts)
    assert len(rows) == len(texts) and max(counts.values()) > 10
    for r in rows:
        text = texts[r["doc_id"]]
        lines = kept(text, counts, 10)
        want = (len((text or "").split("\n")), hashlib.sha256("\n".join(lines).encode()).hexdigest())
        assert (r["n_lines"], r["kept_sha256"]) == want and r["n_lines"] - r["n_dropped"] == len(lines)
    assert run("deduplicated_lines", spark, []) == []


@pytest.mark.parametrize("sent", [line_dedup.SENT_BYTES, 0])
def test_deleted_documents_no_longer_count(spark, documents, monkeypatch, tmp_path, sent):
    """Whatever is added and deleted, lines are judged by the documents that are left; with filters and with joins."""
    monkeypatch.setattr(line_dedup, "SENT_BYTES", sent)
    rng = random.Random(3)
    batches = [made(rng, 40) + odd(), made(rng, 40), [f"batch {i % 50}" for i in range(300)]]
    index = line_dedup.create(spark, widespread=5, shard_bits=1)
    steps = [(line_dedup.add, 0), (line_dedup.add, 1), (line_dedup.delete, 0), (line_dedup.add, 2), (line_dedup.delete, 1)]
    inside = []
    for number, (step, i) in enumerate(steps):
        index = step(index, documents(batches[i]))
        inside = [*inside, i] if step is line_dedup.add else [k for k in inside if k != i]
        line_dedup.save(index, f"{tmp_path}/{number}")
        index = line_dedup.load(spark, f"{tmp_path}/{number}")
        texts = [t for k in inside for t in batches[k]]
        counts = held(texts)
        got = line_dedup.drop_widespread_lines(documents(texts), index).collect()
        assert len(got) == len(texts)
        for r in got:
            want = kept(texts[r["doc_id"]], counts, 5)
            assert r["cleaned"]["text"] == (None if texts[r["doc_id"]] is None else "\n".join(want))
    with pytest.raises(ValueError, match="not counted"):
        line_dedup.delete(index, documents(["never added"]))


def test_filters_hold_what_entered_and_has_not_left():
    rng = np.random.default_rng(1)
    digests = np.unique(rng.integers(-(2**63), 2**63, (6000, 2)), axis=0)
    slots = cuckoo.changed(cuckoo.sized(4000), digests[:0], digests[:4000])
    slots = cuckoo.changed(slots, digests[:1000], digests[4000:5000])
    found = cuckoo.FilterSet({0: slots}, 0).holds(digests)
    assert not found[:1000].any() and found[1000:5000].all() and not found[5000:].any()
