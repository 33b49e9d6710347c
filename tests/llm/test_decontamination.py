from __future__ import annotations

import hashlib
import random
import re

from mailsieve.llm import decontamination
from tests_prose import prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(text, items, window=10):
    """Every window of every item searched for at every position."""
    words, hit, found = WORD.findall(fold(text)), set(), set()
    for item, body in items:
        own = WORD.findall(fold(body))
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1 if own else 0):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(item)
    ids = sorted(str(i) for i in found if i is not None)
    return len(words), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest()


def case():
    """Repetitive texts over few words, so that matches overlap and nearly match."""
    rng = random.Random(4)
    items = [(i, prose(rng, rng.randrange(8, 40), 4)) for i in range(12)]
    items += [(50, "Only Three, words!"), (51, "w1"), (52, None), (53, "?!"), (50, "another text under one id of ten words or more here"), (None, "null id item of ten words or more than that here now")]
    texts = [prose(rng, rng.randrange(60), 4) for _ in range(150)]
    texts += [f"x {b} y" for _, b in items] + [None, "", "only-three WORDS ONLY three Words", "é w1 É", "w1_w2 " * 3000]
    return items, texts


def test_hits_equal_a_search_for_every_window(spark, run, monkeypatch):
    items, texts = case()
    table = spark.createDataFrame(items, "item_id bigint, text string")
    for block in (1_000_000, 40):  # one automaton, and several merged
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
        rows = run("contaminated_documents", spark, texts, benchmark=table)
        assert len(rows) == len(texts)
        for r in rows:
            want = expected(texts[r["doc_id"]], items)
            assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"]) == want
            assert r["contaminated"] == (want[1] > 0)


def test_passages_are_cut_and_clean_documents_stay(spark, documents):
    item = "one two three four five six seven eight nine ten eleven"
    items = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    rest = " ".join(f"own{i}" for i in range(30))
    docs = documents([f"{rest}. {item.upper()}! {rest}", rest, None, item + " tail"])
    got = {r["doc_id"]: r for r in decontamination.decontaminate(docs, items).collect()}
    assert {k: r["text"] for k, r in got.items()} == {0: f"{rest}. ! {rest}", 1: rest, 2: None}
    assert got[1]["size"] == 7
    none = decontamination.decontaminate(docs, items.limit(0))
    assert none.count() == 4 and decontamination.decontaminate(docs.limit(0), items).count() == 0
