from __future__ import annotations

import random
import zlib

import numpy as np

from mailsieve.llm import language_id

# Invented languages for the tests: words of their own letters, and some that both use.
LETTERS = {"aa": "abdegino", "bb": "klmprstu", "cc": "aeioxyzw"}


def sentence(rng, lang, words):
    return " ".join("".join(rng.choice(LETTERS[lang]) for _ in range(rng.randrange(2, 9))) for _ in range(words)).capitalize() + "."


def test_held_out_accuracy_and_odd_texts(spark, tmp_path):
    from mailsieve.llm.queries import document_languages

    rng = random.Random(1)
    langs = [rng.choice(["aa", "aa", "aa", "bb", "cc"]) for _ in range(400)]
    rows = [(i, sentence(rng, s, rng.randrange(3, 60)), s if i % 9 else None) for i, s in enumerate(langs)]
    rows += [(400, None, "aa"), (401, "", "bb"), (402, "12 34 !?", "bb"), (403, sentence(rng, "bb", 300_000), None)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in document_languages(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in got.items())
    assert [got[i]["lang_pred"] for i in range(400, 404)] == ["und", "und", "und", "bb"]
    unseen = [i for i in range(400) if got[i]["held_out"]]
    right = [got[i]["lang_pred"] == langs[i] for i in unseen]
    assert np.mean(right) > 0.95
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_penalty_leaves_most_weights_at_zero_and_temperature_calibrates():
    rng = np.random.default_rng(0)
    rows = []
    for i in range(400):
        own = i % 2
        at = np.unique(np.r_[own, rng.integers(10, language_id.BUCKETS, 5)])
        rows.append((at, np.full(len(at), len(at) ** -0.5), own))
    weights, _ = language_id.fit_ftrl(rows, 2)
    assert weights[0, 0] > 0 > weights[0, 1] and weights[1, 1] > 0 > weights[1, 0]
    sparse, _ = language_id.fit_ftrl(rows, 2, l1=2.0)
    assert (sparse != 0).sum() < 0.02 * (weights != 0).sum()
    truth = rng.random(4000) < 0.8  # a score gap of 4 claims 98 %, but only 80 % are right
    scores = np.tile([4.0, 0.0], (4000, 1))
    odds = language_id.softmax(scores / language_id.fit_temperature(scores, (~truth).astype(int)))
    assert abs(odds[0, 0] - truth.mean()) < 0.01


def test_without_training_rows_everything_is_unknown(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id bigint, text string, lang string")
    model = language_id.train(docs)
    assert docs.select(language_id.identify(spark, docs["text"], model)["lang"]).first()[0] == "und"
    assert language_id.keep_identified(docs, model).count() == 0


def test_rows_without_keys_and_repeated_rows_are_drawn_once(spark):
    rng = random.Random(4)
    rows = [(None, sentence(rng, lang, 12), lang) for lang in ("aa", "bb") for _ in range(60)]
    rows += [(7, rows[0][1], "aa")] * 500
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.train(docs, rows_per_language=300)
    found = docs.select("lang", language_id.identify(spark, docs["text"], model)["lang"].alias("found"))
    assert found.filter("lang != found").count() < 5


def test_text_in_no_language_goes_and_short_clean_text_stays(spark):
    """Held-out texts of few words, and made-up junk: random letters, another script, codes."""
    rng = random.Random(5)
    known = [(i, sentence(rng, lang, rng.randrange(2, 60)), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 150)]
    docs = spark.createDataFrame(known, "doc_id bigint, text string, lang string")
    model = language_id.train(docs)
    clean = [(sentence(rng, lang, rng.randrange(2, 9)),) for lang in ("aa", "bb", "cc") for _ in range(100)]
    junk = [("".join(rng.choice("abcdefghijklmnopqrstuvwxyz0123456789-") for _ in range(rng.randrange(60, 300))),) for _ in range(100)]
    junk += [("".join(rng.choice("бвгджзклмнпрст ") for _ in range(80)),) for _ in range(20)]
    kept = lambda rows: language_id.keep_identified(spark.createDataFrame(rows, "text string"), model, least_score=0.3).count() / len(rows)
    assert kept(clean) >= 0.99 and kept(junk) <= 0.05
