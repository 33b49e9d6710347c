"""Naive Bayes mail jobs against a plain-Python training and scoring of the same files."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

import rules
from mailsieve.operators import bayes, verdicts
from mailsieve.plans import documents as D
from mailsieve.plans import mailstore as MS
from mailsieve.sources import models
from mailsieve.sources.tables import Tables

ROOT = "file:/data/mailstore"


def _texts(folder: str) -> dict:
    f = pd.read_parquet(os.path.join(folder, "mail_files.parquet"), columns=["path", "content"])
    return {p: rules.decode(bytes(c))[1] for p, c in f.itertuples(index=False, name=None)}


def _lists(folder: str) -> dict:
    sw = pd.read_parquet(os.path.join(folder, "stop_words.parquet"))
    out: dict = {}
    for name, word in sw.itertuples(index=False, name=None):
        out.setdefault(name, set()).add(word.lower())
    return out


def _inbox(texts: dict) -> dict:
    out = {}
    for p, t in texts.items():
        rest = p[len(ROOT + "/inbox/"):] if p.startswith(ROOT + "/inbox/") else None
        if rest is not None and rest.count("/") <= 1 and t.strip():
            out[p] = t
    return out


def _predict(tokens: list, priors: dict, lp: dict) -> str:
    scores = {c: priors[c] + sum(lp[c].get(w, 0.0) for w in tokens) for c in priors}
    return min(scores, key=lambda c: (-round(scores[c], 6), c))


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_nb_score_job(spark, folder):
    classes = pd.read_parquet(os.path.join(folder, "nb_model_classes.parquet"))
    words = pd.read_parquet(os.path.join(folder, "nb_model_words.parquet"))
    priors = dict(zip(classes["label"], classes["log_prior"]))
    lp: dict = {c: {} for c in priors}
    for w, c, v in words[["word", "label", "log_prob"]].itertuples(index=False, name=None):
        lp.setdefault(c, {})[w] = v
    want = {}
    for p, t in _inbox(_texts(folder)).items():
        v = "inf" if _predict(rules.nb_score_tokens(t), priors, lp) == "Spam" else "cln"
        name = p.rsplit("/", 1)[1]
        want[p] = (name, v, f"{name}|{v}")
    got = {r["path"]: (r["file_name"], r["verdict"], r["line"]) for r in MS.nb_score_job(spark, folder).collect()}
    assert got == want


def _train(folder: str):
    lists = _lists(folder)
    docs = []
    for p, t in _texts(folder).items():
        if not p.startswith(ROOT + "/labelled/"):
            continue
        rest = p[len(ROOT + "/labelled/"):]
        if rest.count("/") != 1 or not t.strip():
            continue
        docs.append((rest.split("/")[0], rules.nb_train_tokens(t, lists)[1]))
    counts: dict = {}
    n_docs: Counter = Counter()
    for label, toks in docs:
        n_docs[label] += 1
        counts.setdefault(label, Counter()).update(toks)
    vocab = set().union(*counts.values()) if counts else set()
    total = sum(n_docs.values())
    priors = {c: math.log(n / total) for c, n in n_docs.items()}
    lp = {}
    for c in n_docs:
        denom = sum(counts.get(c, Counter()).values()) + len(vocab)
        lp[c] = {w: math.log((counts.get(c, Counter())[w] + 1) / denom) for w in vocab}
    return priors, lp


def test_nb_train_job(spark, folder):
    _, lp = _train(folder)
    got = {(r["label"], r["word"]): r["log_prob"] for r in MS.nb_train_job(spark, folder).collect()}
    want = {(c, w): v for c, m in lp.items() for w, v in m.items()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_nb_end_to_end(spark, small):
    priors, lp = _train(small)
    want = {}
    for p, t in _inbox(_texts(small)).items():
        c = _predict(rules.nb_score_tokens(t), priors, lp)
        want[p] = (p.rsplit("/", 1)[1], c, "inf" if c == "Spam" else "cln")
    got = {r["path"]: (r["file_name"], r["label"], r["verdict"]) for r in MS.nb_end_to_end(spark, small).collect()}
    assert got == want


def test_word_probabilities_sum_to_one(spark, small):
    mass = D.nb_word_probs(spark, small).groupBy("label").agg(F.sum(F.exp("log_prob")).alias("m")).collect()
    assert mass and all(abs(r["m"] - 1.0) < 1e-9 for r in mass)


def test_word_counts_add_up_to_class_tokens(spark, small):
    wc = {r["label"]: r["s"] for r in D.word_counts(spark, small).groupBy("label").agg(F.sum("n").alias("s")).collect()}
    cs = {r["label"]: r["n_tokens"] for r in D.class_stats(spark, small).collect()}
    assert {k: v for k, v in cs.items() if v} == wc


def test_resume_on_own_output_gives_nothing(spark, small):
    t = Tables(spark, small)
    model = models.load_nb_tables(spark, t.path("nb_model_classes"), t.path("nb_model_words"))
    first = MS.resume_scoring(t.mail_files, model, t.verdict_lines)
    appended = first.select(F.lit("verdicts_nb_resumed").alias("output_name"),
                            F.xxhash64("path").alias("line_no"), "line")
    again = MS.resume_scoring(t.mail_files, model, t.verdict_lines.unionByName(appended))
    assert first.count() > 0
    assert again.count() == 0


def test_merge_is_idempotent(spark, small):
    t = Tables(spark, small)
    model = models.load_nb_tables(spark, t.path("nb_model_classes"), t.path("nb_model_words"))
    fresh = MS.score_inbox(t.mail_files, model)
    old = verdicts.latest_per_name(verdicts.parse_lines(t.verdict_lines))
    once = verdicts.merge(old, fresh)
    twice = verdicts.merge(once.select(F.col("file_name").alias("name"), "verdict"), fresh)
    a = sorted((r["file_name"], r["verdict"]) for r in once.collect())
    b = sorted((r["file_name"], r["verdict"]) for r in twice.collect())
    assert a == b
    assert twice.where("changed").count() == 0


def test_missing_model_is_refused(spark, small, tmp_path):
    with pytest.raises(models.ModelMissing):
        models.load_nb_model(spark, str(tmp_path / "absent"))


def test_both_classes_required(spark):
    counts = spark.createDataFrame([(1, 3), (0, 0)], "label int, n bigint")
    with pytest.raises(ValueError, match="clean"):
        MS.require_both_classes(counts)


def test_approx_vocab_size(spark, folder):
    """The sketch has a standard error below 1 percent."""
    lists, words = _lists(folder), {}
    for p, t in _texts(folder).items():
        rest = p.removeprefix(ROOT + "/labelled/")
        if rest != p and rest.count("/") == 1 and t.strip():
            words.setdefault(rest.split("/")[0], set()).update(rules.nb_train_tokens(t, lists)[1])
    words["*"] = set().union(*words.values())
    got = {r["label"]: r["approx_words"] for r in MS.approx_vocab_size(spark, folder).collect()}
    assert {label for label, own in words.items() if own} <= got.keys() <= words.keys()
    assert all(abs(n - len(words[label])) <= 0.04 * len(words[label]) for label, n in got.items())


def test_scores_do_not_depend_on_the_words_sent_to_every_task(spark, monkeypatch):
    train = [("Spam", ["win"] * 5 + ["prize"] * 2 + ["now"]), ("Clean", ["meeting"] * 4 + ["now"] * 3 + ["agenda"])]
    model = bayes.fit(bayes.training_statistics(spark.createDataFrame(train, "label string, tokens array<string>")))
    texts = [(1, ["win", "now", "win"]), (2, ["agenda", "prize", "prize", "new"]), (3, []), (4, None), (None, ["meeting"]), (1, ["agenda"]), (5, ["new"])]
    docs = spark.createDataFrame(texts, "doc_id long, tokens array<string>")
    priors, lp = {r["label"]: r["log_prior"] for r in model.classes.collect()}, {}
    for r in model.words.collect():
        lp[r["label"], r["word"]] = r["log_prob"]
    want = {i: {c: p + sum(lp.get((c, w), 0.0) for d, ws in texts if d == i for w in ws or []) for c, p in priors.items()} for i, _ in texts}
    for values in (bayes.BROADCAST_VALUES, 6, 0):  # all words, some, none
        monkeypatch.setattr(bayes, "BROADCAST_VALUES", values)
        found = bayes.class_scores(docs, model)
        # One row for each document is shuffled, not one for each of its words.
        assert not re.search(r"hashpartitioning\(doc_id#\d+L?, \w*term", found._jdf.queryExecution().toString())
        got = {r["doc_id"]: {s["label"]: s["score"] for s in r["scores"]} for r in found.collect()}
        assert got.keys() == want.keys()
        assert all(got[i] == pytest.approx(want[i]) for i in want)
