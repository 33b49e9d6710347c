"""Drift, label review, explanations, model updates and named outputs against plain-Python computations."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

import rules
from mailsieve.operators import bayes
from mailsieve.plans import documents as D
from mailsieve.plans import mailstore as MS
from mailsieve.plans import review as R
from mailsieve.sources.tables import Tables
from test_bayes_jobs import ROOT, _inbox, _predict, _texts, _train


def _table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def _model(folder):
    classes, words = _table(folder, "nb_model_classes"), _table(folder, "nb_model_words")
    lp = defaultdict(dict)
    for w, c, v in words[["word", "label", "log_prob"]].itertuples(index=False, name=None):
        lp[c][w] = v
    return dict(zip(classes["label"], classes["log_prior"])), lp, classes


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_verdict_drift(spark, folder):
    lines = _table(folder, "verdict_history").sort_values("line_no")
    runs = sorted({o for o in lines["output_name"].dropna() if o.startswith("verdicts_nb_")})[-2:]
    seen = {o: {} for o in runs}
    for output, line in lines[["output_name", "line"]].itertuples(index=False, name=None):
        if output in seen and line and "|" in line:
            name, verdict = line.removesuffix("\r").rsplit("|", 1)
            if name and verdict in ("inf", "cln"):
                seen[output][name] = verdict
    old, new = runs
    names = [p.rsplit("/", 1)[1] for p in _table(folder, "mail_files")["path"]
             if p and p.startswith(f"{ROOT}/inbox/") and p[len(f"{ROOT}/inbox/"):].count("/") <= 1]
    both = [(seen[old][n], seen[new][n]) for n in names if n in seen[old] and n in seen[new]]
    changed = [b for a, b in both if a != b]
    want = (old, new, len(names), len(both), len(changed), changed.count("inf"), len(changed) / len(both) if both else None)
    assert [tuple(r) for r in R.nb_verdict_drift(spark, folder).collect()] == [want]


def test_label_review_report(spark, folder):
    priors, lp, _ = _model(folder)
    reviewed = {p: r for p, r in _table(folder, "label_reviews")[["path", "reviewed_label"]].itertuples(index=False, name=None)}
    want = defaultdict(lambda: [0, 0, 0])
    for path, text in _texts(folder).items():
        rest = path[len(ROOT) + 1:].split("/")
        if rest[0] == "labelled" and len(rest) == 3:
            label = rest[1]
        elif rest[0] in ("spam_path", "clean_path") and len(rest) == 2:
            label = rest[0]
        else:
            continue
        row = want[label, reviewed.get(path) or None]
        row[0] += 1
        if text.strip():
            row[1 if _predict(rules.nb_score_tokens(text), priors, lp) == "Spam" else 2] += 1
    got = R.label_review_report(spark, folder).collect()
    assert {(r["label"], r["reviewed_label"]): [r["n_files"], r["n_inf"], r["n_cln"]] for r in got} == want
    shares = defaultdict(float)
    for r in got:
        assert (r["share"] is None) == (r["reviewed_label"] is None)
        shares[r["label"]] += r["share"] or 0.0
    assert all(abs(s - 1) < 1e-9 or s == 0 for s in shares.values())


def test_explained_verdicts(spark, folder):
    priors, lp, _ = _model(folder)
    want = {}
    for path, text in _inbox(_texts(folder)).items():
        tokens = rules.nb_score_tokens(text)
        if _predict(tokens, priors, lp) == "Spam":
            weights = [(n * (lp["Spam"][w] - lp["Clean"][w]), w, n) for w, n in Counter(tokens).items()
                       if w in lp["Spam"] and w in lp["Clean"]]
            top = sorted((x for x in weights if round(x[0], 6) > 0), key=lambda x: (-round(x[0], 6), x[1]))[:5]
            want |= {(path, i): (w, n) for i, (_, w, n) in enumerate(top, 1)}
    assert {(r["path"], r["rank"]): (r["word"], r["n"]) for r in R.nb_explain_verdicts(spark, folder).collect()} == want


def test_model_update_equals_training_on_both(spark):
    """Made-up mail: a label and words known to one side only, and a document without tokens."""
    old = [("Spam", ["win", "cash", "win"]), ("Clean", ["hello"]), ("Clean", [])]
    new = [("Clean", ["cash", "report"]), ("News", ["today"])]

    def stats(docs):
        return bayes.training_statistics(spark.createDataFrame(docs, "label string, tokens array<string>"))

    updated, together = bayes.update(bayes.fit(stats(old)), stats(new)), bayes.fit(stats(old + new))
    for part, value in (("words", "log_prob"), ("classes", "log_prior")):
        keys = ["label", "word"] if part == "words" else ["label", "n_docs", "n_tokens"]
        a, b = ({tuple(r[k] for k in keys): r[value] for r in getattr(m, part).collect()} for m in (updated, together))
        assert a.keys() == b.keys() and all(math.isclose(a[k], b[k]) for k in a)


def test_model_update_job(spark, small):
    _, lp, classes = _model(small)
    priors, new = _train(small)
    old_vocab = {w for m in lp.values() for w in m}
    got = {(r["label"], r["word"]): r["log_prob"] for r in R.nb_model_update(spark, small).collect()}
    vocab = old_vocab | {w for m in new.values() for w in m}
    assert got.keys() == {(c, w) for c in set(classes["label"]) | set(priors) for w in vocab}
    for label in set(classes["label"]):
        assert abs(sum(math.exp(v) for (c, _), v in got.items() if c == label) - 1) < 1e-6


def test_outputs_grow_only_by_new_lines(spark, small, tmp_path):
    lines, table = str(tmp_path / "lines"), str(tmp_path / "verdicts")
    first = MS.nb_score_resume(spark, small, output_dir=lines).count()
    assert first > 0 and MS.nb_score_resume(spark, small, output_dir=lines).count() == 0
    assert spark.read.text(lines).count() == first
    merged = {r["file_name"]: r["verdict"] for r in MS.verdict_merge(spark, small, table_dir=table).collect()}
    n = spark.read.parquet(table).count()
    MS.verdict_merge(spark, small, table_dir=table)
    assert spark.read.parquet(table).count() == n
    assert {r["name"]: r["verdict"] for r in MS.verdict_table(spark, table).collect()} == merged


def test_vote_with_a_long_stop_list(spark):
    """Made-up words: thousands of stop words change neither the winner nor its hits."""
    words = [("long", f"w{i}") for i in range(3000)] + [("short", "the"), ("short", "w1")]
    lists = D.language.StopLists.from_table(spark.createDataFrame(words, "list_name string, word string"))
    docs = spark.createDataFrame([(1, "The the w1 x"), (2, "W7 w8 the"), (3, "w1"), (4, None)], "doc_id int, text string")
    got = {r["doc_id"]: (r["list_name"], r["hits"]) for r in D.language.detect_language(docs, lists).collect()}
    assert got == {1: ("short", 3), 2: ("long", 2), 3: (None, 0), 4: (None, 0)}


def test_filter_measures(spark):
    """Made-up judgements: naive Bayes is right on 3 of 4 files, the other filter on 2; then no files at all."""
    rows = [(True, True, False), (True, True, False), (False, True, False), (False, False, False)]
    judged = spark.createDataFrame(rows, "spam boolean, nb boolean, svc boolean")
    nb, svc = (tuple(r) for r in R.compare_filters(judged).orderBy("filter").collect())
    assert nb == ("naive_bayes", 4, 2, 3, 2, pytest.approx(2 / 3), 1.0, pytest.approx(0.8), 0.75, True)
    assert svc == ("tfidf_svc", 4, 2, 0, 0, 0.0, 0.0, 0.0, 0.5, False)
    empty = R.compare_filters(judged.where("false")).collect()
    assert len(empty) == 2 and all(r["n_files"] == 0 and r["accuracy"] == 0.0 and not r["is_best"] for r in empty)
