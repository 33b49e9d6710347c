"""Classifiers: exactness against a numpy SVM solver, and learning on separable rows."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

import svm_exact as ref
from mailsieve.plans import features as FE
from mailsieve.sources.tables import Tables


def _matrix(spark, folder):
    """Labelled TF-IDF matrix X, labels y in {-1, +1} (spam = +1), doc ids and terms."""
    vec = FE.tfidf_vectors(spark, folder).collect()
    terms = sorted({r["term"] for r in vec})
    col = {t: i for i, t in enumerate(terms)}
    t = Tables(spark, folder)
    labels = {r["doc_id"]: (1.0 if r["quality"] == 0 else -1.0) for r in t.labels.collect() if r["quality"] in (0, 1)}
    ids = sorted(labels)
    row = {d: i for i, d in enumerate(ids)}
    X = np.zeros((len(ids), len(terms)))
    for r in vec:
        X[row[r["doc_id"]], col[r["term"]]] = r["weight"]
    return X, np.array([labels[d] for d in ids]), ids, terms


def test_linear_svm_reaches_the_minimum(spark, small):
    X, y, _, terms = _matrix(spark, small)
    rows = FE.linear_svm(spark, small).collect()
    weights = {r["term"]: r["weight"] for r in rows}
    w = np.array([weights.get(t, 0.0) for t in terms])
    ours = ref.primal_objective(X, y, w, weights[None])
    n = len(y)
    a, _ = ref.smo(X @ X.T, y, C=1.0)
    w_star = (a * y) @ X
    best = ref.primal_objective(X, y, w_star, ref.best_bias(X @ w_star, y))
    assert ours <= best * 1.001 + 1e-12, (ours, best, n)


def test_rbf_svm_agrees_with_exact_solver(spark, small):
    got = {r["doc_id"]: r["prediction"] for r in FE.rbf_svm(spark, small).collect()}
    from test_tfidf import _fit, _vectors  # the same definitions, fitted on train rows only
    from mailsieve.plans import documents as D

    split = {r["doc_id"]: r["is_test"] for r in FE.train_test_split(spark, small).collect()}
    t = Tables(spark, small)
    clean = {r["doc_id"]: r["clean_text"] for r in D.preprocess_svc(spark, small).collect()}
    from collections import Counter

    docs = {r["doc_id"]: (1 if r["quality"] == 0 else 0, Counter(x for x in clean[r["doc_id"]].split(" ") if len(x) >= 2))
            for r in t.labels.collect() if r["quality"] in (0, 1)}
    train = {d: v for d, v in docs.items() if not split[d]}
    test = {d: v for d, v in docs.items() if split[d]}
    _, _, idf = _fit(train, 5000)
    terms = list(idf)
    vtr, vte = _vectors(train, idf), _vectors(test, idf)
    Xtr = np.array([[vtr[d].get(t, 0.0) for t in terms] for d in sorted(train)])
    Xte = np.array([[vte[d].get(t, 0.0) for t in terms] for d in sorted(test)])
    ytr = np.array([1.0 if train[d][0] == 1 else -1.0 for d in sorted(train)])
    gamma = 1.0 / (len(terms) * Xtr.var()) if Xtr.var() > 0 else 1.0

    def k(A, B):
        d2 = (A * A).sum(1)[:, None] + (B * B).sum(1)[None, :] - 2 * A @ B.T
        return np.exp(-gamma * d2)

    a, b = ref.smo(k(Xtr, Xtr), ytr, C=1.0)
    exact = ((a * ytr) @ k(Xtr, Xte) + b) > 0
    want = {d: int(p) for d, p in zip(sorted(test), exact)}
    agree = sum(got[d] == want[d] for d in want) / len(want)
    assert set(got) == set(want)
    assert agree >= 0.97, (agree, got, want)


@pytest.fixture(scope="module")
def separable(spark):
    """Made-up rows: spam uses features 0-19, clean 20-39, both share 40-59 as noise."""
    rng = np.random.default_rng(7)
    rows = []
    for i in range(240):
        label = i % 3 == 0
        own = rng.choice(20, 4, replace=False) + (0 if label else 20)
        noise = rng.choice(20, 3, replace=False) + 40
        idx = sorted(set(own.tolist() + noise.tolist()))
        vals = rng.uniform(0.5, 1.0, len(idx))
        vals = vals / math.sqrt((vals ** 2).sum())
        rows.append((i, float(label), Vectors.sparse(60, idx, vals.tolist())))
    df = spark.createDataFrame(rows, ["id", "label", "features"])
    return df.where(F.col("id") % 4 != 0).cache(), df.where(F.col("id") % 4 == 0).cache()


def test_svm_grid_close_to_exact_solver(spark, small):
    X, y, ids, _ = _matrix(spark, small)
    fold = np.zeros(len(ids), dtype=int)
    for label in (1.0, -1.0):
        members = [i for i in range(len(ids)) if y[i] == label]
        for k, i in enumerate(sorted(members, key=lambda i: ids[i])):
            fold[i] = k % 3
    got = {(r["c"], r["kernel"], r["gamma"]): r["mean_accuracy"] for r in FE.grid_search_svm(spark, small).collect()}
    assert len(got) == 9

    def accuracy(c, kernel, gname, h):
        tr, te = fold != h, fold == h
        if kernel == "linear":
            k = lambda A, B: A @ B.T
        else:
            gamma = 1.0 / (X.shape[1] * X[tr].var()) if gname == "scale" else 1.0 / X.shape[1]
            k = lambda A, B: np.exp(-gamma * ((A * A).sum(1)[:, None] + (B * B).sum(1)[None, :] - 2 * A @ B.T))
        a, b = ref.smo(k(X[tr], X[tr]), y[tr], C=c)
        pred = np.where((a * y[tr]) @ k(X[tr], X[te]) + b > 0, 1.0, -1.0)
        return float((pred == y[te]).mean())

    for (c, kernel, gname), acc in got.items():
        exact = sum(accuracy(c, kernel, gname, h) for h in range(3)) / 3
        assert abs(acc - exact) <= 0.02, (c, kernel, gname, acc, exact)


def test_trigram_language_model_is_learned(spark, small):
    from mailsieve.plans import detectors

    docs = Tables(spark, small).documents.select("doc_id", "lang")
    test = detectors.detect_language_ngram(spark, small).join(docs, "doc_id").where("in_test")
    r = test.agg(F.sum((F.col("lang_pred") == F.col("lang")).cast("int")).alias("right"), F.count("*").alias("n")).first()
    assert r["n"] > 0 and r["right"] >= 0.95 * r["n"]


def test_texts_are_scored_without_shuffling_their_trigrams(spark, monkeypatch):
    from mailsieve.operators import bayes
    from mailsieve.plans import detectors

    known = [(0, "the cat and the dog", "en"), (1, "der hund und die katze", "de"), (2, "le chat et le chien", "fr")]
    model = detectors.fit_trigram_model(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    asked = [(0, "the dog"), (1, "und der hund"), (2, "le chien"), (3, None), (4, ""), (5, "0123456789"), (None, "die katze"), (0, "the cat")]
    docs = spark.createDataFrame(asked, "doc_id long, text string")
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    found = detectors.predict_language(docs, model)
    assert not re.search(r"hashpartitioning\(doc_id#\d+L?, \w*term", found._jdf.queryExecution().toString())
    got = rows(found)
    assert [r[1:] for r in got if r[0] in (0, 1, 2, None)] == [("en", True), ("de", True), ("fr", True), ("de", False)]
    assert [r[2] for r in got if r[0] in (3, 4, 5)] == [False] * 3
    monkeypatch.setattr(bayes, "BROADCAST_VALUES", 0)  # a model too large to be sent to every task
    assert rows(detectors.predict_language(docs, model)) == got


def test_statistical_language_codes(spark, tmp_path):
    from mailsieve.plans import detectors

    texts = [(0, "the cat and the dog", "en"), (1, "der hund und die katze", "de"), (2, "the dog", None), (3, "0123456789", None), (4, None, "en")]
    spark.createDataFrame(texts, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    found = detectors.detect_language_statistical(spark, str(tmp_path))
    assert not re.search(r"hashpartitioning\(doc_id#\d+L?, \w*term", found._jdf.queryExecution().toString())
    assert dict(map(tuple, found.collect())) == {0: "en", 1: "de", 2: "en", 3: "unknown", 4: "unknown"}


def test_forest_reaches_the_majority_rate(spark, small):
    rows = FE.random_forest(spark, small).collect()
    spam = sum(r["label"] for r in rows)
    right = sum(r["label"] == r["prediction"] for r in rows)
    assert right >= max(spam, len(rows) - spam)
    assert all(0.0 <= r["p_spam"] <= 1.0 and abs(100 * r["p_spam"] - round(100 * r["p_spam"])) < 1e-9 for r in rows)


def test_grid_tells_minimum_split_sizes_apart(separable):
    train, _ = separable
    data = train.withColumn("fold", (F.col("id") % 3).cast("int")).withColumn("label", F.when(F.col("id") % 5 == 0, 1 - F.col("label")).otherwise(F.col("label")))
    grid = [(5, None, 2, 1), (5, None, 60, 1), (5, 3, 2, 2)]
    scores = dict(FE.forest_grid_scores(data.cache(), grid))
    assert list(scores) == grid and scores[grid[0]] != scores[grid[1]]
