"""TF-IDF tables and naive Bayes on TF-IDF weights against a pandas/numpy computation.

Documents without a known quality count for vocabulary and idf, and have no class.

The clean texts come from ``preprocess_svc`` (checked on its own elsewhere);
everything after that is recomputed here from its definition.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsieve.operators import tfidf as TF
from mailsieve.plans import documents as D
from mailsieve.plans import features as FE
from mailsieve.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def corpus(spark, folder):
    t = Tables(spark, folder)
    labels = {r["doc_id"]: r["quality"] for r in t.labels.collect()}
    clean = {r["doc_id"]: r["clean_text"] for r in D.preprocess_svc(spark, folder).collect()}
    docs = {}
    for doc_id, q in labels.items():
        if doc_id in clean:
            docs[doc_id] = ({0: 1, 1: 0}.get(q), Counter(x for x in clean[doc_id].split(" ") if len(x) >= 2))
    return docs


def _classed(docs: dict) -> dict:
    return {d: y for d, (y, _) in docs.items() if y is not None}


def _fit(docs: dict, k: int):
    totals = Counter()
    for _, tf in docs.values():
        totals.update(tf)
    ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    vocab = [t for t, _ in ranked]
    n = len(docs)
    df, known = Counter(), set(vocab)
    for _, tf in docs.values():
        df.update(t for t in tf if t in known)
    idf = {t: math.log((1 + n) / (1 + df[t])) + 1 for t in vocab}
    return ranked, df, idf


def _vectors(docs: dict, idf: dict) -> dict:
    out = {}
    for d, (_, tf) in docs.items():
        w = {t: c * idf[t] for t, c in tf.items() if t in idf}
        norm = math.sqrt(sum(v * v for v in w.values()))
        out[d] = {t: v / norm for t, v in w.items()} if norm else {}
    return out


def test_vocab_idf_vectors_gamma(spark, folder, corpus):
    ranked, df, idf = _fit(corpus, 5000)
    got_vocab = {r["term"]: (r["total"], r["rank"]) for r in FE.tfidf_vocab(spark, folder).collect()}
    assert got_vocab == {t: (c, i + 1) for i, (t, c) in enumerate(ranked)}
    got_idf = {r["term"]: (r["df"], r["idf"]) for r in FE.tfidf_idf(spark, folder).collect()}
    assert got_idf.keys() == idf.keys()
    assert all(got_idf[t][0] == df[t] and abs(got_idf[t][1] - idf[t]) < 1e-12 for t in idf)
    vec = _vectors(corpus, idf)
    got_vec = {(r["doc_id"], r["term"]): r["weight"] for r in FE.tfidf_vectors(spark, folder).collect()}
    want_vec = {(d, t): w for d, m in vec.items() for t, w in m.items()}
    assert got_vec.keys() == want_vec.keys()
    assert all(abs(got_vec[k] - want_vec[k]) < 1e-12 for k in want_vec)
    dense = np.array([[vec[d].get(t, 0.0) for t in idf] for d in sorted(vec)])
    g = FE.svm_gamma(spark, folder).first()
    assert g["n_docs"] == len(corpus) and g["n_features"] == len(idf)
    assert abs(g["variance"] - dense.var()) < 1e-12
    assert abs(g["gamma_scale"] - 1.0 / (len(idf) * dense.var())) < 1e-6 * g["gamma_scale"]


def _mnb(vec: dict, labels: dict, vocab: list, alpha: float):
    n = len(labels)
    prior = {c: math.log(sum(1 for x in labels.values() if x == c) / n) for c in (0, 1)}
    lp = {}
    for c in (0, 1):
        w = Counter()
        for d, y in labels.items():
            if y == c:
                w.update(vec[d])
        total = sum(w[t] for t in vocab)
        lp[c] = {t: math.log((w[t] + alpha) / (total + alpha * len(vocab))) for t in vocab}
    return prior, lp


def _classify(v: dict, prior: dict, lp: dict) -> int:
    s = {c: prior[c] + sum(x * lp[c][t] for t, x in v.items()) for c in (0, 1)}
    return 1 if s[1] > s[0] else 0


def test_mnb_tfidf(spark, folder, corpus):
    _, _, idf = _fit(corpus, 5000)
    vec = _vectors(corpus, idf)
    labels = _classed(corpus)
    got = {(r["alpha"], r["label"], r["term"]): (r["log_prob"], r["log_prior"]) for r in FE.mnb_tfidf(spark, folder).collect()}
    for alpha in FE.ALPHAS:
        prior, lp = _mnb(vec, labels, list(idf), alpha)
        for c in (0, 1):
            for t in idf:
                g = got[(alpha, c, t)]
                assert abs(g[0] - lp[c][t]) < 1e-9 and abs(g[1] - prior[c]) < 1e-12


def test_grid_search_mnb(spark, folder, corpus):
    _, _, idf = _fit(corpus, 5000)
    vec = _vectors(corpus, idf)
    fold = {}
    for c in (0, 1):
        for i, d in enumerate(sorted(d for d, (y, _) in corpus.items() if y == c)):
            fold[d] = i % 3
    means = {}
    for alpha in FE.ALPHAS:
        accs = []
        for h in range(3):
            train = {d: corpus[d][0] for d in fold if fold[d] != h}
            prior, lp = _mnb(vec, train, list(idf), alpha)
            test = [d for d in fold if fold[d] == h]
            accs.append(sum(_classify(vec[d], prior, lp) == corpus[d][0] for d in test) / len(test))
        means[alpha] = sum(accs) / 3
    best = max(sorted(means), key=lambda a: (means[a], -a))
    got = {r["alpha"]: (r["mean_accuracy"], r["is_best"]) for r in FE.grid_search_mnb(spark, folder).collect()}
    assert {a: (round(m, 9), a == best) for a, m in means.items()} == {a: (round(m, 9), b) for a, (m, b) in got.items()}


def test_max_features_sweep(spark, folder, corpus):
    ids = sorted((r["doc_id"] for r in Tables(spark, folder).labels.collect()), key=lambda d: hashlib.md5(f"42:{d}".encode()).hexdigest()[:15])
    held_out = set(ids[: math.ceil(0.2 * len(ids))])
    train = {d: v for d, v in corpus.items() if d not in held_out}
    test = {d: v for d, v in corpus.items() if d in held_out and v[0] is not None}
    got = {r["max_features"]: (r["n_terms"], r["accuracy"]) for r in FE.max_features_sweep(spark, folder).collect()}
    for k in FE.SWEEP_SIZES:
        _, _, idf = _fit(train, k)
        vtrain, vtest = _vectors(train, idf), _vectors(test, idf)
        prior, lp = _mnb(vtrain, _classed(train), list(idf), 1.0)
        acc = sum(_classify(vtest[d], prior, lp) == test[d][0] for d in test) / len(test)
        assert got[k][0] == len(idf) and abs(got[k][1] - acc) < 1e-12, k


@pytest.mark.parametrize("k", [1, 40, 400, 5000])
def test_rare_terms_are_left_out_first(spark, monkeypatch, k):
    """Skewed made-up counts with many ties: the same terms, from far fewer rows."""
    count = F.greatest(F.lit(1), F.floor(3000 / (F.col("id") % 3000 + 1))).cast("int")
    tf = spark.range(30_000).select(F.concat(F.lit("t"), F.col("id") % 3000).alias("term"), count.alias("tf"), (F.col("id") % 7).alias("doc_id")).cache()
    want = TF.top_terms(tf, k).collect()
    kept = TF.without_rare_terms(tf, k)
    assert kept.columns == tf.columns and (kept.count() < tf.count() / 10 or k >= 400)
    monkeypatch.setattr(TF, "MANY_COUNTS", 0)
    assert TF.top_terms(tf, k).collect() == want and len(want) == min(k, 3000)
