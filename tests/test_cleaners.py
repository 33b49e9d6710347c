"""The three message cleaners against plain-Python statements, on every document."""

from __future__ import annotations

import os

import pandas as pd
import pytest

import rules
from mailsieve.plans import documents as D
from mailsieve.plans import features as FE


def _stop_lists(folder: str) -> dict:
    sw = pd.read_parquet(os.path.join(folder, "stop_words.parquet"))
    lists: dict = {}
    for name, word in sw.itertuples(index=False, name=None):
        lists.setdefault(name, set()).add(word.lower())
    return lists


def _documents(folder: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, "documents.parquet"), columns=["doc_id", "text"])


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_preprocess_nb_train(spark, folder):
    lists = _stop_lists(folder)
    got = {r["doc_id"]: (r["list_name"], r["tokens"], r["n_tokens"]) for r in D.preprocess_nb_train(spark, folder).collect()}
    for doc_id, text in _documents(folder).itertuples(index=False, name=None):
        name, toks = rules.nb_train_tokens(text or "", lists)
        assert got[doc_id] == (name, " ".join(toks), len(toks)), doc_id


def test_preprocess_svc(spark, folder):
    lists = _stop_lists(folder)
    got = {r["doc_id"]: r["clean_text"] for r in D.preprocess_svc(spark, folder).collect()}
    for doc_id, text in _documents(folder).itertuples(index=False, name=None):
        assert got[doc_id] == rules.svc_clean(text or "", lists), doc_id


def test_tfidf_tokens(spark, small):
    lists = _stop_lists(small)
    want = {}
    for doc_id, text in _documents(small).itertuples(index=False, name=None):
        for term in rules.svc_clean(text or "", lists).split(" "):
            if len(term) >= 2:
                want[(doc_id, term)] = want.get((doc_id, term), 0) + 1
    got = {(r["doc_id"], r["term"]): r["tf"] for r in FE.tfidf_tokens(spark, small).collect()}
    assert got == want


def test_nb_train_tokens_are_clean(spark, small):
    rows = D.preprocess_nb_score(spark, small).collect()
    for r in rows:
        again = rules.word_tokens(r["tokens"])
        assert " ".join(again) == r["tokens"]
