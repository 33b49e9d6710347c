"""Leave-one-out labels, monthly backtests, cut-offs, bulk mailings and learning from reviews, against plain Python."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

import rules
from mailsieve.plans import review as R
from mailsieve.sources import models
from mailsieve.streaming import jobs as ST
from test_bayes_jobs import ROOT, _inbox, _lists, _predict, _texts
from test_review import _model, _table


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _labelled(folder):
    """path -> (label, training tokens, scoring tokens, month)."""
    lists, times = _lists(folder), dict(_table(folder, "mail_files")[["path", "modification_time"]].itertuples(index=False, name=None))
    out = {}
    for path, text in _texts(folder).items():
        rest = path.removeprefix(f"{ROOT}/labelled/")
        if rest != path and rest.count("/") == 1 and text.strip():
            month = pd.Timestamp(times[path]).tz_localize(None).to_period("M").to_timestamp().date()
            out[path] = (rest.split("/")[0], Counter(rules.nb_train_tokens(text, lists)[1]), Counter(rules.nb_score_tokens(text)), month)
    return out


class Counts:
    """Word and document counts of a training set that files join and leave."""

    def __init__(self):
        self.words, self.docs, self.tokens, self.total = defaultdict(Counter), Counter(), Counter(), Counter()

    def add(self, label, words, sign=1):
        self.docs[label] += sign
        for w, n in words.items():
            self.words[label][w] += sign * n
            self.tokens[label] += sign * n
            self.total[w] += sign * n
            if not self.total[w]:
                del self.total[w]

    def scores(self, words):
        every, size = sum(self.docs.values()), len(self.total)
        return {
            c: math.log(n / every) + sum(k * math.log((self.words[c][w] + 1) / (self.tokens[c] + size)) for w, k in words.items() if w in self.total)
            for c, n in self.docs.items() if n
        }


def _best(scores):
    return min(scores, key=lambda c: (-round(scores[c], 6), c))


def test_bulk_mailings(spark, folder):
    priors, lp, _ = _model(folder)
    times = dict(_table(folder, "mail_files")[["path", "modification_time"]].itertuples(index=False, name=None))
    texts, lists, mailings = _texts(folder), _lists(folder), defaultdict(list)
    for path, text in texts.items():
        if clean := rules.svc_clean(text, lists):
            mailings[clean].append(path)
    want = {}
    for paths in mailings.values():
        if len(paths) > 1:
            seen = [pd.Timestamp(times[p]).tz_localize(None) for p in paths]
            spam = sum(_predict(rules.nb_score_tokens(texts[p]), priors, lp) == "Spam" for p in paths)
            want[min(paths, key=str.encode)] = (len(paths), len({p.rsplit("/", 1)[0] for p in paths}), min(seen), max(seen), spam)
    rows = R.bulk_mailings(spark, folder).toPandas()
    assert {r[0]: tuple(r)[1:] for r in rows.itertuples(index=False, name=None)} == want and want


def test_learning_from_reviews_with_restarts(spark, small, tmp_path):
    """Reviews that come in three parts, the last without any that counts, teach what they teach at once."""
    reviews = _table(small, "label_reviews").sample(frac=1, random_state=1)
    assert reviews["path"].str.startswith(f"{ROOT}/inbox/").sum() > 5
    os.makedirs(tmp_path / "in")
    places = {"model_dir": str(tmp_path / "model"), "log_dir": str(tmp_path / "log"), "checkpoint_dir": str(tmp_path / "at")}
    known = reviews[reviews["reviewed_label"].notna()]
    for i, part in enumerate([known[: len(known) // 3], known[len(known) // 3 :], reviews[reviews["reviewed_label"].isna()]]):
        part.astype({"reviewed_label": "string"}).to_parquet(tmp_path / "in" / f"{i}.parquet", index=False)
        last = ST.stream_nb_learn(spark, small, source=str(tmp_path / "in"), **places)
    words = lambda df: {(r["label"], r["word"]): r["log_prob"] for r in df.collect()}
    got, once = words(last), words(ST.stream_nb_learn(spark, small))
    assert got.keys() == once.keys() and all(abs(got[k] - once[k]) < 1e-9 for k in once)
    assert got == words(models.load_nb_model(spark, places["model_dir"]).words)

    # Expected counts: those behind the saved probabilities, and the reviewed files' own.
    classes, saved = _table(small, "nb_model_classes"), _table(small, "nb_model_words")
    tokens, size = dict(zip(classes["label"], classes["n_tokens"])), saved["word"].nunique()
    counts = Counter({(c, w): round(math.exp(v) * (tokens[c] + size) - 1) for w, c, v in saved[["word", "label", "log_prob"]].itertuples(index=False, name=None)})
    lists, inbox = _lists(small), _inbox(_texts(small))
    tokens = Counter(tokens)
    for path, label in known[["path", "reviewed_label"]].itertuples(index=False, name=None):
        if path in inbox:
            own = rules.nb_train_tokens(inbox[path], lists)[1]
            counts.update((label, w) for w in own)
            tokens[label] += len(own)
    vocabulary = {w for _, w in counts}
    assert once.keys() == {(c, w) for c in tokens for w in vocabulary}
    assert all(abs(v - math.log((counts[k] + 1) / (tokens[k[0]] + len(vocabulary)))) < 1e-9 for k, v in once.items())
