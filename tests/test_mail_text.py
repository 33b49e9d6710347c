"""Decoding and per-file text queries against plain Python, row by row."""

from __future__ import annotations

import os

import pandas as pd
import pytest

import rules
from mailsieve.plans import mailstore as MS


def _files(folder: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, "mail_files.parquet"), columns=["path", "content"])


def _by_path(df) -> dict:
    pdf = df.toPandas()
    return {r[0]: tuple(r[1:]) for r in pdf.itertuples(index=False, name=None)}


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_decode_mail_text(spark, folder):
    got = _by_path(MS.decode_mail_text(spark, folder))
    files = _files(folder)
    assert len(got) == len(files)
    for path, content in files.itertuples(index=False, name=None):
        assert got[path] == rules.decode(bytes(content)), path


def test_decode_utf8_lossy(spark, folder):
    got = _by_path(MS.decode_utf8_lossy(spark, folder))
    for path, content in _files(folder).itertuples(index=False, name=None):
        assert got[path] == (bytes(content).decode("utf-8", errors="ignore"),), path


def test_replace_mode(spark, folder):
    from mailsieve.sources import mailstore as M
    from mailsieve.sources.tables import Tables

    files = Tables(spark, folder).mail_files.select("path", "content")
    got = {r["path"]: r["text"] for r in M.with_lossy_text(files, errors="replace").select("path", "text").collect()}
    for path, content in _files(folder).itertuples(index=False, name=None):
        assert got[path] == bytes(content).decode("utf-8", errors="replace"), path


def test_per_file_text_queries(spark, folder):
    texts = {p: rules.decode(bytes(c))[1] for p, c in _files(folder).itertuples(index=False, name=None)}
    sb = _by_path(MS.subject_body(spark, folder))
    blank = _by_path(MS.drop_blank(spark, folder))
    html = _by_path(MS.is_html(spark, folder))
    angle = _by_path(MS.has_angle_brackets(spark, folder))
    urls = _by_path(MS.remove_urls(spark, folder))
    emails = _by_path(MS.remove_emails(spark, folder))
    assert set(blank) == {p for p, t in texts.items() if t.strip()}
    for p, t in texts.items():
        assert sb[p] == rules.subject_body(t), p
        if p in blank:
            assert blank[p] == (len(t),)
        assert html[p] == (rules.is_html(t),)
        assert angle[p] == (rules.has_angle_brackets(t),)
        assert urls[p] == (rules.remove_urls(t.lower()),)
        assert emails[p] == (rules.remove_emails(rules.remove_urls(t.lower())),)


def test_training_input_profile(spark, folder):
    scan = MS.scan_labelled_tree(spark, folder).select("path", "label").toPandas()
    files = _files(folder).merge(scan, on="path")
    want = {}
    for _, r in files.iterrows():
        enc, t = rules.decode(bytes(r["content"]))
        w = want.setdefault(r["label"], [0, 0, 0, 0, 0, 0])
        w[0] += 1
        w[1] += not t.strip()
        w[2] += enc == "utf-16"
        w[3] += enc == "iso-8859-1"
        w[4] += rules.is_html(t)
        w[5] += len(bytes(r["content"]))
    got = {r[0]: list(r[1:]) for r in MS.training_input_profile(spark, folder).collect()}
    assert got == want
