"""Rare characters, labels and time zones that must not be lost or shifted. Texts and labels are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from rows import one_column
from pyspark.sql import functions as F

from mailsieve.functions.decode import decode_mail_text
from mailsieve.functions.html import html_to_text
from mailsieve.plans import documents, features


@pytest.mark.parametrize("encoding, mark", [("utf-16-le", b"\xff\xfe"), ("utf-16-be", b"\xfe\xff")])
def test_korean_utf16_survives(spark, encoding, mark):
    text = "한국 힣 ퟿ 😀 ok"
    df = one_column(spark, [bytearray(mark + text.encode(encoding))], "content", "binary")
    assert df.select(decode_mail_text("content")["text"]).first()[0] == text


def test_long_references_and_the_mark_character(spark):
    cases = {"<b>&#0000000065;</b>": "A", "&#x000000000042;": "B", "a&#65279;b": "a﻿b", "&#99999999999999999999;": "�", "&#0;": "�"}
    df = one_column(spark, list(cases))
    got = {r["text"]: r["t"] for r in df.select("text", html_to_text("text").alias("t")).collect()}
    assert got == cases


def test_documents_without_a_quality_stay_in_corpus_and_count_as_clean(spark, odd):
    labelled = spark.read.parquet(f"{odd}/labels.parquet").join(spark.read.parquet(f"{odd}/documents.parquet"), "doc_id")
    n = labelled.count()
    assert labelled.filter("quality is null").count() > 0
    confusion = documents.confusion_matrix(spark, odd).groupBy("label").agg(F.sum("n").alias("n")).collect()
    spam = labelled.filter("quality = 0").count()
    assert {r["label"]: r["n"] for r in confusion} == {"Spam": spam, "Clean": n - spam}
    assert features.labelled_corpus(features.Tables(spark, odd)).docs.count() == n
