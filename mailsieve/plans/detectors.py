"""Statistical detectors: language by character trigrams, charset by byte statistics.

Language: a multinomial naive Bayes over character trigrams (add-one
smoothing, unsmoothed prior), learned from documents whose language is
recorded and applied to every document. It uses the same training and
scoring operators as the spam model; trigrams are cut by a zero-width
look-ahead regular expression, so every overlapping trigram comes out of one
JVM expression per text.

Charset: byte-order marks first, then UTF-8 validity, then the model of
``functions.charset``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.functions.charset import guess_text
from mailsieve.operators import bayes, evaluate
from mailsieve.session import materialize
from mailsieve.sources import mailstore as M
from mailsieve.sources.tables import Tables


def trigrams(text) -> Column:
    """Overlapping character trigrams of the lower-cased text with a blank added at both ends."""
    t = F.col(text) if isinstance(text, str) else text
    padded = F.concat(F.lit(" "), F.lower(F.coalesce(t, F.lit(""))), F.lit(" "))
    return F.regexp_extract_all(padded, F.lit("(?s)(?=(.{3}))"), 1)


def fit_trigram_model(docs: DataFrame, text_col: str = "text", label_col: str = "lang") -> bayes.NaiveBayesModel:
    grams = docs.select(F.col(label_col).alias("label"), trigrams(text_col).alias("tokens"))
    stats = materialize(bayes.training_statistics(grams), "trigram-stats")
    model = bayes.fit(stats)
    return bayes.NaiveBayesModel(materialize(model.classes, "trigram-classes"), materialize(model.words, "trigram-words"))


def predict_language(docs: DataFrame, model: bayes.NaiveBayesModel, text_col: str = "text") -> DataFrame:
    """doc_id, lang_pred, known (the text has at least one trigram of the model)."""
    grams = docs.select("doc_id", trigrams(text_col).alias("tokens"))
    return bayes.classify_known(grams, model).select("doc_id", F.col("predicted").alias("lang_pred"), "known")


def detect_language_ngram(spark: SparkSession, folder: str) -> DataFrame:
    """Trigram language model fitted on 80 % of the documents with a language; prediction for all."""
    docs = Tables(spark, folder).documents.select("doc_id", "text", "lang")
    split = docs.select("doc_id", "lang", ((evaluate.hash_key("doc_id") % 5) == 0).alias("in_test"))
    train = docs.join(split.where(~F.col("in_test") & F.col("lang").isNotNull()).select("doc_id"), "doc_id", "left_semi")
    model = fit_trigram_model(train)
    pred = predict_language(docs, model)
    return pred.join(split, "doc_id").select(
        "doc_id", "lang_pred", (F.col("in_test") & F.col("lang").isNotNull()).alias("in_test"))


def detect_language_statistical(spark: SparkSession, folder: str) -> DataFrame:
    """Language code of every document by the trigram model, 'unknown' without any known trigram."""
    docs = Tables(spark, folder).documents.select("doc_id", "text", "lang")
    model = fit_trigram_model(docs.where(F.col("lang").isNotNull()))
    pred = predict_language(docs, model)
    return pred.select("doc_id", F.when(F.col("known"), F.col("lang_pred")).otherwise(F.lit("unknown")).alias("lang_code"))


def detect_charset_statistical(spark: SparkSession, folder: str) -> DataFrame:
    """path, charset, high_bytes (beyond ASCII) and c1_bytes (0x80-0x9F) of every mail file."""
    content, head = F.col("content"), F.hex(F.substring("content", 1, 3))
    latin = F.decode(content, "ISO-8859-1")
    high, c1 = (F.regexp_count(latin, F.lit(r)).cast("bigint") for r in ("[\\x{80}-\\x{FF}]", "[\\x{80}-\\x{9F}]"))
    files = Tables(spark, folder).mail_files.select(
        "path", head.alias("head"), high.alias("high_bytes"), c1.alias("c1_bytes"), guess_text(spark, content)["charset"].alias("guess")
    )
    charset = (
        F.when(F.col("head").startswith("FFFE"), F.lit("utf-16le"))
        .when(F.col("head").startswith("FEFF"), F.lit("utf-16be"))
        .when(F.col("head") == "EFBBBF", F.lit("utf-8-sig"))
        .when(F.col("high_bytes") == 0, F.lit("ascii"))
        .otherwise(F.col("guess"))
    )
    return files.select("path", charset.alias("charset"), "high_bytes", "c1_bytes")


LEGACY_CHARSETS = ("windows-1251", "koi8-r", "iso-8859-1")


def in_charsets(texts: DataFrame, charsets=LEGACY_CHARSETS, least_bytes: int = 200) -> DataFrame:
    """charset, text, content: each ``text`` written in every encoding that has all its characters, short results left out."""

    def write(batches):
        for pdf in batches:
            rows = []
            for text in pdf["text"]:
                for charset in charsets:
                    try:
                        content = text.encode(charset)
                    except UnicodeEncodeError:
                        continue
                    if len(content) >= least_bytes:
                        rows.append((charset, text, content))
            yield pd.DataFrame(rows, columns=["charset", "text", "content"])

    return texts.select("text").mapInPandas(write, "charset string, text string, content binary")


def legacy_charset_check(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the store's own mail is read back rightly after it was written in older encodings.

    Takes the UTF-8 mails with at least ten letters beyond ASCII. One row for
    each encoding: n_files written, n_right read back unchanged, their share.
    """
    mails = M.with_text(Tables(spark, folder).mail_files.select("content")).where("encoding = 'utf-8'")
    lettered = mails.where(F.regexp_count("text", F.lit(r"[\p{L}&&[^\x00-\x7F]]")) >= 10)
    written = in_charsets(lettered)
    read = written.select("charset", (guess_text(spark, F.col("content"))["text"] == F.col("text")).alias("right"))
    counts = read.groupBy("charset").agg(F.count("*").alias("n_files"), F.count_if("right").alias("n_right"))
    every = spark.createDataFrame([(c,) for c in LEGACY_CHARSETS], "encoding string")
    n = F.coalesce("n_files", F.lit(0))
    return every.join(counts, F.col("encoding") == F.col("charset"), "left").select(
        "encoding", n.alias("n_files"), F.coalesce("n_right", F.lit(0)).alias("n_right"),
        F.when(n > 0, F.col("n_right") / n).alias("share"),
    )
