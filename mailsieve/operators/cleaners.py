"""The three message cleaners, composed from column functions.

- ``nb_score_tokens``: naive Bayes scoring: markup out, lower case, numbers
  and punctuation out, split into words. No stop words are removed.
- ``with_nb_train_tokens``: naive Bayes training: as scoring, but the stop words of
  the voted language are removed from the raw tokens first (so 'The' matches,
  'the,' does not).
- ``with_svc_clean_text``: support-vector cleaner: glued markup text, lower case,
  URLs, addresses, numbers and punctuation out, then stop words of the voted
  language, white space collapsed.

Training and scoring differ on purpose: stop words are only removed when
training the naive Bayes model. The cleaners that vote a language add columns
to a DataFrame, so that the intermediate arrays are computed once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsieve.functions.html import has_angle_brackets, html_to_text, html_to_text_glued, is_html
from mailsieve.functions.text import (
    lower,
    remove_emails,
    remove_numbers,
    remove_punctuation,
    remove_urls,
    split_words,
)
from mailsieve.operators.language import StopLists, StopTable


def _text(c) -> Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))


def markup_to_words(text) -> Column:
    """The words of the markup when the text holds a start tag, else the text."""
    t = _text(text)
    return F.when(is_html(t), html_to_text(t)).otherwise(t)


def word_tokens(text) -> Column:
    """Lower case, numbers out, punctuation out, split at white space."""
    return split_words(remove_punctuation(remove_numbers(lower(text))))


def nb_score_tokens(text) -> Column:
    return word_tokens(markup_to_words(text))


def with_nb_train_tokens(df: DataFrame, lists: StopLists | StopTable, text_col: str = "text",
                         out: str = "tokens", list_col: str = "list_name") -> DataFrame:
    """Add the training tokens and the voted stop list of ``text_col``."""
    df = df.withColumn("_nb_text", markup_to_words(text_col))
    df = lists.with_vote(df, F.col("_nb_text"), list_col=list_col, hits_col="_nb_hits")
    df = lists.with_kept_words(df, split_words("_nb_text"), list_col, "_nb_kept")
    return df.withColumn(out, word_tokens("_nb_kept")).drop("_nb_text", "_nb_hits", "_nb_kept")


def with_svc_clean_text(df: DataFrame, lists: StopLists | StopTable, text_col: str = "text", out: str = "clean_text") -> DataFrame:
    """Add the support-vector clean text of ``text_col``."""
    t = _text(text_col)
    t = F.when(has_angle_brackets(t), html_to_text_glued(t)).otherwise(t)
    df = df.withColumn("_svc_text", remove_punctuation(remove_numbers(remove_emails(remove_urls(lower(t))))))
    df = lists.with_vote(df, F.col("_svc_text"), list_col="_svc_list", hits_col="_svc_hits")
    df = lists.with_kept_words(df, split_words("_svc_text"), "_svc_list", "_svc_clean")
    return df.withColumn(out, F.col("_svc_clean")).drop("_svc_text", "_svc_list", "_svc_hits", "_svc_clean")


def svc_terms(clean_text) -> Column:
    """Terms the vectorizer sees: blank-separated tokens of two or more characters."""
    return F.filter(F.split(_text(clean_text), " "), lambda x: F.length(x) >= 2)
