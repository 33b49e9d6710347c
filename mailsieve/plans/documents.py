"""Queries over a folder of document tables (documents, labels, pages, stop lists).

Labelled documents stand in for a labelled mail tree: ``labels.quality`` 0
is the class 'Spam', 1 is 'Clean'. Each query function takes a session and
the folder holding the Parquet tables and returns a DataFrame. Constants
ending in ``_SQL`` state in DuckDB SQL what the query of the same name
returns; they are used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.functions import html as H
from mailsieve.functions import text as T
from mailsieve.operators import bayes, evaluate, language
from mailsieve.operators.cleaners import nb_score_tokens, with_nb_train_tokens, with_svc_clean_text
from mailsieve.plans import sqltext as Q
from mailsieve.session import materialize
from mailsieve.sources.tables import Tables


def labelled_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, text, label ('Spam' for quality 0, 'Clean' for 1) of labelled documents."""
    label = F.when(F.col("quality") == 0, F.lit("Spam")).when(F.col("quality") == 1, F.lit("Clean"))
    return (
        documents.select("doc_id", "text")
        .join(labels.select("doc_id", "quality"), "doc_id")
        .select("doc_id", "text", label.alias("label"))
        .where(F.col("label").isNotNull())
    )


# ---------------------------------------------------------------- text rules

def remove_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with stand-alone digit runs deleted."""
    d = Tables(spark, folder).documents
    return d.select("doc_id", T.remove_numbers("text").alias("text"))


def remove_punctuation(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with every non-word, non-space character deleted."""
    d = Tables(spark, folder).documents
    return d.select("doc_id", T.remove_punctuation("text").alias("text"))


def normalize_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with white-space runs collapsed to one blank and trimmed."""
    d = Tables(spark, folder).documents
    return d.select("doc_id", T.normalize_whitespace("text").alias("text"))


REMOVE_NUMBERS_SQL = f"SELECT doc_id, {Q.remove_numbers('text')} AS text FROM documents"
REMOVE_PUNCTUATION_SQL = f"SELECT doc_id, {Q.remove_punctuation('text')} AS text FROM documents"
NORMALIZE_WHITESPACE_SQL = f"SELECT doc_id, {Q.normalize_whitespace('text')} AS text FROM documents"


def html_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each page, markup removed, joined with one blank."""
    p = Tables(spark, folder).pages
    return p.select("page_id", F.coalesce(H.html_to_text("html"), F.lit("")).alias("words"))


def html_to_text_glued(spark: SparkSession, folder: str) -> DataFrame:
    """Text of each page, pieces between markup stripped and joined with nothing."""
    p = Tables(spark, folder).pages
    return p.select("page_id", F.coalesce(H.html_to_text_glued("html"), F.lit("")).alias("text"))


HTML_TO_TEXT_SQL = f"SELECT page_id, coalesce({Q.html_to_text('html')}, '') AS words FROM pages"
HTML_TO_TEXT_GLUED_SQL = f"SELECT page_id, coalesce({Q.html_to_text_glued('html')}, '') AS text FROM pages"


def preprocess_nb_score(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring tokens of every document (no stop words removed)."""
    d = Tables(spark, folder).documents
    tok = d.select("doc_id", nb_score_tokens("text").alias("t"))
    return tok.select("doc_id", F.array_join("t", " ").alias("tokens"), F.size("t").cast("int").alias("n_tokens"))


PREPROCESS_NB_SCORE_SQL = f"""
SELECT doc_id, array_to_string(t, ' ') AS tokens, CAST(len(t) AS INTEGER) AS n_tokens
FROM (SELECT doc_id, {Q.nb_score_words("coalesce(text, '')")} AS t FROM documents)
"""


def preprocess_nb_train(spark: SparkSession, folder: str) -> DataFrame:
    """Training tokens of every document: stop words of the voted list removed first."""
    t = Tables(spark, folder)
    lists = language.StopLists.from_table(t.stop_words)
    d = with_nb_train_tokens(t.documents.select("doc_id", "text"), lists, out="t")
    return d.select("doc_id", "list_name", F.array_join("t", " ").alias("tokens"), F.size("t").cast("int").alias("n_tokens"))


def preprocess_svc(spark: SparkSession, folder: str) -> DataFrame:
    """Support-vector clean text of every document."""
    t = Tables(spark, folder)
    lists = language.StopLists.from_table(t.stop_words)
    return with_svc_clean_text(t.documents.select("doc_id", "text"), lists).select("doc_id", "clean_text")


# ---------------------------------------------------------------- language

def stopword_table(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lower-case stop words per list with list sizes."""
    return language.stopword_table(Tables(spark, folder).stop_words)


STOPWORD_TABLE_SQL = """
WITH w AS (SELECT DISTINCT list_name, lower(word) AS word FROM stop_words)
SELECT list_name, word, count(*) OVER (PARTITION BY list_name) AS list_size FROM w
"""


def lang_name(spark: SparkSession, folder: str) -> DataFrame:
    """Stop-list name of each document's language code."""
    t = Tables(spark, folder)
    return language.lang_name(t.documents, t.language_names, t.stop_words)


LANG_NAME_SQL = """
SELECT d.doc_id, d.lang, n.list_name,
       coalesce(n.list_name IN (SELECT list_name FROM stop_words), false) AS has_list
FROM documents d LEFT JOIN language_names n ON n.lang_code = d.lang
"""


def detect_language(spark: SparkSession, folder: str) -> DataFrame:
    """Stop-list vote per document."""
    t = Tables(spark, folder)
    return language.detect_language(t.documents, language.StopLists.from_table(t.stop_words))


def _vote_sql(source: str, id_col: str, text_expr: str) -> str:
    """CTEs sw, rt (raw tokens with position), pick (id, list_name) for a source table."""
    return f"""
sw AS (SELECT DISTINCT list_name, lower(word) AS word FROM stop_words),
src AS (SELECT {id_col} AS id, {text_expr} AS t FROM {source}),
rt AS (SELECT id, unnest({Q.words('t')}) AS tok, generate_subscripts({Q.words('t')}, 1) AS pos FROM src),
hits AS (SELECT rt.id, sw.list_name, count(*) AS n FROM rt JOIN sw ON lower(rt.tok) = sw.word GROUP BY ALL),
best AS (SELECT id, max(n) AS b FROM hits GROUP BY id),
pick AS (SELECT h.id, min(h.list_name) AS list_name, max(h.n) AS hits
         FROM hits h JOIN best USING (id) WHERE h.n = best.b GROUP BY h.id HAVING count(*) = 1),
kept AS (SELECT rt.id, string_agg(rt.tok, ' ' ORDER BY rt.pos) AS kt
         FROM rt LEFT JOIN pick USING (id)
         LEFT JOIN sw s2 ON s2.list_name = pick.list_name AND s2.word = lower(rt.tok)
         WHERE s2.word IS NULL GROUP BY rt.id)"""


DETECT_LANGUAGE_SQL = f"""
WITH {_vote_sql('documents', 'doc_id', "coalesce(text, '')")}
SELECT d.doc_id, p.list_name, coalesce(p.hits, 0) AS hits
FROM documents d LEFT JOIN pick p ON p.id = d.doc_id
"""


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the stop words of their recorded language."""
    t = Tables(spark, folder)
    return language.remove_stopwords(t.documents, t.language_names, language.StopLists.from_table(t.stop_words))


REMOVE_STOPWORDS_SQL = f"""
WITH sw AS (SELECT DISTINCT list_name, lower(word) AS word FROM stop_words),
d AS (SELECT doc_id, n.list_name, {Q.words("coalesce(text, '')")} AS toks
      FROM documents LEFT JOIN language_names n ON n.lang_code = documents.lang),
rt AS (SELECT doc_id, list_name, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos FROM d),
kept AS (SELECT rt.doc_id, string_agg(rt.tok, ' ' ORDER BY rt.pos) AS kt, count(*) AS nk
         FROM rt LEFT JOIN sw ON sw.list_name = rt.list_name AND sw.word = lower(rt.tok)
         WHERE sw.word IS NULL GROUP BY rt.doc_id)
SELECT d.doc_id, coalesce(k.kt, '') AS text, CAST(len(d.toks) - coalesce(k.nk, 0) AS BIGINT) AS n_removed
FROM d LEFT JOIN kept k USING (doc_id)
"""


def language_vote_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Stop-list vote against the recorded language, per language."""
    t = Tables(spark, folder)
    lists = language.StopLists.from_table(t.stop_words)
    return language.language_vote_accuracy(t.documents, t.language_names, t.stop_words, lists)


LANGUAGE_VOTE_ACCURACY_SQL = f"""
WITH {_vote_sql('documents', 'doc_id', "coalesce(text, '')")},
j AS (SELECT d.lang, n.list_name AS expected, p.list_name AS found
      FROM documents d LEFT JOIN language_names n ON n.lang_code = d.lang LEFT JOIN pick p ON p.id = d.doc_id)
SELECT lang, count(*) AS n_docs,
       count(*) FILTER (WHERE found IS NOT NULL AND expected IS NOT NULL AND found = expected) AS n_right,
       count(*) FILTER (WHERE found IS NULL) AS n_none,
       count(*) FILTER (WHERE found IS NOT NULL AND (expected IS NULL OR found <> expected)) AS n_wrong
FROM j GROUP BY lang
"""


# ---------------------------------------------------------------- naive Bayes

def training_tokens(t: Tables) -> DataFrame:
    """doc_id, label, tokens of the training cleaner over the labelled documents."""
    lists = language.StopLists.from_table(t.stop_words)
    docs = labelled_documents(t.documents, t.labels)
    return with_nb_train_tokens(docs, lists).select("doc_id", "label", "tokens")


def training_statistics(t: Tables) -> DataFrame:
    """Materialized word and document counts per class (see ``bayes.training_statistics``)."""
    return materialize(bayes.training_statistics(training_tokens(t)))


def vocab(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct training words with their total counts."""
    return bayes.vocabulary(training_statistics(Tables(spark, folder)))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word per class."""
    return bayes.word_counts(training_statistics(Tables(spark, folder)))


def class_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens per class."""
    return bayes.class_stats(training_statistics(Tables(spark, folder)))


def nb_priors(spark: SparkSession, folder: str) -> DataFrame:
    """Unsmoothed log prior and likelihood denominator per class."""
    return bayes.priors(training_statistics(Tables(spark, folder))).select("label", "log_prior", "denom")


def trained_model(t: Tables) -> bayes.NaiveBayesModel:
    stats = training_statistics(t)
    model = bayes.fit(stats)
    return bayes.NaiveBayesModel(materialize(model.classes), materialize(model.words))


def nb_word_probs(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed log-likelihood of every vocabulary word in every class."""
    return trained_model(Tables(spark, folder)).words


def _class_scores(t: Tables, documents: DataFrame | None = None) -> DataFrame:
    model = trained_model(t)
    docs = (t.documents if documents is None else documents).select("doc_id", nb_score_tokens("text").alias("tokens"))
    return bayes.class_scores(docs, model)


def _scores(t: Tables) -> DataFrame:
    return _class_scores(t).select("doc_id", F.inline("scores"))


def nb_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document for every class."""
    return _scores(Tables(spark, folder))


def _predictions(t: Tables, documents: DataFrame | None = None) -> DataFrame:
    p = _class_scores(t, documents).select("doc_id", bayes.best_class(F.col("scores")).alias("predicted"))
    v = bayes.verdict(F.col("predicted"))
    return p.select("doc_id", "predicted", v.alias("verdict"),
                    F.concat(F.col("doc_id").cast("string"), F.lit("|"), v).alias("line"))


def nb_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted class, verdict and verdict line of every document."""
    return _predictions(Tables(spark, folder))


def _confusion(t: Tables) -> DataFrame:
    # Only labelled documents are cleaned and scored. Unlike in training, one without a quality counts as clean.
    label = F.when(F.col("quality") == 0, F.lit("Spam")).otherwise(F.lit("Clean"))
    truth = t.labels.select("doc_id", label.alias("label"))
    labelled = t.documents.join(truth.select("doc_id"), "doc_id", "left_semi")
    return evaluate.confusion(truth.join(_predictions(t, labelled), "doc_id"))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """True class against predicted class over the labelled documents."""
    return _confusion(Tables(spark, folder))


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of labelled documents predicted right."""
    return evaluate.accuracy(_confusion(Tables(spark, folder)))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with summary rows."""
    return evaluate.classification_report(_confusion(Tables(spark, folder)))


_TRAIN_TEXT = f"CASE WHEN {Q.is_html("coalesce(text, '')")} THEN {Q.html_to_text('text')} ELSE coalesce(text, '') END"
_NB_TRAIN_CTES = f"""
{_vote_sql("(SELECT d.doc_id, d.text FROM documents d JOIN labels l USING (doc_id) WHERE l.quality IN (0, 1))",
           "doc_id",
           _TRAIN_TEXT)},
tr AS (SELECT src.id AS doc_id, CASE l.quality WHEN 0 THEN 'Spam' ELSE 'Clean' END AS label,
              {Q.words(Q.remove_punctuation(Q.remove_numbers("lower(coalesce(kept.kt, ''))")))} AS tokens
       FROM src JOIN labels l ON l.doc_id = src.id LEFT JOIN kept ON kept.id = src.id),
wc AS (SELECT label, w AS word, count(*) AS n FROM (SELECT label, unnest(tokens) AS w FROM tr) GROUP BY ALL),
cs AS (SELECT label, count(*) AS n_docs, sum(len(tokens)) AS n_tokens FROM tr GROUP BY label),
vb AS (SELECT word, sum(n) AS n FROM wc GROUP BY word),
pr AS (SELECT label, ln(n_docs / (SELECT sum(n_docs) FROM cs)) AS log_prior,
              CAST(n_tokens + (SELECT count(*) FROM vb) AS BIGINT) AS denom FROM cs),
wp AS (SELECT pr.label, vb.word, ln((coalesce(wc.n, 0) + 1) / pr.denom) AS log_prob
       FROM vb CROSS JOIN pr LEFT JOIN wc ON wc.label = pr.label AND wc.word = vb.word),
sc AS (SELECT d.doc_id, pr.label, pr.log_prior + coalesce(s.s, 0) AS score
       FROM documents d CROSS JOIN pr
       LEFT JOIN (SELECT t.doc_id, wp.label, sum(wp.log_prob) AS s
                  FROM (SELECT doc_id, unnest({Q.nb_score_words("coalesce(text, '')")}) AS w FROM documents) t
                  JOIN wp ON wp.word = t.w GROUP BY ALL) s
         ON s.doc_id = d.doc_id AND s.label = pr.label),
pd AS (SELECT doc_id, arg_min(label, (-round(score, 6), label)) AS predicted FROM sc GROUP BY doc_id),
cm AS (SELECT CASE l.quality WHEN 0 THEN 'Spam' ELSE 'Clean' END AS label, pd.predicted, count(*) AS n
       FROM labels l JOIN pd USING (doc_id) JOIN documents USING (doc_id) GROUP BY ALL)"""

VOCAB_SQL = f"WITH {_NB_TRAIN_CTES}\nSELECT word, CAST(n AS BIGINT) AS n FROM vb"
WORD_COUNTS_SQL = f"WITH {_NB_TRAIN_CTES}\nSELECT label, word, n FROM wc"
CLASS_STATS_SQL = f"WITH {_NB_TRAIN_CTES}\nSELECT label, n_docs, CAST(n_tokens AS BIGINT) AS n_tokens FROM cs"
NB_PRIORS_SQL = f"WITH {_NB_TRAIN_CTES}\nSELECT label, log_prior, denom FROM pr"
NB_WORD_PROBS_SQL = f"WITH {_NB_TRAIN_CTES}\nSELECT label, word, log_prob FROM wp"
NB_SCORES_SQL = f"WITH {_NB_TRAIN_CTES}\nSELECT doc_id, label, score FROM sc"
NB_PREDICT_SQL = f"""WITH {_NB_TRAIN_CTES}
SELECT doc_id, predicted, CASE WHEN predicted = 'Spam' THEN 'inf' ELSE 'cln' END AS verdict,
       CAST(doc_id AS VARCHAR) || '|' || CASE WHEN predicted = 'Spam' THEN 'inf' ELSE 'cln' END AS line FROM pd"""
CONFUSION_MATRIX_SQL = f"WITH {_NB_TRAIN_CTES}\nSELECT label, predicted, n FROM cm"
ACCURACY_SQL = f"""WITH {_NB_TRAIN_CTES}
SELECT sum(n) AS n, sum(n) FILTER (WHERE label = predicted) AS n_right,
       sum(n) FILTER (WHERE label = predicted) / sum(n) AS accuracy,
       round(100 * sum(n) FILTER (WHERE label = predicted) / sum(n), 2) AS accuracy_pct FROM cm"""
