"""Multinomial naive Bayes as DataFrame aggregates and joins.

Training statistics come from one aggregation: every document contributes its
tokens plus one marker row (word = null), and ``groupBy(label, word).count()``
yields word counts and document counts together, pre-aggregated map-side
before the shuffle (hot words collapse in the map tasks).

The model is two tables, as a data team stores it:

- classes: label, log_prior (unsmoothed), n_docs, n_tokens, denom
- words:   label, word, log_prob = ln((n + 1) / (n_tokens + |V|)) for every
  vocabulary word and every class, zero counts included

Scoring sends the frequent words of the model to every task, which sums its
documents' tokens for each class; only tokens of rarer words are shuffled and
joined. Every document gets a score for every class: documents without a known
word keep their prior.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsieve.functions.text import exploded
from mailsieve.session import bounded_rows, materialize

MAX_CLASSES = 10_000


def training_statistics(docs: DataFrame, label_col: str = "label", tokens_col: str = "tokens") -> DataFrame:
    """label, word, n; rows with a null word hold the number of documents of the label."""
    # No filter on the tokens here: it would be pushed below the projection
    # and evaluate the cleaning twice. A null token array explodes to nothing.
    marked = F.concat(F.col(tokens_col), F.array(F.lit(None).cast("string")))
    return (
        docs.where(F.col(label_col).isNotNull())
        .select(F.col(label_col).alias("label"), F.explode(marked).alias("word"))
        .groupBy("label", "word")
        .agg(F.count("*").alias("n"))
    )


def word_counts(stats: DataFrame) -> DataFrame:
    """label, word, n for each word occurring in the class."""
    return stats.where(F.col("word").isNotNull()).select("label", "word", "n")


def class_stats(stats: DataFrame) -> DataFrame:
    """label, n_docs (token-less documents included), n_tokens."""
    return stats.groupBy("label").agg(
        F.sum(F.when(F.col("word").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("n_docs"),
        F.sum(F.when(F.col("word").isNotNull(), F.col("n")).otherwise(0)).cast("bigint").alias("n_tokens"),
    )


def vocabulary(stats: DataFrame) -> DataFrame:
    """word, n: distinct training words over all classes with their total counts."""
    return word_counts(stats).groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))


def priors(stats: DataFrame) -> DataFrame:
    """label, log_prior (unsmoothed), denom = n_tokens + |V|, n_docs, n_tokens."""
    return _priors(class_stats(stats), word_counts(stats))


def _priors(cs: DataFrame, counts: DataFrame) -> DataFrame:
    total_docs = cs.select(F.sum("n_docs")).scalar()
    n_vocab = counts.select(F.count_distinct("word")).scalar()
    return cs.select(
        "label",
        F.log(F.col("n_docs") / total_docs).alias("log_prior"),
        (F.col("n_tokens") + n_vocab).cast("bigint").alias("denom"),
        "n_docs",
        "n_tokens",
    )


@dataclass
class NaiveBayesModel:
    """A fitted model: ``classes`` (label, log_prior, ...) and ``words`` (label, word, log_prob)."""

    classes: DataFrame
    words: DataFrame

    def class_rows(self) -> list:
        return bounded_rows(self.classes.select("label", "log_prior"), MAX_CLASSES, "class table")

    def labels(self) -> list:
        return sorted(r["label"] for r in self.class_rows())


def fit(stats: DataFrame) -> NaiveBayesModel:
    """Add-one smoothed model over the whole vocabulary, zero counts included.

    ``stats`` should be materialized (it is read several times). The dense
    word table is built by generating one row per class for every vocabulary
    word from the (bounded) class list, not by a cross join.
    """
    return _smoothed(class_stats(stats), word_counts(stats))


def update(model: NaiveBayesModel, stats: DataFrame) -> NaiveBayesModel:
    """The model after more documents, as if it had been trained on the old and the new ones together.

    ``model.classes`` needs n_docs and n_tokens: with them the add-one
    log-likelihoods give back the word counts they were made from. ``stats``
    holds the new documents' ``training_statistics``. Both should be stored
    tables, since they are read several times.
    """
    saved = model.words.where(F.col("word").isNotNull())
    n_vocab = saved.select(F.count_distinct("word")).scalar()
    totals = model.classes.select("label", "n_docs", "n_tokens")
    count = F.round(F.exp("log_prob") * (F.col("n_tokens") + n_vocab) - 1).cast("bigint")
    # A left join keeps the words of labels without a class row in the vocabulary, at count 0.
    old = saved.join(totals, "label", "left").select("label", "word", F.coalesce(count, F.lit(0)).alias("n"))
    counts = materialize(old.unionByName(word_counts(stats)).groupBy("label", "word").agg(F.sum("n").alias("n")), "counts")
    classes = totals.unionByName(class_stats(stats)).groupBy("label").agg(
        F.sum("n_docs").cast("bigint").alias("n_docs"), F.sum("n_tokens").cast("bigint").alias("n_tokens"))
    return _smoothed(classes, counts)


def _smoothed(class_totals: DataFrame, counts: DataFrame) -> NaiveBayesModel:
    classes = _priors(class_totals, counts)
    rows = bounded_rows(classes.select("label", "denom"), MAX_CLASSES, "class table")
    denom = F.create_map(*[x for r in rows for x in (F.lit(r["label"]), F.lit(float(r["denom"])))]) if rows else None
    labels = F.array(*[F.lit(r["label"]) for r in sorted(rows, key=lambda r: r["label"])])
    dense = counts.select("word").distinct().select("word", F.explode(labels).alias("label"))
    words = dense.join(counts, ["label", "word"], "left").select(
        "label",
        "word",
        F.log((F.coalesce(F.col("n"), F.lit(0)) + 1) / F.element_at(denom, F.col("label"))).alias("log_prob"),
    )
    return NaiveBayesModel(classes, words)


def document_term_counts(docs: DataFrame, id_cols, tokens_col: str = "tokens") -> DataFrame:
    """id columns, term, tf: one row per document and distinct token.

    All tokens of a document sit in the task that read it, so the map-side
    partial aggregation already yields the final counts; the shuffle moves
    one row per (document, term), never one row per token.
    """
    ids = [id_cols] if isinstance(id_cols, str) else list(id_cols)
    return (
        exploded(docs, ids, tokens_col, "term")
        .groupBy(*ids, "term")
        .agg(F.count("*").alias("tf"))
    )


WIDE_MAX_CLASSES = 64
BROADCAST_VALUES = 2_000_000  # words times classes of a model that is sent to every task


def _contributions(docs: DataFrame, model: NaiveBayesModel, id_col: str, tokens_col: str) -> DataFrame:
    """id, label, part: one zero row per document (label null) and tf * log_prob per known term."""
    tf = document_term_counts(docs, id_col, tokens_col)
    known = tf.join(model.words.withColumnRenamed("word", "term"), "term").select(
        id_col, "label", (F.col("tf") * F.col("log_prob")).alias("part")
    )
    base = docs.select(id_col, F.lit(None).cast("string").alias("label"), F.lit(0.0).alias("part"))
    return base.unionByName(known)


def _class_sums(docs: DataFrame, model: NaiveBayesModel, rows: list, id_col: str, tokens_col: str) -> DataFrame:
    """id, ``_s0``, ``_s1``, ... (summed log_prob for each class of ``rows``, null if none), ``_known`` (tokens in the model).

    The most frequent words of the model, up to ``BROADCAST_VALUES`` values, are
    sent to every task, one row for each word. Their tokens are summed where the
    documents are read. Only the other tokens are shuffled, to be joined with the
    rest of the model.
    """
    places = range(len(rows))
    of_class = [F.sum(F.when(F.col("label") == r["label"], F.col("log_prob"))).alias(f"_p{i}") for i, r in enumerate(rows)]
    words = model.words.where(F.col("word").isNotNull()).groupBy(F.col("word").alias("_term")).agg(*of_class)
    words = materialize(words, "words-by-class")
    n_words, most, rare = words.count(), BROADCAST_VALUES // len(rows), None
    if n_words > most:
        likely = F.array_max(F.array(*[f"_p{i}" for i in places]))
        bound = words.select(F.percentile_approx(likely, 1 - most / n_words)).first()[0]
        frequent = F.coalesce(likely > F.lit(bound), F.lit(False))
        words, rare = words.where(frequent), words.where(~frequent)
    # The null at the end keeps documents without tokens.
    tokens = F.concat(F.coalesce(tokens_col, F.array().cast("array<string>")), F.array(F.lit(None).cast("string")))
    found = docs.select(id_col, F.explode(tokens).alias("_token")).join(F.broadcast(words), F.col("_token") == F.col("_term"), "left")
    sums = [*[F.sum(f"_p{i}").alias(f"_s{i}") for i in places], F.count("_term").alias("_known")]
    if rare is None:
        return found.groupBy(id_col).agg(*sums)
    other = F.when(F.col("_term").isNull(), F.col("_token")).alias("_other")
    parts = materialize(found.groupBy(id_col, other).agg(*sums, F.count("*").alias("_n")), "class-sums")
    joined = parts.select(id_col, "_other", "_n").join(rare, F.col("_other") == F.col("_term")).select(
        id_col, *[(F.col("_n") * F.col(f"_p{i}")).alias(f"_s{i}") for i in places], F.col("_n").alias("_known"))
    parts = parts.where(F.col("_other").isNull()).drop("_other", "_n").unionByName(joined)
    return parts.groupBy(id_col).agg(*[F.sum(c).alias(c) for c in joined.columns[1:]])


def _with_priors(rows: list) -> Column:
    """Array of label and score, from the sums ``_s0``, ``_s1``, ... of the classes ``rows``."""
    return F.array(*[
        F.struct(F.lit(r["label"]).alias("label"), (F.lit(float(r["log_prior"])) + F.coalesce(F.col(f"_s{i}"), F.lit(0.0))).alias("score"))
        for i, r in enumerate(rows)
    ])


def class_scores(docs: DataFrame, model: NaiveBayesModel, id_col: str = "doc_id", tokens_col: str = "tokens") -> DataFrame:
    """id, scores = array<struct<label, score>> in label order, one row per document.

    score = log_prior + sum over token occurrences of log_prob; tokens
    outside the vocabulary add nothing, a document with no known token scores
    its prior. With a bounded class list each document is one row with a sum
    for every class (``_class_sums``), and the arg-max needs no shuffle.
    """
    rows = sorted(model.class_rows(), key=lambda r: r["label"])
    if 0 < len(rows) <= WIDE_MAX_CLASSES:
        return _class_sums(docs, model, rows, id_col, tokens_col).select(id_col, _with_priors(rows).alias("scores"))
    parts = _contributions(docs, model, id_col, tokens_col)
    prior = F.create_map(*[x for r in rows for x in (F.lit(r["label"]), F.lit(float(r["log_prior"])))])
    labels = F.array(*[F.lit(r["label"]) for r in rows])
    base = docs.select(id_col, F.explode(labels).alias("label"), F.lit(0.0).alias("part"))
    long = (
        base.unionByName(parts.where(F.col("label").isNotNull()))
        .groupBy(id_col, "label")
        .agg(F.sum("part").alias("sum_lp"))
        .select(id_col, F.struct("label", (F.element_at(prior, F.col("label")) + F.col("sum_lp")).alias("score")).alias("s"))
    )
    # Many classes: one row per (document, class) first; a document's list
    # then holds one entry per class, a bounded number.
    return long.groupBy(id_col).agg(F.array_sort(F.collect_list("s")).alias("scores"))


def score(docs: DataFrame, model: NaiveBayesModel, id_col: str = "doc_id", tokens_col: str = "tokens") -> DataFrame:
    """id, label, score for every document and class (see ``class_scores``)."""
    wide = class_scores(docs, model, id_col, tokens_col)
    return wide.select(id_col, F.inline("scores"))


def best_class(scores: Column) -> Column:
    """The label with the highest score rounded to 6 decimals; ties go to the label first in code-point order."""
    keyed = F.transform(scores, lambda s: F.struct((-F.round(s["score"], 6)).alias("neg"), s["label"].alias("label")))
    return F.array_min(keyed)["label"]


def classify(docs: DataFrame, model: NaiveBayesModel, id_col: str = "doc_id", tokens_col: str = "tokens") -> DataFrame:
    """id, predicted for every document."""
    wide = class_scores(docs, model, id_col, tokens_col)
    return wide.select(id_col, best_class(F.col("scores")).alias("predicted"))


def classify_known(docs: DataFrame, model: NaiveBayesModel, id_col: str = "doc_id", tokens_col: str = "tokens") -> DataFrame:
    """id, predicted, known for every document; known: it has an id, and any of its tokens is a word of the model."""
    rows = sorted(model.class_rows(), key=lambda r: r["label"])
    if 0 < len(rows) <= WIDE_MAX_CLASSES:
        known = ((F.col("_known") > 0) & F.col(id_col).isNotNull()).alias("known")
        return _class_sums(docs, model, rows, id_col, tokens_col).select(id_col, best_class(_with_priors(rows)).alias("predicted"), known)
    terms = model.words.select(F.col("word").alias("term")).distinct()
    known = document_term_counts(docs, id_col, tokens_col).join(terms, "term", "left_semi").select(id_col).distinct()
    found = classify(docs, model, id_col, tokens_col).join(known.withColumn("known", F.lit(True)), id_col, "left")
    return found.select(id_col, "predicted", F.coalesce("known", F.lit(False)).alias("known"))


def predict(scores: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """id, predicted from long scores (id, label, score); same rule as ``best_class``."""
    best = F.min(F.struct((-F.round("score", 6)).alias("neg"), F.col("label").alias("label")))
    return scores.groupBy(id_col).agg(best.alias("b")).select(id_col, F.col("b.label").alias("predicted"))


def verdict(label: Column) -> Column:
    """'inf' when the class is exactly 'Spam', else 'cln'."""
    return F.when(label == F.lit("Spam"), F.lit("inf")).otherwise(F.lit("cln"))


def check_model(classes: DataFrame, words: DataFrame) -> DataFrame:
    """Per label: words with a row, words missing, probability mass, prior.

    A label that only occurs in the word table is reported with a null prior.
    """
    n_vocab = words.select(F.count_distinct("word")).scalar()
    per_label = words.groupBy("label").agg(
        F.count_distinct("word").alias("n_words"),
        F.sum(F.exp("log_prob")).alias("mass"),
    )
    c = classes.select("label", F.exp("log_prior").alias("prior"))
    j = c.join(per_label, "label", "full")
    return j.select(
        "label",
        F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"),
        (F.lit(n_vocab) - F.coalesce("n_words", F.lit(0))).cast("bigint").alias("n_missing"),
        F.coalesce("mass", F.lit(0.0)).alias("mass"),
        "prior",
    )


def top_indicative_words(words: DataFrame, positive: str = "Spam", negative: str = "Clean", k: int = 20) -> DataFrame:
    """rank, word, ratio = log_prob(positive) - log_prob(negative); the k largest, ties by word."""
    pair = words.where(F.col("label").isin(positive, negative)).groupBy("word").agg(
        F.max(F.when(F.col("label") == positive, F.col("log_prob"))).alias("p"),
        F.max(F.when(F.col("label") == negative, F.col("log_prob"))).alias("q"),
    )
    ranked = (
        pair.where(F.col("p").isNotNull() & F.col("q").isNotNull())
        .select("word", (F.col("p") - F.col("q")).alias("ratio"))
        .orderBy(F.desc("ratio"), F.asc("word"))
        .limit(k)
    )
    # At most k rows remain, so numbering them in one partition is bounded work.
    from pyspark.sql.window import Window

    w = Window.orderBy(F.desc("ratio"), F.asc("word"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "word", "ratio")
