"""TF-IDF features: term counts, capped vocabulary, smoothed IDF, unit vectors.

The statistics are DataFrame aggregates over a long table (id, term, tf):

- vocabulary: the k terms with the highest total count (ties: term
  ascending), a top-k taken per partition and merged, so at most k rows per
  task reach the final sort
- idf = ln((1 + N) / (1 + df)) + 1, N = corpus documents (empty ones included)
- weight = tf * idf / sqrt(sum over the document of (tf * idf)^2)

For Spark ML estimators the same vectorizer is a ``PipelineModel`` of
``CountVectorizerModel`` (the vocabulary in rank order), ``ElementwiseProduct``
(the idf values) and ``Normalizer(p=2)``, so scoring stays in the JVM and the
model saves as one folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mailsieve.operators.bayes import document_term_counts
from mailsieve.operators.cleaners import svc_terms
from mailsieve.session import bounded_rows

DEFAULT_MAX_FEATURES = 5000
#: Rows of term counts from which on rare terms are looked for and left out first, and hashed groups of terms for that.
MANY_COUNTS = 50_000_000
TERM_GROUPS = 1_000_000


def term_counts(docs: DataFrame, id_col: str = "doc_id", clean_col: str = "clean_text") -> DataFrame:
    """id, term, tf over the vectorizer's terms (tokens of two or more characters)."""
    return document_term_counts(docs.select(id_col, svc_terms(F.col(clean_col)).alias("_terms")), id_col, "_terms")


def without_rare_terms(tf: DataFrame, k: int) -> DataFrame:
    """``tf`` without most of the terms that cannot be among the k most frequent ones; none of those is lost.

    Any k terms prove a lower bound: the k-th largest total is at least the
    smallest of theirs. Those of a sample are usually close to the best. Terms
    are also summed in hashed groups, of which there are few, and no total is
    larger than that of its group. So terms of groups below the bound go, before
    any of them is shuffled.
    """
    group = F.pmod(F.xxhash64("term"), F.lit(TERM_GROUPS))
    likely = tf.sample(1 / 16, seed=1).groupBy("term").agg(F.sum("tf").alias("n")).orderBy(F.desc("n")).limit(k)
    known = tf.join(F.broadcast(likely.select("term")), "term").groupBy("term").agg(F.sum("tf").alias("n"))
    found, bound = known.agg(F.count("*"), F.min("n")).first()
    if found < k:
        return tf
    heavy = tf.groupBy(group.alias("_group")).agg(F.sum("tf").alias("n")).where(F.col("n") >= bound).select("_group")
    return tf.withColumn("_group", group).join(heavy, "_group", "left_semi").drop("_group")


def top_terms(tf: DataFrame, k: int = DEFAULT_MAX_FEATURES) -> DataFrame:
    """term, total, rank of the k terms with the largest total count (ties: term ascending)."""
    if tf.count() > MANY_COUNTS:
        tf = without_rare_terms(tf, k)
    totals = tf.groupBy("term").agg(F.sum("tf").cast("bigint").alias("total"))
    top = totals.orderBy(F.desc("total"), F.asc("term")).limit(k)
    # At most k rows: numbering them in one partition is bounded work.
    w = Window.orderBy(F.desc("total"), F.asc("term"))
    return top.select("term", "total", F.row_number().over(w).cast("int").alias("rank"))


def idf_table(tf: DataFrame, vocab: DataFrame, n_docs) -> DataFrame:
    """term, df, idf for the vocabulary terms; ``n_docs`` is a number or scalar Column."""
    n = F.lit(n_docs) if not isinstance(n_docs, Column) else n_docs
    dfreq = tf.join(vocab.select("term"), "term").groupBy("term").agg(F.count("*").alias("df"))
    return dfreq.select("term", "df", (F.log((1 + n) / (1 + F.col("df"))) + 1).alias("idf"))


def unit_vectors(tf: DataFrame, idf: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """id, term, weight: L2-normalised tf * idf over the vocabulary terms."""
    w = tf.join(F.broadcast(idf.select("term", "idf")), "term").select(id_col, "term", (F.col("tf") * F.col("idf")).alias("w"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(id_col)))
    return w.select(id_col, "term", (F.col("w") / norm).alias("weight"))


def gamma_stats(vectors: DataFrame, n_docs, n_features) -> DataFrame:
    """n_docs, n_features, variance of all matrix entries (zeros included), gamma_scale, gamma_auto."""
    nd = F.lit(n_docs) if not isinstance(n_docs, Column) else n_docs
    nf = F.lit(n_features) if not isinstance(n_features, Column) else n_features
    s = vectors.agg(F.coalesce(F.sum("weight"), F.lit(0.0)).alias("s1"),
                    F.coalesce(F.sum(F.col("weight") * F.col("weight")), F.lit(0.0)).alias("s2"))
    cells = nd.cast("double") * nf.cast("double")
    mean = F.col("s1") / cells
    var = F.col("s2") / cells - mean * mean
    return s.select(
        nd.cast("bigint").alias("n_docs"),
        nf.cast("bigint").alias("n_features"),
        var.alias("variance"),
        F.when(var > 0, 1.0 / (nf * var)).otherwise(F.lit(1.0)).alias("gamma_scale"),
        (1.0 / nf).cast("double").alias("gamma_auto"),
    )


def mnb_fit(vectors: DataFrame, labels: DataFrame, vocab: DataFrame, alphas=(0.1, 0.5, 1.0),
            id_col: str = "doc_id", group_col: str | None = None, groups=()) -> tuple:
    """Multinomial naive Bayes on TF-IDF weights for a grid of alphas in one pass.

    ``labels`` holds (id, label 0/1 [, group]) of every training document,
    documents without a vocabulary term included. For each alpha, class and
    vocabulary term: log_prob = ln((W + alpha) / (W_c + alpha * |V|)), W =
    summed weights of the term over the class, W_c = summed weights of the
    class; log_prior = ln(documents of the class / all documents), unsmoothed.
    With ``group_col`` one model is fitted per group value of ``groups``.

    Returns (terms, classes): terms = alpha, [group], label, term, log_prob;
    classes = [group], label, log_prior.
    """
    g = [group_col] if group_col else []
    w = vectors.join(labels, id_col).groupBy(*g, "label", "term").agg(F.sum("weight").alias("W"))
    n_c = labels.groupBy(*g, "label").agg(F.count("*").alias("n_c"))
    # One row per (group, class): a bounded table, summed per group by a window.
    classes = n_c.select(*g, "label", F.log(F.col("n_c") / F.sum("n_c").over(Window.partitionBy(*g))).alias("log_prior"))
    class_w = w.groupBy(*g, "label").agg(F.sum("W").alias("W_c"))
    n_vocab = vocab.select(F.count("*")).scalar()
    grid = vocab.select(
        "term",
        F.explode(F.array(F.lit(0), F.lit(1))).alias("label"),
    ).select("term", "label", F.explode(F.array(*[F.lit(float(a)) for a in alphas])).alias("alpha"))
    if g:
        grid = grid.select("*", F.explode(F.array(*[F.lit(v) for v in groups])).alias(group_col))
    terms = (
        grid.join(w, g + ["label", "term"], "left")
        .join(class_w, g + ["label"], "left")
        .select(
            "alpha", *g, "label", "term",
            F.log((F.coalesce("W", F.lit(0.0)) + F.col("alpha"))
                  / (F.coalesce("W_c", F.lit(0.0)) + F.col("alpha") * n_vocab)).alias("log_prob"),
        )
    )
    return terms, classes


def mnb_predict(vectors: DataFrame, docs: DataFrame, terms: DataFrame, classes: DataFrame,
                id_col: str = "doc_id", group_col: str | None = None) -> DataFrame:
    """alpha, [group], id, prediction (1 when the class-1 score is larger, ties to 0).

    score = log_prior + sum of weight * log_prob over the document's terms; a
    document without terms scores its prior. ``docs`` holds (id [, group]).
    """
    g = [group_col] if group_col else []
    alphas = terms.select("alpha").distinct()
    parts = (
        vectors.join(docs, id_col)
        .join(terms, g + ["term"])
        .select("alpha", *g, id_col, "label", (F.col("weight") * F.col("log_prob")).alias("part"))
    )
    alpha_list = [r["alpha"] for r in bounded_rows(alphas, 1000, "alpha grid")]
    base = (
        docs.select(*g, id_col, F.explode(F.array(*[F.lit(a) for a in alpha_list])).alias("alpha"))
        .select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("label"))
        .join(classes, g + ["label"])
        .select("alpha", *g, id_col, "label", F.col("log_prior").alias("part"))
    )
    scores = base.unionByName(parts).groupBy("alpha", *g, id_col, "label").agg(F.sum("part").alias("score"))
    pivot = scores.groupBy("alpha", *g, id_col).agg(
        F.max(F.when(F.col("label") == 1, F.col("score"))).alias("s1"),
        F.max(F.when(F.col("label") == 0, F.col("score"))).alias("s0"),
    )
    better = F.col("s1").isNotNull() & (F.col("s0").isNull() | (F.col("s1") > F.col("s0")))
    return pivot.select("alpha", *g, id_col, F.when(better, 1).otherwise(0).alias("prediction"))


@dataclass
class Vectorizer:
    """A fitted TF-IDF vectorizer: vocabulary in rank order and idf per term."""

    terms: list
    idf: list

    MAX_TERMS = 1_000_000

    @classmethod
    def from_tables(cls, vocab: DataFrame, idf: DataFrame) -> "Vectorizer":
        rows = bounded_rows(vocab.join(idf, "term").select("rank", "term", "idf"), cls.MAX_TERMS, "vocabulary")
        rows = sorted(rows, key=lambda r: r["rank"])
        return cls([r["term"] for r in rows], [float(r["idf"]) for r in rows])

    def pipeline(self, terms_col: str = "terms", features_col: str = "features"):
        from pyspark.ml import PipelineModel
        from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
        from pyspark.ml.linalg import Vectors

        cv = CountVectorizerModel.from_vocabulary(self.terms, inputCol=terms_col, outputCol="_tf")
        scale = ElementwiseProduct(scalingVec=Vectors.dense(self.idf), inputCol="_tf", outputCol="_tfidf")
        norm = Normalizer(p=2.0, inputCol="_tfidf", outputCol=features_col)
        return PipelineModel(stages=[cv, scale, norm])
