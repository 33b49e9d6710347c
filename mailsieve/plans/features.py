"""TF-IDF features and model selection over labelled documents.

Labelled documents stand in for the two training folders: class 1 (spam) is
``labels.quality`` 0, class 0 (clean) is quality 1. Texts go through the
support-vector cleaner once; the cleaned terms are written to the shared
checkpoint folder and every statistic below reads that table.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.operators import classifiers as C
from mailsieve.operators import evaluate, language
from mailsieve.operators import tfidf as TF
from mailsieve.operators.cleaners import svc_terms, with_svc_clean_text
from mailsieve.operators.hinge import Task, fit_hinge, fit_hinges
from mailsieve.functions.text import exploded
from mailsieve.session import materialize, scratch_path, spread
from mailsieve.sources.tables import Tables

log = logging.getLogger(__name__)

ALPHAS = (0.1, 0.5, 1.0)
SWEEP_SIZES = (4000, 5000, 6000, 7000, 8000, 9000, 10000)
N_FOLDS = 3


@dataclass
class Corpus:
    """Cleaned corpus: ``docs`` (id, label, terms) and ``tf`` (id, term, tf), both staged."""

    docs: DataFrame
    tf: DataFrame
    id_col: str = "doc_id"

    @classmethod
    def build(cls, cleaned: DataFrame, id_col: str = "doc_id") -> "Corpus":
        staged = materialize(cleaned.select(id_col, "label", svc_terms(F.col("clean_text")).alias("terms")), "corpus")
        tf = exploded(staged, id_col, "terms", "term").groupBy(id_col, "term").agg(F.count("*").alias("tf"))
        return cls(staged, materialize(tf, "corpus-tf"), id_col)

    def subset(self, ids: DataFrame) -> "Corpus":
        """The corpus restricted to the ids of ``ids`` (a one-column DataFrame)."""
        return Corpus(self.docs.join(ids, self.id_col, "left_semi"), self.tf.join(ids, self.id_col, "left_semi"), self.id_col)

    def with_class(self) -> "Corpus":
        """The documents whose class is known, as fits and tests need them; the others count for vocabulary and idf only."""
        return self.subset(self.docs.where(F.col("label").isNotNull()).select(self.id_col))

    def n_docs(self):
        return self.docs.select(F.count("*")).scalar()


@dataclass
class Features:
    """A fitted vocabulary with idf, and the unit vectors of the fitting corpus."""

    vocab: DataFrame
    idf: DataFrame

    @classmethod
    def fit(cls, corpus: Corpus, k: int = TF.DEFAULT_MAX_FEATURES) -> "Features":
        vocab = materialize(TF.top_terms(corpus.tf, k), "vocab")
        idf = materialize(TF.idf_table(corpus.tf, vocab, corpus.n_docs()), "idf")
        return cls(vocab, idf)

    def vectors(self, corpus: Corpus) -> DataFrame:
        return TF.unit_vectors(corpus.tf, self.idf, corpus.id_col)

    def ml(self, corpus: Corpus) -> DataFrame:
        """id, label, features (Spark ML vectors) through the saved-model vectorizer."""
        pipe = TF.Vectorizer.from_tables(self.vocab, self.idf).pipeline("terms", "features")
        return pipe.transform(corpus.docs).select(corpus.id_col, F.col("label").cast("double").alias("label"), "features")


def svc_cleaned(documents: DataFrame, labels: DataFrame | None, stop_words: DataFrame) -> DataFrame:
    """doc_id, label (1 spam, 0 clean; null without labels), clean_text."""
    d = documents.select("doc_id", "text")
    if labels is not None:
        label = F.when(F.col("quality") == 0, F.lit(1)).when(F.col("quality") == 1, F.lit(0))
        d = d.join(labels.select("doc_id", label.alias("label")), "doc_id")
    else:
        d = d.withColumn("label", F.lit(None).cast("int"))
    return with_svc_clean_text(d, language.StopLists.from_table(stop_words))


def labelled_corpus(t: Tables) -> Corpus:
    """The documents of the labels table; those without a known quality have a null label."""
    return Corpus.build(svc_cleaned(t.documents, t.labels, t.stop_words))


# ---------------------------------------------------------------- TF-IDF tables

def tfidf_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Term counts per document as the vectorizer sees them (all documents)."""
    t = Tables(spark, folder)
    return Corpus.build(svc_cleaned(t.documents, None, t.stop_words)).tf


def tfidf_vocab(spark: SparkSession, folder: str) -> DataFrame:
    """The 5000 most frequent terms of the labelled documents."""
    return TF.top_terms(labelled_corpus(Tables(spark, folder)).tf, TF.DEFAULT_MAX_FEATURES)


def tfidf_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Document frequency and smoothed idf of every vocabulary term."""
    return Features.fit(labelled_corpus(Tables(spark, folder))).idf


def tfidf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Unit-length TF-IDF weights of the labelled documents."""
    c = labelled_corpus(Tables(spark, folder))
    return Features.fit(c).vectors(c)


def svm_gamma(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel widths 'scale' and 'auto' over the labelled TF-IDF matrix."""
    c = labelled_corpus(Tables(spark, folder))
    f = Features.fit(c)
    return TF.gamma_stats(f.vectors(c), c.n_docs(), f.vocab.select(F.count("*")).scalar())


def mnb_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial naive Bayes tables on TF-IDF weights for alpha 0.1, 0.5 and 1.0."""
    c = labelled_corpus(Tables(spark, folder))
    f, c = Features.fit(c), c.with_class()
    terms, classes = TF.mnb_fit(f.vectors(c), c.docs.select("doc_id", "label"), f.vocab, ALPHAS)
    return terms.join(classes, "label").select("alpha", "label", "term", "log_prob", "log_prior")


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """20 % test rows of the labels table, the same on every run."""
    labels = Tables(spark, folder).labels.select("doc_id")
    return evaluate.train_test_split(labels).select("doc_id", "is_test")


TRAIN_TEST_SPLIT_SQL = """
WITH k AS (SELECT doc_id, CAST(('0x' || substr(md5('42:' || CAST(doc_id AS VARCHAR)), 1, 15)) AS BIGINT) AS h FROM labels)
SELECT doc_id, row_number() OVER (ORDER BY h, doc_id) <= ceil(0.2 * (SELECT count(*) FROM labels)) AS is_test FROM k
"""


# ---------------------------------------------------------------- naive Bayes on TF-IDF, cross-validated

def _heldout_rows(df: DataFrame, k: int = N_FOLDS) -> DataFrame:
    """Each row once per fold it trains for: column ``heldout`` = the fold left out."""
    folds = F.array(*[F.lit(i) for i in range(k)])
    return df.select("*", F.explode(F.filter(folds, lambda h: h != F.col("fold"))).alias("heldout"))


def grid_search_mnb(spark: SparkSession, folder: str) -> DataFrame:
    """3-fold accuracy of TF-IDF naive Bayes per alpha, and the winning alpha."""
    c = labelled_corpus(Tables(spark, folder))
    f, c = Features.fit(c), c.with_class()
    vectors = f.vectors(c)
    folds = evaluate.stratified_folds(c.docs.select("doc_id", "label"), "label")
    folds = materialize(folds, "folds")
    train = _heldout_rows(folds)
    terms, classes = TF.mnb_fit(vectors, train.select("doc_id", "label", "heldout"), f.vocab, ALPHAS,
                                group_col="heldout", groups=list(range(N_FOLDS)))
    test = folds.select("doc_id", F.col("fold").alias("heldout"))
    pred = TF.mnb_predict(vectors, test, terms, classes, group_col="heldout")
    scored = pred.join(folds.select("doc_id", "label"), "doc_id")
    per_fold = scored.groupBy("alpha", "heldout").agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"))
    means = per_fold.groupBy("alpha").agg((F.sum("acc") / N_FOLDS).alias("mean_accuracy"))
    rows = sorted(means.collect(), key=lambda r: r["alpha"])
    best = max(rows, key=lambda r: (round(r["mean_accuracy"], 12), -r["alpha"])) if rows else None
    return spark.createDataFrame(
        [(float(r["alpha"]), float(r["mean_accuracy"]), best is not None and r["alpha"] == best["alpha"]) for r in rows],
        "alpha double, mean_accuracy double, is_best boolean",
    )


def max_features_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out accuracy of TF-IDF naive Bayes (alpha 1) for vocabulary caps 4000 to 10000.

    Test rows are those of ``train_test_split``. The transform and predict time
    of each cap is measured and written next to the results (table under the
    checkpoint root), outside the returned columns.
    """
    t = Tables(spark, folder)
    train, test = _split_corpus(labelled_corpus(t), t.labels)
    known = materialize(train.with_class().docs.select("doc_id", "label"), "sweep-classes")
    ranked = materialize(TF.top_terms(train.tf, max(SWEEP_SIZES)), "sweep-terms")
    n_train = train.n_docs()
    results, timings = [], []
    for k in SWEEP_SIZES:
        vocab = ranked.where(F.col("rank") <= k)
        idf = TF.idf_table(train.tf, vocab, n_train)
        terms, classes = TF.mnb_fit(TF.unit_vectors(train.tf, idf), known, vocab, (1.0,))
        started = time.perf_counter()
        pred = TF.mnb_predict(TF.unit_vectors(test.tf, idf), test.docs.select("doc_id"), terms, classes)
        acc = pred.join(test.docs.select("doc_id", "label"), "doc_id").agg(
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a")).first()["a"]
        seconds = time.perf_counter() - started
        n_terms = vocab.count()
        results.append((k, int(n_terms), float(acc or 0.0)))
        timings.append((k, seconds))
        log.info("max_features=%d accuracy=%.4f seconds=%.3f", k, acc or 0.0, seconds)
    spark.createDataFrame(timings, "max_features int, seconds double").write.parquet(scratch_path(spark, "sweep-timings"))
    return spark.createDataFrame(results, "max_features int, n_terms int, accuracy double")


# ---------------------------------------------------------------- support-vector machines and forests

def hinge_rows(f: Features, corpus: Corpus) -> DataFrame:
    """y (+1 spam, -1 clean), idx, val: each document's TF-IDF vector as sparse arrays.

    Documents without a vocabulary term are rows with empty arrays. A
    document's terms are bounded by its length, so collecting them per
    document is bounded work.
    """
    idx = f.vocab.select("term", (F.col("rank") - 1).alias("i"))
    per_doc = (
        f.vectors(corpus).join(idx, "term")
        .groupBy(corpus.id_col)
        .agg(F.collect_list(F.struct("i", "weight")).alias("p"))
    )
    empty_i, empty_v = F.array().cast("array<int>"), F.array().cast("array<double>")
    return corpus.docs.select(corpus.id_col, "label").join(per_doc, corpus.id_col, "left").select(
        (2 * F.col("label") - 1).cast("double").alias("y"),
        F.coalesce(F.transform("p", lambda x: x["i"]), empty_i).alias("idx"),
        F.coalesce(F.transform("p", lambda x: x["weight"]), empty_v).alias("val"),
    )


def linear_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Hinge-loss linear SVM (C = 1) on the labelled TF-IDF vectors: weight per term, bias as term null."""
    c = labelled_corpus(Tables(spark, folder))
    f, c = Features.fit(c), c.with_class()
    rows = materialize(hinge_rows(f, c), "hinge-rows")
    terms = TF.Vectorizer.from_tables(f.vocab, f.idf).terms
    fit = fit_hinge(rows, len(terms), 1.0)
    log.info("linear SVM objective %.9f", fit.objective)
    out = [(t, float(w)) for t, w in zip(terms, fit.weights.tolist())] + [(None, fit.bias)]
    return spark.createDataFrame(out, "term string, weight double")


def _split_corpus(c: Corpus, labels: DataFrame) -> tuple:
    """Training documents, and test documents with a known class, by the split of the whole labels table."""
    split = materialize(evaluate.train_test_split(labels.select("doc_id")), "split")
    train = c.subset(split.where(~F.col("is_test")).select("doc_id"))
    test = c.subset(split.where(F.col("is_test")).select("doc_id"))
    return train, test.with_class()


def gamma_scale(features: Features, corpus: Corpus) -> float:
    g = TF.gamma_stats(features.vectors(corpus), corpus.n_docs(), features.vocab.select(F.count("*")).scalar())
    return float(g.first()["gamma_scale"])


def rbf_svm(spark: SparkSession, folder: str) -> DataFrame:
    """RBF support-vector classifier (C = 1, gamma 'scale') fitted on train rows; test predictions."""
    t = Tables(spark, folder)
    train, test = _split_corpus(labelled_corpus(t), t.labels)
    f, train = Features.fit(train), train.with_class()
    gamma = gamma_scale(f, train)
    n_in = f.vocab.count()
    model = C.RbfSvm.fit(f.ml(train), n_in, gamma, 1.0, exact=True)
    out = model.transform(f.ml(test))
    return out.select("doc_id", F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"))


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest (100 trees, unlimited depth, seed 42) fitted on train rows; test predictions."""
    t = Tables(spark, folder)
    train, test = _split_corpus(labelled_corpus(t), t.labels)
    f, train = Features.fit(train), train.with_class()
    model = C.forest(100, None, 1).fit(f.ml(train))
    out = model.transform(C.vote_share(model, f.ml(test), output_col="p_spam"))
    return out.select(
        "doc_id", F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"), "p_spam",
    )


def _fold_frames(c: Corpus, f: Features) -> tuple:
    ml = materialize(f.ml(c), "ml")
    folds = evaluate.stratified_folds(c.docs.select("doc_id", "label"), "label").select("doc_id", "fold")
    data = materialize(ml.join(folds, "doc_id"), "ml-folds")
    return data


SVM_GRID = [(cv, kernel, gamma) for cv in (0.1, 1.0, 10.0) for kernel, gamma in (("linear", ""), ("rbf", "scale"), ("rbf", "auto"))]


def svm_grid_scores(data: DataFrame, gamma_of, n_in: int, grid=SVM_GRID, parallelism: int = 5) -> list:
    """Mean fold accuracy per (C, kernel, gamma); ``gamma_of(fold)`` is the 'scale' gamma of the rows outside the fold.

    Settings that share their features are fitted together, all folds in the
    same passes: one group for the linear kernel, one for gamma 'auto', and one
    for each fold's own 'scale' gamma. The groups run side by side.
    """
    parts = data.select((2 * F.col("label") - 1).cast("double").alias("y"), "fold", C.sparse_parts(F.col("features")).alias("parts"))
    rows = materialize(parts, "grid-rows").select("y", "fold", "parts.*")
    folds = list(range(N_FOLDS))
    scored = {}

    def fit(random, n_features, settings, left_out):
        tasks = [(s, h) for s in settings for h in left_out]
        if tasks:
            fits = fit_hinges(rows, n_features, [Task(s[0], h) for s, h in tasks], deltas=C.KERNEL_DELTAS, rtol=C.KERNEL_RTOL, random=random)
            scored.update(zip(tasks, (f.accuracy or 0.0 for f in fits)))

    of = lambda kernel, gamma: [s for s in grid if s[1:] == (kernel, gamma)]
    groups = [(None, n_in, of("linear", ""), folds)]
    for gamma, settings, left_out in [(1.0 / n_in, of("rbf", "auto"), folds), *((gamma_of(h), of("rbf", "scale"), [h]) for h in folds)]:
        rff = C.RandomFourierFeatures(n_in, gamma)
        groups.append((rff, rff.dim, settings, left_out))
    C.run_parallel([partial(fit, *group) for group in groups], parallelism)
    return [(s, sum(scored[s, h] for h in folds) / N_FOLDS) for s in grid]


def _first_best(scored: list) -> int:
    best = 0
    for i, (_, acc) in enumerate(scored):
        if acc > scored[best][1]:
            best = i
    return best


def grid_search_svm(spark: SparkSession, folder: str) -> DataFrame:
    """3-fold grid search of linear and RBF support-vector classifiers."""
    c = labelled_corpus(Tables(spark, folder))
    f, c = Features.fit(c), c.with_class()
    data = _fold_frames(c, f)
    n_in = f.vocab.count()
    vectors = f.vectors(c)
    folds = data.select("doc_id", "fold")

    def gamma_for(h):
        ids = folds.where(F.col("fold") != h).select("doc_id")
        g = TF.gamma_stats(vectors.join(ids, "doc_id", "left_semi"), ids.select(F.count("*")).scalar(), n_in)
        return float(g.first()["gamma_scale"])

    scored = svm_grid_scores(data, gamma_for, n_in)
    best = _first_best(scored)
    rows = [(float(s[0]), s[1], s[2], float(acc), i == best) for i, (s, acc) in enumerate(scored)]
    return spark.createDataFrame(rows, "c double, kernel string, gamma string, mean_accuracy double, is_best boolean")


# Grid order: depth, then min leaf, then min split, then trees.
FOREST_GRID = [(n, d, split, leaf) for d in (None, 10, 20) for leaf in (1, 2) for split in (2, 5) for n in (100, 200)]


def forest_grid_scores(data: DataFrame, grid=FOREST_GRID, parallelism: int = 4) -> list:
    """Mean fold accuracy per forest setting. Settings with the same minimum leaf size share one grown forest, which
    holds the smaller ones (``classifiers.settings_right``)."""
    deepest = lambda d: C.SPARK_MAX_DEPTH if d is None else d
    own = {leaf: [s for s in grid if s[3] == leaf] for leaf in sorted({s[3] for s in grid})}

    def task(leaf, h):
        def run():
            model = C.forest(max(s[0] for s in own[leaf]), max(deepest(s[1]) for s in own[leaf]), leaf).fit(spread(data.where(F.col("fold") != h)))
            return C.settings_right(data.sparkSession, model, data.where(F.col("fold") == h), [s[:3] for s in own[leaf]])
        return run

    keys = [(leaf, h) for leaf in own for h in range(N_FOLDS)]
    sums = dict.fromkeys(grid, 0.0)
    for (leaf, _), accs in zip(keys, C.run_parallel([task(*k) for k in keys], parallelism)):
        for s, acc in zip(own[leaf], accs):
            sums[s] += acc
    return [(s, sums[s] / N_FOLDS) for s in grid]


def grid_search_forest(spark: SparkSession, folder: str) -> DataFrame:
    """3-fold grid search of random forests over trees, depth, split and leaf size."""
    c = labelled_corpus(Tables(spark, folder))
    f, c = Features.fit(c), c.with_class()
    scored = forest_grid_scores(_fold_frames(c, f))
    best = _first_best(scored)
    rows = [(n, d, split, leaf, float(acc), i == best) for i, ((n, d, split, leaf), acc) in enumerate(scored)]
    return spark.createDataFrame(rows, "n_trees int, max_depth int, min_split int, min_leaf int, mean_accuracy double, is_best boolean")
