"""Looking after filters in use: drift between runs, reviewed labels, reasons for
verdicts, updates with new mail, and which filter to run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mailsieve.functions import text as T
from mailsieve.operators import bayes, verdicts
from mailsieve.operators.cleaners import nb_score_tokens, with_svc_clean_text
from mailsieve.operators.language import StopLists
from mailsieve.plans import mailstore as MS
from mailsieve.plans import svc_jobs
from mailsieve.session import materialize, scratch_path
from mailsieve.sources import mailstore as M
from mailsieve.sources import models
from mailsieve.sources.tables import Tables

WORDS_PER_VERDICT = 5


def _saved_model(t: Tables) -> bayes.NaiveBayesModel:
    return models.load_nb_tables(t.spark, t.path("nb_model_classes"), t.path("nb_model_words"))


def nb_verdict_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How many inbox files changed their verdict between the last two naive Bayes verdict files.

    One row, or none with fewer than two such files.
    """
    t = Tables(spark, folder)
    runs = t.verdict_history.where(F.col("output_name").startswith("verdicts_nb_"))
    last = [r[0] for r in runs.select("output_name").distinct().orderBy(F.desc("output_name")).limit(2).collect()]
    new, old = last if len(last) == 2 else (None, None)

    def verdict_in(output):
        # A null output matches no line.
        return F.max_by(F.when(F.col("output_name") == F.lit(output), F.col("verdict")),
                        F.when(F.col("output_name") == F.lit(output), F.col("line_no")))

    per_name = verdicts.parse_lines(runs).where("valid").groupBy(F.col("name").alias("file_name")).agg(
        verdict_in(old).alias("before"), verdict_in(new).alias("after"))
    inbox = M.inbox(t.mail_files.select("path"), MS.STORE.inbox).select("file_name")
    both = F.col("before").isNotNull() & F.col("after").isNotNull()
    changed = both & (F.col("before") != F.col("after"))
    counts = inbox.join(per_name, "file_name", "left").agg(
        F.count("*").alias("n_inbox"), F.count_if(both).alias("n_both"), F.count_if(changed).alias("n_changed"),
        F.count_if(changed & (F.col("after") == "inf")).alias("n_to_spam"))
    return counts.where(F.lit(new is not None)).select(
        F.lit(old).cast("string").alias("old_output"), F.lit(new).cast("string").alias("new_output"), "*",
        F.try_divide("n_changed", "n_both").alias("share"))


def label_review_report(spark: SparkSession, folder: str) -> DataFrame:
    """Training labels against reviewed labels, with the saved model's verdicts on each pair."""
    t = Tables(spark, folder)
    files = t.mail_files.select("path", "content")
    tree = M.labelled_tree(files, MS.STORE.labelled).select("path", "content", "label")
    flat = MS.flat_training_files(files).select(
        "path", "content", F.when(F.col("label") == 1, F.lit("spam_path")).otherwise(F.lit("clean_path")).alias("label"))
    texts = M.with_text(tree.unionByName(flat), encoding_col=None)
    docs = materialize(texts.select("path", "label", T.has_content("text").alias("scored"),
                                    nb_score_tokens("text").alias("tokens")), "labelled-tokens")
    found = bayes.classify(docs.where("scored").select("path", "tokens"), _saved_model(t), id_col="path")
    reviews = t.label_reviews.groupBy("path").agg(F.max("reviewed_label").alias("reviewed_label"))
    verdict = F.when(F.col("predicted").isNotNull(), bayes.verdict(F.col("predicted")))
    pairs = docs.select("path", "label").join(found, "path", "left").join(reviews, "path", "left").groupBy(
        "label", "reviewed_label").agg(F.count("*").alias("n_files"), F.count_if(verdict == "inf").alias("n_inf"),
                                       F.count_if(verdict == "cln").alias("n_cln"))
    # One row per pair of labels is left, so the window is small.
    known = F.col("reviewed_label").isNotNull()
    reviewed = F.sum(F.when(known, F.col("n_files"))).over(Window.partitionBy("label"))
    return pairs.withColumn("share", F.when(known, F.col("n_files") / reviewed))


def nb_explain_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The words that weighed most for spam in each inbox file that the saved model calls spam."""
    t = Tables(spark, folder)
    model = _saved_model(t)
    docs = materialize(MS.inbox_documents(t.mail_files).select("path", "tokens"), "inbox-tokens")
    spam = bayes.classify(docs, model, id_col="path").where(F.col("predicted") == "Spam").select("path")
    pull = model.words.groupBy("word").agg(
        (F.max(F.when(F.col("label") == "Spam", F.col("log_prob")))
         - F.max(F.when(F.col("label") == "Clean", F.col("log_prob")))).alias("pull")).where(F.col("pull") > 0)
    counts = bayes.document_term_counts(docs.join(spam, "path", "left_semi"), "path")
    weighed = counts.join(pull, counts["term"] == pull["word"]).select(
        "path", "word", F.col("tf").alias("n"), (F.col("tf") * F.col("pull")).alias("weight"))
    order = Window.partitionBy("path").orderBy(F.desc(F.round("weight", 6)), "word")
    return weighed.where(F.round("weight", 6) > 0).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= WORDS_PER_VERDICT).select("path", "rank", "word", "n", "weight")


def nb_model_update(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Add the labelled tree's mail to the saved model and save the result; returns its word table."""
    t = Tables(spark, folder)
    stats = materialize(bayes.training_statistics(MS.training_documents(t.mail_files, t.stop_words)), "new-mail")
    model_dir = model_dir or scratch_path(spark, "nb-model")
    saved = models.load_nb_tables(spark, t.path("nb_model_classes"), t.path("nb_model_words"))
    models.save_nb_model(bayes.update(saved, stats), model_dir)
    return models.load_nb_model(spark, model_dir).words.select("label", "word", "log_prob")


def bulk_mailings(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that reached the store at least twice, apart from what the support-vector cleaner takes out of them.

    One row for each: its first path, how many files and folders hold it, when
    it was first and last seen, and how many copies the saved model calls spam.
    """
    t = Tables(spark, folder)
    texts = M.with_text(t.mail_files.select("path", "modification_time", "content"), encoding_col=None).drop("content")
    cleaned = with_svc_clean_text(texts, StopLists.from_table(t.stop_words))
    docs = materialize(cleaned.select(
        "path", "modification_time", F.sha2("clean_text", 256).alias("mailing"), nb_score_tokens("text").alias("tokens")), "mailings")
    # Only now: a filter on the clean text itself would copy the whole cleaner into the filter.
    docs = docs.where(F.col("mailing") != F.sha2(F.lit(""), 256))
    often = materialize(docs.groupBy("mailing").agg(F.count("*").alias("n_files")).where("n_files > 1"), "bulk-mailings")
    copies = docs.join(often, "mailing")
    found = bayes.classify(copies.select("path", "tokens"), _saved_model(t), id_col="path")
    judged = copies.drop("tokens").join(found, "path")
    # By folder first, so that a message sent to very many places is summed where its files were read.
    place = F.regexp_extract("path", r"(?s)^(.*)/[^/]*$", 1)
    per_folder = judged.groupBy("mailing", "n_files", place.alias("folder")).agg(
        F.min("path").alias("first_path"), F.min("modification_time").alias("first_seen"),
        F.max("modification_time").alias("last_seen"), F.count_if(bayes.verdict(F.col("predicted")) == "inf").alias("n_inf"))
    return per_folder.groupBy("mailing", "n_files").agg(
        F.min("first_path").alias("first_path"), F.count("*").alias("n_folders"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"), F.sum("n_inf").alias("n_inf"),
    ).select("first_path", "n_files", "n_folders", "first_seen", "last_seen", "n_inf")


def filter_comparison_job(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Train both filters, score the inbox with each and measure them on the hand-reviewed files.

    Verdict lines go to ``naive_bayes`` and ``tfidf_svc`` under ``output_dir``.
    """
    t = Tables(spark, folder)
    out = output_dir or scratch_path(spark, "filter-lines")
    nb = MS.nb_end_to_end(spark, folder, output_dir=f"{out}/naive_bayes").select("path", F.col("verdict").alias("nb"))
    svc = svc_jobs.svc_score_job(spark, folder, output_dir=f"{out}/tfidf_svc").select("path", F.col("verdict").alias("svc"))
    reviews = t.label_reviews.groupBy("path").agg(F.max("reviewed_label").alias("reviewed")).where("reviewed IS NOT NULL")
    judged = nb.join(svc, "path").join(reviews, "path").select(
        (F.col("reviewed") == "Spam").alias("spam"), (F.col("nb") == "inf").alias("nb"), (F.col("svc") == "inf").alias("svc"))
    return compare_filters(judged)


def compare_filters(judged: DataFrame) -> DataFrame:
    """Two rows of measures from one row per file: truly ``spam``, flagged by ``nb``, flagged by ``svc`` (booleans)."""
    def counts(flag):
        return F.struct(F.count_if(flag).alias("n_flagged"), F.count_if(F.col(flag) & F.col("spam")).alias("n_hit"),
                        F.count_if(F.col(flag) == F.col("spam")).alias("n_right"))

    total = judged.agg(F.count("*").alias("n_files"), F.count_if("spam").alias("n_spam"),
                       counts("nb").alias("nb"), counts("svc").alias("svc"))

    def ratio(a, b):
        return F.coalesce(F.try_divide(a, b), F.lit(0.0))

    nb_right, svc_right = F.col("nb.n_right"), F.col("svc.n_right")
    rows = total.select("n_files", "n_spam", F.inline(F.array(
        F.struct(F.lit("naive_bayes").alias("filter"), "nb.*", ((nb_right >= svc_right) & (nb_right > 0)).alias("is_best")),
        F.struct(F.lit("tfidf_svc").alias("filter"), "svc.*", (svc_right > nb_right).alias("is_best")))))
    return rows.select(
        "filter", "n_files", "n_spam", "n_flagged", "n_hit",
        ratio(F.col("n_hit"), F.col("n_flagged")).alias("precision"), ratio(F.col("n_hit"), F.col("n_spam")).alias("recall"),
        ratio(2 * F.col("n_hit"), F.col("n_flagged") + F.col("n_spam")).alias("f1"),
        ratio(F.col("n_right"), F.col("n_files")).alias("accuracy"), "is_best")
