"""Drop-folder queries over a folder of tables.

The ``incoming_files`` table is read as a file stream (a glob naming just
that table's file), so the same jobs run on a real landing folder of Parquet
files given as ``source``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.functions.text import has_content
from mailsieve.operators import bayes, language
from mailsieve.operators.cleaners import with_nb_train_tokens, with_svc_clean_text
from mailsieve.plans import mailstore
from mailsieve.session import materialize, scratch_path
from mailsieve.sources import mailstore as M
from mailsieve.sources import models, versions
from mailsieve.sources.tables import Tables
from mailsieve.streaming import incoming as I


def incoming_source(folder: str) -> str:
    """A stream source naming only the incoming_files table of a folder."""
    return f"{folder.rstrip('/')}/incoming_file[s].parquet"


def incoming_current_files(spark: SparkSession, folder: str) -> DataFrame:
    """Current version of each drop-folder path, with its lateness."""
    return I.current_files(Tables(spark, folder).get("incoming_files").select(
        "path", "delivery_id", "arrived_at", "modification_time"))


INCOMING_CURRENT_FILES_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modification_time DESC, delivery_id DESC) AS rn,
                  count(*) OVER (PARTITION BY path) AS n FROM incoming_files)
SELECT path, delivery_id, n AS n_deliveries,
       CAST(trunc((epoch_us(arrived_at) - epoch_us(modification_time)) / 1000000) AS BIGINT) AS lag_seconds,
       trunc((epoch_us(arrived_at) - epoch_us(modification_time)) / 1000000) > 3600 AS late
FROM r WHERE rn = 1
"""


def stream_score_incoming(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the drop folder through the saved naive Bayes model; current verdict per path."""
    t = Tables(spark, folder)
    model = models.load_nb_tables(spark, t.path("nb_model_classes"), t.path("nb_model_words"))
    return I.score_stream_nb(spark, incoming_source(folder), model)


def stream_verdict_counts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming spam and clean counts per arrival day."""
    t = Tables(spark, folder)
    model = models.load_nb_tables(spark, t.path("nb_model_classes"), t.path("nb_model_words"))
    return I.daily_counts_nb(spark, incoming_source(folder), model)


def stream_spam_share_by_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming share of spam per arrival day and drop-folder subfolder."""
    t = Tables(spark, folder)
    model = models.load_nb_tables(spark, t.path("nb_model_classes"), t.path("nb_model_words"))
    return I.folder_shares_nb(spark, incoming_source(folder), model)


def svc_batch_scorer(model, stop_words: DataFrame):
    lists = language.StopLists.from_table(stop_words)

    def score(batch: DataFrame) -> DataFrame:
        d = M.with_lossy_text(batch.select("delivery_id", "path", "modification_time", "content"))
        d = with_svc_clean_text(d.select("delivery_id", "path", "modification_time", "text"), lists)
        d = materialize(d.select("delivery_id", "path", "modification_time", "clean_text"), "clean-incoming")
        d = d.withColumn("terms", F.filter(F.split("clean_text", " "), lambda x: F.length(x) >= 2))
        scorable = d.where(F.col("clean_text") != "")
        pred = model.predict(scorable.select("delivery_id", "terms")).select("delivery_id", "prediction")
        out = d.select("delivery_id", "path", "modification_time").join(pred, "delivery_id", "left")
        v = F.when(F.col("prediction") == 1, F.lit("inf")).when(F.col("prediction").isNotNull(), F.lit("cln"))
        return out.select("path", "delivery_id", "modification_time", v.alias("verdict"))

    return score


def stream_score_incoming_svc(spark: SparkSession, folder: str, model_dir: str | None = None,
                              log_dir: str | None = None, checkpoint_dir: str | None = None) -> DataFrame:
    """Stream the drop folder through the TF-IDF support-vector model trained on the flat folders.

    Given the same model, log and checkpoint folders again, a stopped stream
    goes on where it was: a model that is there already is loaded, not trained.
    """
    from mailsieve.plans import svc_jobs

    t = Tables(spark, folder)
    model_dir = model_dir or scratch_path(spark, "svc-model")
    if not svc_jobs.SvcModel.is_saved(spark, model_dir):
        model, _ = svc_jobs.fit_svc(svc_jobs.training_corpus(t.mail_files, t.stop_words))
        with versions.next_version(spark, model_dir) as new:  # an interrupted run leaves no half model behind
            model.save(spark, new)
    loaded = svc_jobs.SvcModel.load(spark, model_dir)
    log_dir = log_dir or scratch_path(spark, "incoming-svc-log")
    I.run_to_log(I.read_stream(spark, incoming_source(folder)), svc_batch_scorer(loaded, t.stop_words),
                 log_dir, checkpoint_dir or scratch_path(spark, "incoming-svc-checkpoint"), snapshots=True)
    cur = I.current_from_log(spark, log_dir).where(F.col("verdict").isNotNull())
    return cur.select("path", "delivery_id", "verdict")


def stream_nb_learn(spark: SparkSession, folder: str, source: str | None = None, model_dir: str | None = None,
                    log_dir: str | None = None, checkpoint_dir: str | None = None) -> DataFrame:
    """Add inbox files to the saved naive Bayes model as their hand reviews arrive; returns the last model's word table.

    Each batch of reviews logs the word counts of its files. Then the saved
    model is updated with all counts logged so far and becomes the next version
    in ``model_dir``, whole or not at all. A batch that runs again after a
    restart replaces its own counts. ``source`` holds Parquet files like the
    ``label_reviews`` table.
    """
    t = Tables(spark, folder)
    saved = models.load_nb_tables(spark, t.path("nb_model_classes"), t.path("nb_model_words"))
    model_dir, log_dir = model_dir or scratch_path(spark, "learned-model"), log_dir or scratch_path(spark, "learned-counts")
    lists = language.StopLists.from_table(t.stop_words)
    inbox = M.inbox(t.mail_files.select("path", "content"), mailstore.STORE.inbox).select("path", "content")

    def counts(batch: DataFrame) -> DataFrame:
        reviews = batch.where("reviewed_label IS NOT NULL").select("path", F.col("reviewed_label").alias("label"))
        texts = M.with_text(inbox.join(reviews, "path"), encoding_col=None).where(has_content("text"))
        return bayes.training_statistics(with_nb_train_tokens(texts.select("path", "label", "text"), lists))

    def save_model(log: DataFrame) -> None:
        with versions.next_version(spark, model_dir) as new:
            models.save_nb_model(bayes.update(saved, log.groupBy("label", "word").agg(F.sum("n").alias("n"))), new)

    stream = spark.readStream.schema("path string, reviewed_label string, reviewed_at timestamp").parquet(
        source or f"{folder.rstrip('/')}/label_review[s].parquet")
    I.run_to_log(stream, counts, log_dir, checkpoint_dir or scratch_path(spark, "learned-checkpoint"),
                 after_batch=lambda: save_model(spark.read.parquet(log_dir)))
    if not versions.current(spark, model_dir):  # no review has arrived yet
        save_model(spark.createDataFrame([], "label string, word string, n bigint"))
    return models.load_nb_model(spark, model_dir).words.select("label", "word", "log_prob")


__all__ = ["stream_nb_learn", "incoming_current_files", "stream_score_incoming", "stream_verdict_counts_daily",
           "stream_spam_share_by_folder",
           "stream_score_incoming_svc"]
