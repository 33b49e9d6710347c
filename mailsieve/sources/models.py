"""Saving and loading models.

The naive Bayes model is two Parquet tables in one folder:
``classes`` (label, log_prior, n_docs, n_tokens) and ``words`` (word, label,
log_prob). A model is saved to a new folder; an existing one is never replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailsieve.operators.bayes import NaiveBayesModel
from mailsieve.session import path_exists
from mailsieve.sources import versions


class ModelMissing(FileNotFoundError):
    """A model table or folder is missing or empty."""


def save_nb_model(model: NaiveBayesModel, folder: str) -> None:
    folder = folder.rstrip("/")
    model.classes.select("label", "log_prior", "n_docs", "n_tokens").write.parquet(f"{folder}/classes")
    model.words.select("word", "label", "log_prob").write.parquet(f"{folder}/words")


def _nonempty(spark: SparkSession, path: str, what: str) -> DataFrame:
    if not path_exists(spark, path):
        raise ModelMissing(f"{what} not found at {path}")
    df = spark.read.parquet(path)
    if not df.limit(1).collect():
        raise ModelMissing(f"{what} at {path} is empty")
    return df


def load_nb_tables(spark: SparkSession, classes_path: str, words_path: str) -> NaiveBayesModel:
    """Load the two model tables; refuse a missing or empty table."""
    classes = _nonempty(spark, classes_path, "class table")
    words = _nonempty(spark, words_path, "word table")
    return NaiveBayesModel(classes, words)


def load_nb_model(spark: SparkSession, folder: str) -> NaiveBayesModel:
    """The model in a folder, or its current version where the folder keeps versions."""
    folder = folder.rstrip("/")
    folder = versions.current(spark, folder) or folder
    return load_nb_tables(spark, f"{folder}/classes", f"{folder}/words")

