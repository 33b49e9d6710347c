"""Reading the named Parquet tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailsieve.session import spread


# Tables whose rows carry whole texts; per-row cleaning dominates their cost.
TEXT_TABLES = frozenset({"documents", "mail_files", "incoming_files", "pages", "conversations"})


class Tables:
    """Lazy access to ``<folder>/<name>.parquet`` tables, one DataFrame per name.

    Text tables are spread over the session's cores when their scan has fewer
    splits than cores (see ``spread``).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = self.spark.read.parquet(self.path(name))
            self._cache[name] = spread(df) if name in TEXT_TABLES else df
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)
