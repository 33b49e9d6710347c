"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "documents", "labels", "pages", "stop_words", "language_names", "mail_files", "incoming_files",
    "verdict_lines", "nb_model_classes", "nb_model_words", "conversations", "benchmark",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of(df: pd.DataFrame, columns) -> list:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple, bytes, bytearray)) and pd.isna(x)) else x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    got = spark_df.toPandas()
    exp = con.sql(sql).df()
    cols = list(got.columns)
    if sorted(cols) != sorted(exp.columns):
        return False, f"columns differ: {cols} vs {list(exp.columns)}"
    a, b = rows_of(got, cols), rows_of(exp, cols)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    if diffs:
        return False, f"{len(diffs)} rows differ, first: {diffs[0]}"
    return True, f"{len(a)} rows equal"
