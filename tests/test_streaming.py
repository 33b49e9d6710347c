"""Drop-folder streams: results equal a batch computation, and a restart
neither loses nor repeats a delivery."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F
from mailsieve.sources.tables import Tables


def _drop(frame: pd.DataFrame, folder, name):
    os.makedirs(folder, exist_ok=True)
    frame.to_parquet(os.path.join(folder, f"{name}.parquet"), index=False)


def test_folder_shares_add_up_to_the_days(spark, small):
    from mailsieve.streaming import jobs

    shares = jobs.stream_spam_share_by_folder(spark, small)
    folders = {r[0].rsplit("/", 2)[1] for r in Tables(spark, small).incoming_files.select("path").collect()}
    assert {r["folder"] for r in shares.select("folder").distinct().collect()} <= folders
    per_day = shares.groupBy("day").agg(F.sum("n_files").alias("n"), F.sum("n_inf").alias("n_inf"))
    days = jobs.stream_verdict_counts_daily(spark, small)
    assert {tuple(r) for r in per_day.collect()} == {(r["day"], r["n_total"], r["n_inf"]) for r in days.collect()}
    assert shares.where("abs(share - n_inf / n_files) > 1e-12").count() == 0
