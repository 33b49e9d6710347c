"""Verdict lines: formatting, parsing, comparing and merging.

A verdict file holds lines ``<file name>|inf`` (spam) or ``<file name>|cln``
(clean). Only the base name is written, so files of the same name in two
folders cannot be told apart (see ``name_collisions``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERDICTS = ("inf", "cln")


def verdict_line(name: Column, verdict: Column) -> Column:
    return F.concat(name, F.lit("|"), verdict)


def parse_lines(lines: DataFrame) -> DataFrame:
    """output_name, line_no, name, verdict, valid, reason for each verdict line.

    A trailing carriage return is removed first. A line is valid when a
    non-empty name precedes its last '|' and the text after that bar is
    exactly 'inf' or 'cln'. Otherwise name and verdict are null and reason
    is 'empty', 'no_bar', 'no_name' or 'bad_verdict' (first that applies).
    """
    line = F.regexp_replace(F.col("line"), r"\r\z", "")
    d = lines.select("output_name", "line_no", line.alias("_l"))
    name = F.regexp_extract("_l", r"(?s)^(.*)\|[^|]*$", 1)
    verdict = F.regexp_extract("_l", r"\|([^|]*)$", 1)
    reason = (
        F.when(F.col("_l") == "", F.lit("empty"))
        .when(~F.col("_l").contains("|"), F.lit("no_bar"))
        .when(name == "", F.lit("no_name"))
        .when(~verdict.isin(*VERDICTS), F.lit("bad_verdict"))
    )
    d = d.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return d.select(
        "output_name",
        "line_no",
        F.when(ok, name).alias("name"),
        F.when(ok, verdict).alias("verdict"),
        ok.alias("valid"),
        "reason",
    )


def latest_per_name(parsed: DataFrame, output_prefix: str | None = None) -> DataFrame:
    """name, verdict of the last valid line per name (greatest output_name, then line_no)."""
    v = parsed.where(F.col("valid"))
    if output_prefix is not None:
        v = v.where(F.col("output_name").startswith(output_prefix))
    last = F.max(F.struct("output_name", "line_no", "verdict"))
    return v.groupBy("name").agg(last.alias("m")).select("name", F.col("m.verdict").alias("verdict"))


def compare_runs(parsed: DataFrame, left_prefix: str = "verdicts_nb_", right_prefix: str = "verdicts_svc_") -> DataFrame:
    """name, nb_verdict, svc_verdict, agree for names present in both runs."""
    a = latest_per_name(parsed, left_prefix).withColumnRenamed("verdict", "nb_verdict")
    b = latest_per_name(parsed, right_prefix).withColumnRenamed("verdict", "svc_verdict")
    return a.join(b, "name").select(
        "name", "nb_verdict", "svc_verdict", (F.col("nb_verdict") == F.col("svc_verdict")).alias("agree")
    )


def merge(old: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert: file_name, verdict, source ('new' or 'old'), changed.

    ``old`` holds (name, verdict), one row per name; ``new`` holds (path,
    file_name, verdict) and may carry a base name several times: the row
    with the greatest path wins.
    """
    fresh = new.groupBy("file_name").agg(F.max(F.struct("path", "verdict")).alias("m")).select(
        "file_name", F.col("m.verdict").alias("new_verdict")
    )
    prev = old.select(F.col("name").alias("file_name"), F.col("verdict").alias("old_verdict"))
    j = prev.join(fresh, "file_name", "full")
    return j.select(
        "file_name",
        F.coalesce("new_verdict", "old_verdict").alias("verdict"),
        F.when(F.col("new_verdict").isNotNull(), F.lit("new")).otherwise(F.lit("old")).alias("source"),
        F.coalesce(
            F.col("new_verdict").isNotNull() & F.col("old_verdict").isNotNull() & (F.col("new_verdict") != F.col("old_verdict")),
            F.lit(False),
        ).alias("changed"),
    )


def name_collisions(scanned: DataFrame) -> DataFrame:
    """file_name, n_files, folders (distinct, code-point order, joined by ' ; ') of shared names."""
    per_folder = scanned.groupBy("file_name", "folder").agg(F.count("*").alias("n"))
    # After the first aggregation a name has at most one row per folder, so the
    # collected list is bounded by the number of folders, not by the files.
    return (
        per_folder.groupBy("file_name")
        .agg(F.sum("n").cast("bigint").alias("n_files"), F.array_sort(F.collect_list("folder")).alias("f"))
        .where(F.col("n_files") >= 2)
        .select("file_name", "n_files", F.array_join("f", " ; ").alias("folders"))
    )
