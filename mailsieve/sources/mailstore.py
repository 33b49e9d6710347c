"""Mail-store scans over file rows shaped like Spark's ``binaryFile`` source.

A mail store is a folder tree. Its files arrive as rows ``path,
modification_time, length, content`` either from ``read_folder`` (a real
folder) or from a table holding such rows. The scans below keep the files at
the depth each job reads:

- labelled tree: ``<root>/<label>/<name>``; label = folder name as written
- flat folder: ``<folder>/<name>``
- inbox: ``<root>/<name>`` (folder '') and ``<root>/<folder>/<name>``

Deeper files are left out. Paths are filtered with a prefix test (pushed down
to the Parquet scan) and a depth pattern on the rest of the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.functions.charset import guess_text
from mailsieve.functions.decode import decode_mail_text, decode_utf8_lossy


def read_folder(spark: SparkSession, root: str) -> DataFrame:
    """All files under ``root`` as (path, modification_time, length, content).

    Spark's file listing leaves out names starting with '_' or '.', and
    zero-byte files.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    )


def spark_path(root: str) -> str:
    """A folder URI in the form Spark's file listing reports paths ('file:///x' -> 'file:/x')."""
    if root.startswith("file:///"):
        return "file:/" + root[len("file:///"):]
    return root


def _under(root: str) -> str:
    return spark_path(root).rstrip("/") + "/"


def _rest(root: str) -> Column:
    return F.substring(F.col("path"), len(_under(root)) + 1, 1 << 30)


def file_name(path: Column | str = "path") -> Column:
    """The part of a path after its last '/'."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"([^/]*)$", 1)


def labelled_tree(files: DataFrame, root: str) -> DataFrame:
    """Files one level below ``root`` with ``label`` = their folder name."""
    rest = _rest(root)
    return (
        files.where(F.col("path").startswith(_under(root)))
        .where(rest.rlike(r"^[^/]+/[^/]+$"))
        .withColumn("label", F.regexp_extract(rest, r"^([^/]+)/", 1))
        .withColumn("file_name", file_name())
    )


def flat_folder(files: DataFrame, folder: str) -> DataFrame:
    """Files directly inside ``folder``."""
    return (
        files.where(F.col("path").startswith(_under(folder)))
        .where(_rest(folder).rlike(r"^[^/]+$"))
        .withColumn("file_name", file_name())
    )


def inbox(files: DataFrame, root: str) -> DataFrame:
    """Files at ``root`` (folder '') or one folder below it (folder = its name)."""
    rest = _rest(root)
    return (
        files.where(F.col("path").startswith(_under(root)))
        .where(rest.rlike(r"^([^/]+/)?[^/]+$"))
        .withColumn("folder", F.regexp_extract(rest, r"^(?:([^/]+)/)?[^/]+$", 1))
        .withColumn("file_name", file_name())
    )


def with_text(files: DataFrame, text_col: str = "text", encoding_col: str | None = "encoding",
              guess: bool = False) -> DataFrame:
    """Add the decoded text: byte-order marks honoured, UTF-8 if valid, else ISO-8859-1, or with ``guess``
    the encoding that the bytes look like (``functions.charset``)."""
    decoded = guess_text(files.sparkSession, F.col("content")) if guess else decode_mail_text("content")
    d = files.withColumn("_decoded", decoded)
    d = d.withColumn(text_col, F.col("_decoded.text"))
    if encoding_col:
        d = d.withColumn(encoding_col, F.col("_decoded")["charset" if guess else "encoding"])
    return d.drop("_decoded")


def with_lossy_text(files: DataFrame, text_col: str = "text", errors: str = "ignore") -> DataFrame:
    """Add the content read as UTF-8, invalid bytes dropped (or replaced, ``errors='replace'``)."""
    return files.withColumn(text_col, decode_utf8_lossy("content", errors))
