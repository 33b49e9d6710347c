"""Files that tasks write and read by themselves in the cluster's shared storage."""

from __future__ import annotations

import os
import re

import pyarrow as pa
from pyarrow import fs


#: Forms of addresses that Spark's connectors use, and those that name the same place for Arrow.
CONNECTORS = (
    (r"s3[an]://(.*)", r"s3://\1"),
    (r"wasbs?://([^@/]+)@([^./]+)\.blob\.(.*)", r"abfss://\1@\2.dfs.\3"),
    (r"dbfs:/+(.*)", r"/dbfs/\1"),
)


def arrow_address(uri: str) -> str:
    """A storage address as Arrow knows it."""
    for spark_form, arrow_form in CONNECTORS:
        if match := re.fullmatch(spark_form, uri):
            return match.expand(arrow_form)
    return uri


def check_shared(uri: str) -> str:
    """The address, if tasks can write and read files there by themselves; else an error before any work starts."""
    try:
        locate(uri)
    except (pa.ArrowException, ValueError, OSError) as e:
        raise ValueError(f"tasks cannot reach {uri} by themselves; set spark.checkpoint.dir to a file, hdfs, s3, gs or abfss address") from e
    return uri


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it of a URI, or of a plain local path."""
    uri = arrow_address(uri)
    if match := re.fullmatch(r"file:/*(/.*)", uri):
        return fs.LocalFileSystem(), match[1]
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), os.path.abspath(uri))


class NewFile:
    """A binary file that appears under its name only once it is complete.

    A task that is run again replaces the file of the earlier attempt, so a
    lost executor leaves neither half files nor second copies.
    """

    def __init__(self, uri: str, attempt: int):
        self.fs, self.path = locate(uri)
        self.part = f"{self.path}.{attempt}.part"
        self.fs.create_dir(os.path.dirname(self.path), recursive=True)
        self.stream = self.fs.open_output_stream(self.part, compression=None)

    def __enter__(self):
        return self.stream

    def __exit__(self, kind, *_):
        self.stream.close()
        if kind is None:
            self.fs.move(self.part, self.path)
        else:
            self.fs.delete_file(self.part)
