"""Web archives (WARC 1.1): writing pages, and a splittable reader.

Archives are gzip files with one member per record. A reading task gets a byte
range of a file, looks for gzip magic bytes in it, accepts a candidate once its
first bytes decode to a WARC header, and owns the records that start inside its
range, reading past the end for the last one. So one large archive is read by
many tasks without an index.
"""

from __future__ import annotations

import hashlib
import re
import zlib

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsieve.llm.shared_files import NewFile, check_shared, locate
from mailsieve.session import materialize, scratch_path

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 20
ARCHIVE_SCHEMA = "path string, length bigint, records bigint"
RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)


def mark_revisits(
    pages: DataFrame, payload: Column, key: str = "page_id", uri: str = "url", least_bytes: int = 100
) -> DataFrame:
    """``key``, ``uri``, ``payload``, its ``payload_digest`` (hex SHA-256) and ``refers_to`` for each page.

    Of the rows with an equal payload of at least ``least_bytes`` bytes, the one
    with the smallest ``key`` is kept in full (``refers_to`` null); the others
    refer to it. A null payload counts as empty. Rows that repeat the smallest
    key, and rows without a key, are kept in full.
    """
    full = pages.select(F.col(key), F.col(uri), F.coalesce(payload.cast("binary"), F.lit(b"")).alias("payload"))
    full = full.withColumn("payload_digest", F.sha2("payload", 256))
    # Stored, so that the join below has a plain exchange on both sides and a digest with very many pages is split.
    firsts = materialize(
        full.filter(F.octet_length("payload") >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.min(key).alias("_first"), F.count("*").alias("_n"))
        .filter("_n > 1")
        .drop("_n"),
        "first-pages",
    )
    later = F.when(F.col(key) != F.col("_first"), F.col("_first"))
    return full.join(firsts, "payload_digest", "left").withColumn("refers_to", later).drop("_first")


def _header(lines: list[tuple[str, object]], first: str) -> bytes:
    """A header block; control characters in values would end a line, so they are percent-encoded."""
    safe = lambda v: re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", str(v))
    return "\r\n".join([first, *(f"{k}: {safe(v)}" for k, v in lines if not pd.isna(v)), "", ""]).encode()


def encode_record(key: str, uri: str | None, date: str, payload: bytes, digest: str, refers_to: str | None, level: int) -> bytes:
    """One gzip member holding a response record, or a revisit record without the payload."""
    revisit = refers_to is not None
    http = _header([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))], "HTTP/1.1 200 OK")
    block = http if revisit else http + payload
    lines = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<{key}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", uri),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ]
    if revisit:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        lines += [("WARC-Profile", profile), ("WARC-Refers-To", f"<{refers_to}>")]
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(_header(lines, "WARC/1.1") + block + b"\r\n\r\n") + packer.flush()


def write_archives(
    pages: DataFrame, folder: str, key: str = "page_id", uri: str = "url", date: str = "2024-01-01T00:00:00Z", level: int = 4
) -> DataFrame:
    """Write the rows of ``mark_revisits`` as archives in ``folder``, one per task; returns path, length and records of each.

    Record ids are ``urn:record:<key>``. The returned table is stored: reading
    it again writes nothing again.
    """
    rows = pages.select(
        F.concat(F.lit("urn:record:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).alias("id"),
        F.col(uri).cast("string").alias("uri"),
        "payload",
        "payload_digest",
        F.concat(F.lit("urn:record:"), F.col("refers_to").cast("string")).alias("refers_to"),
    )

    def write(batches):
        task = TaskContext.get()
        path, length, records = f"{folder}/part-{task.partitionId():05d}.warc.gz", 0, 0
        with NewFile(path, task.taskAttemptId()) as out:
            for pdf in batches:
                for r in pdf.itertuples(index=False):
                    refers_to = None if pd.isna(r.refers_to) else r.refers_to
                    member = encode_record(r.id, r.uri, date, bytes(r.payload), r.payload_digest, refers_to, level)
                    out.write(member)
                    length += len(member)
                    records += 1
        yield pd.DataFrame({"path": [path], "length": [length], "records": [records]})

    return materialize(rows.mapInPandas(write, ARCHIVE_SCHEMA), "archives")


class _Member:
    """Decodes the gzip member that starts at ``start``, from an open file."""

    def __init__(self, file, start: int):
        self.file, self.next = file, start
        self.gz = zlib.decompressobj(31)

    def more(self) -> bytes:
        """The next piece of decoded bytes; empty once the member or the file has ended."""
        while not self.gz.eof:
            self.file.seek(self.next)
            data = self.file.read(CHUNK)
            if not data:
                return b""
            got = self.gz.decompress(data)
            self.next += len(data) - len(self.gz.unused_data)
            if got:
                return got
        return b""


def decode_record(file, start: int) -> tuple[dict, bytes, int] | None:
    """Headers, block and end offset of the record whose member starts at ``start``; None if there is none."""
    member = _Member(file, start)
    try:
        data = member.more()
        if not data.startswith(b"WARC/1."):
            return None
        pieces = [data]
        while data := member.more():
            pieces.append(data)
    except zlib.error:
        return None
    if not member.gz.eof:
        return None
    head, _, rest = b"".join(pieces).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    return headers, rest[: int(headers.get("Content-Length", len(rest)))], member.next


def records_in_range(file, start: int, end: int):
    """Headers and block of each record that starts at ``start`` or later and before ``end``."""
    at = start
    while at < end:
        file.seek(at)
        window = file.read(min(CHUNK, end - at) + len(MAGIC) - 1)
        found = window.find(MAGIC)
        if found < 0:
            at += max(1, len(window) - len(MAGIC) + 1)
            continue
        at += found
        if at >= end:
            return
        if record := decode_record(file, at):
            yield record[:2]
            at = record[2]  # the next member follows at once
        else:
            at += 1


def read_archives(archives: DataFrame, range_bytes: int = 16 << 20, with_payload: bool = True) -> DataFrame:
    """The records of WARC files, given a table with their ``path`` and ``length``.

    Each range of ``range_bytes`` is read by one task, whatever the file sizes.
    For responses, digest and length come from the payload itself; a digest
    that differs from the record's header raises an error. For revisits they
    come from the headers, and the payload is null. Without ``with_payload`` no
    payload leaves the reading task. Files must hold one member per record; an
    archive stored uncompressed inside a record isn't supported.
    """
    ranges = materialize(
        archives.filter("length > 0").select(
            "path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias("start")
        ),
        "ranges",
    )

    def read(batches):
        for pdf in batches:
            for path, length, start in zip(pdf["path"], pdf["length"], pdf["start"]):
                files, name = locate(path)
                with files.open_input_file(name) as file:
                    rows, held = [], 0
                    for headers, block in records_in_range(file, start, min(start + range_bytes, length)):
                        rows.append(_row(headers, block, with_payload))
                        held += len(block) if with_payload else 100
                        if held > 8 * CHUNK:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, held = [], 0
                    yield pd.DataFrame(rows, columns=columns)

    columns = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
    tasks = max(1, ranges.count())
    return ranges.repartition(tasks).mapInPandas(read, RECORD_SCHEMA)


def _row(headers: dict, block: bytes, with_payload: bool) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    kind = headers.get("WARC-Type")
    digest = headers.get("WARC-Payload-Digest", "").removeprefix("sha256:") or None
    plain = lambda name: headers[name].strip("<>") if name in headers else None
    if kind == "response":
        own = hashlib.sha256(payload).hexdigest()
        if digest not in (None, own):
            raise ValueError(f"damaged record {plain('WARC-Record-ID')}: its payload has another digest than its header")
        digest, size = own, len(payload)
    else:
        said = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
        size, payload = int(said[1]) if said else None, None
    return (
        plain("WARC-Record-ID"), kind, headers.get("WARC-Target-URI"), plain("WARC-Refers-To"),
        digest, size, payload if with_payload else None,
    )


def archive_folder(spark) -> str:
    """A new folder in the cluster's shared storage."""
    return check_shared(scratch_path(spark, "warc"))
