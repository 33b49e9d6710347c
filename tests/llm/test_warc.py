from __future__ import annotations

import gzip
import hashlib
import io
import os
import random

from mailsieve.llm import warc


def test_every_page_comes_back_with_its_digest(spark, run):
    long = "<p>long</p>" * 20
    html = [long, None, "", "<p>short</p>", "<p>short</p>", long, long, "é" * 300_000]
    urls = ["http://a/", None, "http://b/\r\nx", *["http://c/"] * 5]
    pages = spark.createDataFrame([(i + 5, u, h) for i, (u, h) in enumerate(zip(urls, html))], "page_id bigint, url string, html string")
    rows = {r["page_id"]: r for r in run("archived_pages", spark, pages=pages)}
    assert len(rows) == len(html)
    for i, h in enumerate(html):
        body, r = (h or "").encode(), rows[i + 5]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(body), hashlib.sha256(body).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 5) if i in (5, 6) else ("response", None))
    assert run("archived_pages", spark, pages=pages.limit(0)) == []


def test_ranges_own_each_record_once():
    """Any cut of an archive into ranges finds every record exactly once, false magic bytes or not."""
    rng = random.Random(1)
    payloads = [rng.randbytes(rng.randrange(3000)) + warc.MAGIC * 3 + rng.randbytes(5) for _ in range(30)]
    digests = [hashlib.sha256(p).hexdigest() for p in payloads]
    members = [warc.encode_record(f"urn:record:{i}", None, "d", p, d, None, 1) for i, (p, d) in enumerate(zip(payloads, digests))]
    data = b"".join(members)
    assert gzip.decompress(data).count(b"WARC/1.1\r\n") == 30
    for size in (100, 1777, len(data)):
        found = [r for s in range(0, len(data), size) for r in warc.records_in_range(io.BytesIO(data), s, min(s + size, len(data)))]
        assert [b.partition(b"\r\n\r\n")[2] for _, b in found] == payloads


def test_small_ranges_read_the_same_rows(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"u{i}", f"<b>{i}</b>" * (i + 1)) for i in range(60)], "page_id bigint, url string, html string")
    archives = warc.write_archives(warc.mark_revisits(pages, pages["html"]), f"file://{tmp_path}/warc")
    assert all(name.endswith(".warc.gz") for name in os.listdir(f"{tmp_path}/warc") if not name.startswith("."))
    got = {r["record_id"]: bytes(r["payload"]).decode() for r in warc.read_archives(archives, range_bytes=500).collect()}
    assert got == {f"urn:record:{r['page_id']}": r["html"] for r in pages.collect()}
