"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints that differ in at most ``radius`` bits have a common variant
at no more than half that distance from each, rounded up. So every distinct
fingerprint meets all others at its variants, and those that meet at one are
linked once their distance is verified. No candidate is left out.

Variants are shuffled by their leading bits. A fingerprint is sent once for
each way to change its leading bits, and the receiving task makes the variants
that share them, so what is shuffled grows with the square of the number of
leading bits instead of the square of 64.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsieve.llm.components import connected_components
from mailsieve.session import materialize

SEED = 42
BUCKET_VARIANTS = 1_000_000  # variants that share their leading bits, on average
MORE_BITS = 6  # further leading bits by which a crowded bucket is split
_SLICE = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles: a bit is set if over half of the shingle hashes have it.

    Words are separated by ASCII white space and A-Z are lower-cased. Fewer
    words than ``shingle`` make one shingle; no words give zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    count = max(1, len(words) - shingle + 1)
    spans = zip(starts[:count].tolist(), ends[-count:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for i in range(0, count, _SLICE):
        octets = hashes[i : i + _SLICE].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """``row``, which tells documents apart by key and text, and ``bits``, the fingerprint as a signed bigint, of every document."""

    @F.pandas_udf("bigint")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    row = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.xxhash64(text).alias("copy"))
    return docs.select(row.alias("row"), bits(F.col(text)).alias("bits"))


@lru_cache
def flips(distance: int, low: int = 0, high: int = 64) -> np.ndarray:
    """All 64-bit masks with up to ``distance`` bits set, from bit ``low`` up to but not including ``high``; fewest bits first."""
    masks = [sum(1 << i for i in bits) for k in range(distance + 1) for bits in combinations(range(low, high), k)]
    return np.array(masks, np.uint64)


def _flipped(sent: DataFrame, half: int, done: int, lead: int) -> DataFrame:
    """Each row of ``bits`` and ``variant`` once for every way to change the leading bits from ``done`` to ``lead`` too."""
    masks = F.array(*map(F.lit, flips(half, 64 - lead, 64 - done).view(np.int64).tolist()))
    changed = sent.select("bits", "variant", F.explode(masks).alias("mask")).select("bits", F.col("variant").bitwiseXOR(F.col("mask")).alias("variant"))
    spent = F.bit_count(F.col("bits").bitwiseXOR(F.col("variant")))
    # Java shifts by 64 do nothing; a single bucket is wanted.
    bucket = F.shiftrightunsigned("variant", 64 - lead) if lead else F.lit(0).cast("bigint")
    made = F.array(*[F.lit(len(flips(half - k, 0, 64 - lead))) for k in range(half + 1)])
    return changed.filter(spent <= half).select("bits", "variant", bucket.alias("bucket"), made[spent].alias("made"))


def _meet(half: int, lead: int, radius: int):
    """Links between the fingerprints that share a variant in one bucket."""

    def meet(pdf: pd.DataFrame) -> pd.DataFrame:
        bits, sent = pdf["bits"].to_numpy().view(np.uint64), pdf["variant"].to_numpy().view(np.uint64)
        spent = np.bitwise_count(bits ^ sent)
        owners, variants = [], []
        for k in range(half + 1):
            own = np.flatnonzero(spent == k)
            masks = flips(half - k, 0, 64 - lead)
            owners.append(np.repeat(own.astype(np.int32), len(masks)))
            variants.append((sent[own, None] ^ masks).ravel())
        owner, variant = np.concatenate(owners), np.concatenate(variants)
        del owners, variants
        ordered = np.sort(variant)
        shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        del ordered
        if not len(shared):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        at = np.minimum(np.searchsorted(shared, variant), len(shared) - 1)
        meeting = shared[at] == variant
        owner, group = bits[owner[meeting]], at[meeting]
        # Whatever is in reach of a fingerprint at the variant is in reach of the nearest one there: links to that suffice.
        order = np.lexsort((owner, np.bitwise_count(owner ^ shared[group]), group))
        owner, group = owner[order], group[order]
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        hub = np.repeat(owner[first], np.diff(np.r_[first, len(owner)]))
        near = (hub != owner) & (np.bitwise_count(hub ^ owner) <= radius)
        return pd.DataFrame({"a": owner[near].view(np.int64), "b": hub[near].view(np.int64)}).drop_duplicates()

    return meet


def link_fingerprints(distinct: DataFrame, radius: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints at most ``radius`` bits apart, directly or through others.

    ``distinct`` is a stored table with each fingerprint once in ``bits``.
    Buckets with over four times the usual number of variants are split by
    further leading bits until none is left or all 64 bits are used; then a
    bucket is one variant, with no more fingerprints than it has neighbours.
    """
    half = (radius + 1) // 2
    lead = min(64, (distinct.count() * len(flips(half)) // BUCKET_VARIANTS).bit_length())
    sent, links = _flipped(distinct.select("bits", F.col("bits").alias("variant")), half, 0, lead), None
    while True:
        loads = sent.groupBy("bucket").agg(F.sum("made").alias("made")).filter(F.col("made") > 4 * BUCKET_VARIANTS)
        crowded = materialize(loads.select("bucket"), "crowded") if lead < 64 else None
        last = crowded is None or crowded.isEmpty()
        usual = sent if last else sent.join(crowded, "bucket", "left_anti")
        found = usual.select("bucket", "bits", "variant").groupBy("bucket").applyInPandas(_meet(half, lead, radius), "a bigint, b bigint")
        links = found if links is None else links.unionByName(found)
        if last:
            return links
        more = min(64, lead + MORE_BITS)
        sent, lead = _flipped(sent.join(crowded, "bucket", "left_semi"), half, lead, more), more


def _grouped(docs: DataFrame, key: str, text: str, shingle: int, radius: int) -> DataFrame:
    """``row`` and ``bits`` of every document, and ``least``, the first row of its group: keys in order, null last."""
    marked = materialize(fingerprints(docs, key, text, shingle), "fingerprints")
    distinct = materialize(marked.groupBy("bits").agg(F.min("row").alias("least")), "distinct-fingerprints")
    roots = connected_components(link_fingerprints(distinct, radius))
    rooted = distinct.join(roots, distinct["bits"] == roots["node"], "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root")
    )
    rooted = materialize(rooted, "rooted")
    least = materialize(rooted.groupBy("root").agg(F.min("least").alias("least")), "least")
    # Stored, so that a fingerprint with very many documents can be split in the last join.
    groups = materialize(rooted.drop("least").join(least, "root").select("bits", "least"), "groups")
    return marked.join(groups, "bits")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """``key``, ``bits`` and ``component_id`` (the smallest key reachable over links) for every document.

    Documents with equal fingerprints are linked, so documents without words
    (null texts among them) form one group. Rows that repeat a key get the group
    of their own text; null keys never name one. An empty table gives no rows.
    """
    groups = _grouped(docs, key, text, shingle, radius)
    return groups.select(F.col("row.key").alias(key), "bits", F.col("least.key").alias("component_id"))


def keep_representatives(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest key, or any if no key is set.

    Rows are told apart by key and text, so another text under a repeated key
    is judged by itself. Of rows equal in both, one stays.
    """
    groups = _grouped(docs, key, text, shingle, radius)
    rows = groups.groupBy("row", (F.col("row") == F.col("least")).alias("stays")).agg(F.count("*").alias("n"))
    marked = materialize(rows.filter("not stays or n > 1").select("row.key", "row.copy", "stays"), "near-copies")
    marked = marked.hint("merge")  # grows with the documents, so it is never broadcast
    same = lambda other: docs[key].eqNullSafe(other["key"]) & (F.xxhash64(docs[text]) == other["copy"])
    single = docs.join(marked, same(marked), "left_anti")
    repeated = marked.filter("stays")
    if repeated.isEmpty():
        return single
    return single.unionByName(docs.join(repeated, same(repeated), "left_semi").dropDuplicates([key, text]))
