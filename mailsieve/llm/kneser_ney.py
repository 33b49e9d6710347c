"""Text scoring with an interpolated modified Kneser-Ney n-gram model.

Spark counts the word sequences of the training texts, the longest first; each
shorter one counts the different words seen before it. The model is a set of
sorted hash arrays in shared storage, which scoring tasks map into memory: a
task holds the pages it touches, not the model.

Words are separated by ASCII white space, A-Z are lower-cased, and every text
ends with one end token and follows as many start tokens as a word has others
before it in a sequence. A word is known by 48 bits of its hash, so up to some
ten million different words hardly any two are taken for one.
"""

from __future__ import annotations

import tempfile
from collections import OrderedDict
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyarrow.fs import LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsieve.llm.shared_files import NewFile, check_shared, locate
from mailsieve.session import materialize, scratch_path

CODE = np.uint64((1 << 48) - 1)
START, END = np.uint64(1), np.uint64(2)
#: A stored key: 37 bits for the words before the last, 23 for the last, and 4 for a count.
CONTEXT, NUMBER = np.uint64(2**64 - 2**27), np.uint64(15)
FLUSH_TOKENS = 3_000_000
SCORE_TOKENS = 1_000_000
BUCKET_BYTES = 12_000_000  # text bytes whose sequences are merged and stored together
SAMPLE_BYTES = 20_000_000  # text bytes in which frequent contexts are looked for
FREQUENT = 1000  # contexts of each length
COMMON = 50_000  # words
ORDER = 3
OPEN_FILES = 256  # segments that a worker keeps mapped
KNOWN_WORDS = 1_000_000  # words whose codes a worker keeps
SCORED = T.StructType([T.StructField(n, t) for n, t in (
    ("n_tokens", T.LongType()), ("n_known", T.LongType()), ("base_score", T.DoubleType()), ("score", T.DoubleType()))])


class _Codes(dict):
    """The code of each word, kept for the words seen lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        code = self[word] = xxhash.xxh64_intdigest(word) & int(CODE)
        return code


_CODES = _Codes()


def codes_of(text: str | None) -> np.ndarray:
    """The codes of a text's words and the end token."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    codes = np.empty(len(words) + 1, np.uint64)
    codes[:-1] = np.fromiter(map(_CODES.__getitem__, words), np.uint64, len(words))
    codes[-1] = END
    return codes


def sequences(codes: list[np.ndarray], order: int) -> list[np.ndarray]:
    """For each token of several texts, the codes of the ``order`` - 1 tokens before it in its text, and its own."""
    back = lambda c, n: np.concatenate([np.full(min(n, len(c)), START), c[: max(0, len(c) - n)]])
    return [np.concatenate([back(c, n) for c in codes]) for n in range(order - 1, -1, -1)]


def hash_of(words: list[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each sequence."""
    x = np.zeros(len(words[0]), np.uint64)
    for word in words:
        x = (x ^ word) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(32)
    return x


def key_of(words: list[np.ndarray]) -> np.ndarray:
    """The stored key of each sequence, without its count. Those that share all words but the last are neighbours in order."""
    last = hash_of(words[-1:])
    if len(words) == 1:
        return last & ~NUMBER
    return (hash_of(words[:-1]) & CONTEXT) | (last >> np.uint64(37) & ~NUMBER)


def places_in(stored: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key is in a sorted array, and whether it is there."""
    if not len(stored):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(stored, keys), len(stored) - 1)
    return at, stored[at] == keys


def first_places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key its number among the different keys, and where each of these occurs first."""
    at, known = pd.factorize(keys)
    first = np.empty(len(known), np.int64)
    first[at[::-1]] = np.arange(len(keys) - 1, -1, -1)
    return at, first


def bucket_of(words: list[np.ndarray], frequent: np.ndarray, buckets: int) -> np.ndarray:
    """Sequences are dealt by the shortest run of words before the last that isn't frequent, or else as a whole.

    So all sequences that share an infrequent context are in one bucket.
    """
    by, left = np.empty(len(words[0]), np.uint64), np.arange(len(words[0]))
    for first in range(len(words) - 2, -1, -1):
        by[left] = context = hash_of([w[left] for w in words[first:-1]])
        left = left[places_in(frequent, context)[1]]
    by[left] = hash_of([w[left] for w in words])
    return ((by & ~CONTEXT) % np.uint64(buckets)).astype(np.int64)


def merged(words: list[np.ndarray], *values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """The keys of the distinct sequences in order, their words, and each value summed by sequence.

    Different sequences with the same key stay apart.
    """
    keys = key_of(words)
    order = np.argsort(keys)
    keys, words = keys[order], [w[order] for w in words]
    other = np.logical_or.reduce([w[1:] != w[:-1] for w in words])
    if (clash := other & (keys[1:] == keys[:-1])).any():  # bring equal sequences together within these keys
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        mixed = np.logical_or.reduceat(np.r_[False, clash], first)
        at = np.flatnonzero(np.repeat(mixed, np.diff(np.r_[first, len(keys)])))
        by = at[np.lexsort([*(w[at] for w in words), keys[at]])]
        order[at] = order[by]
        for w in words:
            w[at] = w[by]
        other = np.logical_or.reduce([w[1:] != w[:-1] for w in words])
    new = np.flatnonzero(np.r_[True, other])
    return keys[new], [w[new] for w in words], [np.add.reduceat(v[order], new) for v in values]


def _planes(x: np.ndarray, kind: str) -> bytes:
    """The first bytes of all numbers, then the second ones, and so on."""
    return x.astype(kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T.tobytes()


def _from_planes(raw: np.ndarray, count: int, kind: str) -> np.ndarray:
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, count).T).view(kind).ravel()


def _pack(rows: np.ndarray, kind: str) -> bytes:
    """Rows of numbers, like bytes together, compressed."""
    return np.array(rows.shape, "<u4").tobytes() + pa.compress(b"".join(_planes(row, kind) for row in rows), "zstd", asbytes=True)


def _unpack(part: bytes, kind: str) -> np.ndarray:
    rows, size = map(int, np.frombuffer(part, "<u4", 2))
    raw = np.frombuffer(pa.decompress(part[8:], rows * size * np.dtype(kind).itemsize, "zstd", asbytes=True), np.uint8)
    return np.stack([_from_planes(row, size, kind) for row in np.split(raw, rows)])


class CommonWords:
    """Words that are numbered by their frequency once for all; the rest is listed wherever it occurs."""

    def __init__(self, codes: np.ndarray):
        self.codes, self.ranks = codes, np.argsort(codes)
        self.ordered = codes[self.ranks]

    def pack(self, words: np.ndarray) -> tuple[np.ndarray, bytes, bytes]:
        """An order of the sequences (columns), their uncommon words, and the sequences in that order.

        They are sorted by the numbers of their words, so that the first words
        hardly change from one to the next.
        """
        at, known = pd.factorize(words.ravel())
        place, common = places_in(self.ordered, known)
        number = np.empty(len(known), np.int64)
        number[common] = self.ranks[place[common]]
        rest = np.flatnonzero(~common)[np.argsort(known[~common])]
        number[rest] = len(self.codes) + np.arange(len(rest))
        numbers, bits = number[at].reshape(words.shape), (len(self.codes) + len(rest)).bit_length()
        if bits * len(words) <= 64:
            whole = np.zeros(words.shape[1], np.uint64)
            for row in numbers:
                whole = whole << np.uint64(bits) | row.astype(np.uint64)
            order = np.argsort(whole)
        else:
            order = np.lexsort(numbers[::-1])
        listed = np.diff(known[rest], prepend=np.uint64(0))
        return order, _pack(listed[None], "<u8"), _pack(np.diff(numbers[:, order], axis=1, prepend=0), "<i4")

    def unpack(self, listed: bytes, steps: bytes) -> np.ndarray:
        codes = np.r_[self.codes, np.cumsum(_unpack(listed, "<u8")[0])]
        return codes[np.cumsum(_unpack(steps, "<i4"), axis=1)]


DEALT = "dealt int, listed binary, words binary, n binary"
PARTS = f"kind string, bucket int, sizes array<bigint>, tally array<bigint>, tokens bigint, {DEALT}"
_COLUMNS = [c.split()[0] for c in PARTS.split(", ")]


def _deal(words: list[np.ndarray], numbers: list[np.ndarray], common: CommonWords, frequent: np.ndarray, buckets: int):
    """One row for each bucket that any of the sequences belong to: the sequences, and the numbers of each."""
    bucket = bucket_of(words, frequent, buckets)
    order = np.argsort(bucket.astype(np.uint16) if buckets <= 1 << 16 else bucket, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        inner, *packed = common.pack(np.stack([w[part] for w in words]))
        yield int(bucket[part[0]]), *packed, _pack(np.stack([n[part][inner] for n in numbers]), "<i8")


def _count(order: int, common: CommonWords, frequent: np.ndarray, buckets: int):
    """Map side: distinct sequences of about FLUSH_TOKENS tokens with their counts, dealt into buckets."""

    def flushed(codes):
        words = sequences(codes, order)
        _, words, (n,) = merged(words, np.ones(len(words[0]), np.int64))
        for row in _deal(words, [n], common, frequent, buckets):
            yield pd.DataFrame([row], columns=_COLUMNS[-4:])

    def count(batches):
        held, tokens = [], 0
        for pdf in batches:
            for text in pdf["text"]:
                held.append(codes_of(text))
                tokens += len(held[-1])
                if tokens >= FLUSH_TOKENS:
                    yield from flushed(held)
                    held, tokens = [], 0
        if held:
            yield from flushed(held)

    return count


def _packed(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Arrays that hold the values of each key, which are in order.

    The number in a key is its first value if that is below 15, the second the
    same and any others 0; else it is 15, and the values stand apart.
    """
    values = np.stack(values).astype(np.int64)
    apart = (values[0] >= 15) | (values[:2] != values[0]).any(axis=0) | values[2:].any(axis=0)
    return [keys | np.where(apart, 15, values[0]).astype(np.uint64), keys[apart], *values[:, apart]]


def _write(folder: str, name: str, arrays: list[np.ndarray]) -> list[int]:
    """Store a segment, and return the sizes of its arrays."""
    with NewFile(f"{folder}/{name}", TaskContext.get().taskAttemptId()) as out:
        for a in arrays:
            out.write(a.tobytes())
    return [len(a) for a in arrays]


def _tally(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4, how many more than 2, and their number and sum."""
    return [int((counts == i).sum()) for i in range(1, 5)] + [int((counts > 2).sum()), len(counts), int(counts.sum())]


def _store(folder: str, length: int, longest: bool, common: CommonWords, frequent: np.ndarray, buckets: int):
    """Reduce side: a segment with the sequences' counts and the statistics of their contexts, and the sequences without their first word.

    A context with a single sequence has no statistics of its own: they follow from that sequence's count.
    """

    def store(pdf: pd.DataFrame) -> pd.DataFrame:
        b = int(pdf["dealt"].iloc[0])
        words = np.concatenate([common.unpack(*p) for p in zip(pdf["listed"], pdf["words"])], axis=1)
        # Occurrences, and below the longest sequences the different words seen before.
        keys, words, (n, *places) = merged(list(words), *np.concatenate([_unpack(p, "<i8") for p in pdf["n"]], axis=1))
        seen = n if longest else places[0]
        none = [None] * 4
        if length == 1:
            sizes = _write(folder, f"1-{b}", _packed(keys, n, seen))
            return pd.DataFrame([("segment", b, sizes, _tally(seen), int(n.sum()), *none)], columns=_COLUMNS)
        new = np.flatnonzero(np.r_[True, (keys[1:] ^ keys[:-1]) & CONTEXT != 0])
        stats = np.stack([np.add.reduceat(x.astype(np.int64), new) for x in (seen, seen == 1, seen == 2, seen > 2)])
        at, shared = places_in(frequent, hash_of([w[new] for w in words[:-1]]))  # other buckets have further sequences of these
        several = (np.diff(np.r_[new, len(keys)]) > 1) & ~shared
        arrays = _packed(keys, seen) + _packed(keys[new][several] & CONTEXT, *stats[:, several])
        rows = [("segment", b, _write(folder, f"{length}-{b}", arrays), _tally(seen), None, *none)]
        rows.append(("frequent", b, np.stack([at, *stats])[:, shared].ravel().tolist(), None, None, *none))

        _, ends, numbers = merged(words[1:], n, np.ones(len(n), np.int64))
        rows += [("ends", b, None, None, None, *row) for row in _deal(ends, numbers, common, frequent, buckets)]
        return pd.DataFrame(rows, columns=_COLUMNS)

    return store


_MAPPED: OrderedDict = OrderedDict()  # the segments that this worker has mapped, the last used at the end


def mapped(uri: str, sizes: list[int]) -> list[np.ndarray]:
    """Arrays of a shared file, mapped into memory. A file in a remote store is mapped from an unnamed local copy."""
    if uri not in _MAPPED:
        files, path = locate(uri)
        if isinstance(files, LocalFileSystem):
            source = path
        else:
            source = tempfile.TemporaryFile()
            with files.open_input_stream(path) as stream:
                while piece := stream.read(1 << 24):
                    source.write(piece)
            source.flush()
        whole = np.memmap(source, np.uint64, "r") if sum(sizes) else np.empty(0, np.uint64)
        _MAPPED[uri] = np.split(whole, np.cumsum(sizes)[:-1])
        if len(_MAPPED) > OPEN_FILES:
            _MAPPED.popitem(last=False)
    _MAPPED.move_to_end(uri)
    return _MAPPED[uri]


def _values(arrays: list[np.ndarray], keys: np.ndarray, mask: np.uint64 = ~NUMBER) -> np.ndarray:
    """The stored values of each key, 0 where it is absent; with a narrower ``mask``, of the first key equal under it."""
    stored, apart, *values = arrays
    found = np.zeros((len(values), len(keys)), np.int64)
    if not len(stored):
        return found
    got = stored[np.minimum(np.searchsorted(stored, keys), len(stored) - 1)]
    hit = np.flatnonzero((got ^ keys) & mask == 0)
    got = got[hit]
    number = (got & NUMBER).astype(np.int64)
    found[:2, hit] = number
    many = number == 15
    if many.any():
        at = np.searchsorted(apart, got[many] & ~NUMBER)
        found[:, hit[many]] = [v[at].view(np.int64) for v in values]
    return found


def discounts(tally: np.ndarray) -> np.ndarray:
    """What counts of 0, 1, 2 and more give up, from how many counts are 1, 2, 3 and 4 (Chen and Goodman, 1999)."""
    one, two, three, four = (float(x) for x in tally[:4])
    if not (one and two):
        return np.array([0, 0.5, 0.75, 0.75])
    y = one / (one + 2 * two)
    wanted = np.array([0, 1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three if three else 2.0])
    return np.clip(wanted, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.9])


@dataclass
class NgramModel:
    """Where the segments lie, and the few numbers that hold for all of them."""

    folder: str
    order: int
    buckets: int
    frequent: np.ndarray
    frequent_stats: dict  # by length, per frequent context: total, sequences seen once, twice, more often
    sizes: dict
    tallies: dict  # by length
    tokens: int
    discounts: dict = field(init=False)

    def __post_init__(self):
        self.discounts = {length: discounts(tally) for length, tally in self.tallies.items()}

    def _find(self, words: list[np.ndarray]) -> np.ndarray:
        """For single words, their count and places; for longer sequences, their count and the four statistics of their contexts."""
        length = len(words)
        bucket, keys = bucket_of(words, self.frequent, self.buckets), key_of(words)
        found = np.zeros((2 if length == 1 else 5, len(keys)), np.int64)
        # By bucket, and within it nearly in the order of the keys, so that searches go through the segment once.
        bits = np.uint64(64 - self.buckets.bit_length())
        order = np.argsort(bucket.astype(np.uint64) << bits | keys >> np.uint64(64) - bits)
        for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            name = f"{length}-{bucket[part[0]]}"
            if not (sizes := self.sizes.get(name)):
                continue
            arrays, own = mapped(f"{self.folder}/{name}", sizes), keys[part]
            if length == 1:
                found[:, part] = _values(arrays, own)
                continue
            found[0, part] = _values(arrays[:3], own)[0]
            stats = _values(arrays[3:], own & CONTEXT)
            single = np.flatnonzero(stats[0] == 0)
            count = _values(arrays[:3], own[single] & CONTEXT, CONTEXT)[0]
            stats[:, single] = count, count == 1, count == 2, count > 2
            found[1:, part] = stats
        return found

    def score(self, codes: list[np.ndarray]) -> list[tuple]:
        """(tokens, known tokens, add-one unigram score, model score) of several texts, scores in log10."""
        words = sequences(codes, self.order)
        tally, cut = self.tallies[1], self.discounts[1]
        at, known = pd.factorize(words[-1])  # each different word is looked up once
        count, places = self._find([known])[:, at]
        total, vocabulary = max(1, int(tally[6])), int(tally[5])
        left = cut[1:] @ tally[[0, 1, 4]] / total if tally[6] else 1.0
        chance = np.maximum(places - cut[np.minimum(places, 3)], 0) / total + left / (vocabulary + 1)
        for length in range(2, self.order + 1):
            cut = self.discounts[length]
            at, first = first_places(hash_of(words[-length:]))
            own = [w[first] for w in words[-length:]]
            counts, *stats = self._find(own)
            stats = np.stack(stats)
            place, shared = places_in(self.frequent, hash_of(own[:-1]))
            stats[:, shared] = self.frequent_stats[length][:, place[shared]]
            seen = np.maximum(stats[0], 1)
            given = np.maximum(counts - cut[np.minimum(counts, 3)], 0) / seen
            chance = given[at] + np.where(stats[0] > 0, cut[1:] @ stats[1:] / seen, 1.0)[at] * chance
        base = np.log10((count + 1) / (self.tokens + vocabulary + 1))
        starts = np.cumsum([0, *map(len, codes[:-1])])
        sums = [np.add.reduceat(x, starts) for x in ((count > 0).astype(np.int64), base, np.log10(chance))]
        return list(zip(map(len, codes), *(s.tolist() for s in sums)))


def frequent_sequences(texts: DataFrame, order: int, size: int) -> list[np.ndarray]:
    """Codes of words that may be common, and hashes of contexts that may be frequent, from a sample of all texts.

    They only decide how sequences are written and where they are counted, not the counts.
    """

    def top(batches):
        for pdf in batches:
            if not len(pdf):
                continue
            words = sequences([codes_of(t) for t in pdf["text"]], order)
            for length in range(order):
                keys, counts = np.unique(hash_of(words[-1 - length : -1]) if length else words[-1], return_counts=True)
                best = np.argsort(-counts, kind="stable")[: FREQUENT if length else COMMON]
                yield pd.DataFrame({"length": length, "key": keys[best].view(np.int64), "n": counts[best]})

    sample = texts.sample(min(1.0, SAMPLE_BYTES / max(1, size)), seed=1)
    found = sample.mapInPandas(top, "length int, key bigint, n bigint").groupBy("length", "key").agg(F.sum("n").alias("n"))
    found = materialize(found, "frequent-sequences")

    def best(length):
        rows = found.filter(F.col("length") == length).orderBy(F.desc("n"), "key").limit(FREQUENT if length else COMMON)
        return np.array([r["key"] for r in rows.collect()], np.int64).view(np.uint64)

    return [best(length) for length in range(order)]


def train(texts: Column, docs: DataFrame, order: int = ORDER) -> NgramModel:
    """Count and store the model of all ``texts`` of ``docs``; a null text counts as empty.

    ``order`` is the length of the longest sequences, 2 at least. Sequences are
    summed in each map task before they are shuffled, and those of frequent
    contexts spread over all buckets. The driver gets a few numbers for each
    bucket and frequent context.
    """
    if order < 2:
        raise ValueError("the order of the model must be 2 at least")
    spark = docs.sparkSession
    folder = check_shared(scratch_path(spark, "ngrams"))
    plain = docs.select(texts.alias("text"))
    size = plain.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-size // BUCKET_BYTES))
    words, *contexts = frequent_sequences(plain, order, size)
    common, frequent = CommonWords(words), np.unique(np.concatenate(contexts))
    sizes, tallies, stats, tokens = {}, {}, {}, 0
    dealt = plain.mapInPandas(_count(order, common, frequent, buckets), DEALT)
    for length in range(order, 0, -1):
        store = _store(folder, length, length == order, common, frequent, buckets)
        parts = materialize(dealt.groupBy("dealt").applyInPandas(store, PARTS), f"sequences-{length}")
        tallies[length], stats[length] = np.zeros(7, np.int64), np.zeros((4, len(frequent)), np.int64)
        for r in parts.filter("kind != 'ends'").select("kind", "bucket", "sizes", "tally", "tokens").toLocalIterator():
            if r["kind"] == "frequent":
                at, *partial = np.array(r["sizes"], np.int64).reshape(5, -1)
                stats[length][:, at] += np.stack(partial)
                continue
            sizes[f"{length}-{r['bucket']}"] = list(r["sizes"])
            tallies[length] += np.array(r["tally"] or [0] * 7, np.int64)
            tokens += r["tokens"] or 0
        dealt = parts.filter("kind = 'ends'").select("dealt", "listed", "words", "n")
    return NgramModel(folder, order, buckets, frequent, stats, sizes, tallies, tokens)


def score(spark, text: Column, model: NgramModel) -> Column:
    """Struct of ``n_tokens``, ``n_known``, ``base_score`` (add-one unigrams) and ``score`` of each text; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)  # places of segments and the frequent contexts, not the counts

    @F.pandas_udf(SCORED)
    def scored(texts: pd.Series) -> pd.DataFrame:
        rows, held, tokens = [], [], 0
        for text in texts:
            held.append(codes_of(text))
            tokens += len(held[-1])
            if tokens >= SCORE_TOKENS:
                rows += shared.value.score(held)
                held, tokens = [], 0
        rows += shared.value.score(held) if held else []
        return pd.DataFrame(rows, columns=SCORED.names)

    return scored(text)


def perplexity(scored: Column) -> Column:
    """Perplexity per token from the result of ``score``."""
    return F.pow(F.lit(10.0), -scored["score"] / scored["n_tokens"])
