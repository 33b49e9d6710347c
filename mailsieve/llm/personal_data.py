"""Personal data: fixed patterns, and identifiers found by the contexts they share.

E-mail addresses, IP addresses, payment cards and phone numbers that a fixed
pattern recognises are the seeds. The words before a seed induce a lexical
pattern. Patterns and identifier-like strings form a graph on which confidence
is passed back and forth: a pattern is as good as the strings it is filled
with, a string as good as the patterns it occurs in. Strings that no fixed
pattern knows are reported where a high-confidence pattern introduces them.

Everything is made of built-in column expressions. Repeats in the patterns are
possessive and starts are anchored, so that very long runs of one character
class cost linear time and no stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsieve.session import materialize

KINDS = ("email", "ip", "card", "phone")
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: A run of non-blanks with six digits or an at sign: what an identifier without a fixed pattern may look like.
TOKEN = r"(?<![^ \t-\r])(?=[^ \t-\r@]*+@|(?:[^ \t-\r0-9]*+[0-9]){6})[^ \t-\r]++"
_JOINT = r"(?<=[0-9)]) (?=\(?[0-9])"
_GROUP = r"[^ \t-\r@\p{L}]++(?![^ \t-\r])"
#: Digit groups with single blanks between them, six digits in all.
GROUPS = rf"(?<![^ \t-\r])(?=(?:(?:[^ \t-\r0-9@\p{{L}}]|{_JOINT})*+[0-9]){{6}}){_GROUP}(?:{_JOINT}{_GROUP})++"
CONTEXT_CHARS = (60, 2_000, 1 << 30)  # how far back context words are looked for; further only if need be
NO_MATCHES = "cast(array() as array<struct<start:int,end:int,match:string>>)"


def located(text: Column, pattern: str) -> Column:
    """Array of (start, end, match) of all matches, in code points."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.expr(NO_MATCHES).alias("found"))

    def add(done, pair):
        first = done["at"] + F.char_length(pair["gap"])
        last = first + F.char_length(pair["match"])
        one = F.struct(first.alias("start"), last.alias("end"), pair["match"].alias("match"))
        return F.struct(last.alias("at"), F.concat(done["found"], F.array(one)).alias("found"))

    pairs = F.zip_with(matches, F.slice(gaps, 1, F.size(matches)), lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    return F.aggregate(pairs, start, add, lambda done: done["found"])


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    """Four parts of at most 255 each, leading zeros aside."""
    short = lambda p: F.char_length(F.regexp_replace(p, "^0+", "")) <= 3
    return F.forall(F.split(match, r"\."), lambda p: short(p) & (F.substring(F.concat(F.lit("000"), p), -3, 3).cast("int") <= 255))


def _is_card(match: Column) -> Column:
    digits = F.transform(F.split(F.reverse(_digits(match)), ""), lambda c: F.ascii(c) - 48)
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    luhn = F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0
    return F.when(F.char_length(_digits(match)).between(12, 19), luhn).otherwise(False)


def _is_phone(match: Column) -> Column:
    return F.char_length(_digits(match)).between(9, 15)


def _of_kind(text: Column, kind: int, pattern: str, valid) -> Column:
    """Valid matches of one pattern as (start, kind, end, match)."""
    spans = F.filter(located(text, pattern), lambda s: valid(s["match"]))
    named = lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"), s["match"].alias("match"))
    return F.transform(spans, named)


def fixed_spans(text: Column) -> Column:
    """Array of (start, kind, end, match) of all fixed-pattern identifiers; ``kind`` is a place in KINDS."""
    rules = [
        (EMAIL, text.contains("@"), lambda m: F.lit(True)),
        (IP, text.rlike(r"[0-9]\.[0-9]"), _is_ip),
        (CARD, text.rlike(r"[0-9][0-9 -]{10}"), _is_card),
        (PHONE, text.contains("+"), _is_phone),
    ]
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int,match:string>>)")
    # Most texts lack what a kind can't do without, and skip its pattern.
    found = [F.when(needed, _of_kind(text, kind, p, valid)).otherwise(none) for kind, (p, needed, valid) in enumerate(rules)]
    return F.array_sort(F.concat(*found))


def _context(text: Column, start: Column) -> Column:
    """The last two words before a place, whole and lower-cased; null if there aren't two."""

    def within(chars: int) -> Column:
        before = F.substring(text, F.greatest(start - chars, F.lit(0)) + 1, F.least(start, F.lit(chars)))
        # A blank must stand before the two words, so that none is cut; the text's own start counts as one.
        before = F.concat(F.when(start <= chars, " ").otherwise(""), F.lower(before))
        words = F.regexp_extract(before, r"[ \t-\r]([^ \t-\r]++[ \t-\r]++[^ \t-\r]++)[ \t-\r]*+\z", 1)
        return F.when(words != "", F.regexp_replace(words, r"[ \t-\r]+", " "))

    return F.coalesce(*map(within, CONTEXT_CHARS))


def find_identifiers(docs: DataFrame, key: str = "doc_id", text: str = "text", rounds: int = 3, least: float = 0.8, seeds: int = 3) -> DataFrame:
    """``key``, ``fixed`` and ``added`` spans of every document, as arrays of (start, kind, end).

    A pattern adds spans if its confidence reaches ``least`` and at least
    ``seeds`` different fixed-pattern identifiers of one kind occur in it.
    Confidence counts different strings, so copies of a document don't raise
    it. A null text has no spans. Rows that repeat key and text have the same
    spans. Offsets are code points, the end exclusive.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    plain = docs.select(F.col(key).alias(key), body.alias("_text"))
    found = plain.select(key, "_text", fixed_spans(F.col("_text")).alias("spans"))

    def trimmed(s):
        # A parenthesis around the first digits of several groups belongs to them.
        lead = F.char_length(F.regexp_extract(s["match"], r"^(?:(?!\([0-9]++\)[^0-9A-Za-z]*+[0-9])[^0-9A-Za-z+@])*+", 0))
        tail = F.char_length(F.regexp_extract(F.reverse(s["match"]), "^[^0-9A-Za-z]*+", 0))
        size = F.greatest(F.char_length(s["match"]) - lead - tail, F.lit(0))
        return F.struct((s["start"] + lead).alias("start"), F.lit(-1).alias("kind"), (s["start"] + lead + size).alias("end"), F.substring(s["match"], lead + 1, size).alias("match"))

    free = lambda s, taken: ~F.exists(taken, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    shaped = lambda s: (F.char_length(_digits(s["match"])) >= 6) | s["match"].contains("@")

    def unknown(pattern, needed):
        """Strings of six digits or more, or with an at sign, that no fixed pattern covers."""
        likely = F.when(F.col("_text").rlike(needed), located(F.col("_text"), pattern)).otherwise(F.expr(NO_MATCHES))
        return F.filter(F.transform(likely, trimmed), lambda s: shaped(s) & free(s, "spans"))

    six = "(?:[0-9][^0-9]*+){6}"
    found = found.withColumn("groups", unknown(GROUPS, six))
    others = F.concat("groups", F.filter(unknown(TOKEN, f"@|{six}"), lambda s: free(s, "groups")))
    told = lambda spans: F.transform(
        spans, lambda s: F.struct(s["start"], s["kind"], s["end"], F.xxhash64(s["match"]).alias("string"), _context(F.col("_text"), s["start"]).alias("context"))
    )
    stored = materialize(
        found.withColumn("others", others).select(
            key, F.xxhash64("_text").alias("_copy"), told(F.col("spans")).alias("fixed"), told(F.col("others")).alias("others")
        ),
        "identifiers",
    )

    placed = stored.select(F.explode(F.concat("fixed", "others")).alias("s")).select("s.context", "s.string", "s.kind")
    edges = materialize(placed.filter("context is not null").distinct(), "patterns")
    good = _confident(edges, rounds, least, seeds)
    added = (
        stored.select(key, "_copy", F.explode("others").alias("s"))
        .join(good.select(F.col("context").alias("_context"), F.col("kind").alias("_kind")), F.col("s.context") == F.col("_context"))
        .groupBy(key, "_copy")
        .agg(F.array_sort(F.collect_set(F.struct(F.col("s.start"), F.col("_kind").alias("kind"), F.col("s.end")))).alias("added"))
    )
    added = materialize(added, "added").select(F.col(key).alias("_key"), F.col("_copy").alias("_same"), "added")
    joined = stored.join(added, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_copy") == F.col("_same")), "left")
    narrow = F.transform("fixed", lambda s: F.struct(s["start"], s["kind"], s["end"]))
    return joined.select(key, narrow.alias("fixed"), F.coalesce("added", F.slice(narrow, 1, 0)).alias("added"))


def _confident(edges: DataFrame, rounds: int, least: float, seeds: int) -> DataFrame:
    """The (context, kind) patterns worth trusting, after passing scores between patterns and strings."""
    known = edges.filter("kind >= 0").select("string", "kind", F.lit(1.0).alias("score")).distinct()
    filled = edges.groupBy("context").agg(F.count_distinct("string").alias("strings"))
    support = edges.filter("kind >= 0").groupBy("context", "kind").agg(F.count_distinct("string").alias("seeds"))
    base = materialize(support.filter(F.col("seeds") >= seeds).join(filled, "context"), "supported")
    links = materialize(edges.select("context", "string", (F.col("kind") >= 0).alias("seed")).distinct(), "pattern-links")
    scores = materialize(known, "scores")
    # Small enough for a pattern of just ``seeds`` strings to reach ``least``, with room for an unseen one.
    doubt = seeds * (1 - least) / (2 * least)
    for _ in range(rounds):
        sums = links.join(scores, "string").groupBy("context", "kind").agg(F.sum("score").alias("good"))
        patterns = base.join(sums, ["context", "kind"]).withColumn("score", F.col("good") / (F.col("strings") + doubt))
        patterns = materialize(patterns.select("context", "kind", "score"), "pattern-scores")
        places = links.filter("not seed").groupBy("string").agg(F.count("*").alias("places"))
        unseen = links.filter("not seed").join(patterns, "context").groupBy("string", "kind").agg(F.sum("score").alias("sum"))
        unseen = unseen.join(places, "string").select("string", "kind", (F.col("sum") / F.col("places")).alias("score"))
        scores = materialize(known.unionByName(unseen), "scores")
    best = patterns.filter(F.col("score") >= least).groupBy("context").agg(F.max(F.struct("score", "kind")).alias("best"))
    return materialize(best.select("context", F.col("best.kind").alias("kind")), "trusted")


def written(spans: Column) -> Column:
    """Spans as kind:start:end, by start and then kind, joined by commas."""
    name = lambda kind: F.element_at(F.array(*map(F.lit, KINDS)), kind + 1)
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", name(s["kind"]), s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by the name of its kind in brackets; overlapping spans are replaced once."""
    name = lambda kind: F.element_at(F.array(*map(F.lit, KINDS)), kind + 1)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(done, s):
        label = F.concat(F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit("["), name(s["kind"]), F.lit("]"))
        whole = F.struct(s["end"].alias("at"), F.concat(done["out"], label).alias("out"))
        inside = F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["out"].alias("out"))
        return F.when(s["start"] >= done["at"], whole).otherwise(inside)

    return F.aggregate(F.array_sort(spans), start, add, lambda d: F.concat(d["out"], F.substring(text, d["at"] + 1, F.char_length(text))))
