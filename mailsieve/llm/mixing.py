"""Mixing sources to target weights by min-cost flow.

Documents may belong to several sources at once. They are summed by their set
of sources (the membership pattern), the words of each pattern are routed to
the sources' quotas, and taking a pattern once more costs more each time, so
repetition is spread before anything is taken a third time. The flow runs on
the small table of patterns; documents are then picked in a seeded order, each
that fits into the words that their pattern should still give.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mailsieve.llm.ordering import running_totals
from mailsieve.session import bounded_rows, materialize

MAX_PATTERNS = 200_000
TRIES = 100  # documents of a pattern that are tried one by one at a time
PLAN_SCHEMA = "pattern array<string>, pattern_id bigint, whole int, extra bigint"
STEPS_SCHEMA = "pattern_id bigint, gap bigint, steps array<struct<after:bigint,upto:bigint,most:bigint>>"


def word_count(text: Column) -> Column:
    """Words of a text, separated by blanks, tabs and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def capped_targets(sizes: dict, weights: dict, max_repeats: int) -> dict:
    """Share the sum of ``sizes`` by ``weights``; a source gets ``max_repeats`` times its size at most.

    What a full source can't take is shared again among the others by weight.
    """
    limit = {s: float(max_repeats * n) for s, n in sizes.items()}
    targets, left, still = {}, float(sum(sizes.values())), set(sizes)
    while still:
        total = sum(weights[s] for s in still)
        full = {s for s in still if left * weights[s] / total > limit[s]}
        if not full:
            return targets | {s: left * weights[s] / total for s in still}
        targets |= {s: limit[s] for s in full}
        left -= sum(limit[s] for s in full)
        still -= full
    return targets


def route(capacity: list[int], members: list[list], quotas: dict, max_repeats: int) -> list[dict]:
    """Words that each pattern gives to each of its sources at the least repetition cost.

    Successive shortest augmenting paths. The k-th copy of any pattern costs k
    a word, and nothing else costs, so the cheapest path always starts at a
    pattern whose current copy isn't used up: copies are opened one after the
    other, and within one the paths are found breadth first.
    """
    flow: list[dict] = [dict.fromkeys(m, 0) for m in members]
    need = dict(quotas)
    givers: dict = {}
    for p, sources in enumerate(members):
        for s in sources:
            givers.setdefault(s, []).append(p)
    for _ in range(max_repeats):
        for start, free in enumerate(capacity):
            while free > 0 and (path := _path(start, members, givers, flow, need)):
                # path: pattern, source, pattern, source, ...; a step back to a pattern undoes flow of that pattern
                undone = [flow[path[i + 1]][path[i]] for i in range(1, len(path) - 1, 2)]
                amount = min([free, need[path[-1]], *undone])
                for i in range(0, len(path), 2):
                    flow[path[i]][path[i + 1]] += amount
                    if i:
                        flow[path[i]][path[i - 1]] -= amount
                need[path[-1]] -= amount
                free -= amount
    return flow


def _path(start: int, members: list, givers: dict, flow: list, need: dict) -> list | None:
    came: dict = {("p", start): None}
    queue = deque([("p", start)])
    while queue:
        kind, node = here = queue.popleft()
        if kind == "s" and need[node] > 0:
            path = []
            while here is not None:
                path.append(here[1])
                here = came[here]
            return path[::-1]
        after = [("s", s) for s in members[node]] if kind == "p" else [("p", p) for p in givers[node] if flow[p][node] > 0]
        for x in after:
            if x not in came:
                came[x] = here
                queue.append(x)
    return None


def seeded_order(key: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.coalesce(F.concat(F.lit("k"), key.cast("string")), F.lit("")))


def pattern_of(sources: Column) -> Column:
    """The set of sources as a sorted array; null stands for documents without a source."""
    return F.array_sort(F.array_distinct(F.coalesce(sources, F.array(F.lit(None).cast("string")))))


def plan_mix(
    sized: DataFrame, weights, key: str = "doc_id", max_repeats: int = 3, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``sized``, a stored table with columns ``key``, ``sources`` (array of names) and ``size`` (words).

    ``weights`` takes the list of source names by code point, null last, and
    returns a weight above 0 for each. Returns two small tables:

    * patterns: ``pattern``, ``whole`` (times that each of its documents is
      taken), ``steps`` (documents after one place in the seeded order and up to
      another are taken once more if they have ``most`` words at most) and
      ``last`` (the place of one further document that brings the sum nearer to
      the target, or null);
    * sources: ``source``, ``source_size``, ``target``.

    Documents without words are never taken. Rows of equal key and size are
    taken or left together. The number of patterns may be ``MAX_PATTERNS`` at most; more
    raise an error. Empty input gives empty tables.
    """
    spark = sized.sparkSession
    by_pattern = sized.groupBy(pattern_of(F.col("sources")).alias("pattern")).agg(F.sum("size").alias("size"))
    rows = sorted(
        bounded_rows(by_pattern, MAX_PATTERNS, "the table of source combinations"),
        key=lambda r: [(s is None, s or "") for s in r["pattern"]],
    )
    members = [list(r["pattern"]) for r in rows]
    capacity = [int(r["size"] or 0) for r in rows]
    sizes: dict = {}
    for m, n in zip(members, capacity):
        for s in m:
            sizes[s] = sizes.get(s, 0) + n
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    # Words of documents in several sources count once in what is shared out.
    scale = sum(capacity) / (sum(sizes.values()) or 1)
    targets = capped_targets({s: sizes[s] * scale for s in names}, dict(zip(names, weights(names))), max_repeats)
    flow = route(capacity, members, {s: round(t) for s, t in targets.items()}, max_repeats)
    plan = []
    for i, (m, n) in enumerate(zip(members, capacity)):
        whole, extra = divmod(sum(flow[i].values()), n) if n else (0, 0)
        plan.append((m, i, whole, extra))
    plans = spark.createDataFrame(plan, PLAN_SCHEMA)

    partly = F.broadcast(plans.filter("extra > 0"))  # at most MAX_PATTERNS rows
    queued = materialize(
        sized.filter("size > 0")
        .select(pattern_of(F.col("sources")).alias("pattern"), "size", seeded_order(F.col(key), seed).alias("place"))
        .join(partly, "pattern")
        .select("pattern_id", "extra", "size", "place"),
        "mix",
    )
    steps = _filled(queued, {i: extra for _, i, _, extra in plan if extra})
    filled = F.broadcast(spark.createDataFrame([(i, gap, own) for i, (gap, own) in steps.items()], STEPS_SCHEMA))
    # Of the rest, the one document whose size comes nearest to the words still missing.
    off = F.abs(F.col("gap") - F.col("size"))
    last = (
        queued.join(filled, "pattern_id")
        .filter(~_picked(F.col("steps"), F.col("place"), F.col("size")) & (off < F.col("gap")))
        .groupBy("pattern_id")
        .agg(F.min(F.struct(off.alias("off"), F.col("place"))).getField("place").alias("last"))
    )
    patterns = materialize(
        plans.join(filled, "pattern_id", "left").join(last, "pattern_id", "left").select("pattern", "whole", "steps", "last"), "mix-plan"
    )
    sources = spark.createDataFrame(
        [(s, sizes[s], float(targets[s])) for s in names], "source string, source_size bigint, target double"
    )
    return patterns, sources


def _filled(queued: DataFrame, extra: dict) -> dict:
    """Per pattern, the words still missing and the steps that take each document in turn that fits.

    Running totals take documents up to the first that is too large for what
    is left. Then the next ones that could fit are tried one by one; if all of
    them do, much is missing still, and running totals go on from there.
    """
    found: dict = {i: (gap, []) for i, gap in extra.items()}

    def take(i, upto, words):
        gap, steps = found[i]
        steps.append((steps[-1][1] if steps else None, upto, gap))
        found[i] = (gap - words, steps)

    def behind(open_patterns):
        rows = [(i, found[i][0], found[i][1][-1][1] if found[i][1] else None) for i in open_patterns]
        gaps = F.broadcast(queued.sparkSession.createDataFrame(rows, "pattern_id bigint, gap bigint, after bigint"))
        later = F.col("after").isNull() | (F.col("place") > F.col("after"))
        return queued.join(gaps, "pattern_id").filter(later & (F.col("size") <= F.col("gap"))).select("pattern_id", "gap", "size", "place")

    many, few = list(found), []
    while many or few:
        if many:
            totals = running_totals(materialize(behind(many), "mix-rest"), "pattern_id", ["place"], "size")
            taken = totals.filter(F.col("before") + F.col("size") <= F.col("gap")).groupBy("pattern_id")
            for r in taken.agg(F.max("place").alias("upto"), F.sum("size").alias("words")).collect():
                take(*r)
                few.append(r["pattern_id"])
        few, many = [i for i in few if found[i][0] > 0], []
        if not few:
            break
        tries = max(1, min(TRIES, MAX_PATTERNS // len(few)))
        turn = F.row_number().over(Window.partitionBy("pattern_id").orderBy("place"))
        tried: dict = {}
        for r in behind(few).withColumn("turn", turn).filter(F.col("turn") <= tries).orderBy("pattern_id", "place").collect():
            fits = r["size"] <= found[r["pattern_id"]][0]
            tried.setdefault(r["pattern_id"], []).append(fits)
            if fits:
                take(r["pattern_id"], r["place"], r["size"])
        # Fewer documents than asked for: there are no more.
        few = [i for i, own in tried.items() if len(own) == tries and not all(own)]
        many = [i for i, own in tried.items() if len(own) == tries and all(own)]
    return found


def _picked(steps: Column, place: Column, size: Column) -> Column:
    within = lambda s: (s["after"].isNull() | (place > s["after"])) & (place <= s["upto"]) & (size <= s["most"])
    return F.coalesce(F.exists(steps, within), F.lit(False))


def apply_mix(
    docs: DataFrame, sources: Column, size: Column, patterns: DataFrame, key: str = "doc_id", seed: int = 0, out: str = "copies"
) -> DataFrame:
    """Adds ``out``: how often the planned mix takes each document (0: not at all). No row is shuffled.

    ``size`` is the number of words that the plan was made with; documents
    without words are not taken. A column of the documents is never replaced:
    one that is called like ``out`` is an error (see ``session.free_name``).
    """
    if out in docs.columns:
        raise ValueError(f"the documents have a column {out!r} already; name another one for the copies")
    plan = F.broadcast(patterns.withColumnRenamed("pattern", "planned"))  # at most MAX_PATTERNS rows
    more = F.when((F.col("words") > 0) & (_picked(F.col("steps"), F.col("place"), F.col("words")) | F.col("place").eqNullSafe(F.col("last"))), 1).otherwise(0)
    # Nested, so that no column of the documents can clash with those of the plan.
    nested = docs.select(
        F.struct(*docs.columns).alias("doc"), pattern_of(sources).alias("own"), size.alias("words"), seeded_order(F.col(key), seed).alias("place")
    )
    return nested.join(plan, F.col("own").eqNullSafe(F.col("planned")), "left").select(
        *[F.col("doc")[c].alias(c) for c in docs.columns],
        F.when(F.col("words") > 0, F.coalesce("whole", F.lit(0)) + more).otherwise(0).alias(out),
    )
