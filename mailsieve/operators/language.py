"""Stop lists, stop-list language vote, stop-word removal, language names.

Language detection is a vote of stop lists: a text belongs to the list whose
words it uses most (ties and zero hits mean "no list"). Stop lists are small
and bounded, so they are held inside the plan as literal sets: Spark turns a
long ``IN`` list into a hash set, the vote and the removal run per row inside
the scan stage, and no token is exploded or shuffled. The size of the lists is
checked before they are embedded (``StopLists.MAX_WORDS``); larger ones become
a ``StopTable``, which does the same by joins of words with the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsieve.functions.text import exploded, split_words
from mailsieve.session import materialize


def stopword_table(stop_words: DataFrame) -> DataFrame:
    """Distinct lower-case words per list, with the number of words of the list."""
    words = stop_words.select("list_name", F.lower("word").alias("word")).distinct()
    sizes = words.groupBy("list_name").agg(F.count("*").alias("list_size"))
    return words.join(sizes, "list_name").select("list_name", "word", "list_size")


def _one_of(words: list):
    """A one-argument predicate: the token is one of ``words``."""
    return lambda t: t.isin(words)


@dataclass(frozen=True)
class StopLists:
    """Stop lists as ``{list_name: sorted words}``, embedded into expressions."""

    lists: dict

    MAX_WORDS = 200_000

    @classmethod
    def from_table(cls, stop_words: DataFrame) -> "StopLists | StopTable":
        """The lists of a table (list_name, word), in the form that suits their size."""
        table = stop_words.select("list_name", F.lower("word").alias("word")).distinct()
        rows = table.limit(cls.MAX_WORDS + 1).collect()
        if len(rows) > cls.MAX_WORDS:
            return StopTable(materialize(table, "stop-words"))
        lists: dict = {}
        for r in rows:
            lists.setdefault(r["list_name"], set()).add(r["word"])
        return cls({name: sorted(words) for name, words in sorted(lists.items())})

    @property
    def names(self) -> list:
        return sorted(self.lists)

    def with_vote(self, df: DataFrame, text: Column, list_col: str = "list_name", hits_col: str = "hits") -> DataFrame:
        """Add the best-matching list and its hits for ``text``.

        Raw tokens are the text cut at white space; a hit is a token whose
        lower case is a word of the list (repeats count). The list is null and
        hits 0 when no list is hit or two lists share the best count.

        Each list's hits are counted with one hashed membership test per
        token, whose cost does not depend on the length of the list. Tokens
        and counts are separate columns so that neither is recomputed.
        """
        if not self.lists:
            return df.withColumn(list_col, F.lit(None).cast("string")).withColumn(hits_col, F.lit(0).cast("bigint"))
        every = sorted(set().union(*self.lists.values()))
        df = df.withColumn("_vote_hits", F.filter(split_words(F.lower(text)), _one_of(every)))
        counts = [F.size(F.filter("_vote_hits", _one_of(self.lists[n]))) for n in self.names]
        df = df.withColumn("_vote_counts", F.array(*counts))
        best = F.array_max("_vote_counts")
        n_best = F.size("_vote_counts") - F.size(F.array_remove("_vote_counts", best))
        names = F.array(*[F.lit(n) for n in self.names])
        found = (best > 0) & (n_best == 1)
        return (
            df.withColumn(list_col, F.when(found, F.element_at(names, F.array_position("_vote_counts", best).cast("int"))))
            .withColumn(hits_col, F.when(found, best).otherwise(F.lit(0)).cast("bigint"))
            .drop("_vote_hits", "_vote_counts")
        )

    def remove(self, tokens: Column, list_name: Column) -> Column:
        """Tokens whose lower case is not a word of the named list, in order."""
        expr = None
        for name in self.names:
            kept = F.filter(tokens, lambda t: ~_one_of(self.lists[name])(F.lower(t)))
            expr = F.when(list_name == name, kept) if expr is None else expr.when(list_name == name, kept)
        return tokens if expr is None else expr.otherwise(tokens)

    def with_kept_words(self, df: DataFrame, tokens: Column, list_col: str, out: str) -> DataFrame:
        """Add ``out``: the tokens that ``remove`` keeps, joined by blanks."""
        return df.withColumn(out, F.array_join(self.remove(tokens, F.col(list_col)), " "))


@dataclass(frozen=True)
class StopTable:
    """Stop lists of any size, as a stored table of distinct (list_name, lower-case word).

    Words of the texts are joined with the table, so it is neither collected nor
    embedded. Rows are numbered in a stored copy, which keeps the words of each
    text together and in order.
    """

    table: DataFrame

    def _numbered(self, df: DataFrame, **columns: Column) -> DataFrame:
        return materialize(df.withColumns({"_row": F.monotonically_increasing_id(), **columns}), "numbered-texts")

    def with_vote(self, df: DataFrame, text: Column, list_col: str = "list_name", hits_col: str = "hits") -> DataFrame:
        """The vote of ``StopLists.with_vote``."""
        rows = self._numbered(df, _words=split_words(F.lower(text)))
        words = exploded(rows, "_row", "_words", "word").groupBy("_row", "word").agg(F.count("*").alias("n"))
        hits = words.join(self.table, "word").groupBy("_row", "list_name").agg(F.sum("n").alias("n"))
        # The best count, and the lists that reach it: at most one for each list.
        lists = hits.groupBy("_row").agg(F.collect_list(F.struct("n", "list_name")).alias("lists"))
        best = F.array_max("lists.n")
        top = lists.select("_row", best.alias("n"), F.filter("lists", lambda v: v["n"] == best).alias("top")).where(F.size("top") == 1)
        found = top.select("_row", F.col("top")[0]["list_name"].alias(list_col), F.col("n").alias("_hits"))
        return rows.join(found, "_row", "left").withColumn(hits_col, F.coalesce("_hits", F.lit(0))).drop("_row", "_words", "_hits")

    def with_kept_words(self, df: DataFrame, tokens: Column, list_col: str, out: str) -> DataFrame:
        """The words of ``StopLists.with_kept_words``."""
        rows = self._numbered(df, _words=tokens)
        words = rows.select("_row", F.col(list_col).alias("_list"), F.posexplode("_words").alias("pos", "token"))
        listed = (F.col("_list") == F.col("list_name")) & (F.lower("token") == F.col("word"))
        kept = words.join(self.table, listed, "left_anti").groupBy("_row").agg(F.collect_list(F.struct("pos", "token")).alias("_places"))
        text = F.array_join(F.array_sort("_places")["token"], " ")
        return rows.join(kept, "_row", "left").withColumn(out, F.coalesce(text, F.lit(""))).drop("_row", "_words", "_places")


def lang_name(documents: DataFrame, language_names: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Each document's stop-list name from its language code, and whether that list exists."""
    names = language_names.select(F.col("lang_code").alias("lang"), "list_name")
    present = stop_words.select("list_name").distinct().withColumn("has_list", F.lit(True))
    return (
        documents.select("doc_id", "lang")
        .join(names, "lang", "left")
        .join(present, "list_name", "left")
        .select("doc_id", "lang", "list_name", F.coalesce("has_list", F.lit(False)).alias("has_list"))
    )


def detect_language(documents: DataFrame, lists: StopLists, text_col: str = "text") -> DataFrame:
    """doc_id, list_name, hits of the stop-list vote on each document."""
    d = documents.select("doc_id", F.coalesce(F.col(text_col), F.lit("")).alias("_t"))
    return lists.with_vote(d, F.col("_t")).select("doc_id", "list_name", "hits")


def remove_stopwords(documents: DataFrame, language_names: DataFrame, lists: StopLists) -> DataFrame:
    """Drop the stop words of each document's own language, keeping word order.

    Output: doc_id, text (remaining raw tokens joined by one blank), n_removed.
    """
    names = language_names.select(F.col("lang_code").alias("lang"), "list_name")
    d = documents.select("doc_id", "lang", "text").join(names, "lang", "left")
    tokens = split_words(F.coalesce("text", F.lit("")))
    d = lists.with_kept_words(d, tokens, "list_name", "_kept")
    n_kept = F.when(F.col("_kept") == "", 0).otherwise(F.regexp_count("_kept", F.lit(" ")) + 1)
    return d.select("doc_id", F.col("_kept").alias("text"), (F.size(tokens) - n_kept).cast("bigint").alias("n_removed"))


def language_vote_accuracy(documents: DataFrame, language_names: DataFrame, stop_words: DataFrame,
                           lists: StopLists) -> DataFrame:
    """Per recorded language: documents, right votes, no vote, wrong votes."""
    expected = lang_name(documents, language_names, stop_words).select("doc_id", "lang", F.col("list_name").alias("expected"))
    found = detect_language(documents, lists).select("doc_id", F.col("list_name").alias("found"))
    j = expected.join(found, "doc_id")
    right = F.col("found").isNotNull() & F.col("expected").isNotNull() & (F.col("found") == F.col("expected"))
    return j.groupBy("lang").agg(
        F.count("*").alias("n_docs"),
        F.sum(F.when(right, 1).otherwise(0)).cast("bigint").alias("n_right"),
        F.sum(F.when(F.col("found").isNull(), 1).otherwise(0)).cast("bigint").alias("n_none"),
        F.sum(F.when(~right & F.col("found").isNotNull(), 1).otherwise(0)).cast("bigint").alias("n_wrong"),
    )

