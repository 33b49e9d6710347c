"""Token counts that follow edits without encoding the document again.

A text is cut into leaves at places where a tokenizer's pre-tokens always end,
so its token count is the sum over the leaves. Each document keeps a segment
tree of characters and tokens per leaf. An edit re-encodes the leaves it
touches, with a neighbour where the edit moved the boundary between them, and
updates the sums on the way to the root.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 512
TREE = T.StructType().add("chars", T.ArrayType(T.LongType())).add("tokens", T.ArrayType(T.LongType()))
RECOUNTED = T.StructType().add("text", "string").add("tree", TREE).add("encoded_chars", "long")
EDITS = "array<struct<start:bigint,end:bigint,insert:string>>"

# Pre-tokens may begin with white space but never go on from another character into it.
# The tokenizer's white space is Unicode's, without the separators U+001C to U+001F that Python adds.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_BORDER = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a .tiktoken rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Counter:
    """Counts tokens of a byte-level BPE vocabulary; sent to tasks as its ranks and set up there once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.encoding = ranks, None

    def __getstate__(self):
        return {"ranks": self.ranks, "encoding": None}

    def __call__(self, text: str) -> int:
        if self.encoding is None:
            import tiktoken

            self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        return len(self.encoding.encode_ordinary(text)) if text else 0


def cut(text: str, parts: int | None = None) -> list[str]:
    """Leaves of about LEAF_CHARS characters, or exactly ``parts`` leaves, some of which may be empty."""
    size = LEAF_CHARS if parts is None else max(1, -(-len(text) // parts))
    leaves, at = [], 0
    while len(text) - at > size and (parts is None or len(leaves) < parts - 1):
        border = _BORDER.search(text, at + size)
        if border is None:
            break
        leaves.append(text[at : border.start()])
        at = border.start()
    leaves.append(text[at:])
    return leaves + [""] * ((parts or 0) - len(leaves))


class TokenTree:
    """Sums of characters and tokens over the leaves; node i has the children 2i and 2i + 1, leaves come last."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens
        self.size = len(chars) // 2

    @classmethod
    def build(cls, text: str, count) -> "TokenTree":
        leaves = cut(text)
        size = 1 << (len(leaves) - 1).bit_length()
        sums = np.zeros((2, 2 * size), np.int64)
        sums[0, size : size + len(leaves)] = [len(x) for x in leaves]
        sums[1, size : size + len(leaves)] = [count(x) for x in leaves]
        for i in range(size - 1, 0, -1):
            sums[:, i] = sums[:, 2 * i] + sums[:, 2 * i + 1]
        return cls(sums[0], sums[1])

    def leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf holding a character, and the leaf's first character; the last filled leaf for the text's end."""
        char = max(0, min(char, self.chars[1] - 1))
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if char - start >= self.chars[node]:
                start += int(self.chars[node])
                node += 1
        return node - self.size, start

    def set_leaves(self, first: int, chars: list[int], tokens: list[int]) -> None:
        low, high = first + self.size, first + self.size + len(chars) - 1
        self.chars[low : high + 1], self.tokens[low : high + 1] = chars, tokens
        while low > 1:
            low, high = low // 2, high // 2
            for sums in (self.chars, self.tokens):
                sums[low : high + 1] = sums[2 * low : 2 * high + 2].reshape(-1, 2).sum(axis=1)


def apply_edit(text: str, tree: TokenTree, start: int, end: int, insert: str, count) -> tuple[str, TokenTree, int]:
    """Text, tree and number of re-encoded characters after replacing text[start:end]."""
    start = max(0, min(start, len(text)))
    end = max(start, min(end, len(text)))
    edited = text[:start] + insert + text[end:]
    grown = len(edited) - len(text)
    first, left = tree.leaf_at(start)
    last, right = tree.leaf_at(max(start, end - 1))
    right += int(tree.chars[tree.size + last])
    # The region grows until it begins and ends at borders of the edited text.
    while left > 0 and not _BORDER.match(edited, left):
        first, left = tree.leaf_at(left - 1)
    while right < len(text) and not _BORDER.match(edited, right + grown):
        last, right = tree.leaf_at(right)
        right += int(tree.chars[tree.size + last])
    region = edited[left : right + grown]
    leaves = last - first + 1
    if len(region) > 4 * LEAF_CHARS * leaves:  # too much for these leaves: the tree gets new ones, old counts stay
        return edited, _replanted(tree, first, last, cut(region), count), len(region)
    parts = cut(region, leaves)
    tree.set_leaves(first, [len(p) for p in parts], [count(p) for p in parts])
    return edited, tree, len(region)


def _replanted(tree: TokenTree, first: int, last: int, parts: list[str], count) -> TokenTree:
    """A tree in which ``parts`` stand for the leaves from ``first`` to ``last``; only they are encoded."""
    rows = []
    for sums, new in ((tree.chars, [len(p) for p in parts]), (tree.tokens, [count(p) for p in parts])):
        rows.append(np.r_[sums[tree.size : tree.size + first], new, sums[tree.size + last + 1 :]])
    filled = rows[0] > 0
    size = 1 << max(0, int(filled.sum()) - 1).bit_length()
    grown = TokenTree(np.zeros(2 * size, np.int64), np.zeros(2 * size, np.int64))
    padded = [np.r_[row[filled], np.zeros(size - int(filled.sum()), np.int64)] for row in rows]
    grown.set_leaves(0, *padded)
    if size == 1:
        grown.chars[1], grown.tokens[1] = padded[0][0], padded[1][0]
    return grown


def count_tokens(spark: SparkSession, text: Column, ranks: dict[bytes, int]) -> Column:
    """The token tree of each text, to be kept with the document; its root, ``tokens[1]``, is the token count.

    A null text counts as empty.
    """
    shared = spark.sparkContext.broadcast(Counter(ranks))  # a vocabulary, of fixed size

    @F.pandas_udf(TREE)
    def plant(texts: pd.Series) -> pd.DataFrame:
        trees = [TokenTree.build(t or "", shared.value) for t in texts]
        return pd.DataFrame({"chars": [t.chars for t in trees], "tokens": [t.tokens for t in trees]})

    return plant(text)


def recount(spark: SparkSession, text: Column, tree: Column, edits: Column, ranks: dict[bytes, int]) -> Column:
    """Text, tree and ``encoded_chars`` after a document's edits, made in the given order.

    ``edits`` is an array of (start, end, insert): the characters from start to
    end, exclusive, of the text so far give way to ``insert``. Places beyond
    the text mean its end; a null ``edits`` or ``insert`` changes or adds nothing.
    """
    shared = spark.sparkContext.broadcast(Counter(ranks))

    @F.pandas_udf(RECOUNTED)
    def follow(texts: pd.Series, trees: pd.DataFrame, changes: pd.Series) -> pd.DataFrame:
        rows = []
        for text, chars, tokens, edits in zip(texts, trees["chars"], trees["tokens"], changes):
            own, encoded = TokenTree(np.array(chars, np.int64), np.array(tokens, np.int64)), 0
            for e in edits if edits is not None else ():
                text, own, more = apply_edit(text or "", own, int(e["start"]), int(e["end"]), e["insert"] or "", shared.value)
                encoded += more
            rows.append((text, {"chars": own.chars, "tokens": own.tokens}, encoded))
        return pd.DataFrame(rows, columns=["text", "tree", "encoded_chars"])

    return follow(text, tree, edits)
