"""Column -> Column text cleaning functions.

All rules run as JVM regular expressions and higher-order array functions, so
they stay inside whole-stage code generation and need no Python worker.

Java's ``\\w``, ``\\s`` and ``\\b`` are ASCII-only, while the cleaners follow
Unicode rules, so the character classes are spelled out:

- word characters: Unicode letters, Unicode numbers (all N categories), ``_``
- white space: U+0009-U+000D, U+001C-U+0020, U+0085 and the Z categories
  (no-break space and U+3000 included, zero-width space U+200B not)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Character class bodies (without brackets) so they can be combined.
WORD = r"\p{L}\p{N}_"
SPACE = r"\t-\r\x{1C}-\x{20}\x{85}\p{Z}"

NUMBER_RE = rf"(?=\p{{Nd}})(?<![{WORD}])\p{{Nd}}++(?![{WORD}])"  # the first test passes quickly over everything else
PUNCT_RE = rf"[^{WORD}{SPACE}]"
SPACE_RUN_RE = rf"[{SPACE}]+"
NON_SPACE_RE = rf"[^{SPACE}]"
EDGE_SPACE_RE = rf"\A[{SPACE}]+|[{SPACE}]+\z"
URL_RE = rf"(?:http|www)[^{SPACE}]*"
EMAIL_RE = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower(c) -> Column:
    """Unicode lower case with full mappings (final sigma, dotted capital I)."""
    return F.lower(_col(c))


def remove_numbers(c) -> Column:
    """Delete runs of decimal digits that touch no word character."""
    return F.regexp_replace(_col(c), NUMBER_RE, "")


def remove_punctuation(c) -> Column:
    """Delete every character that is neither a word character nor white space."""
    return F.regexp_replace(_col(c), PUNCT_RE, "")


def strip_space(c) -> Column:
    """Remove white space at both ends."""
    return F.regexp_replace(_col(c), EDGE_SPACE_RE, "")


def normalize_whitespace(c) -> Column:
    """Collapse each white-space run to one blank and trim both ends."""
    return strip_space(F.regexp_replace(_col(c), SPACE_RUN_RE, " "))


def split_words(c) -> Column:
    """Cut at white-space runs and drop empty pieces; '' gives an empty array."""
    return F.filter(F.split(_col(c), SPACE_RUN_RE), lambda x: x != F.lit(""))


def has_content(c) -> Column:
    """True when the text holds a character that is not white space."""
    return _col(c).rlike(NON_SPACE_RE)


def remove_urls(c) -> Column:
    """Delete 'http' or 'www' and everything after it up to the next white space."""
    return F.regexp_replace(_col(c), URL_RE, "")


def remove_emails(c) -> Column:
    """Delete e-mail addresses (leftmost, longest, non-overlapping matches)."""
    return F.regexp_replace(_col(c), EMAIL_RE, "")


def exploded(df: DataFrame, keep, items, out: str) -> DataFrame:
    """One row per non-null element of the array ``items``, with the ``keep`` columns.

    The array is exploded with one null appended, which is filtered out after
    the explode. A bare ``explode`` over an array column computed in the same
    stage lets the generated code evaluate the array's whole expression again
    for every element (quadratic in the tokens of a text); exploding a
    derived array evaluates it once per row.
    """
    cols = [keep] if isinstance(keep, str) else list(keep)
    arr = _col(items)
    padded = F.concat(arr, F.array(F.lit(None).cast("string")))
    return df.select(*cols, F.explode(padded).alias(out)).where(F.col(out).isNotNull())
