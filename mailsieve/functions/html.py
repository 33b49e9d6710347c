"""HTML markup handling as column expressions.

Two extractions are offered, matching the two cleaners:

- ``html_to_text``: removed markup becomes a separator, words are joined with
  one blank (the naive Bayes cleaner).
- ``html_to_text_glued``: the text pieces between removed markup are stripped
  and joined with nothing, so words of neighbouring pieces fuse (the
  support-vector cleaner).

Removed markup, matched left to right: ``script`` and ``style`` elements with
their content (up to the close tag, or to the end when it is missing),
comments ``<!--...-->``, declarations ``<!...>``, and start or end tags
(``<`` or ``</`` then an ASCII letter, up to the next ``>``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailsieve.functions.text import normalize_whitespace, strip_space

MARKUP_RE = (
    r"(?is)<script\b[^>]*>.*?(?:</script\b[^>]*>|\z)"
    r"|<style\b[^>]*>.*?(?:</style\b[^>]*>|\z)"
    r"|<!--.*?-->"
    r"|<![^>]*>"
    r"|</?[a-z][^>]*>"
)

# One piece per character reference, or a run of other text.
_PIECES_RE = r"&#[0-9]+;|&#[xX][0-9a-fA-F]+;|&[a-zA-Z]+;|[^&]+|&"

# Named character references that are replaced; any other name stays as written.
NAMED_ENTITIES = {
    "&amp;": "&",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&apos;": "'",
    "&nbsp;": "\u00a0",
    "&copy;": "©",
    "&middot;": "·",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_html(c) -> Column:
    """True when the text holds '<' directly followed by an ASCII letter."""
    return _col(c).rlike("<[A-Za-z]")


def has_angle_brackets(c) -> Column:
    """True when the text holds at least one '<' and at least one '>'."""
    t = _col(c)
    return t.contains("<") & t.contains(">")


def _code_point_char(n: Column) -> Column:
    """The character of a code point; U+FFFD for 0, surrogates and out-of-range values (null: too long to be in range)."""
    valid = (n > 0) & (n <= 0x10FFFF) & ~((n >= 0xD800) & (n <= 0xDFFF))
    four_bytes = F.unhex(F.lpad(F.hex(n), 8, "0"))
    # U+FEFF alone would be taken for a byte-order mark and vanish.
    return F.when(n == 0xFEFF, F.lit("\ufeff")).when(valid, F.decode(four_bytes, "UTF-32")).otherwise(F.lit("\ufffd"))


def _replace_piece(p: Column) -> Column:
    expr = F.when(p.startswith("&#x") | p.startswith("&#X"),
                  _code_point_char(F.conv(F.regexp_extract(p, r"^&#[xX]0*([0-9a-fA-F]{1,8});$", 1), 16, 10).try_cast("bigint")))
    expr = expr.when(p.startswith("&#"),
                     _code_point_char(F.regexp_extract(p, r"^&#0*([0-9]{1,8});$", 1).try_cast("bigint")))
    for name, value in NAMED_ENTITIES.items():
        expr = expr.when(p == F.lit(name), F.lit(value))
    return expr.otherwise(p)


def unescape_entities(c) -> Column:
    """Replace character references in one left-to-right pass.

    Numeric references (``&#N;``, ``&#xH;``) and the names of
    ``NAMED_ENTITIES`` are replaced; a replaced ``&amp;`` never starts a new
    reference. Text without ``&`` is returned as is.
    """
    t = _col(c)
    pieces = F.regexp_extract_all(t, F.lit(_PIECES_RE), 0)
    return F.when(t.contains("&"), F.array_join(F.transform(pieces, _replace_piece), "")).otherwise(t)


def html_to_text(c) -> Column:
    """Words of the page: markup out, references replaced, words joined by one blank."""
    spaced = F.regexp_replace(_col(c), MARKUP_RE, " ")
    return normalize_whitespace(unescape_entities(spaced))


def html_to_text_glued(c) -> Column:
    """Text pieces between markup, each unescaped and stripped, joined with nothing."""
    pieces = F.split(_col(c), MARKUP_RE)
    cleaned = F.transform(pieces, lambda p: strip_space(unescape_entities(p)))
    return F.array_join(F.filter(cleaned, lambda p: p != F.lit("")), "")
