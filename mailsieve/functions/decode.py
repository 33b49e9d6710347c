"""Turning raw mail bytes into text, as column expressions.

``decode_mail_text`` honours byte-order marks, reads valid UTF-8 as UTF-8 and
falls back to a single-byte reading (ISO-8859-1) for anything else.
``decode_utf8_lossy`` reads UTF-8 and silently drops invalid bytes.

Spark's ``decode`` raises on malformed input, so invalid byte sequences are
removed first. That is done on the hexadecimal spelling of the bytes with one
regular expression that keeps every well-formed sequence and drops every
other byte (or UTF-16 code unit); only rows that fail validation pay for it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailsieve.functions.text import SPACE, strip_space

_C = "[89AB][0-9A-F]"  # a UTF-8 continuation byte, 80-BF
# Well-formed UTF-8 sequences (RFC 3629) in upper-case hexadecimal.
UTF8_SEQUENCE_HEX = (
    "[0-7][0-9A-F]"
    f"|(?:C[2-9A-F]|D[0-9A-F]){_C}"
    f"|E0[AB][0-9A-F]{_C}"
    f"|E[1-9A-C]{_C}{_C}"
    f"|ED[89][0-9A-F]{_C}"
    f"|E[EF]{_C}{_C}"
    f"|F0[9AB][0-9A-F]{_C}{_C}"
    f"|F[1-3]{_C}{_C}{_C}"
    f"|F48[0-9A-F]{_C}{_C}"
)
_KEEP_UTF8 = f"({UTF8_SEQUENCE_HEX})|[0-9A-F]{{2}}"

# UTF-16 code units: anything but a surrogate, or a high surrogate followed by a low one.
_NON_SURROGATE_BE = "(?:[0-9A-CEF][0-9A-F]|D[0-7])[0-9A-F]{2}"
_PAIR_BE = "D[89AB][0-9A-F]{2}D[C-F][0-9A-F]{2}"
_NON_SURROGATE_LE = "[0-9A-F]{2}(?:[0-9A-CEF][0-9A-F]|D[0-7])"
_PAIR_LE = "[0-9A-F]{2}D[89AB][0-9A-F]{2}D[C-F]"
_KEEP_UTF16_BE = f"({_NON_SURROGATE_BE}|{_PAIR_BE})|[0-9A-F]{{4}}|[0-9A-F]{{2}}"
_KEEP_UTF16_LE = f"({_NON_SURROGATE_LE}|{_PAIR_LE})|[0-9A-F]{{4}}|[0-9A-F]{{2}}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _utf8_dropping_invalid(b: Column) -> Column:
    cleaned = F.unhex(F.regexp_replace(F.hex(b), _KEEP_UTF8, "$1"))
    return F.when(F.is_valid_utf8(b), b.cast("string")).otherwise(cleaned.cast("string"))


def _utf16_dropping_invalid(b: Column, little_endian: bool) -> Column:
    pattern = _KEEP_UTF16_LE if little_endian else _KEEP_UTF16_BE
    cleaned = F.unhex(F.regexp_replace(F.hex(b), pattern, "$1"))
    return F.decode(cleaned, "UTF-16LE" if little_endian else "UTF-16BE")


def decode_mail_text(content) -> Column:
    """``struct<encoding string, text string>`` for raw mail bytes; text is never null.

    - starts with FF FE / FE FF: the rest is UTF-16 LE / BE, encoding 'utf-16'
    - starts with EF BB BF: the rest is UTF-8, encoding 'utf-8'
    - otherwise valid UTF-8 is read as such ('utf-8'), anything else byte by
      byte as ISO-8859-1 ('iso-8859-1')

    After a mark, invalid sequences are dropped. Empty content gives ''.
    """
    b = _col(content)
    head = F.hex(F.substring(b, 1, 3))
    rest2 = F.substr(b, F.lit(3))
    rest3 = F.substr(b, F.lit(4))
    encoding = (
        F.when(head.startswith("FFFE") | head.startswith("FEFF"), F.lit("utf-16"))
        .when(head == "EFBBBF", F.lit("utf-8"))
        .when(F.is_valid_utf8(b), F.lit("utf-8"))
        .otherwise(F.lit("iso-8859-1"))
    )
    text = (
        F.when(head.startswith("FFFE"), _utf16_dropping_invalid(rest2, True))
        .when(head.startswith("FEFF"), _utf16_dropping_invalid(rest2, False))
        .when(head == "EFBBBF", _utf8_dropping_invalid(rest3))
        .when(F.is_valid_utf8(b), b.cast("string"))
        .otherwise(F.decode(b, "ISO-8859-1"))
    )
    return F.struct(encoding.alias("encoding"), F.coalesce(text, F.lit("")).alias("text"))


def decode_utf8_lossy(content, errors: str = "ignore") -> Column:
    """UTF-8 text of raw bytes; a byte-order mark stays as U+FEFF.

    ``errors='ignore'`` drops every byte outside a valid sequence (the
    support-vector scorer's reading); ``errors='replace'`` puts U+FFFD in place
    of each invalid stretch instead (the naive Bayes scorer's second attempt).
    """
    b = _col(content)
    if errors == "replace":
        return F.coalesce(F.make_valid_utf8(b.cast("string")), F.lit(""))
    if errors != "ignore":
        raise ValueError(f"errors must be 'ignore' or 'replace', not {errors!r}")
    return F.coalesce(_utf8_dropping_invalid(b), F.lit(""))


def subject_body(text) -> Column:
    """``struct<subject, body, joined>`` of a message text.

    Lines end at '\\n', '\\r\\n' or a lone '\\r'. subject = first line without
    its end, stripped of white space; body = everything after the first line
    end ('' when there is none); joined = subject || ' ' || body. Empty text
    gives nulls.
    """
    t = _col(text)
    first = F.regexp_extract(t, r"\A[^\r\n]*", 0)
    eol = F.regexp_extract(t, r"\A[^\r\n]*(\r\n|\r|\n)", 1)
    body = F.substr(t, F.length(first) + F.length(eol) + 1)
    subject = strip_space(first)
    empty = t.isNull() | (t == "")
    return F.struct(
        F.when(~empty, subject).alias("subject"),
        F.when(~empty, body).alias("body"),
        F.when(~empty, F.concat(subject, F.lit(" "), body)).alias("joined"),
    )


__all__ = ["decode_mail_text", "decode_utf8_lossy", "subject_body", "SPACE"]
