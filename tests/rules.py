"""Plain-Python statements of the text rules, used as yardsticks in tests.

Python's ``re`` treats ``\\w``, ``\\d``, ``\\s`` and ``\\b`` as Unicode classes:
word characters are letters, numbers and '_', white space is ``str.isspace``.
These are the classes the library spells out for the JVM.
"""

from __future__ import annotations

import re

MARKUP = re.compile(
    r"<script\b[^>]*>.*?(?:</script\b[^>]*>|\Z)|<style\b[^>]*>.*?(?:</style\b[^>]*>|\Z)"
    r"|<!--.*?-->|<![^>]*>|</?[a-z][^>]*>",
    re.I | re.S,
)
ENTITIES = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'", "nbsp": " ", "copy": "©", "middot": "·"}


def remove_numbers(s: str) -> str:
    return re.sub(r"\b\d+\b", "", s)


def remove_punctuation(s: str) -> str:
    return re.sub(r"[^\w\s]", "", s)


def words(s: str) -> list:
    return s.split()


def normalize_whitespace(s: str) -> str:
    return " ".join(s.split())


def unescape(s: str) -> str:
    def one(m):
        body = m.group(0)[1:-1]
        if body.startswith("#x") or body.startswith("#X"):
            n = int(body[2:], 16)
        elif body.startswith("#"):
            n = int(body[1:])
        else:
            return ENTITIES.get(body, m.group(0))
        return chr(n) if 0 < n <= 0x10FFFF and not 0xD800 <= n <= 0xDFFF else "�"

    return re.sub(r"&#[0-9]+;|&#[xX][0-9a-fA-F]+;|&[a-zA-Z]+;", one, s)


def html_to_text(s: str) -> str:
    return normalize_whitespace(unescape(MARKUP.sub(" ", s)))


def html_to_text_glued(s: str) -> str:
    pieces = [unescape(p).strip() for p in MARKUP.split(s)]
    return "".join(p for p in pieces if p)


def is_html(s: str) -> bool:
    return re.search(r"<[A-Za-z]", s) is not None


def has_angle_brackets(s: str) -> bool:
    return "<" in s and ">" in s


def remove_urls(s: str) -> str:
    return re.sub(r"(?:http|www)\S*", "", s)


def remove_emails(s: str) -> str:
    return re.sub(r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}", "", s)


def word_tokens(s: str) -> list:
    return words(remove_punctuation(remove_numbers(s.lower())))


def markup_words(s: str) -> str:
    return html_to_text(s) if is_html(s) else s


def nb_score_tokens(s: str) -> list:
    return word_tokens(markup_words(s))


def vote(text: str, lists: dict):
    """(list_name, hits) of the stop-list vote; (None, 0) without a single best list."""
    toks = [t.lower() for t in words(text)]
    counts = {name: sum(1 for t in toks if t in ws) for name, ws in lists.items()}
    if not counts:
        return None, 0
    best = max(counts.values())
    winners = [n for n, c in counts.items() if c == best]
    if best == 0 or len(winners) != 1:
        return None, 0
    return winners[0], best


def drop_stop_words(text: str, stop: set) -> str:
    return " ".join(t for t in words(text) if t.lower() not in stop)


def nb_train_tokens(text: str, lists: dict):
    t = markup_words(text)
    name, _ = vote(t, lists)
    if name is not None:
        t = drop_stop_words(t, lists[name])
    return name, word_tokens(t)


def svc_clean(text: str, lists: dict) -> str:
    t = html_to_text_glued(text) if has_angle_brackets(text) else text
    t = remove_punctuation(remove_numbers(remove_emails(remove_urls(t.lower()))))
    name, _ = vote(t, lists)
    if name is not None:
        t = drop_stop_words(t, lists[name])
    return normalize_whitespace(t)


def decode(content: bytes):
    """(encoding, text) of raw mail bytes."""
    if content[:2] == b"\xff\xfe":
        return "utf-16", content[2:].decode("utf-16-le", errors="ignore")
    if content[:2] == b"\xfe\xff":
        return "utf-16", content[2:].decode("utf-16-be", errors="ignore")
    if content[:3] == b"\xef\xbb\xbf":
        return "utf-8", content[3:].decode("utf-8", errors="ignore")
    try:
        return "utf-8", content.decode("utf-8")
    except UnicodeDecodeError:
        return "iso-8859-1", content.decode("iso-8859-1")


def subject_body(text: str):
    if not text:
        return None, None, None
    m = re.match(r"([^\r\n]*)(\r\n|\r|\n)?", text)
    first, eol = m.group(1), m.group(2) or ""
    subject = first.strip()
    body = text[len(first) + len(eol):]
    return subject, body, subject + " " + body
