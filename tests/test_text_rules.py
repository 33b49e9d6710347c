"""Column text functions against plain-Python statements of the same rules."""

from __future__ import annotations

import pytest

import rules
from rows import one_column
from mailsieve.functions import html as H
from mailsieve.functions import text as T

# Strings chosen to separate Unicode from ASCII rules: combining accent,
# superscript two, Arabic-Indic digits, U+203F (a connector punctuation),
# control and separator characters, dotted capital I, final sigma,
# Devanagari with a virama, numbers with separators, empty and blank text.
ADVERSARIAL = [
    "café cafe", "x² 2²", "1 2 3", "3.14", "a_1", "12_3", "a-12-b",
    "١٢٣ ٤", "a‿b", "a\u001cb", "a\u0085b", "a b", "a b",
    "a　b", "a​b", "İSTANBUL ΣΑΣ", "क्ष नम",
    "$5,000 and 12abc x2", "", "   \t\n ", "don't stop-me now!!", "  lead  and trail  ",
    "email me: A.B@Ex-ample.com, http://x.y/z?q=1 www.foo.bar/baz endhttp:no",
]


def _run(spark, fn, values):
    df = one_column(spark, values)
    return [r[0] for r in df.orderBy("id").select(fn("text")).collect()]


@pytest.mark.parametrize(
    "column_fn, python_fn",
    [
        (T.remove_numbers, rules.remove_numbers),
        (T.remove_punctuation, rules.remove_punctuation),
        (T.normalize_whitespace, rules.normalize_whitespace),
        (T.lower, str.lower),
        (T.remove_urls, rules.remove_urls),
        (T.remove_emails, rules.remove_emails),
        (H.unescape_entities, rules.unescape),
    ],
)
def test_rule_matches_python(spark, column_fn, python_fn):
    got = _run(spark, column_fn, ADVERSARIAL)
    want = [python_fn(s) for s in ADVERSARIAL]
    assert got == want


def test_split_words_matches_python(spark):
    got = _run(spark, T.split_words, ADVERSARIAL)
    assert got == [s.split() for s in ADVERSARIAL]


def test_normalize_is_idempotent(spark):
    once = _run(spark, T.normalize_whitespace, ADVERSARIAL)
    assert _run(spark, T.normalize_whitespace, once) == once


def test_known_cases(spark):
    assert _run(spark, T.remove_numbers, ["3.14", "a_1 12abc x2", "7"]) == [".", "a_1 12abc x2", ""]
    assert _run(spark, T.remove_punctuation, ["a-b don't"]) == ["ab dont"]


HTML = [
    "<!DOCTYPE html><html><head><style>p {x: y}</style><SCRIPT>var a = '<b>';</SCRIPT></head>"
    "<body><p>Hello&nbsp;<b>World</b></p><!-- hidden --><div>caf&eacute; &amp;lt; &#65;&#x42; &#0;</div>"
    "<p>fused</p><p>words</p></body></html>",
    "no markup at all",
    "<p>unclosed <script>never closed",
    "a < b and c > d",
    "</p>only end tags<!-- c -->",
    "",
]


def test_html_extractions_match_python(spark):
    assert _run(spark, H.html_to_text, HTML) == [rules.html_to_text(s) for s in HTML]
    assert _run(spark, H.html_to_text_glued, HTML) == [rules.html_to_text_glued(s) for s in HTML]
    assert _run(spark, H.is_html, HTML) == [rules.is_html(s) for s in HTML]
    assert _run(spark, H.has_angle_brackets, HTML) == [rules.has_angle_brackets(s) for s in HTML]


def test_html_known_values(spark):
    spaced, glued = _run(spark, H.html_to_text, HTML[:1])[0], _run(spark, H.html_to_text_glued, HTML[:1])[0]
    assert spaced == "Hello World caf&eacute; &lt; AB � fused words"
    assert glued.endswith("fusedwords")
    assert "var a" not in spaced and "hidden" not in spaced
