"""Column -> Column functions: decoding, HTML, text cleaning."""

from mailsieve.functions.decode import decode_mail_text, decode_utf8_lossy, subject_body
from mailsieve.functions.html import (
    has_angle_brackets,
    html_to_text,
    html_to_text_glued,
    is_html,
    unescape_entities,
)
from mailsieve.functions.text import (
    has_content,
    lower,
    normalize_whitespace,
    remove_emails,
    remove_numbers,
    remove_punctuation,
    remove_urls,
    split_words,
    strip_space,
)

__all__ = [
    "decode_mail_text", "decode_utf8_lossy", "subject_body", "has_angle_brackets",
    "html_to_text", "html_to_text_glued", "is_html", "unescape_entities", "has_content",
    "lower", "normalize_whitespace", "remove_emails", "remove_numbers", "remove_punctuation",
    "remove_urls", "split_words", "strip_space",
]
