"""Text cleaning for submitted fields: HTML escaping, trimming and UTF-8 decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters escaped in topics, keys and topic names, with their entities. The ampersand comes
# first so that an entity produced by a later replacement is not escaped again.
HTML_ESCAPES = [
    ("&", "&amp;"),
    ("<", "&lt;"),
    (">", "&gt;"),
    ('"', "&quot;"),
    ("'", "&#x27;"),
    ("/", "&#x2F;"),
    ("\\", "&#x5C;"),
    ("`", "&#96;"),
]

# White space removed from both ends of a field: ASCII space, tab, line feed, vertical tab,
# form feed and carriage return, plus the Unicode space separators, line and paragraph
# separators and the byte-order mark.
WHITESPACE_CLASS = (
    "[ \\t\\n\\x0B\\f\\r\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]"
)
_OUTER_WHITESPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def html_escape(col: Column) -> Column:
    """Escape the HTML special characters of a string column once (null stays null)."""
    out = col
    for raw, entity in HTML_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def trim_space(col: Column) -> Column:
    """Remove outer white space, including tabs, line breaks and Unicode spaces."""
    return F.regexp_replace(col, _OUTER_WHITESPACE, "")


def clean_label(col: Column) -> Column:
    """Escape, then trim: the cleaning applied to topics, keys and topic names."""
    return trim_space(html_escape(col))


def utf8_text(col: Column) -> Column:
    """Bytes as UTF-8 text; invalid sequences read as U+FFFD, null stays null."""
    return F.make_valid_utf8(col.cast("string"))


def blank(col: Column) -> Column:
    """True when a (cleaned) field is null or empty."""
    return col.isNull() | (col == F.lit(""))
