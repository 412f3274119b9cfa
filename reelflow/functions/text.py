"""Text normalization for titles and review text.

Character classes are Unicode-aware (``\\p{L}``, ``\\p{N}``) so accented and
non-Latin letters survive, and white space includes the no-break space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.split() sees it: ASCII white space, the
# separators U+001C..U+001F, NEL, and every Unicode space separator.
WS_CLASS = r"[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]"
TAG = r"<[^>]*>"
WORD_CHARS = r"\p{L}\p{N}_"


def collapse_ws(text: Column) -> Column:
    """Collapse runs of white space (no-break spaces included) to one space and trim."""
    collapsed = F.regexp_replace(text, WS_CLASS + "+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def ws_trim(text: Column) -> Column:
    """Trim white space at both ends, Unicode spaces included (unlike ``trim``)."""
    return F.regexp_replace(text, "^" + WS_CLASS + "+|" + WS_CLASS + "+$", "")


def strip_tags(text: Column) -> Column:
    """Delete every ``<...>`` tag."""
    return F.regexp_replace(text, TAG, "")


def normalize_title(title: Column) -> Column:
    """Matching key for titles: case, year suffixes, punctuation and spacing removed.

    Null gives ''.  Lower-case and trim; delete each group of optional white
    space, '(', four digits, ')', optional white space; delete characters
    other than letters, digits, underscore and white space; collapse white
    space.  The rule is idempotent.
    """
    t = F.lower(F.coalesce(title, F.lit("")))
    t = F.regexp_replace(t, r"^" + WS_CLASS + "+|" + WS_CLASS + "+$", "")
    t = F.regexp_replace(t, WS_CLASS + r"*\(\d{4}\)" + WS_CLASS + "*", "")
    t = F.regexp_replace(t, r"[^" + WORD_CHARS + r"\s\p{Z}\x{1c}-\x{1f}\x{85}]", "")
    return collapse_ws(t)


def clean_review(text: Column) -> Column:
    """Clean review text: markup and links removed, words and basic punctuation kept.

    Null gives ''.  Lower-case; delete tags; delete runs starting ``http`` or
    ``www`` up to the next white space; keep letters, digits, underscore,
    white space and ``! ? . , ' -``; collapse white space.
    """
    t = F.lower(F.coalesce(text, F.lit("")))
    t = F.regexp_replace(t, TAG, "")
    t = F.regexp_replace(t, r"(?:http|www)[^\s\p{Z}\x{1c}-\x{1f}\x{85}]*", "")
    t = F.regexp_replace(t, r"[^" + WORD_CHARS + r"\s\p{Z}\x{1c}-\x{1f}\x{85}!?.,'\-]", "")
    return collapse_ws(t)


def preprocess_review(text: Column) -> Column:
    """The cleaner the batch flow scores: tags deleted, then lower-cased; null gives ''."""
    return F.lower(strip_tags(F.coalesce(text, F.lit(""))))


def shorten(text: Column, limit: int, suffix: str = "...") -> Column:
    """Text up to ``limit`` code points, else its first ``limit`` followed by ``suffix``."""
    return F.when(F.length(text) <= limit, text).otherwise(
        F.concat(F.substring(text, 1, limit), F.lit(suffix)))
