"""Text features and slugs as JVM-side regular expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from lodgeflow.functions.parsing import strip_whitespace

# Listing-title keywords per flag, in English and Spanish. A keyword counts when it
# starts the text or follows a character that is not a letter, digit or '_';
# nothing is required after it ("metropolitan" sets near_subway).
LISTING_KEYWORDS = {
    "has_wifi": ["wifi", "wi-fi"],
    "has_pool": ["pool", "pileta", "piscina"],
    "has_garden": ["garden", "jardin", "jardín"],
    "is_luxury": ["luxury", "lujo", "luja"],
    "near_subway": ["subway", "metro", "subte"],
}

# Start of text, or one character that is not a Unicode letter, digit or underscore.
WORD_START = r"(^|[^\p{L}\p{N}_])"


def keyword_pattern(words: list[str]) -> str:
    escaped = "|".join(w.replace("-", r"\-") for w in words)
    return f"{WORD_START}({escaped})"


def keyword_flags(text: Column, keywords: dict[str, list[str]] = LISTING_KEYWORDS) -> list[Column]:
    """One boolean column per flag over the lower-cased text (NULL reads as '')."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    return [lowered.rlike(keyword_pattern(words)).alias(flag) for flag, words in keywords.items()]


def slugify(name: Column, empty: str = "source") -> Column:
    """File-name-safe source slug.

    White space is trimmed; every character other than a letter, digit, '-' or '_'
    becomes '-'; runs of '-' collapse; '-' and '_' are stripped from both ends; the
    result is lower-cased, and an empty result becomes ``empty``.
    """
    s = F.regexp_replace(strip_whitespace(name), r"[^\p{L}\p{N}_\-]", "-")
    s = F.regexp_replace(s, r"-{2,}", "-")
    s = F.lower(F.regexp_replace(s, r"^[\-_]+|[\-_]+$", ""))
    return F.coalesce(F.nullif(s, F.lit("")), F.lit(empty))


def job_name(name: Column, default: str = "job") -> Column:
    """A job's name, or ``default`` when it is missing or empty."""
    return F.coalesce(F.nullif(name, F.lit("")), F.lit(default))


def document_tag(ts: Column) -> Column:
    """UTC second tag of a fetch time, as used in landed file names."""
    return F.date_format(ts, "yyyyMMdd'T'HHmmss'Z'")
