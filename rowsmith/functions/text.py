"""Text expressions built from Spark's JVM string functions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a maximal run of Unicode letters, Unicode numbers, underscores and apostrophes.
WORD_PATTERN = r"[\p{L}\p{N}_']+"
# A letter word: a maximal run of Unicode letters only.
LETTER_PATTERN = r"\p{L}+"


def word_tokens(text: Column) -> Column:
    """Array of word tokens of ``text``; null text gives an empty array."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), F.array().cast("array<string>"))


def letter_tokens(text: Column) -> Column:
    """Array of maximal letter runs of ``text``; every non-letter separates tokens."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(LETTER_PATTERN), 0), F.array().cast("array<string>"))


def space_tokens(text: Column) -> Column:
    """Cut ``text`` into lines, then each line at every single space; empty tokens are kept.

    A line break separates tokens exactly as a space does, so line breaks (CR LF counted once) become
    spaces, and one split at a plain character does the rest.
    """
    for line_break in ("\r\n", "\n", "\r"):
        text = F.replace(text, F.lit(line_break), F.lit(" "))
    return F.coalesce(F.split(text, " ", -1), F.array().cast("array<string>"))


# Characters with case (letters, and a few signs such as Roman numerals), and those that a capital sigma
# overlooks when it asks whether a cased character follows.
CASED = r"\p{IsLowercase}\p{IsUppercase}\p{Lt}"
OVERLOOKED = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}'.:\u00B7\u0387\u2018\u2019\u2024\u2027"


def title_case(text: Column) -> Column:
    """Title-case the first character of every run of cased characters and lower-case the rest of the run.

    Other characters are kept as they are and end a run, so ``o'neil`` becomes ``O'Neil`` (``initcap`` alone
    starts words at blanks only). A capital sigma within a run becomes a final one unless more of its word follows.
    """
    final = F.regexp_replace(text, rf"(?<=[{CASED}])\u03A3(?![{OVERLOOKED}]*[{CASED}])", "\u03C2")
    within = F.regexp_replace(final, rf"(?<=[{CASED}])\u03A3", "\u03C3")
    runs = F.regexp_extract_all(within, F.lit(f"[{CASED}]+|[^{CASED}]+"), 0)
    return F.when(text.isNotNull(), F.array_join(F.transform(runs, F.initcap), ""))


def first_letter_key(text: Column) -> Column:
    """Upper-cased first character of the blank-trimmed text; null for null or blank text."""
    trimmed = F.trim(text)
    return F.when(F.length(trimmed) > 0, F.upper(F.substring(trimmed, 1, 1)))
