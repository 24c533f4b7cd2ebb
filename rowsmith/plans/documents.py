"""Word counts and frequent tokens over all documents.

Tokens are extracted with JVM regular expressions, exploded and counted with a partial
aggregate, so each task ships one row per distinct token rather than one per occurrence.
Results that are also written as text are computed once: written as Parquet, then the text
lines are derived from that copy, which is what the job returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.text import letter_tokens, space_tokens, word_tokens
from rowsmith.operators.aggregates import most_frequent, token_counts, with_count_line
from rowsmith.plans.common import computed_once, output_path
from rowsmith.sources import files
from rowsmith.sources.tables import read_table


def _count_and_write(spark: SparkSession, root: str, tokens, job: str, out: str | None) -> DataFrame:
    docs = read_table(spark, root, "documents").select("text")
    counts = with_count_line(token_counts(docs, tokens(F.col("text"))))
    base = output_path(spark, job, out)
    written = computed_once(counts, f"{base}/counts")
    files.write_lines("line", written, f"{base}/lines")
    return written


def document_word_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Occurrences of every Unicode word token, written as ``word: count`` lines."""
    return _count_and_write(spark, root, word_tokens, "document_word_count", out)


def document_letter_word_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Occurrences of every letter-only word, written as ``word: count`` lines."""
    return _count_and_write(spark, root, letter_tokens, "document_letter_word_count", out)


def document_top_words(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent space-separated tokens over all lines, empty tokens included."""
    docs = read_table(spark, root, "documents").select("text")
    return most_frequent(docs.select(F.explode(space_tokens(F.col("text"))).alias("token")), "token", n)
