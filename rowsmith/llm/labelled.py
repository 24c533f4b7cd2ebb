"""Bounded samples of labelled documents for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIT_ROWS = 10_000  # labelled documents a classifier is fitted on, at most


def fold(doc_id: str, folds: int):
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                    rows: int = FIT_ROWS) -> DataFrame:
    """``text`` and ``label`` of up to ``rows`` labelled documents outside the held-out fold.

    The rows are those with the lowest hashed ids, so a rerun takes the same ones. Only their ids and
    labels are broadcast; unlabelled documents, null labels and null ids are left out.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & (fold("doc_id", folds) != held_out))
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id") \
        .select("text", "label")
