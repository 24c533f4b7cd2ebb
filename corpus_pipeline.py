"""Turn raw documents into clean token ids for training a language model.

Each stage takes what the one before it kept: texts of poor quality go, one of each group of near
copies stays, benchmark passages are cut, secrets are masked, and the rest is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm import decontamination, quality_classifier, secret_scan, sentencepiece_codec, similarity_join
from rowsmith.llm.components import Scratch
from rowsmith.llm.labelled import labelled_sample
from rowsmith.session import limit_batches
from rowsmith.sources.tables import read_table

LEAST_QUALITY = 0.3


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on ``labels``, doesn't reject."""
    limit_batches(spark)
    sample = labelled_sample(docs, read_table(spark, sf_dir, "labels"), "quality", folds=1, held_out=-1)
    scored = quality_classifier.score_quality(docs, quality_classifier.fit_sample(sample), "_quality")
    return scored.where(F.col("_quality") >= LEAST_QUALITY).drop("_quality")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of copies and near copies."""
    limit_batches(spark)
    return similarity_join.drop_similar(docs)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of ``benchmark``; those that are mostly such passages go."""
    limit_batches(spark)
    return _counted(decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with secrets masked."""
    return _counted(secret_scan.redact(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    limit_batches(spark)
    codec = sentencepiece_codec.PieceCodec.from_file(sentencepiece_codec.default_model())
    coded = sentencepiece_codec.decode(sentencepiece_codec.encode(docs, codec), codec)
    text = F.replace(F.coalesce("text", F.lit("")), F.lit(sentencepiece_codec.SPACE), F.lit(" "))
    return coded.select("doc_id", "lang", "source", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        (F.col("decoded") == text).alias("decodes"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram similarity join", drop_near_copies),
    ("benchmark decontamination", cut_benchmarks),
    ("secret scan", mask_secrets),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the stored result of the one before it."""
    docs, before = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        own = Scratch(spark, name.replace(" ", "-"))
        docs = own.store(stage(spark, docs, sf_dir))
        if before:
            before.drop()
        before = own
    return docs
