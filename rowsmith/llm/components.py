"""Stored intermediate tables, column names that clash with none, and connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.session import fresh_path

MOST_ROUNDS = 50


def stored(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written to the shared folder and read again, so that a lost executor costs no rerun."""
    path = fresh_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


class Scratch:
    """Intermediate tables in a shared folder of their own, to be dropped together when they have been used."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark, self.folder, self.tables = spark, fresh_path(spark, label), 0

    def store(self, frame: DataFrame) -> DataFrame:
        """``frame`` written to the folder and read again."""
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def drop(self) -> None:
        """Delete the tables; nothing may read them later."""
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def free_names(frame: DataFrame, *names: str) -> list[str]:
    """``names``, with underscores added until ``frame`` has no such column."""
    taken = {column.lower() for column in frame.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        found.append(name)
    return found


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its lowest node) for every node of ``edges`` with columns ``a`` and ``b``.

    Alternates two steps until nothing changes: each node hands its larger neighbours to its lowest
    neighbour, then each node and its smaller neighbours join the lowest of them. The graph turns into
    stars in a number of rounds that grows with the logarithm of its size. Null nodes are left out.
    """
    def lowest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("low"))

    now = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    for _ in range(MOST_ROUNDS):
        both = now.union(now.select("b", "a"))
        low = lowest(both).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = large.join(lowest(large), "a")
        small = small.select("a", F.col("low").alias("b")).union(small.select("b", "low")).where("a != b").distinct()
        now = stored(small, "edges")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    else:
        raise RuntimeError(f"components did not settle in {MOST_ROUNDS} rounds")
    stars = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(now.select("b", "b").distinct())
