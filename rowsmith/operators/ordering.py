"""Total orders, ranks, top-k and fixed-size samples that do not funnel data into one task."""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.session import ensure_checkpoint_dir


def ranked(df: DataFrame, order: list[Column], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Sort ``df`` by ``order`` and number the rows 1, 2, 3, ... in that order.

    A window without a partition would pull every row into one task. Instead the rows are range-
    partitioned and sorted inside each partition, written to the shared checkpoint folder (so the
    partitioning is fixed for the two passes below), and each row's rank is its partition's
    offset plus its position inside the partition. Only one count per partition reaches the
    driver. ``order`` must be a total order (end it with a unique column). Without ``partitions``,
    adaptive execution sizes the range partitions (merging neighbours keeps the order).
    """
    ensure_checkpoint_dir(df.sparkSession)
    spread = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    laid_out = spread.sortWithinPartitions(*order).checkpoint(eager=True)
    numbered = laid_out.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    sizes = {r["_pid"]: r["count"] for r in numbered.groupBy("_pid").count().collect()}
    # An array read by partition id, so that a row's cost doesn't depend on the number of partitions.
    before = accumulate((sizes.get(pid, 0) for pid in range(max(sizes, default=0))), initial=0)
    offset = F.array(*map(F.lit, before)).cast("array<bigint>")
    # monotonically_increasing_id holds the partition id in its upper 31 bits and the position
    # inside the partition in the lower 33 bits.
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    rank = (F.get(offset, F.col("_pid")) + position + 1).cast("bigint")
    return numbered.select(rank.alias(rank_col), *[F.col(c) for c in df.columns])


def first_rows(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``; planned as a per-task top-n and a merge of those."""
    return df.orderBy(*order).limit(n)


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """``min(n, count)`` rows without replacement, every row with the same chance.

    Each row gets a pseudo-random key hashed from the seed and its content, and the ``n``
    smallest keys win: a per-task top-n, no full sort, and the same seed on the same input gives
    the same sample however the input is partitioned.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return df.withColumn("_k", key).orderBy("_k", *df.columns).limit(n).drop("_k")


def values_at(df: DataFrame, column: str, positions: list[int]) -> list:
    """The values at ``positions`` (1 is the smallest) when ``column`` is sorted, repeats and all.

    Nulls are left out, and so are positions beyond the last value. Equal values are counted before they
    are moved, then ranges of values are laid out as in ``ranked``; only the ranges that hold a wanted
    position are sorted. One sum per range and the values found reach the driver.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    placed = counts.repartitionByRange("value").checkpoint(eager=True).withColumn("range", F.spark_partition_id())
    sizes = sorted(map(tuple, placed.groupBy("range").agg(F.sum("n")).collect()))
    ends = list(accumulate(size for _, size in sizes))
    wanted: dict[int, list[int]] = {}  # by range: positions inside it
    for position in positions:
        at = bisect_left(ends, position)
        if 0 < position and at < len(ends):
            wanted.setdefault(sizes[at][0], []).append(position - ends[at] + sizes[at][1])
    if not wanted:
        return []
    inside = F.create_map(*(F.lit(x) for part, places in wanted.items() for x in (part, places)))
    upto = F.sum("n").over(Window.partitionBy("range").orderBy("value"))
    found = placed.where(F.col("range").isin(list(wanted))).withColumn("upto", upto)
    hits = F.filter(inside[F.col("range")], lambda p: (p <= F.col("upto")) & (p > F.col("upto") - F.col("n")))
    return [r.value for r in found.select("value", F.explode(hits)).orderBy("value").collect()]
