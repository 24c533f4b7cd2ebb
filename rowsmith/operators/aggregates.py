"""Grouped and global aggregates built on Spark's mergeable built-in aggregate functions.

Every aggregate here runs in two phases (partial on the map side, final after the shuffle), so
a hot key costs one partial row per task instead of a skewed reduce partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def inventory(df: DataFrame, keys: list[str], qty: str, price: str) -> DataFrame:
    """Count of rows, units (sum of ``qty``) and value (sum of ``qty * price``) per key, or in
    total when ``keys`` is empty; sums over no values are 0, never null."""
    aggs = [
        F.count(F.lit(1)).alias("cnt"),
        F.coalesce(F.sum(qty).cast("bigint"), F.lit(0).cast("bigint")).alias("qty"),
        F.coalesce(F.sum(F.col(qty) * F.col(price)), F.lit(0.0)).alias("value"),
    ]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def token_counts(df: DataFrame, tokens: Column, name: str = "word") -> DataFrame:
    """Occurrences of each token over all rows; ``tokens`` is an array expression per row.

    Explode and count stay in one stage with a partial aggregate, so only one row per distinct
    token per task is shuffled.
    """
    return df.select(F.explode(tokens).alias(name)).groupBy(name).agg(F.count(F.lit(1)).alias("count"))


def with_count_line(counts: DataFrame, name: str = "word", sep: str = ": ") -> DataFrame:
    """Add ``line``: the token, ``sep`` and its count."""
    return counts.withColumn("line", F.concat(F.col(name), F.lit(sep), F.col("count").cast("string")))


def distinct_count_estimate(
    df: DataFrame,
    keys: list[str],
    value: str,
    out: str,
    rsd: float = 0.01,
    exact_below: int = 100,
) -> DataFrame:
    """Approximate distinct count of non-null ``value`` per key, exact for small groups.

    A HyperLogLog++ sketch per key gives the estimate. Groups whose estimate falls under twice
    ``exact_below`` are recounted exactly: only their rows are distinct-ed, so the exact pass
    stays proportional to the small groups. The list of small keys has one row per group key.
    """
    approx = df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias("_approx"))
    small = approx.where(F.col("_approx") < 2 * exact_below).select(*keys)
    exact = (
        df.where(F.col(value).isNotNull())
        .join(small, on=keys, how="left_semi")
        .select(*keys, value)
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    joined = approx.join(exact, on=keys, how="left")
    return joined.select(*keys, F.coalesce(F.col("_exact"), F.col("_approx")).cast("bigint").alias(out))


def most_frequent(values: DataFrame, column: str, n: int, buckets: int = 65_536) -> DataFrame:
    """The ``n`` most frequent values of ``column`` with their exact ``count``, ties by value; null counts as a value.

    Values are first counted together by hash: no value is more frequent than its bucket. Only values in
    buckets that reach a level near the ``n``-th best one are then counted one by one. If the ``n``-th count lies
    below that level, its own count is the next level, which leaves nothing out. So what is shuffled is
    bounded by the buckets and a few frequent values, while ``values`` is read two or three times.
    """
    bucket = F.pmod(F.xxhash64(column), F.lit(buckets))
    totals = values.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("total")).collect()  # at most ``buckets`` rows
    highest = sorted((row.total for row in totals), reverse=True)
    level = highest[min(n, len(highest)) - 1] // 2 if highest else 0
    while True:
        likely = [row.bucket for row in totals if row.total >= level]
        names = values.sparkSession.createDataFrame([(b,) for b in likely], "_bucket BIGINT")
        counted = values.join(F.broadcast(names), bucket == F.col("_bucket"), "left_semi") if len(likely) < len(totals) else values
        best = counted.groupBy(column).agg(F.count("*").alias("count")).orderBy(F.desc("count"), column).limit(n)
        found = best.collect()
        least = found[-1]["count"] if len(found) == n else 0
        if least >= level or len(likely) == len(totals):
            return values.sparkSession.createDataFrame(found, best.schema)
        level = least
