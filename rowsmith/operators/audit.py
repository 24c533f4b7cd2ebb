"""Checks of declared keys: duplicate or null primary keys, and orphan foreign keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def primary_key_violations(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """Rows (table_name, key_value, occurrences) for keys on more than one row, and one row per
    key column holding nulls (key_value ``NULL:<column>``, occurrences = rows with that null).

    Key values are rendered as decimal text joined by ``|``.
    """
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    dupes = (
        df.where(complete)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_value"),
            "occurrences",
        )
    )
    null_counts = df.agg(*[F.count(F.when(F.col(k).isNull(), 1)).alias(k) for k in keys])
    nulls = null_counts.select(
        F.inline(F.array(*[F.struct(F.lit(f"NULL:{k}").alias("key_value"), F.col(k).alias("occurrences"))
                           for k in keys]))
    ).where("occurrences > 0").select(F.lit(table_name).alias("table_name"), "key_value", "occurrences")
    return dupes.unionByName(nulls)


def orphan_keys(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, relation: str) -> DataFrame:
    """Rows (relation, key_value, orphan_rows) for non-null child keys with no parent.

    Children are counted per key first (partial aggregation), so the anti join sees one row per
    distinct key rather than every child row.
    """
    counts = child.where(F.col(child_key).isNotNull()).groupBy(child_key).agg(
        F.count(F.lit(1)).alias("orphan_rows")
    )
    parents = parent.select(F.col(parent_key).alias(child_key)).where(F.col(child_key).isNotNull())
    missing = counts.join(parents, on=child_key, how="left_anti")
    return missing.select(
        F.lit(relation).alias("relation"), F.col(child_key).cast("string").alias("key_value"), "orphan_rows"
    )
