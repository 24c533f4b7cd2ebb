"""Declared constraints of tables: required columns, keys and references, and the rows that break them."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.operators.joins import broadcast_if_small

NULL, ORPHAN, REPEATED = "null_rows", "orphan_rows", "repeated_rows"


@dataclass(frozen=True)
class Constraints:
    """What a table promises. ``key`` columns must be among the ``required`` ones.

    ``references`` maps a column to the table whose key (of one column) it names; a null names none.
    """

    required: tuple[str, ...]
    key: tuple[str, ...]
    references: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not set(self.key) <= set(self.required):
            raise ValueError(f"key columns must be required: {self.key}")


def mark_broken(df: DataFrame, rules: Constraints, known: dict[str, DataFrame], into: str = "reason") -> DataFrame:
    """Add column ``into``: ``null_rows`` or ``orphan_rows`` for a row that breaks such a rule, else null.

    ``known`` holds, by table, one column with each key that may be referred to, once. Give stored tables:
    their size is known, so small ones are broadcast, and in joins with larger ones adaptive execution can
    split the rows of a key that very many refer to.
    """
    marked, orphan = df, F.lit(False)
    for n, (column, table) in enumerate(rules.references.items()):
        keys = known[table]
        keys = broadcast_if_small(keys.select(F.col(keys.columns[0]).alias(f"_key{n}")))
        marked = marked.join(keys, F.col(column) == F.col(f"_key{n}"), "left")
        orphan = orphan | (F.col(column).isNotNull() & F.col(f"_key{n}").isNull())
    missing = F.array_contains(F.array(*(F.col(c).isNull() for c in rules.required)), True)
    return marked.select(*df.columns, F.when(missing, NULL).when(orphan, ORPHAN).alias(into))


def repeated_keys(df: DataFrame, key: tuple[str, ...], row_id: str, reason: str = "reason") -> DataFrame:
    """Keys of several rows without a ``reason``, with ``_first``, the lowest ``row_id`` (a stored unique number) among them."""
    return df.where(F.col(reason).isNull()).groupBy(*key).agg(F.min(row_id).alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")


def mark_repeated(df: DataFrame, again: DataFrame, key: tuple[str, ...], row_id: str, reason: str = "reason") -> DataFrame:
    """Set ``reason`` to ``repeated_rows`` for all but the first row of each of the ``repeated_keys`` in ``again``.

    Only keys that do occur again are joined back to the rows, so a table with few repeats isn't moved.
    """
    repeated = F.when(F.col(row_id) != F.col("_first"), REPEATED)
    return df.join(broadcast_if_small(again), list(key), "left").select(*(F.coalesce(reason, repeated).alias(c) if c == reason else c for c in df.columns))
