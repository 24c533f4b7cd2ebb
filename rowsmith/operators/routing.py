"""Routing rows to named outputs, and feeding several outputs from one read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tag_rows(df: DataFrame, rules: list[tuple[str, Column]], default: str, tag: str = "tag") -> DataFrame:
    """Add ``tag``: the name of the first rule whose predicate holds, else ``default``.

    Every row gets exactly one tag, so the outputs partition the input.
    """
    expr = None
    for name, predicate in rules:
        expr = F.when(predicate, F.lit(name)) if expr is None else expr.when(predicate, F.lit(name))
    tagged = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.select(tagged.alias(tag), *df.columns)


def write_routes(tagged: DataFrame, path: str, tag: str = "tag", fmt: str = "json") -> None:
    """Write every tag's rows to its own folder (``path/tag=<name>``) in one pass over the input."""
    tagged.write.mode("errorifexists").partitionBy(tag).format(fmt).save(path)


def fan_out(df: DataFrame, branches: dict[str, list[Column]], branch: str = "branch") -> DataFrame:
    """Apply several projections to one read: one output row per input row and branch.

    The branches are combined into an array and exploded, so the input is scanned once, unlike a
    union of separate projections that scans it once per branch.
    """
    structs = [F.struct(F.lit(name).alias(branch), *columns) for name, columns in branches.items()]
    return df.select(F.inline(F.array(*structs)))
