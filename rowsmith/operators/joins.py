"""Joins, lookups, nesting and co-grouping of parent and child tables.

Design notes for large inputs:

* Parents are reduced to one row per key *before* a join, so a repeated parent never multiplies
  children, and the reduced side is hash-partitioned on the key the join needs next.
* Children are aggregated per key *before* they meet the parent (``collect_list`` runs as a
  partial aggregate on the map side), so a hot key never produces a skewed join partition.
* A dimension is broadcast only when its size, as estimated by the optimizer, is under a limit;
  otherwise the join stays a shuffle join and adaptive execution handles skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# Largest estimated size of a side that may be broadcast to every executor.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes, or None when it cannot tell."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return int(size if isinstance(size, int) else size.toString())
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its estimated size is known and under ``limit``."""
    size = estimated_bytes(df)
    return F.broadcast(df) if size is not None and size <= limit else df


def one_per_key(df: DataFrame, keys: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per key; all other columns come from the same input row (the smallest one).

    Keys are grouped null-safely, as ``groupBy`` does.
    """
    rest = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    picked = df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in rest])


def attach_parent(child: DataFrame, parent: DataFrame, key: str, parent_columns: list[str],
                  clash_prefix: str = "parent_") -> DataFrame:
    """Every child row once, with the columns of one parent row for its key.

    Children without a parent keep null parent columns; parents without children disappear.
    A parent column whose name a child column already uses is kept too, renamed with
    ``clash_prefix``, so neither side's value is lost.
    """
    parents = one_per_key(parent, [key], parent_columns)
    renamed = [F.col(c).alias(clash_prefix + c if c in child.columns else c) for c in parents.columns if c != key]
    return child.join(parents.select(key, *renamed), on=key, how="left")


@dataclass
class Nested:
    """Result of nesting children under parents.

    ``rows``: one row per parent key with the children array. ``orphans``: child rows whose key
    has no parent. ``orphan_count``: an observation filled in when ``rows`` is computed.
    """

    rows: DataFrame
    orphans: DataFrame
    orphan_count: Observation


def nest_children(
    parent: DataFrame,
    child: DataFrame,
    key: str,
    parent_columns: list[str],
    child_fields: list[str | Column],
    array_name: str = "children",
    sort_children: bool = False,
    label: str = "nest",
    orphans: str = "drop",
) -> Nested:
    """One row per distinct parent key with an array of its children (keys removed).

    Childless parents get an empty array, never null. Children are grouped before the join,
    with map-side partial aggregation, and joined with a full outer join so orphans are counted
    in the same pass (``orphan_count``) rather than by a second scan.

    ``orphans`` decides what happens to children whose key has no parent: ``drop`` (leave them
    out; they are counted), ``keep`` (one extra row per orphan key, parent columns null) or
    ``error`` (computing the result fails on the first orphan key).
    """
    if orphans not in ("drop", "keep", "error"):
        raise ValueError(f"orphans must be drop, keep or error, not {orphans!r}")
    parents = one_per_key(parent, [key], parent_columns)
    groups = child.groupBy(key).agg(
        F.collect_list(F.struct(*child_fields)).alias(array_name), F.count(F.lit(1)).alias("_n")
    )
    joined = parents.withColumn("_parent", F.lit(True)).join(groups, on=key, how="full")
    observation = Observation(f"{label}_orphans")
    observed = joined.observe(
        observation, F.coalesce(F.sum(F.when(F.col("_parent").isNull(), F.col("_n"))), F.lit(0)).alias("orphans")
    )
    children = F.coalesce(F.col(array_name), F.array().cast(groups.schema[array_name].dataType))
    if sort_children:
        children = F.sort_array(children)
    if orphans == "drop":
        observed = observed.where(F.col("_parent").isNotNull())
    elif orphans == "error":
        failure = F.raise_error(F.concat(F.lit(f"orphan children for key {key}="), F.col(key).cast("string")))
        observed = observed.where(F.when(F.col("_parent").isNull(), failure).otherwise(F.lit(True)))
    rows = observed.select(key, *[c for c in parent_columns if c != key], children.alias(array_name))
    orphan_rows = child.join(parents.select(key), on=key, how="left_anti")
    return Nested(rows, orphan_rows, observation)


def merge_into_children(nested: DataFrame, array_name: str, parent_fields: list[str], child_fields: list[str],
                        out: str) -> DataFrame:
    """Turn each child into one record holding ``parent_fields`` followed by ``child_fields``.

    Child fields win name clashes: a parent field that a child also has is taken from the child.
    """
    parent_only = [f for f in parent_fields if f not in child_fields]
    merged = F.transform(
        F.col(array_name),
        lambda c: F.struct(*[F.col(f).alias(f) for f in parent_only], *[c[f].alias(f) for f in child_fields]),
    )
    return nested.select(*[c for c in nested.columns if c not in parent_fields and c != array_name],
                         merged.alias(out))


def _null_stand_in(dtype) -> Column | None:
    """A value of ``dtype`` that stands in for null in a grouping key, or None for other types."""
    name = dtype.typeName()
    if name in ("byte", "short", "integer", "long", "float", "double") or name.startswith("decimal"):
        return F.lit(0).cast(dtype)
    if name == "string":
        return F.lit("")
    if name == "boolean":
        return F.lit(False)
    if name in ("date", "timestamp", "timestamp_ntz"):
        return F.lit(0).cast("timestamp").cast(dtype)
    return None


def cogroup(inputs: dict[str, tuple[DataFrame, list[str | Column]]], key: str) -> DataFrame:
    """One row per key found in any input, with one array per input (empty when absent).

    Each input is aggregated to one row per key first (partial aggregation on the map side).
    The groups are keyed by the pair (key is null, key with null replaced): plain equality on that
    pair is null-safe, and it is the same partitioning the aggregates produced, so the full outer
    joins of the per-input groups need no further shuffle.
    """
    dtype = next(iter(inputs.values()))[0].schema[key].dataType
    stand_in = _null_stand_in(dtype)
    if stand_in is None:
        raise TypeError(f"cogroup key {key} of type {dtype.simpleString()} is not supported")
    result = None
    for name, (df, fields) in inputs.items():
        grouped = df.groupBy(F.col(key).isNull().alias("_null"), F.coalesce(F.col(key), stand_in).alias("_k")).agg(
            F.collect_list(F.struct(*fields)).alias(name)
        )
        result = grouped if result is None else result.join(grouped, ["_null", "_k"], "full")
    assert result is not None
    out = [F.when(~F.col("_null"), F.col("_k")).alias(key)]
    for name in inputs:
        out.append(F.coalesce(F.col(name), F.array().cast(result.schema[name].dataType)).alias(name))
    return result.select(*out)


def lookup(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    dim_key: str,
    value: str,
    out: str,
    default: str,
    matched: str | None = None,
) -> DataFrame:
    """Add ``dim[value]`` for each row's ``key`` as column ``out``, ``default`` when there is no match.

    The dimension is reduced to one row per key, so rows are never multiplied, and broadcast
    when its estimated size is under the broadcast limit. The match is tracked with a flag, so a
    matched null value stays null instead of turning into the default.
    """
    table = one_per_key(dim.select(F.col(dim_key).alias("_k"), F.col(value).alias("_v")), ["_k"])
    table = broadcast_if_small(table.withColumn("_hit", F.lit(True)))
    joined = df.join(table, df[key] == table["_k"], "left")
    hit = F.col("_hit").isNotNull()
    cols = [df[c] for c in df.columns] + [F.when(hit, F.col("_v")).otherwise(F.lit(default)).alias(out)]
    if matched:
        cols.append(hit.alias(matched))
    return joined.select(*cols)


def constant_lookup(key: Column, mapping: dict, default: str) -> Column:
    """Decode ``key`` through a fixed literal map, ``default`` when the key is null or absent."""
    entries = [F.lit(x) for pair in mapping.items() for x in pair]
    return F.coalesce(F.try_element_at(F.create_map(*entries), key), F.lit(default))


def unnest(grouped: DataFrame, array_name: str, keep: list[str]) -> DataFrame:
    """Expand an array of child records back into rows, each carrying the ``keep`` columns of
    its parent row. Parents with an empty array produce no rows."""
    return grouped.select(*keep, F.inline(F.col(array_name)))
