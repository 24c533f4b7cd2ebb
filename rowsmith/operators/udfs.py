"""Operators that run user Python code over Arrow batches, for logic the built-in expressions
cannot state.

* ``map_with_resource``: build an expensive resource once per partition (a lookup table, a model,
  a client), use it for every batch of that partition, and release it even when a batch fails.
* ``combine``: a user-defined mergeable aggregate (create / add / merge / finish) run in two
  phases like Spark's own aggregates: each task folds its rows into one accumulator per key, and
  only those partial accumulators are shuffled (hash-partitioned and sorted on the keys) and merged. A hot key therefore sends at most one row per task to
  the merge, never all of its input rows.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

import rowsmith

# Ship this package's functions with the tasks that use them (pickled by value), so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(rowsmith)


def map_with_resource(
    df: DataFrame,
    setup: Callable[[], Any],
    process: Callable[[Any, pd.DataFrame], pd.DataFrame],
    schema: str,
    teardown: Callable[[Any], None] | None = None,
) -> DataFrame:
    """Apply ``process(resource, batch)`` to every Arrow batch, with ``resource = setup()``
    built once per partition and ``teardown(resource)`` called when the partition ends."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup()
        try:
            for batch in batches:
                yield process(resource, batch)
        finally:
            if teardown is not None:
                teardown(resource)

    return df.mapInPandas(run, schema)


@dataclass(frozen=True)
class CombineFn:
    """A mergeable aggregate over pandas batches.

    ``create()`` returns an empty accumulator (a tuple of plain values); ``add(acc, rows)`` folds
    a pandas frame of one key's rows into it; ``merge(accs)`` combines accumulators; ``finish(acc)``
    turns the final accumulator into the output values. ``accumulator`` and ``output`` are DDL
    column lists (without the key columns) describing the accumulator and output tuples.
    """

    create: Callable[[], tuple]
    add: Callable[[tuple, pd.DataFrame], tuple]
    merge: Callable[[list[tuple]], tuple]
    finish: Callable[[tuple], tuple]
    accumulator: str
    output: str


def _names(ddl: str) -> list[str]:
    """Column names of a DDL column list, splitting only at top-level commas."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split(" ")[0].strip("`"))
            start = i + 1
    return names


MOST_PARTIALS = 100_000  # accumulators a task holds before it passes them on


def _by_key(batch: pa.RecordBatch, keys: list[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """Rows of an Arrow batch by key. Keys stay exact values: pandas would turn integers beside nulls
    into doubles. Without keys all rows are one group."""
    frame = batch.to_pandas()
    if not keys:
        yield (), frame
        return
    labels = np.empty(len(frame), dtype=object)
    labels[:] = list(zip(*(batch.column(k).to_pylist() for k in keys)))
    codes, found = pd.factorize(labels)
    for code, rows in frame.groupby(codes, sort=False):
        yield found[code], rows


def combine(df: DataFrame, keys: list[str], fn: CombineFn) -> DataFrame:
    """One output row per key: ``finish`` of the merged accumulators of that key's rows.

    Null keys form one group. With no keys there is one row for all of ``df``, also if it is empty.
    """
    fields = [f for f in df.schema.fields if f.name in keys]
    keys = [f.name for f in fields]
    key_ddl = [f"`{f.name}` {f.dataType.simpleString()}" for f in fields]
    acc_names = _names(fn.accumulator)
    partial_ddl, output_ddl = ", ".join([*key_ddl, fn.accumulator]), ", ".join([*key_ddl, fn.output])
    arrow = {ddl: to_arrow_schema(df.sparkSession.createDataFrame([], ddl).schema) for ddl in (partial_ddl, output_ddl)}

    def packed(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type, from_pandas=True) for c, f in zip(columns, schema)], schema=schema)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accs: dict[tuple, tuple] = {}
        for batch in batches:
            for key, rows in _by_key(batch, keys):
                accs[key] = fn.add(accs.get(key, fn.create()), rows)
            if len(accs) >= MOST_PARTIALS:  # they merge again after the shuffle
                yield packed([key + tuple(acc) for key, acc in accs.items()], arrow[partial_ddl])
                accs = {}
        yield packed([key + tuple(acc) for key, acc in accs.items()], arrow[partial_ddl])

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Partials come sorted by key, so only the accumulator of the current key is held.
        current, acc = (None if keys else ()), fn.create()
        for batch in batches:
            done = []
            accs = list(zip(*(batch.column(n).to_pylist() for n in acc_names)))
            labels = list(zip(*(batch.column(k).to_pylist() for k in keys))) if keys else [()] * len(accs)
            for key, part in zip(labels, accs):
                if key == current:
                    acc = fn.merge([acc, part])
                else:
                    if current is not None:
                        done.append(current + tuple(fn.finish(acc)))
                    current, acc = key, part
            yield packed(done, arrow[output_ddl])
        if current is not None:
            yield packed([current + tuple(fn.finish(acc))], arrow[output_ddl])

    partials = df.mapInArrow(partial, partial_ddl)
    dealt = partials.repartition(*keys).sortWithinPartitions(*keys) if keys else partials.repartition(1)
    return dealt.mapInArrow(final, output_ddl)


def python_title(texts: pd.Series) -> pd.Series:
    """Python's own title-casing of each text, one Arrow batch at a time (nulls stay null)."""
    return texts.map(lambda t: t.title() if isinstance(t, str) else None)


def split_rows_udtf(sep: str):
    """A Python table function emitting (position, field) for every ``sep``-separated field of a
    line; the separator is a constructor argument fixed when the function is built."""
    from pyspark.sql.functions import udtf

    @udtf(returnType="position: int, field: string")
    class SplitFields:
        def eval(self, line: str):
            if line is None:
                return
            for i, field in enumerate(line.split(sep), start=1):
                yield i, field

    return SplitFields


def name_words_udtf():
    """A Python table function emitting (position, word, has_prefix) for every word of a text.

    Words are runs of letters, numbers, underscores and apostrophes; the prefix is an argument of the call.
    """
    from pyspark.sql.functions import udtf

    @udtf(returnType="position: int, word: string, has_prefix: boolean")
    class NameWords:
        def eval(self, text: str, prefix: str):
            in_word = lambda c: c in "_'" or unicodedata.category(c)[0] in "LN"
            words = ("".join(run) for inside, run in groupby(text or "", in_word) if inside)
            for position, word in enumerate(words, start=1):
                yield position, word, word.startswith(prefix)

    return NameWords
