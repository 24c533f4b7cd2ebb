"""Find and cut passages of benchmark items in training documents.

The items' word n-grams form a hash table that every worker holds. A document is scanned by its word
windows: only runs of words that the items know can match, their hashes are looked up, and each hit
is verified word by word. Items that exceed ``BLOCK_CHARS`` characters are split into several tables. Each
one scans the documents in a job of its own, so what a worker holds at a time stays bounded.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.components import free_names, stored
from rowsmith.sources.tables import read_table

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")  # on UTF-8 bytes: ASCII digits and letters, and all beyond ASCII
BLOCK_CHARS = 20_000_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
HITS = "n_words long, hit_words array<int>, items array<string>"


def words(text: str) -> list[bytes]:
    """Words of a text, with A-Z in lower case."""
    return WORD.findall(text.encode().lower())


class WindowTable:
    """Hashed word windows of benchmark items: ``size`` words each, or all words of a shorter item."""

    def __init__(self, items: list[tuple[str | None, str]], size: int) -> None:
        self.codes: dict[bytes, int] = {}
        self.windows: dict[int, dict[tuple[int, ...], set[str | None]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            coded = [self.codes.setdefault(w, len(self.codes) + 1) for w in words(text)]
            length = min(size, len(coded))
            for i in range(len(coded) - length + 1 if length else 0):
                self.windows[length][tuple(coded[i : i + length])].add(item)
        self.windows = {length: dict(found) for length, found in self.windows.items()}
        self.hashes = {n: np.unique(self._hash(np.array(list(found), np.uint64).ravel(), np.arange(len(found)) * n, n))
                       for n, found in self.windows.items()}

    @staticmethod
    def _hash(codes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        value = np.zeros(len(starts), np.uint64)
        for i in range(length):
            value = (value ^ codes[starts + i]) * FACTOR
            value ^= value >> np.uint64(29)
        return value

    def scan(self, text: str) -> tuple[int, list[int], list[str]]:
        """Number of words, positions of the words inside matching windows, and the items they match."""
        found = words(text)
        codes = np.fromiter(map(self.codes.get, found, repeat(0)), np.uint64, len(found))
        known = np.concatenate(([0], np.cumsum(codes > 0)))
        hit, items = np.zeros(len(found) + 1, np.int64), set()
        for length, windows in self.windows.items():
            starts = np.flatnonzero(known[length:] - known[:-length] == length)
            if len(starts) == 0:
                continue
            hashes, table = self._hash(codes, starts, length), self.hashes[length]
            starts = starts[table[np.searchsorted(table, hashes).clip(max=len(table) - 1)] == hashes]
            for start in starts.tolist():
                if matched := windows.get(tuple(codes[start : start + length].tolist())):
                    items |= matched
                    hit[start] += 1
                    hit[start + length] -= 1
        return len(found), np.flatnonzero(np.cumsum(hit)).tolist(), sorted(items - {None})


def cut_words(text: str, positions: np.ndarray) -> str:
    """``text`` without the words at ``positions`` and without what stands between two of them."""
    raw, cut = text.encode(), set(positions)
    spans = [m.span() for m in WORD.finditer(raw.lower())]
    kept, at, inside = [], 0, False
    for i, (start, end) in enumerate(spans):
        if i in cut:
            if not inside:
                kept.append(raw[at:start])
            at, inside = end, True
        else:
            inside = False
    kept.append(raw[at:])
    return b"".join(kept).decode()


def _scanner(spark: SparkSession, table: WindowTable):
    shared = spark.sparkContext.broadcast(table)

    @F.pandas_udf(HITS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.scan(t or "") for t in texts], columns=["n_words", "hit_words", "items"])

    return scan.asNondeterministic()


def find_items(docs: DataFrame, items: DataFrame, size: int = 10, into: str = "found",
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add struct ``into``: ``n_words``, ``hit_words`` (positions) and ``items`` found in each whole text.

    ``items`` has ``item_id`` and ``text``. Null and wordless texts match nothing, on either side; an
    item without an id marks words but isn't listed. Repeated items count once. A column already named
    ``into`` is replaced.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-chars // block_chars))

    def scanner(block: int):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        return _scanner(docs.sparkSession, WindowTable([(r.item_id, r.text) for r in part.toLocalIterator()], size))

    if blocks == 1:
        return docs.withColumn(into, scanner(0)("text"))
    row, number, hits = free_names(docs, "row", "row_number", "hits")
    docs = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    texts = docs.select(F.col(row).alias(number), "text")
    found = None
    for block in range(blocks):
        own = stored(texts.select(number, scanner(block)("text").alias(hits)), "hits")
        found = own if found is None else found.union(own.where(F.size(f"{hits}.hit_words") > 0))
    every = lambda field: F.array_sort(F.array_distinct(F.flatten(F.collect_list(f"{hits}.{field}")))).alias(field)
    merged = found.groupBy(number).agg(F.max(f"{hits}.n_words").alias("n_words"), every("hit_words"), every("items"))
    merged = merged.select(number, F.struct("n_words", "hit_words", "items").alias(hits))
    return docs.join(merged, F.col(row) == F.col(number)).withColumn(into, F.col(hits)).drop(row, number, *({hits} - {into}))


def decontaminate(docs: DataFrame, items: DataFrame, size: int = 10, drop_share: float = 0.5) -> DataFrame:
    """``docs`` with the items' passages cut from ``text``.

    A document is dropped when more than ``drop_share`` of its words lie in such passages. All others
    stay, with the same columns; an untouched text stays as it is, null and empty ones too.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, hits: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else cut_words(t, h) for t, h in zip(texts, hits)], dtype=object)

    (into,) = free_names(docs, "found")
    found = find_items(docs, items, size, into)
    n_hit = F.size(f"{into}.hit_words")
    kept = found.where(n_hit <= drop_share * F.col(f"{into}.n_words"))
    hit_text = F.when(n_hit > 0, F.col("text"))  # only these texts go to the cutting function
    return kept.withColumn("text", F.coalesce(cut(hit_text, f"{into}.hit_words"), "text")).select(*docs.columns)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Per document of ``documents``: how many words lie in passages of ``benchmark``, and in which items."""
    found = find_items(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "found.n_words",
        F.size("found.hit_words").cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("found.hit_words") > 0).alias("contaminated"),
    )
