"""Rank documents for text queries by reading posting lists from their highest scores down.

Documents are turned into short lists of the queried terms that they hold. Each task searches its own
documents: a term's postings are sorted by the score that they add, and a query reads all of its lists
down to a common level, then to a lower one, and so on. What was read is a lower bound of a document's
score, and what the unread parts may still add gives an upper bound; no document is ever looked up
directly. Documents whose upper bound falls below the k-th best lower bound are out. Reading ends when no
other document can come in and the bounds of all that are left meet, so that scores and ties are exact.
The best of each task are then ranked together. A first search over a few documents gives every query a
score that its results must reach, which spares most tasks most of their reading; it drops no result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.llm.components import stored
from rowsmith.sources.tables import read_table

BEST = 50  # documents per query
TERMS_AT_ONCE = 500_000  # query terms searched together; more are searched in several passes
DOCS_AT_ONCE = 16_384  # documents whose postings a task holds at a time
FIRST_DOCS = 20_000  # documents of the first search
NO_ID = -(2**63)  # stands for a null id, which comes first among equal scores

# ASCII letters and digits and all bytes beyond ASCII belong to terms; A-Z count as a-z.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """Terms of a UTF-8 text, in order."""
    return text.translate(TERM_BYTES).split()


def query_blocks(items: DataFrame, most: int) -> Iterator[list[tuple[object, list[bytes]]]]:
    """``(item_id, distinct terms)`` of the items that have terms, in lists of about ``most`` terms."""
    block, size = [], 0
    for row in items.select("item_id", F.col("text").cast("binary").alias("text")).where("text is not null").toLocalIterator():
        if own := sorted(set(terms(bytes(row.text)))):
            block.append((row.item_id, own))
            size += len(own)
        if size >= most:
            yield block
            block, size = [], 0
    if block:
        yield block


def term_lists(docs: DataFrame, codes: dict[bytes, int]) -> DataFrame:
    """``doc_id``, number of terms ``n``, and parallel lists ``terms`` and ``counts`` of the coded terms in each text.

    Documents without terms are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codes)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code_of = shared.value.get
        for batch in batches:
            ids, sizes, held, counts = [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if found := terms(text.as_buffer().to_pybytes() if text.is_valid else b""):
                    own = np.fromiter(map(code_of, found, repeat(-1)), np.int32, len(found))
                    own, times = np.unique(own[own >= 0], return_counts=True)
                    ids.append(doc_id)
                    sizes.append(len(found))
                    held.append(own)
                    counts.append(times)
            ends = np.cumsum([0, *map(len, held)]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *x]).astype(np.int32)))
                     for x in (held, counts)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(build, "doc_id long, n long, terms array<int>, counts array<int>")


def best_of_lists(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``k`` best of ``size`` ones, all that reach ``least``, and their exact scores.

    Each of ``lists`` holds documents and the scores that a term adds to them, highest first. All
    documents that tie with the last place are returned.
    """
    low, met = np.zeros(size, np.int64), np.zeros(size, np.int32)
    at = [0] * len(lists)
    level = max(int(scores[0]) for _, scores in lists)
    while True:
        level //= 2
        rest = 0  # what the lists may add to a document that none of them has shown yet
        for i, (docs, scores) in enumerate(lists):
            if at[i] < len(docs):
                end = len(scores) - int(np.searchsorted(scores[::-1], level, "left"))
                part = docs[at[i] : end]
                low[part] += scores[at[i] : end]
                met[part] += 1
                at[i] = end
                rest += int(scores[end]) if end < len(scores) else 0
        bar = max(least, int(np.partition(low, -k)[-k]) if size > k else 0, 1)
        if rest == 0:
            found = np.flatnonzero(low >= bar)
            return found, low[found]
        high = low + np.minimum(rest, (len(lists) - met) * np.int64(level))
        found = np.flatnonzero(high >= bar)
        if rest < bar and (high[found] == low[found]).all():
            return found, low[found]


class Search:
    """Queries over blocks of documents, with the best documents found so far."""

    def __init__(self, queries: list[np.ndarray], weights: np.ndarray, docs: int, length: int, k: int, least: np.ndarray) -> None:
        self.queries, self.weights, self.docs, self.length, self.k = queries, weights, docs, length, k
        self.least = least.copy()
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]  # ids and scores

    def add(self, ids: np.ndarray, n: np.ndarray, sizes: np.ndarray, held: np.ndarray, counts: np.ndarray) -> None:
        """Search a block: ids and term numbers of documents, and the queried terms that they hold, one after the other."""
        times = counts.astype(np.int64)
        length = 50 + 50 * n * self.docs // self.length
        scores = self.weights[held] * (1_000_000_000 * times // (1000 * times + 20 * np.repeat(length, sizes)))
        order = np.lexsort((-scores, held))
        docs, scores = np.repeat(np.arange(len(ids)), sizes)[order], scores[order]
        starts = np.searchsorted(held[order], np.arange(len(self.weights) + 1))
        for i, query in enumerate(self.queries):
            lists = [(docs[a:b], scores[a:b]) for a, b in zip(starts[query].tolist(), starts[query + 1].tolist()) if a < b]
            if not lists:
                continue
            found, total = best_of_lists(lists, len(ids), self.k, int(self.least[i]))
            if len(found):
                all_ids, all_scores = np.append(self.best[i][0], ids[found]), np.append(self.best[i][1], total)
                top = np.lexsort((all_ids, -all_scores))[: self.k]
                self.best[i] = all_ids[top], all_scores[top]
                if len(top) == self.k:
                    self.least[i] = max(self.least[i], all_scores[top[-1]])


def search_lists(index: DataFrame, make: dict, k: int, least: np.ndarray) -> DataFrame:
    """The up to ``k`` best documents of each task for each query: ``query`` (its number), ``doc_id`` and ``score``."""
    shared = index.sparkSession.sparkContext.broadcast(make | {"k": k, "least": least})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, held, size = Search(**shared.value), [], 0

        def add() -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            sizes = table["terms"].combine_chunks().value_lengths().to_numpy()
            flat = [table[c].combine_chunks().flatten().to_numpy() for c in ("terms", "counts")]
            search.add(table["doc_id"].to_numpy(), table["n"].to_numpy(), sizes, *flat)
            held.clear()

        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= DOCS_AT_ONCE:
                add()
                size = 0
        if size:
            add()
        for i, (ids, scores) in enumerate(search.best):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), i, np.int32)), pa.array(ids), pa.array(scores)],
                                                 ["query", "doc_id", "score"])

    return index.mapInArrow(run, "query int, doc_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = BEST, terms_at_once: int = TERMS_AT_ONCE,
                   first_docs: int = FIRST_DOCS) -> DataFrame:
    """The ``k`` documents that fit each item's text best: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``docs`` has integer ids and ``text``, ``items`` has ``item_id`` and ``text``; whole texts count. A term
    adds more the rarer it is, the more often a document has it and the shorter the document. Equal
    scores go by ``doc_id``, null first. Null and termless texts find nothing and are never found. A
    repeated item is ranked again, a repeated document takes a place of its own.
    """
    spark = docs.sparkSession
    results = []
    for block in query_blocks(items, terms_at_once):
        codes: dict[bytes, int] = {}
        queries = [np.array([codes.setdefault(t, len(codes)) for t in own], np.int64) for _, own in block]
        index = stored(term_lists(docs, codes), "term-lists")
        n, length = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        held = np.zeros(len(codes), np.int64)  # documents that hold a term
        for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            held[row["term"]] = row["count"]
        weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(d) + 1))) for d in held], np.int64)
        make = {"queries": queries, "weights": weights, "docs": n, "length": max(length, 1)}
        least = np.zeros(len(queries), np.int64)
        if n > 2 * first_docs:
            some = index.where(F.pmod(F.xxhash64("doc_id"), F.lit(n // first_docs)) == 0)
            for row in _ranked(search_lists(some, make, k, least), k).where(F.col("rank") == k).toLocalIterator():
                least[row["query"]] = row["score"]
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)],
                                      f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        ranked = _ranked(search_lists(index, make, k, least), k).join(F.broadcast(names), "query")
        results.append(ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))
    if not results:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    found = results[0] if len(results) == 1 else stored(results[0], "ranked")
    for more in results[1:]:
        found = found.union(stored(more, "ranked"))
    return found


def item_documents(spark: SparkSession, root: str) -> DataFrame:
    """For each text of ``benchmark``, the documents of ``documents`` that fit it best."""
    return rank_documents(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"))
