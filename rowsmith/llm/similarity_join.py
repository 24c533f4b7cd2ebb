"""Find documents that share most of their word n-grams, by a chosen-path join.

Each distinct text is a set of hashed n-grams. A run puts every set into the bucket of one n-gram,
sampled so that similar sets mostly choose the same. Buckets that are too large are split again by a
further sampled n-gram, and so on; in small buckets all sets are compared. A pair can miss each other
in one run, so runs repeat with other samples until the wanted recall; sets whose buckets split often
take part in more runs, since each split may part a pair. Groups of near copies that no
sample splits are dealt into parts, and every two parts are compared in a task of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.components import Scratch, components, free_names, stored
from rowsmith.sources.tables import read_table

WORDS = 5  # in an n-gram
SIMILARITY = 0.8  # Jaccard similarity of a link, at least
RECALL = 0.99  # chance that a link of just that similarity is found, at least
DEPTH = 5  # n-grams on a path
USUAL_DEPTH = 2  # n-grams after which most buckets are small; sets that need more take part in more runs
LARGEST = 500  # sets that are compared with each other in one bucket
SKETCH = 64  # n-grams kept of each set, to skip comparisons of unlike sets
SLACK = 0.25  # how far below the similarity a sketch may lie (five standard errors)

EDGES = np.arange(SKETCH, dtype=np.uint64) * np.uint64(2**64 // SKETCH)  # ranges of hashes in a sketch
MIX = np.uint64(0xBF58476D1CE4E5B9)


def runs_for(recall: float, similarity: float, depth: int) -> int:
    """Runs needed to find a pair with chance ``recall`` if its buckets are named by ``depth`` n-grams.

    Two sets choose the same n-gram with a chance of their ``similarity``.
    """
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - similarity**depth)))


def _mixed(values: np.ndarray, seed: int | np.uint64) -> np.ndarray:
    x = (values ^ np.uint64(seed)) * MIX
    x ^= x >> np.uint64(31)
    return x * MIX


def ngrams(text: str, words: int = WORDS) -> np.ndarray:
    """Distinct hashed n-grams of a text's words, without regard to case; all words if there are fewer."""
    found = text.lower().split()
    if not found:
        return np.empty(0, np.uint64)
    codes = pd.util.hash_array(np.array(found, dtype=object), categorize=False)
    size = min(words, len(found))
    total = np.zeros(len(codes) - size + 1, np.uint64)
    for i in range(size):
        total = _mixed(total + codes[i : i + len(total)], i + 1)
    return np.unique(total)


def paths(grams: np.ndarray, runs: range) -> list[int]:
    """For each run the keys of a path: each names the n-grams chosen so far. Equal sets have equal paths.

    A run puts all n-grams into an order of its own and chooses the first ones of the set.
    """
    keys = []
    for run in runs:
        order = _mixed(grams, run + 1)
        chosen = np.sort(np.partition(order, DEPTH)[:DEPTH] if len(order) > DEPTH else order)
        chosen = np.pad(chosen, (0, DEPTH - len(chosen)), "edge")
        keys.append(_mixed(np.bitwise_xor.accumulate(_mixed(chosen + np.arange(DEPTH, dtype=np.uint64), 11)), run + 1))
    return np.concatenate(keys).view(np.int64).tolist()


def sketch(grams: np.ndarray) -> bytes:
    """Lowest n-gram in each of equal ranges of hashes, cut to 32 bits; 0 where a range has none."""
    first = np.append(np.searchsorted(grams, EDGES), len(grams))
    lowest = grams[np.minimum(first[:-1], len(grams) - 1)]
    return np.where(first[:-1] < first[1:], (lowest >> np.uint64(16)) & np.uint64(0xFFFFFFFF), 0).astype(np.uint32).tobytes()


SET = "set_key long, grams binary, sketch binary, paths array<long>"


def _sets(docs: DataFrame, words: int, runs: int) -> DataFrame:
    """``docs`` with a struct ``_set`` for each text; its fields are null if the text has no words."""

    @F.pandas_udf(SET)
    def build(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                grams = ngrams(text or "", words)
                if len(grams):
                    key = _mixed(np.array([np.bitwise_xor.reduce(_mixed(grams, 3)) ^ np.uint64(len(grams))]), 5).view(np.int64)[0]
                    rows.append((key, (grams >> np.uint64(32)).astype(np.uint32).tobytes(), sketch(grams), paths(grams, range(runs))))
                else:
                    rows.append((None, None, None, None))
            yield pd.DataFrame(rows, columns=["set_key", "grams", "sketch", "paths"]).astype({"set_key": "Int64"})

    return docs.withColumn("_set", build.asNondeterministic()("text"))


def compare(keys: np.ndarray, parts: np.ndarray, inside: np.ndarray, earlier: np.ndarray, grams: list[bytes],
            sketches: list[bytes], similarity: float) -> list[tuple[int, int, int]]:
    """For each set of a bucket that has links: its key, that of a set in its group, and its number of links.

    Every pair is compared, except those that met in one of their ``earlier`` buckets, and those of one
    part that isn't compared ``inside`` here. Chains of links make a group; all its sets name the same one.
    """
    group, links, codes = np.arange(len(keys)), np.zeros(len(keys), np.int64), None
    table = np.frombuffer(b"".join(sketches), np.uint32).reshape(len(keys), SKETCH)
    sizes = np.array([len(g) // 4 for g in grams])
    for i in range(len(keys) - 1):
        others = np.arange(i + 1, len(keys)) if inside[i] else np.flatnonzero(parts[i + 1 :] != parts[i]) + i + 1
        others = others[np.minimum(sizes[others], sizes[i]) >= similarity * np.maximum(sizes[others], sizes[i])]
        others = others[(table[others] == table[i]).mean(axis=1) >= similarity - SLACK]
        others = others[~(earlier[others] == earlier[i]).any(axis=1)]
        if not len(others):
            continue
        if codes is None:  # number the n-grams of the bucket, so that a table tells which ones a set has
            names, numbers = np.unique(np.frombuffer(b"".join(grams), np.uint32), return_inverse=True)
            codes, has = np.split(numbers, np.cumsum(sizes)[:-1]), np.zeros(len(names), bool)
        has[codes[i]] = True
        found = has[np.concatenate([codes[j] for j in others])]
        has[codes[i]] = False
        both = np.add.reduceat(found, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
        linked = others[both >= similarity * (sizes[others] + sizes[i] - both)]
        if len(linked):
            links[linked] += 1
            links[i] += len(linked)
            group[np.isin(group, group[linked])] = group[i]
    return [(int(keys[i]), int(keys[group[i]]), int(links[i])) for i in np.flatnonzero(links)]


def _compare_buckets(members: DataFrame, similarity: float) -> DataFrame:
    """Linked sets in each ``bucket`` of ``members``, whose rows come sorted by bucket."""
    columns = ("bucket", "set_key", "part", "inside", "earlier", "grams", "sketch")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, bucket = [], None

        def result() -> pa.RecordBatch:
            found = []
            if len(held) > 1:
                *numbers, grams, sketches = zip(*held)
                found = compare(*map(np.array, numbers), grams, sketches, similarity)
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in range(3)], ["a", "b", "n"])

        for batch in batches:
            for name, *row in zip(*(batch.column(c).to_pylist() for c in columns)):
                if name != bucket:
                    if len(held) > 1:
                        yield result()
                    held, bucket = [], name
                held.append(row)
        yield result()

    return members.mapInArrow(links, "a long, b long, n long")


def _buckets(sets: DataFrame, runs: range, largest: int, scratch: Scratch) -> tuple[DataFrame, DataFrame | None]:
    """``set_key``, ``run``, ``bucket`` and its ``count`` for sets that have company in a run.

    ``sets`` has the ``paths`` of each set, one after the other. Only buckets of whole paths hold more than
    ``largest`` sets. Also returns the sets, repeated, that the usual depth leaves in too large a bucket.
    """
    run = F.explode(F.sequence(F.lit(runs.start), F.lit(runs.stop - 1))).alias("run")
    path = F.slice("paths", (F.col("run") - runs.start) * DEPTH + 1, DEPTH).alias("path")
    left, found, deep = sets.select("set_key", "paths", run).select("set_key", "run", path), None, None
    for level in range(DEPTH):
        left = left.withColumn("bucket", F.get("path", F.lit(level)))
        sizes = left.groupBy("bucket").count().where("count > 1")
        left = scratch.store(left.join(sizes, "bucket"))  # a set alone in its bucket has nothing to meet there
        done = left.where((F.col("count") <= largest) | F.lit(level == DEPTH - 1)).select("set_key", "run", "bucket", "count")
        found = found.union(done) if found else done
        left = left.where(F.col("count") > largest).drop("count")
        if left.isEmpty():
            break
        if level == USUAL_DEPTH - 1:
            deep = left.select("set_key")
    return found, deep


def _with_earlier(buckets: DataFrame, runs: int) -> DataFrame:
    """``buckets`` with the buckets that each set had in ``earlier`` runs, in order.

    The set's own key stands for a run without company, so that no two sets share it.
    """
    homes = [F.max(F.when(F.col("run") == run, F.struct("bucket", "count"))).alias(f"run{run}") for run in range(runs)]
    sets = buckets.groupBy("set_key").agg(*homes).select("set_key", F.array(*(f"run{run}" for run in range(runs))).alias("homes"))
    names = F.transform("homes", lambda home: F.coalesce(home["bucket"], F.col("set_key")))
    placed = sets.select("set_key", names.alias("names"), F.posexplode("homes").alias("run", "home")).where("home is not null")
    return placed.select("set_key", "home.*", F.slice("names", F.lit(1), F.col("run")).alias("earlier"))


def _dealt(buckets: DataFrame, largest: int) -> DataFrame:
    """``buckets`` with those of over ``largest`` sets dealt into parts, and a bucket for every two parts.

    Each set has a ``part``; its pairs within that part are compared where ``inside`` is true, which is in
    one bucket only.
    """
    parts = F.when(F.col("count") > largest, F.ceil(F.col("count") / (largest / 2))).otherwise(1)
    dealt = buckets.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("set_key", "bucket"), "parts"))
    # At least three parts, so that a part and the next one meet in a bucket that no other such two share.
    others = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(1), F.col("parts") - 1))
    dealt = dealt.withColumn("step", F.explode(others)).withColumn("other", F.pmod(F.col("part") + F.col("step"), "parts"))
    bucket = F.when(F.col("parts") == 1, F.col("bucket")).otherwise(
        F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")))
    return dealt.withColumns({"bucket": bucket, "inside": F.col("step") <= 1}).drop("count", "parts", "step", "other")


def similar_classes(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY, recall: float = RECALL,
                    largest: int = LARGEST) -> DataFrame:
    """``doc_id``, ``text_key``, ``class_key``, ``class_id`` and ``n_links`` of every row of ``docs``.

    Texts with equal n-gram sets, and those linked by a chain of pairs with at least ``similarity``, are
    one class: ``class_key`` tells classes apart, ``class_id`` is the lowest ``doc_id`` in one. ``n_links``
    counts the different n-gram sets that are similar to the row's own. Texts without words, null ones too, have a null ``class_key`` and no
    links. ``text_key`` is the hashed text, so that rows which share an id stay apart.
    """
    # A pair can be missed by the usual runs, or by those for large buckets: both together as often as ``recall`` allows.
    runs, most_runs = (runs_for(1 - share * (1 - recall), similarity, depth) for share, depth in ((0.7, USUAL_DEPTH), (0.3, DEPTH)))
    rows = _sets(docs.select("doc_id", "text"), words, max(runs, most_runs))
    usual, more = F.slice("_set.paths", 1, runs * DEPTH).alias("paths"), F.slice("_set.paths", runs * DEPTH + 1, most_runs * DEPTH).alias("more_paths")
    rows = stored(rows.select("doc_id", F.xxhash64("text").alias("text_key"), F.monotonically_increasing_id().alias("row"),
                              "_set.set_key", "_set.grams", "_set.sketch", usual, more), "sets")
    firsts = rows.where("set_key is not null").groupBy("set_key").agg(F.min("row").alias("row"), F.min("doc_id").alias("low_id"))
    levels, meetings = Scratch(docs.sparkSession, "levels"), Scratch(docs.sparkSession, "meetings")
    buckets, deep = _buckets(rows.select("row", "paths").join(firsts, "row").select("set_key", "paths"), range(runs), largest, levels)
    if deep and most_runs > runs:
        often = levels.store(rows.select("row", F.col("more_paths").alias("paths")).join(firsts.join(deep, "set_key", "left_semi"), "row")
                             .select("set_key", "paths"))
        buckets = buckets.union(_buckets(often, range(runs, most_runs), largest, levels)[0])
        runs = most_runs
    buckets = _with_earlier(buckets, runs)
    placed = _dealt(meetings.store(buckets.join(firsts.select("set_key", "row"), "set_key")), largest)
    levels.drop()
    # Only sets with company are moved on. They grow with the documents, so this is a merge join at any size.
    members = rows.select("row", "grams", "sketch").join(placed.hint("merge"), "row")
    links = _compare_buckets(members.repartition("bucket").sortWithinPartitions("bucket", "set_key"), similarity)
    links = stored(links, "links")
    meetings.drop()
    counts = links.groupBy(F.col("a").alias("set_key")).agg(F.sum("n").alias("n_links"))
    joined = firsts.join(counts, "set_key", "left").join(components(links.select("a", "b")).withColumnRenamed("node", "set_key"), "set_key", "left")
    joined = joined.withColumn("class_key", F.coalesce("component", "set_key"))
    names = joined.groupBy("class_key").agg(F.min("low_id").alias("class_id"))
    classes = joined.join(names, "class_key").select("set_key", "class_key", "class_id", "n_links")
    return rows.select("doc_id", "text_key", "set_key").join(classes, "set_key", "left") \
        .select("doc_id", "text_key", "class_key", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))


def drop_similar(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each class of similar texts, the one with the lowest ``doc_id``.

    Rows without words stay, but a repeated row of them stays once. Columns stay the same.
    """
    rows = similar_classes(docs, **options)
    group = F.coalesce("class_key", F.xxhash64("doc_id", "text_key"))
    kept = rows.groupBy(group.alias("group")).agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
    # Keys without nulls, so that the join and the removal of repeated rows share one shuffle.
    id_key = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(""))
    keys = free_names(docs, "id_key", "text_key")
    kept = kept.select(id_key("first.doc_id").alias(keys[0]), F.col("first.text_key").alias(keys[1]))
    keyed = docs.withColumns({keys[0]: id_key("doc_id"), keys[1]: F.xxhash64("text")})
    return keyed.join(kept, keys, "left_semi").dropDuplicates(keys).select(*docs.columns)


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Per document of ``documents``: the class of near copies it belongs to (itself if alone), and its links."""
    found = similar_classes(read_table(spark, root, "documents"))
    return found.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), "n_links")
