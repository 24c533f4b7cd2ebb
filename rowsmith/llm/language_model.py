"""Score texts by how likely a log-bilinear language model finds them.

The model adds up the weighted vectors of the last words and compares the sum with the vector of each word
that may follow. Words are numbered by frequency and cut into classes of equal size: the model first
predicts the class of the next word, then the word within its class, so that exact probabilities cost two
short matrix products instead of one over all words. Both steps are learned by noise-contrastive
estimation: the model tells the true next word from noise words, which are drawn evenly.

Every task trains a copy on its own documents; the copies are averaged, weighted by how much each one
learned about a word, and training goes on from there with further documents. All training documents are
read once. The model's own words are the most frequent ones. All others share one place in it and are told
apart by their counts, which come from a join, so that no vocabulary is too large.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.components import stored
from rowsmith.llm.labelled import fold
from rowsmith.sources.tables import read_table

SIZE = 16  # numbers in a word's vector
LOOK_BACK = 4  # words before the predicted one that count
CLASSES = IN_CLASS = 128
OWN_WORDS = CLASSES * IN_CLASS  # places in the model; place 0 is for all other words
ROUNDS = 3  # parts of the documents, after each of which the copies are averaged
COPY_WORDS = 2_000_000  # that a copy learns from in a round, or more: copies cost as much to move as 4 MB of text
RATE = 0.15  # of learning
LEARNED_AT_ONCE = 16_384  # words from which weights are moved together
SCORED_AT_ONCE = 65_536  # words whose chances are worked out together
BLOCK = 1024  # rows of a matrix that stays in a processor's cache
COMMON_BYTES = 16 << 20  # size of the list of common words and their counts that every task holds
COUNTED_AT_ONCE = 500_000  # different words that a task counts before it passes them on
RARITY = 0.1  # added to each word's count
END = b""  # the word that ends each text
NOWHERE, HIGHEST = -1e4, 80.0  # score of a place without a word, and the highest one that counts

# Rows of the table of weights, whose last column holds what is added to a row's score.
START = OWN_WORDS  # the word before the first one
NEXT = slice(0, OWN_WORDS)  # of words to predict
LAST = slice(OWN_WORDS, 2 * OWN_WORDS + 1)  # of words to predict from
CLASS = slice(LAST.stop, LAST.stop + CLASSES)
PLACE = slice(CLASS.stop, CLASS.stop + LOOK_BACK)  # weights of the words before
COLUMNS = [f"v{i}" for i in range(SIZE + 1)]


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text between ASCII white space, A-Z in lower case, and the end."""
    return [*(text or b"").lower().split(), END]


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` for every word of ``docs``, ends included. Tasks count before anything is moved."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(words_of(text.as_py()))
                if len(counts) > COUNTED_AT_ONCE:
                    yield result()
                    counts.clear()
        yield result()

    return docs.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def common_words(counts: DataFrame, most_bytes: int = COMMON_BYTES) -> pa.Table:
    """The most frequent words, highest count first: all that reach a count which is as low as ``most_bytes`` allows."""
    step = F.floor(F.log2("n") * 8).cast("int")
    steps = counts.groupBy(step.alias("step")).agg(F.sum(F.length("word") + 8).alias("bytes")).collect()
    total, least = 0, math.inf
    for row in sorted(steps, reverse=True):
        total += row.bytes
        if total > most_bytes:
            break
        least = row.step
    found = counts.where(step >= least).toArrow() if steps and least < math.inf else pa.table({"word": pa.array([], pa.binary()), "n": pa.array([], pa.int64())})
    return found.sort_by([("n", "descending"), ("word", "ascending")])


@dataclass
class Vocabulary:
    """Counts of training words: those of the common ones at hand, all of them in the table ``counts``."""

    counts: DataFrame
    words: list[bytes]
    n: np.ndarray  # counts of ``words``
    tokens: int
    distinct: int

    @classmethod
    def of(cls, docs: DataFrame, most_bytes: int = COMMON_BYTES) -> Vocabulary:
        counts = stored(count_words(docs), "word-counts")
        tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        common = common_words(counts, most_bytes)
        return cls(counts, common["word"].to_pylist(), common["n"].to_numpy().astype(np.int64), tokens, distinct)

    @property
    def weight(self) -> float:
        """Sum of all counts with what is added to each, and to that of an unknown word."""
        return self.tokens + RARITY * (self.distinct + 1)

    @property
    def other_weight(self) -> float:
        """The same for the words without a place of their own in the model."""
        own = self.n[: OWN_WORDS - 1]
        return float(self.tokens - own.sum() + RARITY * (self.distinct - len(own) + 1))


def first_weights(vocabulary: Vocabulary, seed: int = 1) -> np.ndarray:
    """Weights of a model that knows how frequent each word is, and nothing else."""
    weights = np.zeros((PLACE.stop, SIZE + 1), np.float32)
    weights[LAST, :SIZE] = np.random.default_rng(seed).normal(0, 0.3, (OWN_WORDS + 1, SIZE))
    weights[PLACE, :SIZE] = 1 / np.arange(1, LOOK_BACK + 1)[:, None]
    share = np.zeros(OWN_WORDS)
    share[0] = vocabulary.other_weight
    own = vocabulary.n[: OWN_WORDS - 1]
    share[1 : len(own) + 1] = own + RARITY
    share = share.reshape(CLASSES, IN_CLASS)
    whole = share.sum(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        weights[NEXT, SIZE] = np.where(share > 0, np.log(share / whole[:, None]), NOWHERE).ravel()
        weights[CLASS, SIZE] = np.where(whole > 0, np.log(whole / whole.sum()), NOWHERE)
    return weights


def stream_of(texts: list[np.ndarray]) -> np.ndarray:
    """The places of the words of all texts, one after the other, with the start before each text."""
    gap = np.full(LOOK_BACK, START, np.int32)
    return np.concatenate([part for text in texts for part in (gap, text)]).astype(np.int32)


def predicted_from(weights: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of the words of ``part``, and for each word the sum from which it is predicted."""
    own = weights[LAST, :SIZE][part]
    total = np.zeros_like(own)
    for back, weight in enumerate(weights[PLACE, :SIZE], 1):
        total[back:] += own[:-back] * weight
    return own, total


def parts_of(stream: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Where to begin and the words, in parts that repeat the last words of the one before."""
    for first in range(LOOK_BACK, len(stream), size):
        yield first, stream[first - LOOK_BACK : first + size]


def by_class(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of real words in order of their classes, these classes, and where each class begins."""
    real = np.flatnonzero(words != START)
    classes = words[real] // IN_CLASS
    order = np.argsort(classes.astype(np.uint8), kind="stable")
    return real[order], classes[order], np.searchsorted(classes[order], np.arange(CLASSES + 1))


def with_ones(total: np.ndarray) -> np.ndarray:
    """``total`` with a last column of ones, which stand for what is added to a row's score."""
    return np.column_stack([total, np.ones(len(total), np.float32)])


def log_chances(weights: np.ndarray, stream: np.ndarray) -> np.ndarray:
    """Natural logarithm of each word's probability; 0 for starts."""
    found = np.zeros(len(stream))
    for first, part in parts_of(stream, SCORED_AT_ONCE):
        total, words = predicted_from(weights, part)[1][LOOK_BACK:], part[LOOK_BACK:]
        real, classes, edges = by_class(words)
        total, words = with_ones(total[real]), words[real] % IN_CLASS
        logs = np.concatenate([_log_share(total[i : i + BLOCK] @ weights[CLASS].T, classes[i : i + BLOCK]) for i in range(0, len(real), BLOCK)])
        for c in np.unique(classes):
            here, own = slice(edges[c], edges[c + 1]), slice(c * IN_CLASS, (c + 1) * IN_CLASS)
            logs[here] += _log_share(total[here] @ weights[own].T, words[here])
        found[first + real] = logs
    return found


def _log_share(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Logarithm of the chosen score's share in each row; ``scores`` is used up."""
    np.minimum(scores, HIGHEST, out=scores)
    own = scores[np.arange(len(chosen)), chosen]
    return own - np.log(np.exp(scores, out=scores).sum(axis=1))


class Learner:
    """A copy of the weights that learns from texts."""

    def __init__(self, weights: np.ndarray) -> None:
        self.weights, self.learned = weights.copy(), np.ones(len(weights), np.float32)

    def _move(self, rows: slice | np.ndarray, slope: np.ndarray) -> None:
        self.learned[rows] += np.einsum("ij,ij->i", slope, slope) / slope.shape[1]
        self.weights[rows, : slope.shape[1]] += slope * (RATE / np.sqrt(self.learned[rows]))[:, None]

    def _contrast(self, rows: slice, total: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """Tell the ``chosen`` one of ``rows`` from noise, for each sum in ``total``; returns the slopes of the sums.

        Every row is noise once per sum, so the odds of truth against noise are the probability itself.
        """
        own = self.weights[rows]
        slopes = total @ -own.T
        np.exp(slopes, out=slopes)
        slopes += 1
        np.divide(-1, slopes, out=slopes)
        slopes[np.arange(len(chosen)), chosen] += 1
        back = slopes @ own
        self._move(rows, slopes.T @ total)
        return back

    def learn(self, stream: np.ndarray) -> None:
        """Learn the words of ``stream``, a part at a time."""
        with np.errstate(over="ignore"):
            for _, part in parts_of(stream, LEARNED_AT_ONCE):
                self._learn(part)

    def _learn(self, part: np.ndarray) -> None:
        vectors, total = predicted_from(self.weights, part)
        real, classes, edges = by_class(part[LOOK_BACK:])
        real += LOOK_BACK
        sums, words = with_ones(total[real]), part[real] % IN_CLASS
        slopes = np.concatenate([self._contrast(CLASS, sums[i : i + BLOCK], classes[i : i + BLOCK]) for i in range(0, len(real), BLOCK)])
        for c in np.unique(classes):
            here = slice(edges[c], edges[c + 1])
            slopes[here] += self._contrast(slice(c * IN_CLASS, (c + 1) * IN_CLASS), sums[here], words[here])
        total[:] = 0
        total[real] = slopes[:, :SIZE]
        before = np.zeros_like(vectors)
        for back, weight in enumerate(self.weights[PLACE, :SIZE], 1):
            before[:-back] += total[back:] * weight
        self._move(PLACE, np.stack([np.einsum("ij,ij->j", vectors[:-back], total[back:]) for back in range(1, LOOK_BACK + 1)]) / len(part))
        order = np.argsort(part.astype(np.uint16), kind="stable")
        words = part[order]
        starts = np.flatnonzero(np.diff(words, prepend=-1))
        self._move(LAST.start + words[starts], np.add.reduceat(before[order], starts))


def train(docs: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> np.ndarray:
    """Weights of a model that has read every text of ``docs`` once."""
    weights = first_weights(vocabulary)
    part = F.pmod(F.xxhash64("text"), F.lit(rounds))
    copies = math.ceil(vocabulary.tokens / rounds / COPY_WORDS)
    context = docs.sparkSession.sparkContext
    codes = context.broadcast(vocabulary.words[: OWN_WORDS - 1])
    for turn in range(rounds):
        start = context.broadcast(weights)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            place = {word: i for i, word in enumerate(codes.value, 1)}.get
            learner, held, size = Learner(start.value), [], 0
            for batch in batches:
                for text in batch.column(0):
                    words = words_of(text.as_py())
                    held.append(np.fromiter(map(place, words, repeat(0)), np.int32, len(words)))
                    size += len(words) + LOOK_BACK
                    if size >= 8 * LEARNED_AT_ONCE:
                        learner.learn(stream_of(held))
                        held, size = [], 0
            if held:
                learner.learn(stream_of(held))
            rows = np.flatnonzero(learner.learned > 1)
            learned = learner.learned[rows].astype(np.float64) - 1
            moved = (learner.weights[rows] - start.value[rows]) * learned[:, None]
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(learned), *map(pa.array, moved.T)], ["row", "learned", *COLUMNS])

        schema = "row long, learned double, " + ", ".join(f"{c} double" for c in COLUMNS)
        learned = docs.where(part == turn).select(F.col("text").cast("binary")).coalesce(max(copies, 1)).mapInArrow(learn, schema)
        mean = learned.groupBy("row").agg(*((F.sum(c) / F.sum("learned")).alias(c) for c in COLUMNS)).toArrow()
        weights = weights.copy()
        weights[mean["row"].to_numpy()] += np.column_stack([mean[c].to_numpy() for c in COLUMNS]).astype(np.float32)
        start.unpersist()
    return weights


def score_texts(docs: DataFrame, vocabulary: Vocabulary, weights: np.ndarray) -> DataFrame:
    """Log10 probability of each whole text: ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Words count in lower case (A-Z), and so does the end of a text; ``n_known`` of them occur in the training
    texts. ``base_score`` comes from word counts alone, ``score`` from the model. A null text is an empty one.
    Repeated rows and null ids give a row each; other columns of ``docs`` play no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary.words, vocabulary.n, weights))
    weight, other_weight = vocabulary.weight, vocabulary.other_weight

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, counts, weights = shared.value
        code_of, rare = {word: i for i, word in enumerate(common)}.get, len(common)
        logs = np.append(np.log10(counts + RARITY), 0)  # those of rare words are added later
        own_words = min(rare, OWN_WORDS - 1)

        def result(ids: list, texts: list[np.ndarray], others: list[Counter]) -> pa.RecordBatch:
            sizes = np.array([len(text) for text in texts])
            starts = np.cumsum(sizes) - sizes
            codes = np.concatenate(texts)
            stream = stream_of([np.where(text < own_words, text + 1, 0) for text in texts])
            chances = log_chances(weights, stream)[stream != START] / math.log(10)
            own = np.where(codes < own_words, 0, logs[codes] - math.log10(other_weight))
            flat = pa.array([word for found in others for word in found], pa.binary()), pa.array([n for found in others for n in found.values()], pa.int64())
            ends = pa.array(np.cumsum([0, *map(len, others)]).astype(np.int32))
            columns = [sizes, np.add.reduceat(codes < rare, starts, dtype=np.int64), np.add.reduceat(logs[codes], starts) - sizes * math.log10(weight),
                       np.add.reduceat(chances + own, starts)]
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), *map(pa.array, columns), *(pa.ListArray.from_arrays(ends, x) for x in flat)],
                                              ["doc_id", "n_tokens", "n_known", "base_score", "score", "words", "times"])

        for batch in batches:
            ids, texts, others, size = [], [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_py())
                codes = np.fromiter(map(code_of, words, repeat(rare)), np.int32, len(words))
                ids.append(doc_id)
                texts.append(codes)
                others.append(Counter(words[i] for i in np.flatnonzero(codes == rare)))
                size += len(words)
                if size >= 8 * SCORED_AT_ONCE:
                    yield result(ids, texts, others)
                    ids, texts, others, size = [], [], [], 0
            if ids:
                yield result(ids, texts, others)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select(F.col("doc_id").cast("string"), F.col("text").cast("binary")).mapInArrow(
        score, "doc_id string, n_tokens long, n_known long, base_score double, score double, words array<binary>, times array<long>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = scored.select("row", F.explode(F.arrays_zip("words", "times")).alias("found")).select("row", "found.words", "found.times")
    known = vocabulary.counts.select(F.col("word").alias("words"), "n")
    count = F.coalesce("n", F.lit(0))
    added = rare.join(known, "words", "left").groupBy("row").agg(
        F.sum(F.when(count > 0, F.col("times")).otherwise(0)).alias("known"), F.sum(F.log10(count + RARITY) * F.col("times")).alias("log"))
    more = F.coalesce("log", F.lit(0.0))
    return scored.drop("words", "times").join(added, "row", "left").select(
        F.col("doc_id").cast(id_type).alias("doc_id"), "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How likely each text of ``documents`` is, by a model that learned from nine tenths of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    training = docs.where(fold("doc_id", 10) != 0)
    vocabulary = Vocabulary.of(training)
    scored = score_texts(docs, vocabulary, train(training, vocabulary))
    return scored.select("doc_id", (fold("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known",
                         F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score")
