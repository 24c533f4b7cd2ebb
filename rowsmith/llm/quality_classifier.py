"""Score text quality with a generalised additive model with pairwise interactions.

Each text gives a few numbers. Boosting goes through them in turn, again and again, and fits a shallow
tree to what the others leave unexplained; a tree over one binned number adds to that number's lookup
table. Pairs that explain most of the rest get tables of their own. A score is a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.labelled import FIT_ROWS, fold, labelled_sample
from rowsmith.sources.tables import read_table

FEATURES = ["log_words", "word_length", "distinct_words", "upper", "digits", "punctuation", "symbols", "spaces",
            "line_words", "distinct_lines", "capitalised", "stops"]
PUNCTUATION, SYMBOLS = ".,;:!?'\"()-", "#*$%&|<>{}[]\\/^~=+_@`"


def features(text: str) -> list[float]:
    """The numbers a text is judged by: sizes, and shares between 0 and 1. An empty text has zeros."""
    n, found = max(1, len(text)), text.split()
    words, lines = max(1, len(found)), [line for line in text.split("\n") if line.strip()]
    distinct = len(set(found))
    codes = np.bincount(np.frombuffer(text.encode("ascii", "ignore"), np.uint8), minlength=128)
    count = lambda signs: sum(codes[ord(c)] for c in signs)
    return [
        np.log1p(len(found)), len(text) / words, distinct / words**0.8, codes[65:91].sum() / n, codes[48:58].sum() / n,
        count(PUNCTUATION) / n, count(SYMBOLS) / n, codes[[9, 10, 13, 32]].sum() / n,
        np.log1p(words / max(1, len(lines))), len(set(lines)) / max(1, len(lines)),
        sum(map(str.istitle, found)) / words, sum(w[-1] in ".!?" for w in found) / words,
    ]


@dataclass
class AdditiveModel:
    """Bin edges of each number, and a table of scores for each number and each chosen pair."""

    start: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, rows[:, j], "right") for j, e in enumerate(self.edges)])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of features."""
        total = np.full(len(rows), self.start)
        if self.tables and len(rows):
            bins = self.bins(rows)
            for which, table in self.tables.items():
                total += table[tuple(bins[:, list(which)].T)]
        return 1 / (1 + np.exp(-total))


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int, least: float) -> np.ndarray:
    """Leaf values of a shallow tree over ordered bins, found from the bins' sums alone."""
    g, h = gradient.sum(), weight.sum()
    leaf = np.full(len(gradient), g / (h + 1))
    if depth and len(gradient) > 1:
        left_g, left_h = gradient.cumsum()[:-1], weight.cumsum()[:-1]
        gain = left_g**2 / (left_h + 1) + (g - left_g) ** 2 / (h - left_h + 1) - g**2 / (h + 1)
        gain[(left_h < least) | (h - left_h < least)] = 0
        if gain.max() > 1e-9:
            cut = int(gain.argmax()) + 1
            leaf[:cut] = _tree(gradient[:cut], weight[:cut], depth - 1, least)
            leaf[cut:] = _tree(gradient[cut:], weight[cut:], depth - 1, least)
    return leaf


def fit(rows: np.ndarray, labels: np.ndarray, rounds: int = 200, rate: float = 0.1, n_bins: int = 32, n_pairs: int = 6,
        least: float = 3.0) -> AdditiveModel:
    """Boost lookup tables over the columns of ``rows``, then over the pairs that explain most of the rest.

    Labels are 0 or 1. With no rows every text scores 0.5; with one kind of label, near that label.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if len(set(labels.tolist())) < 2:
        return model
    model.edges = [np.unique(np.quantile(c, np.linspace(0, 1, n_bins + 1)[1:-1])) for c in rows.T]
    bins, total = model.bins(rows), np.full(len(rows), model.start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for j in range(rows.shape[1]):
        model.tables[j,] = np.zeros(len(model.edges[j]) + 1)
    for _ in range(rounds):
        for j in range(rows.shape[1]):
            (g, h), size = slopes(), len(model.edges[j]) + 1
            step = rate * _tree(np.bincount(bins[:, j], g, size), np.bincount(bins[:, j], h, size), 2, least)
            model.tables[j,] += step
            total += step[bins[:, j]]

    def cells(a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple[int, int]]:
        (g, h), shape = slopes(), (len(model.edges[a]) + 1, len(model.edges[b]) + 1)
        flat = bins[:, a] * shape[1] + bins[:, b]
        return np.bincount(flat, g, shape[0] * shape[1]), np.bincount(flat, h, shape[0] * shape[1]), flat, shape

    gains = {}
    for a, b in combinations(range(rows.shape[1]), 2):
        g, h, *_ = cells(a, b)
        gains[a, b] = (g**2 / (h + least)).sum()
    for pair in sorted(gains, key=gains.get, reverse=True)[:n_pairs]:
        model.tables[pair] = np.zeros([len(model.edges[j]) + 1 for j in pair])
    for _ in range(rounds // 10):
        for pair in [p for p in model.tables if len(p) == 2]:
            g, h, flat, shape = cells(*pair)
            step = rate * g / (h + 4 * least)
            model.tables[pair] += step.reshape(shape)
            total += step[flat]
    return model


def fit_sample(sample: DataFrame) -> AdditiveModel:
    """Fit on rows of ``text`` and ``label``; only their numbers come to the driver, in a fixed order."""
    @F.pandas_udf("array<double>")
    def text_features(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t or "") for t in texts], dtype=object)

    got = sample.where("label is not null").select(text_features("text").alias("x"), "label").collect()
    got = sorted((tuple(r.x), r.label) for r in got)
    rows = np.array([x for x, _ in got], float).reshape(len(got), len(FEATURES))
    return fit(rows, np.array([y for _, y in got], float))


def score_quality(docs: DataFrame, model: AdditiveModel, into: str = "quality") -> DataFrame:
    """Add column ``into``: the chance, from 0 to 1, that a whole text is of good quality.

    Null and empty texts get the score of a text without words. A column already named ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = np.array([features(t or "") for t in texts], float).reshape(len(texts), len(FEATURES))
            yield pd.Series(shared.value.score(rows))

    return docs.withColumn(into, score.asNondeterministic()("text"))


def document_quality(spark: SparkSession, root: str, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Per document of ``documents``: quality learned from ``labels``, whose fold 0 of 5 is held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_sample(labelled_sample(docs, read_table(spark, root, "labels"), "quality", 5, 0, fit_rows))
    scored = score_quality(docs, model)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("quality").alias("score"),
                         (F.col("quality") >= 0.3).cast("int").alias("predicted"))
