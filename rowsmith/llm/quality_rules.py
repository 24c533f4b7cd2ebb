"""Keep or reject documents by an ordered list of threshold rules learned from labelled statistics.

Sequential covering learns the list: grow a rule by adding the threshold that best separates rejected
from kept texts, prune it on texts set aside, take the texts it covers out, and go on. The result is one
conditional expression over columns that Spark computes itself.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.labelled import FIT_ROWS, labelled_sample
from rowsmith.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
SPACE_SIGNS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
LEAST_PRECISION = 0.95  # share of texts set aside that a rule must reject rightly
MOST_RULES = 8
SHARES = ["log_words", "word_length", "symbols", "dup_lines", "repeat_words", "upper", "stops"]


def _let(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur at least twice in ``words``.

    Windows are compared by 64-bit hashes. Only texts that have a repeated hash are sorted: equal
    windows then stand side by side, and the union of their places is counted.
    """
    hashes = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
                     F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))

    def places(rows: Column) -> Column:
        same = lambda x, i: (F.get(rows, i + 1)["h"] == x["h"]) | (F.get(rows, i - 1)["h"] == x["h"])
        return F.sort_array(F.transform(F.filter(rows, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["i"]))

    def union(at: Column) -> Column:
        new = F.transform(at, lambda p, i: F.coalesce(F.least(F.lit(3), p - F.get(at, i - 1)), F.lit(3)))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    def count(h: Column) -> Column:
        rows = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_let(_let(rows, places), union))

    return _let(hashes, count).cast("long")


def add_statistics(docs: DataFrame, text: str = "text", into: str = "stats") -> DataFrame:
    """Add struct ``into``: exact counts of each whole text, and the shares that rules use.

    Words are runs of anything but ASCII white space. Null texts count as empty and have zeros. A column
    already named ``into`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    # A one-row generator keeps the optimizer from splitting the text again for every use.
    split = docs.select(*(c for c in docs.columns if c.lower() not in (into.lower(), "_words")),
                        F.explode(F.array(F.filter(F.split(body, SPACES), lambda w: w != ""))).alias("_words"))
    without = lambda signs: F.length(F.translate(body, signs, ""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = split.withColumn(into, F.explode(F.array(F.struct(
        F.size("_words").cast("long").alias("n_words"),
        without(SPACE_SIGNS).cast("long").alias("word_chars"),
        (F.length(body) - without(SYMBOLS)).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).alias("n_repeat_words"),
        F.size(F.split(body, "\n")).cast("long").alias("n_lines"),
        (F.length(body) - without("ABCDEFGHIJKLMNOPQRSTUVWXYZ")).cast("long").alias("n_upper"),
        (F.length(body) - without(".!?")).cast("long").alias("n_stops"),
    )))).drop("_words")
    s, words = F.col(into), F.greatest(F.col(f"{into}.n_words"), F.lit(1))
    shares = {
        "log_words": F.log1p(s["n_words"]), "word_length": s["word_chars"] / words, "symbols": s["n_symbols"] / words,
        "dup_lines": s["n_dup_lines"] / s["n_lines"], "repeat_words": s["n_repeat_words"] / words,
        "upper": s["n_upper"] / words, "stops": s["n_stops"] / words,
    }
    return counts.withColumn(into, reduce(lambda out, name: out.withField(name, shares[name]), SHARES, s))


Rule = list[tuple[int, bool, float]]  # (number of the share, whether it must be above, threshold)


def _covers(rule: Rule, rows: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([rows[:, j] > t if above else rows[:, j] <= t for j, above, t in rule] or [np.ones(len(rows), bool)])


def _precision(rule: Rule, rows: np.ndarray, bad: np.ndarray) -> float:
    covered = _covers(rule, rows)
    return (bad[covered].sum() + 1) / (covered.sum() + 2)


def learn(rows: np.ndarray, bad: np.ndarray) -> list[Rule]:
    """Ordered rules that cover rows with ``bad``. Every third row is set aside for pruning."""
    aside = np.arange(len(rows)) % 3 == 2
    rules: list[Rule] = []
    while len(rules) < MOST_RULES:
        grow, wrong = rows[~aside], bad[~aside]
        rule: Rule = []
        while len(rule) < 4 and wrong.any() and not wrong.all():
            best = (0.0, None)
            before = np.log(wrong.mean())
            for j in range(rows.shape[1]):
                for t in np.unique(np.quantile(grow[:, j], np.linspace(0, 1, 65))):
                    for above in (True, False):
                        covered = grow[:, j] > t if above else grow[:, j] <= t
                        hits = wrong[covered].sum()
                        gain = hits * (np.log(hits / covered.sum()) - before) if hits else 0.0
                        if gain > best[0] + 1e-9:
                            best = (gain, (j, above, float(t)))
            if best[1] is None:
                break
            rule.append(best[1])
            kept = _covers([best[1]], grow)
            grow, wrong = grow[kept], wrong[kept]
        while len(rule) > 1 and _precision(rule[:-1], rows[aside], bad[aside]) >= _precision(rule, rows[aside], bad[aside]):
            rule.pop()
        held = _covers(rule, rows[aside])
        if not rule or held.sum() < 5 or bad[aside][held].mean() < LEAST_PRECISION:
            break
        rules.append(rule)
        left = ~_covers(rule, rows)
        rows, bad, aside = rows[left], bad[left], aside[left]
    return rules


def keeps(rules: list[Rule], stats: str = "stats") -> Column:
    """The rules as one conditional expression: false from the first rule that covers a row, else true."""
    verdict = F.when(F.lit(False), F.lit(True))
    for rule in rules:
        tests = [(F.col(f"{stats}.{SHARES[j]}") > t) if above else (F.col(f"{stats}.{SHARES[j]}") <= t) for j, above, t in rule]
        verdict = verdict.when(reduce(lambda a, b: a & b, tests), F.lit(False))
    return verdict.otherwise(F.lit(True))


def fit(sample: DataFrame) -> list[Rule]:
    """Rules from rows of ``text`` and ``label`` (1: good); only their numbers come to the driver."""
    got = add_statistics(sample.where("label is not null")).select("label", *(f"stats.{s}" for s in SHARES)).collect()
    got = sorted(tuple(r) for r in got)
    got = [got[i] for i in np.random.default_rng(0).permutation(len(got))]
    return learn(np.array([r[1:] for r in got], float).reshape(len(got), len(SHARES)), np.array([r[0] == 0 for r in got], bool))


def document_rules(spark: SparkSession, root: str, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Per document of ``documents``: its counts, whether fixed limits fail it, and whether it is kept."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    rules = fit(labelled_sample(docs, read_table(spark, root, "labels"), "quality", 5, 0, fit_rows))
    counted = add_statistics(docs)
    failed = (F.col("stats.n_words") < 50) | (100 * F.col("stats.n_repeat_words") > 50 * F.col("stats.n_words"))
    return counted.select(
        "doc_id", *(f"stats.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        failed.alias("base_failed"), (~failed & keeps(rules)).alias("kept"))
