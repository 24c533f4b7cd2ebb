"""Find toxic passages and score documents by them.

Training compares token counts of toxic and other labelled documents. Words and their beginnings count
as tokens, since languages with many endings rarely repeat a whole word; a word has the score of its
longest known beginning. Log-odds with a Dirichlet prior,
the corpus's own token frequencies, keep rare tokens from looking telling. A document is then a
sequence of token scores, slightly negative for tokens that tell nothing. One linear scan finds all
its maximal scoring segments. The scores are log-likelihood ratios, so the best score of unrelated text
follows an extreme-value law: n tokens hold a segment of score s with chance 1 - exp(-K * n * exp(-s)).
Nearly all other texts hold no scoring segment, which puts K at one over their usual length. Segments for
which the chance is small are passages. A document's score is the chance that it is toxic, given how
unlikely its segments are together in unrelated text and how common toxic texts are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.labelled import FIT_ROWS, fold, labelled_sample
from rowsmith.sources.tables import read_table

TOKEN = re.compile(r"\w+")
MODEL_TOKENS = 50_000  # tokens a model keeps, the most significant first
PRIOR_TOKENS = 1_000.0  # weight of the prior, in tokens
LEAST_Z = 4.0  # standard errors by which a token's log-odds must differ from zero
SHORTEST_STEM, LONGEST_STEM = 5, 9  # characters of the word beginnings that count as tokens
REMEMBERED = 300_000  # words whose scores a worker keeps
DRIFT = -0.5  # score of a token that tells nothing; negative, so that segments end
PASSAGE_CHANCE = 0.05  # a segment is a passage if unrelated text holds such a one less often


@dataclass
class ToxicityModel:
    """Log-odds of telling tokens, usual tokens in a text, and share of toxic texts."""

    odds: dict[str, float]
    length: float = 1.0
    share: float = 0.0

    def chance(self, scores: list[float], n: int) -> float:
        """Chance that unrelated text of ``n`` tokens holds segments with these scores."""
        above = [x for x in (s - np.log(n / self.length) for s in scores) if x > 0]
        total, term, tail = sum(above), 1.0, 0.0
        for k in range(1, len(above) + 1):  # the sum of k such excesses follows a gamma law
            tail += term
            term *= total / k
        return min(1.0, np.exp(-total) * tail) if above else 1.0

    def toxic(self, chance: float) -> float:
        """Chance that a text is toxic whose segments have ``chance`` in unrelated text."""
        if chance >= np.exp(-1):
            return self.share
        odds = self.share / (1 - self.share) / (-np.e * chance * np.log(max(chance, 1e-300)) + 1e-300)
        return float(odds / (1 + odds))


def fit(sample: DataFrame) -> ToxicityModel:
    """Scores of telling tokens from rows of ``text`` and ``label`` (1: toxic).

    A token counts once per text and identical texts count once, so repeats do not pose as evidence. The
    model keeps the ``MODEL_TOKENS`` most telling tokens; a text is scored by all of its words. Without labelled rows of both kinds the model is empty.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}_]+"), F.lit(0)))
    stems = [F.transform(words, lambda w, k=k: F.substring(w, 1, k)) for k in range(SHORTEST_STEM, LONGEST_STEM + 1)]
    tokens = F.explode(F.array_distinct(F.concat(F.array(F.lit("")), words, *stems)))  # the empty token counts texts
    counts = (
        sample.where("label is not null").distinct().select("label", tokens.alias("token")).groupBy("token")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other"))
    )
    texts = F.col("token") == ""
    total = counts.agg(*(F.coalesce(F.sum(F.when(t, F.col(c))), F.lit(0)) for t in (~texts, texts) for c in ("toxic", "other"))).first()
    if not all(total):
        return ToxicityModel({})
    prior = (F.col("toxic") + F.col("other")) * (PRIOR_TOKENS / (total[0] + total[1]))
    toxic, other = F.col("toxic") + prior, F.col("other") + prior
    odds = F.log(toxic / (total[0] + PRIOR_TOKENS - toxic)) - F.log(other / (total[1] + PRIOR_TOKENS - other))
    scored = counts.where(~texts).select("token", odds.alias("odds"), (odds / F.sqrt(1 / toxic + 1 / other)).alias("z"),
                           (F.col("toxic") + F.col("other")).alias("n"))
    # The prior keeps the deviation of tokens that only one kind of text has high; many such texts count too.
    kept = scored.where((F.abs("z") >= LEAST_Z) | ((F.abs("odds") >= LEAST_Z) & (F.col("n") >= 10)))
    kept = kept.orderBy(F.abs("odds").desc(), F.col("n").desc(), "token").limit(MODEL_TOKENS).collect()
    return ToxicityModel({r.token: r.odds for r in kept}, total[1] / total[3], total[2] / (total[2] + total[3]))


def segments(scores: np.ndarray, places: np.ndarray, drift: float = DRIFT) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, score) of a sequence, in one pass.

    The sequence has ``scores`` at ``places`` and ``drift`` everywhere else. A segment is maximal if
    no part of it and nothing around it scores higher; segments do not overlap.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, sum up to the last, link
    total, at = 0.0, -1
    for place, score in zip(places.tolist(), scores.tolist()):
        total += drift * (place - at - 1)
        at = place
        before, total = total, total + score
        if score <= 0:
            continue
        first, left, j = place, before, len(found) - 1
        while True:
            # Look for the last segment that starts from a lower sum; join it if the sum has since risen.
            # Each segment links to the last one before it that starts lower, so no other is looked at.
            while j >= 0 and found[j][2] >= left:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                break
            first, left, link = found[j][0], found[j][2], found[j][4]
            del found[j:]
            j = link
        found.append((first, place, left, total, j))
    return [(first, last, right - left) for first, last, left, right, _ in found]


class WordScores(dict):
    """Scores of words under a model of tokens; 0 for a word that tells nothing."""

    def __init__(self, model: ToxicityModel) -> None:
        self.model, self.odds = model, model.odds

    def __missing__(self, word: str) -> float:
        low = word.lower()
        stems = (low[:k] for k in (len(low), *range(min(len(low), LONGEST_STEM), SHORTEST_STEM - 1, -1)))
        score = next((self.odds[t] for t in stems if t in self.odds), 0.0)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = score
        return score


def judge(text: str, known: WordScores) -> tuple[float, list[dict]]:
    """Score of a text between 0 and 1, and its toxic passages as character offsets with scores."""
    scores = np.array([known[w] for w in TOKEN.findall(text)])
    places = np.flatnonzero(scores)
    if not (scores > 0).any():
        return 0.0, []
    spans = [m.span() for m in TOKEN.finditer(text)]
    parts = segments(scores[places], places)
    model = known.model
    passages = [{"start": spans[a][0], "end": spans[b][1], "score": s}
                for a, b, s in parts if model.chance([s], len(scores)) < PASSAGE_CHANCE]
    return model.toxic(model.chance([s for *_, s in parts], len(scores))), passages


def score_toxicity(docs: DataFrame, model: ToxicityModel, into: str = "toxicity") -> DataFrame:
    """Add struct ``into``: ``score`` (0 to 1) and ``passages`` of each whole text.

    Null, empty and wordless texts score 0. A column already named ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, passages array<struct<start int, end int, score double>>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = WordScores(shared.value)
        for texts in batches:
            yield pd.DataFrame([judge(t or "", known) for t in texts], columns=["score", "passages"])

    return docs.withColumn(into, score.asNondeterministic()("text"))


def document_toxicity(spark: SparkSession, root: str, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Per document of ``documents``: toxicity learned from ``labels``, whose fold 2 of 4 is held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit(labelled_sample(docs, read_table(spark, root, "labels"), "toxic", 4, 2, fit_rows))
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id",
        (fold("doc_id", 4) == 2).alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= 0.3).cast("int").alias("predicted"),
        F.size("toxicity.passages").alias("n_passages"),
    )
