"""The language model: exact counts, probabilities that add up, and better guesses than word counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from rowsmith.llm import language_model as lm

SCHEMA = "doc_id long, text string, row string, word string, n int"


def frame(spark, rows):
    return spark.createDataFrame([(*row, "x", "y", 1) for row in rows], SCHEMA).repartition(3)


def sentences(seed, count):
    """Texts in which each word tells much about the next."""
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        word, words = rng.randrange(60), []
        for _ in range(rng.randrange(60)):
            word = (word * 7 + rng.choice([1, 1, 1, 2])) % 60
            words.append(f"w{word}")
        texts.append(" ".join(words))
    return texts


def base(counts, text):
    tokens = [*(text or "").encode().lower().split(), b""]
    weight = counts.total() + 0.1 * (len(counts) + 1)
    return len(tokens), sum(t in counts for t in tokens), sum(math.log10((counts[t] + 0.1) / weight) for t in tokens)


@pytest.mark.parametrize("most_bytes", [200, 1 << 20])
def test_counts_are_exact_whatever_is_common(spark, most_bytes):
    texts = [*sentences(1, 40), None, "", " \t\n", "One one ONE ÉtÉ x", "a" * 3_000_000, "long " * 200_000]
    training = frame(spark, list(enumerate(texts)))
    vocabulary = lm.Vocabulary.of(training, most_bytes)
    counts = Counter(t for text in texts for t in [*(text or "").encode().lower().split(), b""])
    assert (vocabulary.tokens, vocabulary.distinct) == (counts.total(), len(counts))
    new = [*texts, "never seen these", "w1 w1 unseen unseen", None]
    docs = [(i % 40, text) for i, text in enumerate(new)] + [(None, "w1")]
    found = lm.score_texts(frame(spark, docs), vocabulary, lm.first_weights(vocabulary)).collect()
    key = lambda row: (row[0] is None, row[0] or 0, row[1], row[3])
    wanted = sorted(((doc_id, *base(counts, text)) for doc_id, text in docs), key=key)
    for row, want in zip(sorted(found, key=key), wanted, strict=True):
        assert tuple(row)[:3] == want[:3] and row.base_score == pytest.approx(want[3])
        assert row.score == pytest.approx(want[3], rel=1e-4)  # an untrained model knows the counts only


def test_chances_of_all_words_add_up_to_one(spark):
    vocabulary = lm.Vocabulary.of(frame(spark, list(enumerate(sentences(2, 50)))))
    weights = lm.train(vocabulary.counts.limit(0).selectExpr("string(word) text"), vocabulary)
    learner = lm.Learner(weights)
    learner.learn(lm.stream_of([np.arange(60, dtype=np.int32)] * 50))
    places = np.arange(len(vocabulary.words) + 1, dtype=np.int32)
    streams = [lm.log_chances(learner.weights, lm.stream_of([np.array([3, 5, place], np.int32)]))[-1] for place in places]
    assert np.exp(streams).sum() == pytest.approx(1, abs=1e-4)


def test_trained_model_beats_word_counts_on_new_texts(spark):
    training = frame(spark, list(enumerate(sentences(3, 3000))))
    vocabulary = lm.Vocabulary.of(training)
    scored = lm.score_texts(frame(spark, list(enumerate(sentences(4, 200)))), vocabulary, lm.train(training, vocabulary)).collect()
    assert sum(row.score for row in scored) > 0.9 * sum(row.base_score for row in scored)


def test_empty_tables(spark):
    nothing = frame(spark, [(1, "a")]).limit(0)
    vocabulary = lm.Vocabulary.of(nothing)
    weights = lm.train(nothing, vocabulary)
    assert lm.score_texts(nothing, vocabulary, weights).collect() == []
    (row,) = lm.score_texts(frame(spark, [(1, "a")]), vocabulary, weights).collect()
    assert (row.n_tokens, row.n_known) == (2, 0) and row.base_score == pytest.approx(0) and row.score == pytest.approx(0)
