"""Ranked search against scores worked out for every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from rowsmith.llm.ranked_search import rank_documents

DOCS = "doc_id long, text string, query int, rank string"
ITEMS = "item_id string, text string, doc_id string"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(docs, items, k):
    """(item_id, rank, doc_id, score) of every result."""
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    held = [(doc_id, own) for doc_id, own in held if own]
    total = sum(own.total() for _, own in held)
    found = []
    for item, text in items:
        weights = {t: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * sum(t in own for _, own in held) + 1))) for t in set(terms(text))}
        scores = []
        for doc_id, own in held:
            m = 50 + 50 * own.total() * len(held) // total
            scores.append((-sum(w * (1_000_000_000 * own[t] // (1000 * own[t] + 20 * m)) for t, w in weights.items()), doc_id is not None, doc_id or 0, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return sorted(found, key=repr)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["Straße", "日本", "É", "x9"]
    text = lambda n: " ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, text(rng.choice([1, 5, 30, 200]))) for i in range(600)]
    docs += [(i + 1000, docs[7][1]) for i in range(30)] + [(5, docs[5][1]), (None, docs[7][1]), (2000, None), (2001, " .-! "), (2002, "w1 " * 50_000)]
    items = [(f"q{i}", text(rng.choice([1, 3, 12]))) for i in range(25)]
    return docs, items + [("none", None), ("blank", "?!"), ("unknown", "nowhere"), (None, "W1 É"), ("q0", items[0][1])]


@pytest.mark.parametrize("options", [{}, {"k": 3, "first_docs": 50}, {"k": 700}, {"k": 10, "terms_at_once": 20}])
def test_results_equal_scores_of_all_documents(spark, tables, options):
    docs, items = tables
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], DOCS).repartition(5)
    found = rank_documents(frame, spark.createDataFrame([(*i, "y") for i in items], ITEMS), **options)
    assert sorted(map(tuple, found.collect()), key=repr) == expected(docs, items, options.get("k", 50))


def test_empty_tables_find_nothing(spark, tables):
    docs, items = (spark.createDataFrame(rows, schema) for rows, schema in (([(1, "w1", 1, "x")], DOCS), ([("a", "w1", "y")], ITEMS)))
    assert rank_documents(docs.limit(0), items).collect() == rank_documents(docs, items.limit(0)).collect() == []
