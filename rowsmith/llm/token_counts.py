"""Count a text's tokens under a unigram language model without writing the tokens out.

A text is cut into pre-tokens at places that no piece of the vocabulary spans: before spaces, and
between a letter and a following sign. Distinct pre-tokens repeat a lot and begin alike: in sorted order they are the depth-first order of their trie, so a walk that keeps the
scores of the current path computes the best score of each shared prefix once. The token count of
each pre-token's end is kept, and a text's count is the sum over its pre-tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.sentencepiece_codec import CHUNK, SPACE, PieceCodec, default_model
from rowsmith.sources.tables import read_table

RANK_OFFSET = 2.7  # of the Zipf-Mandelbrot law that turns a piece's rank into a probability
BYTE_SCORE = -25.0  # log-probability of each byte of a character outside the vocabulary
REMEMBERED = 400_000  # distinct pre-tokens whose counts a worker keeps


def unigram_scores(pieces: list[str]) -> dict[str, float]:
    """Log-probabilities of pieces given by falling frequency: 1 / (rank + offset), normalised."""
    weights = [1 / (rank + RANK_OFFSET) for rank in range(1, len(pieces) + 1)]
    total = math.log(sum(weights))
    return {piece: math.log(w) - total for piece, w in zip(pieces, weights)}


def count_tokens(pre_tokens: Iterable[str], scores: dict[str, float]) -> dict[str, int]:
    """Tokens of the best segmentation of each distinct pre-token.

    Among equally good segmentations the one with the longer last token counts. A character outside
    the vocabulary counts one token for each of its UTF-8 bytes.
    """
    longest = max(map(len, scores), default=1)
    best, tokens, counts, before = [0.0], [0], {}, ""
    for word in sorted(set(pre_tokens)):
        shared = len(commonprefix((before, word)))
        del best[shared + 1 :], tokens[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode())
            top, count = best[end - 1] + size * BYTE_SCORE, tokens[end - 1] + size
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None and best[start] + score > top:
                    top, count = best[start] + score, tokens[start] + 1
            best.append(top)
            tokens.append(count)
        counts[word] = tokens[-1]
        before = word
    return counts


def add_token_counts(docs: DataFrame, scores: dict[str, float], into: str = "n_tokens") -> DataFrame:
    """Add column ``into``: the token count of each whole text (0 for a null or empty one).

    A column already named ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, int] = {}
        for texts in batches:
            split = [CHUNK.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
            new = set().union(*split).difference(known)
            known |= count_tokens(new, shared.value)
            yield pd.Series([sum(map(known.__getitem__, words)) for words in split], dtype="int64")
            if len(known) > REMEMBERED:
                known = {}

    return docs.withColumn(into, count.asNondeterministic()("text"))


def document_token_counts(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Per document of ``documents``: its tokens under a unigram model over the pieces of ``model``."""
    codec = PieceCodec.from_file(model or default_model())
    pieces = codec.pieces[codec.first_normal :]
    if any(len(CHUNK.findall(p)) != 1 for p in pieces):
        raise ValueError("a piece of this vocabulary spans several pre-tokens")
    scores = unigram_scores(pieces)
    docs = add_token_counts(read_table(spark, root, "documents").select("doc_id", "text"), scores)
    return docs.select("doc_id", "n_tokens", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"))
