"""Encode and decode text with a SentencePiece BPE model, one left-to-right pass per piece of text.

Every prefix of a text has exactly one encoding, so it is enough to keep the last token of each
prefix. An automaton over the vocabulary lists the tokens that end at a position; the right one is
the only token that is compatible with the last token of the prefix before it. Two tokens are
compatible when merging their joined text gives back just these two. The ids are then read
backwards from the end of the text.

When no token of the vocabulary joins a letter to a following sign or digit, nor anything to a
following space, text is first cut at those places; the short chunks repeat a lot and are remembered.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.sources.tables import read_table

SPACE = "▁"  # how the vocabulary writes a space
SIGNS = r"\x00-@\[-`{-\xBF\u2000-\u206F"  # signs, digits and punctuation of ASCII, Latin-1 and Unicode
CHUNK = re.compile(rf"{SPACE}*[{SIGNS}]*[^{SIGNS}{SPACE}]+|{SPACE}*[{SIGNS}]+|{SPACE}+")
# A text that an identity normaliser leaves as it is: repeated spaces, a ligature, a combining accent.
PROBE = " a  bﬁé "
LONGEST_REMEMBERED = 64


def _one_mark_per_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("rowsmith.mark_bytes", _one_mark_per_byte)


class Remembered(dict):
    """Results of a function of a text, computed when first asked for; at most ``limit`` are kept."""

    def __init__(self, function: Callable[[str], bytes], limit: int) -> None:
        self.function, self.limit = function, limit

    def __missing__(self, text: str) -> bytes:
        value = self.function(text)
        if len(text) <= LONGEST_REMEMBERED:
            if len(self) >= self.limit:
                self.clear()
            self[text] = value
        return value


class PieceCodec:
    """A BPE vocabulary with byte fallback; lookup structures are built on first use in a worker.

    ``remember`` bounds how many chunks, and how many token pairs, a worker keeps in memory.
    """

    def __init__(self, pieces: list[str], scores: list[float], first_normal: int, byte_ids: dict[int, int],
                 begin: int, end: int, remember: int = 150_000) -> None:
        self.pieces, self.scores, self.first_normal = pieces, scores, first_normal
        self.byte_ids, self.begin, self.end, self.remember = byte_ids, begin, end, remember
        self._ready = False

    @classmethod
    def from_file(cls, path: str) -> PieceCodec:
        """Read the vocabulary of a model file; refuse models this encoder would not reproduce."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        byte_ids = {int(model.id_to_piece(i)[3:-1], 16): i for i in ids if model.is_byte(i)}
        special = [i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)]
        if len(byte_ids) != 256 or sorted(special) != list(range(len(special))):
            raise ValueError(f"{path}: expected special and byte tokens first, then the vocabulary")
        if any(model.is_unused(i) for i in ids) or model.decode(model.encode(PROBE)) != PROBE:
            raise ValueError(f"{path}: unused pieces and normalising models are not supported")
        return cls([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids], len(special), byte_ids,
                   model.bos_id(), model.eos_id())

    def __getstate__(self) -> dict:
        keep = ("pieces", "scores", "first_normal", "byte_ids", "begin", "end", "remember")
        return {k: self.__dict__[k] for k in keep} | {"_ready": False}

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """This codec on every worker; encoding and decoding share one copy."""
        context, shared = self.__dict__.get("_shared", (None, None))
        if context is not spark.sparkContext:
            context, shared = self._shared = spark.sparkContext, spark.sparkContext.broadcast(self)
        return shared

    def _build(self) -> None:
        normal = range(self.first_normal, len(self.pieces))
        self._score = {self.pieces[i]: self.scores[i] for i in normal}
        self._automaton = ahocorasick.Automaton()
        for i in normal:
            self._automaton.add_word(self.pieces[i], (i, len(self.pieces[i])))
        self._automaton.make_automaton()
        self._cut = all(len(CHUNK.findall(p)) == 1 for p in self._score)
        self._packed = [np.uint32(i).astype("<u4").tobytes() for i in range(len(self.pieces))]
        self._pairs: dict[int, bool] = {}
        self._sizes = [len(p) for p in self.pieces]
        self._chunks = Remembered(self.encode_chunk, self.remember)
        self._ready = True

    def release(self) -> None:
        """Free the lookup structures; they are built again on the next use."""
        self.__dict__ = self.__getstate__()

    def _token_bytes(self) -> list[bytes]:
        """What each token decodes to."""
        found = [p.replace(SPACE, " ").encode() for p in self.pieces]
        found[: self.first_normal] = [b""] * self.first_normal
        found[0] = " ⁇ ".encode()  # how the unknown token reads
        for value, i in self.byte_ids.items():
            found[i] = bytes([value])
        return found

    def _text(self, token: int) -> str:
        """A token's text; a character outside the vocabulary stands as minus its code point."""
        return self.pieces[token] if token >= 0 else chr(-token)

    def _merged(self, text: str) -> list[str]:
        """Join the best-scoring adjacent pair, leftmost first, until none is in the vocabulary."""
        score, none = self._score.get, -np.inf
        parts = list(text)
        gains = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while gains and (best := max(gains)) > none:
            i = gains.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del gains[i]
            if i:
                gains[i - 1] = score(parts[i - 1] + parts[i], none)
            if i < len(gains):
                gains[i] = score(parts[i] + parts[i + 1], none)
        return parts

    def _compatible(self, pair: int) -> bool:
        """Whether two tokens, packed in one number, stay apart when their texts are joined."""
        left, right = self._text(pair >> 32) if pair >> 32 else "", self.pieces[pair & 0xFFFFFFFF]
        if len(self._pairs) >= 2 * self.remember:
            self._pairs.clear()
        self._pairs[pair] = known = self._merged(left + right) == ([left, right] if left else [right])
        return known

    def encode_chunk(self, chunk: str) -> bytes:
        """Packed ids of a text without looking at what stands around it."""
        last = [0] * (len(chunk) + 1)  # 0: no token yet, and the start of the chunk
        reached, pairs = 0, self._pairs
        for at, (token, size) in self._automaton.iter(chunk):
            while reached < at:  # no token ended there: a character outside the vocabulary
                reached += 1
                last[reached] = last[reached] or -ord(chunk[reached - 1])
            if not last[at + 1]:
                pair = last[at + 1 - size] << 32 | token
                if pairs[pair] if pair in pairs else self._compatible(pair):
                    last[at + 1] = token
        for i in range(reached + 1, len(chunk) + 1):
            last[i] = last[i] or -ord(chunk[i - 1])
        ids, at = [], len(chunk)
        while at:
            token = last[at]
            if token > 0:
                ids.append(self._packed[token])
                at -= self._sizes[token]
            else:
                ids.extend(self._packed[self.byte_ids[b]] for b in reversed(chr(-token).encode()))
                at -= 1
        ids.reverse()
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` with begin and end ids, as little-endian unsigned 32-bit integers."""
        if not self._ready:
            self._build()
        spaced = SPACE + text.replace(" ", SPACE) if text else ""
        chunks = CHUNK.findall(spaced) if self._cut else [spaced] if spaced else []
        return self._packed[self.begin] + b"".join(map(self._chunks.__getitem__, chunks)) + self._packed[self.end]

    def decode(self, ids: bytes) -> str:
        """Text of packed ids. Control ids read as nothing, and each byte that is no UTF-8 as U+FFFD."""
        if "_bytes" not in self.__dict__:
            self._bytes = self._token_bytes()
        raw = b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        text = raw.decode("utf-8", "rowsmith.mark_bytes")
        return text[1:] if text.startswith(" ") else text  # the space every encoded text starts with


def _per_row(spark: SparkSession, codec: PieceCodec, method: str, kind: str):
    shared = codec.broadcast(spark)

    @F.pandas_udf(kind)
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = shared.value
        try:
            for values in batches:
                call = getattr(codec, method)
                yield pd.Series([None if v is None else call(v) for v in values], dtype=object)
        finally:
            codec.release()  # the worker may live on for other tasks

    return apply.asNondeterministic()  # so that the optimizer never runs it twice for one row


def encode(docs: DataFrame, codec: PieceCodec, text: str | Column = "text", into: str = "ids") -> DataFrame:
    """Add column ``into``: the packed ids of each whole text.

    A null text counts as empty and has just the begin and end ids. A column already named ``into``
    is replaced; all others stay. An empty table gives an empty table.
    """
    column = F.col(text) if isinstance(text, str) else text
    udf = _per_row(docs.sparkSession, codec, "encode", "binary")
    return docs.withColumn(into, udf(F.coalesce(column, F.lit(""))))


def decode(docs: DataFrame, codec: PieceCodec, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add column ``into``: the text of packed ids (null where the ids are null)."""
    return docs.withColumn(into, _per_row(docs.sparkSession, codec, "decode", "string")(F.col(ids)))


def round_trip(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Per document: token count, and digests of its ids and of the text decoded from them."""
    coded = decode(encode(docs.select("doc_id", "text"), codec), codec)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Encode and decode every document of ``documents``; ``model`` defaults to a file in TOKENIZER_DIR."""
    return round_trip(read_table(spark, root, "documents"), PieceCodec.from_file(model or default_model()))


def default_model() -> str:
    """The 32k BPE model in the folder that the environment variable TOKENIZER_DIR names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
