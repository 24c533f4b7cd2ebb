"""Text expressions: title case, tokenisers and the initial-letter key."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rowsmith.functions.text import first_letter_key, letter_tokens, space_tokens, title_case, word_tokens


def _one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "s STRING")
    return df.select(expr(F.col("s")).alias("r")).first()["r"]


def test_title_case_starts_anew_after_every_character_without_case(spark):
    cases = {
        " greywick ": " Greywick ",
        "o'neil": "O'Neil",
        "grains/cereals": "Grains/Cereals",
        "NEW  YORK": "New  York",
        "3rd street": "3Rd Street",
        "zürich-see": "Zürich-See",
        "中a": "中A", "ǆa": "ǅa", "ßa": "Ssa", "Ⅳb": "Ⅳb", "ªb": "ªb", "İZMİR": "İzmi̇r",
        "ΑΣ": "Ας", "ΑΣ'Α": "Ασ'Α", "ΑΣ. Α": "Ας. Α", "ΣΟΦΟΣ ΣΟΣ": "Σοφος Σος",
        "": "",
    }
    for text, expected in cases.items():
        assert _one(spark, title_case, text) == expected
        assert text.title() == expected
    assert _one(spark, title_case, None) is None


def test_title_case_equals_pythons(spark):
    rng = random.Random(2)
    signs = "aBßǆǅÉéΣσςΑ中1 '.-’:ªⅣŉİıﬁЖж\u0301\u00ad\n"
    texts = ["".join(rng.choices(signs, k=rng.randrange(12))) for _ in range(3000)]
    found = spark.createDataFrame([(t,) for t in texts], "s STRING").select("s", title_case(F.col("s"))).collect()
    assert [(s, t) for s, t in found if t != s.title()] == []


def test_word_tokens_keep_digits_underscores_apostrophes(spark):
    assert _one(spark, word_tokens, "Don't stop_me now, 2 élans\nx") == ["Don't", "stop_me", "now", "2", "élans", "x"]
    assert _one(spark, word_tokens, None) == []


def test_letter_tokens_split_on_every_non_letter(spark):
    assert _one(spark, letter_tokens, "don't a1b é_z") == ["don", "t", "a", "b", "é", "z"]


def test_space_tokens_keep_empty_tokens_and_split_lines(spark):
    assert _one(spark, space_tokens, "a  b\r\nc\rd\n e\tf") == ["a", "", "b", "c", "d", "", "e\tf"]
    assert _one(spark, space_tokens, None) == []


def test_first_letter_key(spark):
    assert _one(spark, first_letter_key, "  ørestad") == "Ø"
    assert _one(spark, first_letter_key, "   ") is None
    assert _one(spark, first_letter_key, None) is None
