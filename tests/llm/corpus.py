"""Small made-up corpora for the tests of the corpus operators."""

import random

SCHEMA = "doc_id long, text string, source string"
VOCABULARY = [a + b for a in ("ba", "ce", "di", "fo", "gu", "ha", "je", "ki", "lo", "mu") for b in ("n", "rt", "st", "ll", "m", "sk")]


def words(n, seed):
    """``n`` random words."""
    return random.Random(seed).choices(VOCABULARY, k=n)


def text(n, seed):
    return " ".join(words(n, seed))


def odd_rows():
    """Rows every operator must get along with: null and empty texts, blanks, one word, a very long text, odd characters."""
    return [(900, None, "a"), (901, "", "a"), (902, " \t\n ", None), (903, "word", "b"), (904, text(30_000, 904), "b"),
            (905, "Ünïcödé \U0001f600 çé ß", "b"), (906, "x" * 50_000, None)]


def frame(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(rows, schema)
