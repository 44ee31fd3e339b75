"""The exact similarity join against a version that compares all pairs."""

import random

import pytest

from pyspark.sql import functions as F

from ridelake.llm.similarity_join import similar_groups
from tests.llm import corpus
from tests.llm.test_duplicates import _edited, _expected_groups


def _rows():
    shared = corpus.text(60, 5)  # a passage that many documents have
    rows = [(i, _edited(1, 200, [i]), "a") for i in range(15)]  # near copies of one text
    rows += [(20 + i, _edited(2, 300, range(0, 6 * i, 6)), "a") for i in range(10)]  # ever further from the first
    # Edited in places of their own, so that pairs lie on both sides of the threshold.
    rows += [(100 + i, _edited(3, 240, random.Random(i).sample(range(0, 240, 3), 4)), "a") for i in range(80)]
    rows += [(300 + i, f"{shared} {corpus.text(30, 300 + i)}", "b") for i in range(40)]
    rows += [(400 + i, " ".join(corpus.words(12, 6)[:7 + i]), "b") for i in range(6)]  # 5 to 10 shingles
    return rows + [(500 + i, corpus.text(50, 7), "c") for i in range(30)] + corpus.odd_rows()


@pytest.mark.parametrize("block_shingles", [2_000_000, 1500])
def test_groups_match_comparing_all_pairs(spark, block_shingles):
    rows = _rows()
    docs = corpus.frame(spark, rows).withColumn("label", F.lit(1)).withColumn("set_key", F.lit("own"))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs, block_shingles=block_shingles).collect()}
    expected = _expected_groups(rows, 3, 90)
    assert 3 < len({group for i, (_, group) in expected.items() if 100 <= i < 180}) < 78
    assert got == expected


def test_repeated_and_null_ids_and_no_rows(spark):
    text, other = corpus.text(40, 1), corpus.text(50, 2)
    rows = [(1, text, "a"), (5, text, "a"), (5, other, "a"), (5, other, "a"), (None, text, "a"), (7, other, "a")]
    got = {tuple(r) for r in similar_groups(corpus.frame(spark, rows)).collect()}
    assert got == {(1, 38, 1), (5, 48, 1), (7, 48, 5)}
    assert similar_groups(corpus.frame(spark, [])).count() == 0
