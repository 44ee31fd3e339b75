"""Ranked search against a version that scores every document for every item."""

import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pyarrow as pa
import pytest

from ridelake.llm import lexical_search
from ridelake.llm.lexical_search import best_documents
from tests.llm import corpus

UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def _words(text):
    return re.findall(r"[0-9a-z\u0080-\U0010ffff]+", (text or "").translate(UPPER))


def _expected(docs, items, most):
    held = [(i, Counter(_words(text))) for i, text, _ in docs]
    size = [sum(c.values()) for _, c in held]
    n, total = sum(s > 0 for s in size), sum(size)
    found = set()
    for item, text in items:
        scores = [0] * len(docs)
        for word in _words(text):
            weight = floor(1000 * log((2 * n + 2) / (2 * sum(word in c for _, c in held) + 1)))
            for k, (_, c) in enumerate(held):
                if c[word]:
                    scores[k] += weight * (10**9 * c[word] // (1000 * c[word] + 8 * (25 + 75 * size[k] * n // total)))
        best = sorted((-s, held[k][0]) for k, s in enumerate(scores) if s > 0)[:most]
        found |= {(item, rank + 1, doc, -s) for rank, (s, doc) in enumerate(best)}
    return found


@pytest.mark.parametrize("segment, block", [(4_000_000, 20_000), (500, 3)])
def test_ranking_matches_scoring_everything(spark, monkeypatch, segment, block):
    monkeypatch.setattr(lexical_search, "SEGMENT_ENTRIES", segment)
    some = random.Random(4)
    docs = [(i, corpus.text(some.randrange(1, 90), i), "a") for i in range(150)]
    docs += [(200 + i, corpus.text(40, 1), "a") for i in range(25)] + corpus.odd_rows()  # many equal scores
    items = [(i, f"{corpus.text(12, 1000 + i)}, {corpus.text(3, 1000 + i).upper()}!") for i in range(8)]
    items += [(20, corpus.text(40, 1)), (21, "Ünïcödé çé"), (22, "unknown"), (23, ""), (24, "word word")]
    got = best_documents(corpus.frame(spark, docs), spark.createDataFrame(items + [(25, None), items[0]], "item_id long, text string"),
                         block_items=block)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == _expected(docs, items, 10)


@pytest.mark.parametrize("at_once", [8, 4096])
@pytest.mark.parametrize("short", [1, 6, 10**9])
def test_skipping_finds_the_best(monkeypatch, at_once, short):
    monkeypatch.setattr(lexical_search, "DOCS_AT_ONCE", at_once)
    monkeypatch.setattr(lexical_search, "SHORT_LIST", short)
    some = np.random.default_rng(5)
    weights = np.arange(0, 3000, 100)
    # Word w stands in about one document in w + 1.
    words = [np.flatnonzero(some.random(30) < 1 / np.arange(1, 31)) for _ in range(400)]
    rows = pa.table({"doc_id": some.permutation(400), "n_words": [60] * 400, "words": pa.array(words, pa.list_(pa.int32())),
                     "times": pa.array([some.integers(1, 4, len(w)) for w in words], pa.list_(pa.int32()))})
    segment = lexical_search._Segment(rows, weights, 400, 24_000)
    for query in (Counter([0, 1, 2, 20, 29]), Counter([3, 3, 3, 25]), Counter(range(30)), Counter([0])):
        total = np.zeros(400, np.int64)
        for w, times in query.items():
            a, b = segment.first[w:w + 2]
            total[segment.docs[a:b]] += segment.scores[a:b] * times
        expected = [(-s, i) for s, i in sorted(zip((-total).tolist(), range(400))) if s][:7]
        for least in (0, expected[-1][0] if expected else 0):
            docs, scores = segment.best(query, 7, least)
            assert sorted(zip(scores.tolist(), docs.tolist()), key=lambda one: (-one[0], one[1])) == expected


def test_no_documents_or_no_items(spark):
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    docs = corpus.frame(spark, [(1, "some words", "a"), (None, "some words", "a")])
    assert best_documents(corpus.frame(spark, []), items).count() == 0
    assert best_documents(docs, items.limit(0)).count() == 0
    assert [r.doc_id for r in best_documents(docs, items).collect()] == [1]
