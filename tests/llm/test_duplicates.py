"""Near duplicates and repeated passages against versions that compare everything with everything."""

import random
import re

from pyspark.sql import functions as F

from ridelake.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from ridelake.llm.repeated_passages import cut_repeated_passages
from tests.llm import corpus


def _split(text):
    return [w for w in re.split("[ \t-\r]+", text or "") if w]


def _edited(seed, n, edits):
    """A text of ``n`` words with every word at the places ``edits`` exchanged."""
    words = corpus.words(n, seed)
    for i in edits:
        words[i] = f"edit{i}"
    return " ".join(words)


def _expected_groups(rows, width, percent):
    sets = {}
    for i, text, _ in rows:
        w = _split((text or "").lower())
        sets[i] = {tuple(w[j:j + width]) for j in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] < group[b]:
                    group[b], changed = group[a], True
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_groups_match_comparing_all_pairs(spark):
    rows = [(i, _edited(1, 120, [i]), "a") for i in range(12)]  # near copies of one text
    rows += [(20 + i, _edited(2, 200, range(0, 8 * i, 8)), "a") for i in range(8)]  # ever further from the first
    rows += [(40 + i, corpus.text(80, 40 + i), "a") for i in range(10)] + [(60, "Two words", "b"), (61, "two WORDS", "b")]
    rows += [(70 + i, corpus.text(50, 7), "c") for i in range(30)] + corpus.odd_rows()
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in near_duplicate_groups(corpus.frame(spark, rows), shingle_words=3, percent=85).collect()}
    assert got == _expected_groups(rows, 3, 85)


def test_links_within_a_crowd_of_documents_just_under_the_threshold(spark):
    # Two texts are linked only if three of their seven changed places coincide.
    rows = [(i, _edited(3, 352, random.Random(i).sample(range(0, 352, 3), 7)), "a") for i in range(150)]
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in near_duplicate_groups(corpus.frame(spark, rows), shingle_words=3, percent=85).collect()}
    expected = _expected_groups(rows, 3, 85)
    assert 20 < len({group for _, group in expected.values()}) < 140
    assert got == expected


def test_one_document_of_a_group_stays_with_its_columns(spark):
    rows = [(3, corpus.text(60, 1), "a"), (2, corpus.text(60, 1), "b"), (2, corpus.text(60, 1), "b"), (None, corpus.text(60, 1), "c")]
    docs = corpus.frame(spark, rows).withColumn("component_id", F.lit("own")).withColumn("n_shingles", F.lit(None).cast("int"))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.source, r.component_id) for r in kept.collect()) == [(0, "c", "own"), (2, "b", "own"), (2, "b", "own")]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_repeated_passages_match_comparing_all_windows(spark):
    shared = corpus.text(70, 5)
    rows = [(1, f"{corpus.text(40, 1)} {shared} {corpus.text(20, 2)}", "a"), (5, f"{corpus.text(9, 3)}\n{shared}", "a"),
            (3, f"{shared} {shared}", "a"), (4, " ".join(shared.split()[:49]), "a"), (6, " ".join(shared.split()[10:60]), "a"),
            (7, "again " * 60, "a"), (8, "again " * 55, "a")]
    rows += [(10 + i, corpus.text(90, 9), "b") for i in range(5)] + corpus.odd_rows()
    seen, expected = set(), {}
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        w = _split(text)
        keep, new = [True] * len(w), set()
        for j in range(len(w) - 49):
            window = tuple(w[j:j + 50])
            new.add(window)
            if window in seen:
                keep[j:j + 50] = [False] * 50
        seen |= new
        if not all(keep):
            expected[i] = " ".join(a for a, b in zip(w, keep) if b)
    assert {r.doc_id: r.kept_text for r in cut_repeated_passages(corpus.frame(spark, rows)).collect()} == expected


def test_rows_with_one_id_do_not_count_against_each_other(spark):
    rows = [(1, corpus.text(60, 1), "a"), (1, corpus.text(60, 1), "a"), (None, corpus.text(60, 1), "a")]
    assert cut_repeated_passages(corpus.frame(spark, rows)).count() == 0
    assert cut_repeated_passages(corpus.frame(spark, [])).count() == 0
