"""Quality, benchmark leaks, toxicity, licences, secrets and personal data on small made-up texts."""

import random
import re
from itertools import combinations

from pyspark.sql import functions as F

from ridelake.llm import secrets, toxicity
from ridelake.llm.decontamination import benchmark_overlaps, drop_contaminated
from ridelake.llm.licenses import known_sentences, licence_notices, match_rules
from ridelake.llm.private_data import entities, private_spans, redact
from ridelake.llm.quality import quality_scores
from tests.llm import corpus


def test_quality_counts_faults_and_rejects_what_trusted_text_lacks(spark):
    good = [(i, corpus.text(900, i), "a") for i in range(300)]
    junk = [(400 + i, " ".join(f"{w}%%% ###" for w in corpus.words(60, i)), "a") for i in range(10)]
    rows = [*good, *junk, (500, "a b c d e f a b c d e\nx y\n\n \nx y\nx y", "a"), *corpus.odd_rows()]
    labels = spark.createDataFrame([(i, 1) for i in range(250)] + [(400, 0), (None, 1), (1, 1)], "doc_id long, quality int")
    docs = corpus.frame(spark, rows).withColumn("score", F.lit("old"))
    got = {r.doc_id: r for r in quality_scores(docs, labels).collect()}
    assert len(got) == len(rows)
    assert all(got[i].kept for i, *_ in good) and not any(got[i].kept for i, *_ in junk)
    r = got[500]
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (17, 17, 0, 2, 10)
    assert r.base_failed and got[900].base_failed and got[901].n_words == 0
    assert (got[400].n_symbols, got[905].word_chars) == (60 * 6, 11)
    assert quality_scores(docs.limit(0), labels).count() == 0
    named = quality_scores(docs.withColumns({"good": F.lit("own"), "bucket": F.lit(1)}), labels)
    assert {r.doc_id: r.score for r in named.collect()} == {i: r.score for i, r in got.items()}
    assert {r.good for r in named.collect()} == {"own"}
    assert all(abs(r.score) < 1e-9 for r in quality_scores(docs, labels.limit(0)).collect())


def test_benchmark_items_are_found_despite_exchanged_words(spark):
    item = corpus.words(15, 1)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, corpus.text(40, 2)), (3, None), (4, "too short"), (5, "")],
                                      "item_id long, text string")
    rng, rows = random.Random(3), []
    for i in range(40):  # any three of the fifteen words exchanged
        changed = item[:]
        for at in rng.sample(range(15), 3):
            changed[at] = f"other{at}"
        rows.append((i, f"{corpus.text(30, 100 + i)}, {' '.join(changed).upper()}! {corpus.text(10, i)}", "a"))
    clean = [(50 + i, corpus.text(200, 500 + i) + " too short", "a") for i in range(20)]
    part = (80, " ".join(corpus.words(40, 2)[12:30]), "a")
    docs = corpus.frame(spark, [*rows, *clean, part, *corpus.odd_rows()])
    for block_items in (1, 100):
        got = {(r.doc_id, r.item_id, r.first_word, r.equal_words) for r in benchmark_overlaps(docs, benchmark, block_items).collect()}
        assert {g[:2] for g in got} == {(i, 1) for i in range(40)} | {(80, 2)}
        assert all(27 <= first <= 30 and equal == 12 for _, item_id, first, equal in got if item_id == 1)
    assert drop_contaminated(docs, benchmark).count() == 20 + len(corpus.odd_rows())
    assert benchmark_overlaps(docs, benchmark.limit(0)).count() == 0
    assert benchmark_overlaps(docs.limit(0), benchmark).count() == 0


def test_benchmark_items_are_found_in_capitals_with_accents(spark):
    item = " ".join(f"é{w}" for w in corpus.words(15, 1))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = corpus.frame(spark, [(1, f"{corpus.text(30, 2)} {item.upper()}", "a")])
    assert [tuple(r) for r in benchmark_overlaps(docs, benchmark).collect()] == [(1, 1, 30, 15)]


def test_short_benchmark_items_are_found_wherever_words_were_exchanged(spark):
    sizes = {n: n // 5 for n in range(4, 15)}  # and how many words may differ
    items = {n: [f"{w}{n}" for w in corpus.words(n, n)] for n in sizes}
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    rows, expected = [], set()
    for n, most in sizes.items():
        for changed in (c for k in (most, most + 1) for c in combinations(range(n), k)):
            text = " ".join("other" if i in changed else w for i, w in enumerate(items[n]))
            if n >= 5 and len(changed) == most:
                expected.add((len(rows), n, n - most))
            rows.append((len(rows), f"{corpus.text(9, 1)} {text} {corpus.text(9, 2)}", "a"))
    got = benchmark_overlaps(corpus.frame(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.equal_words) for r in got} == expected


def test_toxicity_is_learnt_from_parts_of_words(spark):
    # The insults are invented: words that begin with "zog".
    def row(i):
        words = corpus.words(40, i)
        if i % 4 == 0:
            words[i % 40] = f"Zog{words[0]}"
        return i, " ".join(words), "a"
    docs = corpus.frame(spark, [row(i) for i in range(600)] + corpus.odd_rows())
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(900, 0), (None, 1), (2, None), (999, 1)],
                                   "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    held_out = range(400, 600)
    assert sum((score[i] >= 0.5) == (i % 4 == 0) for i in held_out) >= 0.95 * len(held_out)
    assert len(score) == 607 and all(0 <= s <= 1 for s in score.values()) and score[900] == score[901]
    assert toxicity.score(docs.limit(0), toxicity.fit(docs, labels.where("toxic = 1"))).count() == 0


def test_toxicity_is_learnt_from_a_language_with_few_labels(spark):
    # The insults are invented: "zog..." in the common language, "prux..." in the rare one, whose words end in "ov".
    def row(i):
        rare = i % 100 == 1
        words = [w + "ov" if rare else w for w in corpus.words(300, i)]
        if i % 4 == 0 or i % 200 == 1:
            words[i % 300] = f"{'prux' if rare else 'zog'}{words[0]}"
        return i, " ".join(words), "a"
    docs = corpus.frame(spark, [row(i) for i in range(1400)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0 or i % 200 == 1)) for i in range(1000)], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    rare = range(1001, 1400, 100)
    assert [score[i] >= 0.5 for i in rare] == [i % 200 == 1 for i in rare]


def test_licences_follow_from_the_order_of_sentences(spark):
    mit = """Copyright 2020 Someone\n\n# Permission is hereby granted, free of charge, to any person obtaining
        # a copy of this software. The above copyright notice and this permission notice shall be included
        # in all copies. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
    rows = [(1, mit, "a"), (2, "Text before. Licensed under the Apache License, Version 2.0.", "a"),
            (3, "Licensed under CC BY-NC 4.0.\nReleased under the MIT License.", "a"),
            (4, "We got a licence to drive and a warranty.", "a"), *corpus.odd_rows()]
    got = [(r.doc_id, r.licence, len(r.sentences)) for r in licence_notices(corpus.frame(spark, rows)).collect()]
    assert sorted(got) == [(1, "MIT", 3), (2, "Apache-2.0", 1), (3, "CC-BY-NC-4.0", 1), (3, "MIT", 1)]
    assert licence_notices(corpus.frame(spark, [])).count() == 0


def test_standard_notices_give_exact_identifiers():
    gnu = """This program is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General Public
        License as published by the Free Software Foundation; {} This program is distributed in the hope that it will be useful."""
    later = "either version {} of the License, or (at your option) any later version."
    boost = "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt)"
    notices = {
        "GPL-2.0-only": gnu.format(";", "", "version 2 of the License."),
        "GPL-2.0-or-later": gnu.format(";", "", later.format(2)),
        "GPL-3.0-or-later": gnu.format(":", "", later.format(3)),
        "LGPL-2.1-or-later": gnu.format(";", "Lesser ", later.format(2.1)),
        "LGPL-3.0-only": gnu.format(";", "Lesser ", "version 3 of the License."),
        "AGPL-3.0-or-later": gnu.format(":", "Affero ", later.format(3)),
        "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
            distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
        "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0",
        "Zlib": """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
            and redistribute it freely, subject to the following restrictions:\n\n1. The origin of this software must not be misrepresented;""",
        "BSL-1.0": boost,
        "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "BSD-3-Clause": "Governed by a 3-clause BSD license.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    }
    found = {licence: [m[0] for m in match_rules(known_sentences(text))] for licence, text in notices.items()}
    assert found == {licence: [licence] for licence in notices}
    for denial in ("This work is not licensed under the Apache License.", "No longer released under the MIT license."):
        assert match_rules(known_sentences(denial)) == []


def test_secrets_are_told_from_other_long_tokens(spark):
    # Invented credentials and checksums.
    rng = random.Random(5)
    token = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    findings = [(token(), f'{corpus.text(3, i)} token = "', '" end', None, 1) if i % 2 else
                (token(), f"{corpus.text(3, i)} commit ", " end", "CHANGES.md", 0) for i in range(200)]
    findings = spark.createDataFrame([*findings, (None, None, None, None, 1)],
                                     "candidate string, before string, after string, path string, is_secret int")
    rows = [(1, f'see token = "{token()}" here', None), (2, f"see commit {token()} here", "CHANGES.md"), *corpus.odd_rows()]
    docs = corpus.frame(spark, rows).withColumnRenamed("source", "path")
    got = [(r.doc_id, r.start, r.end) for r in secrets.find_secrets(docs, findings).collect() if r.doc_id < 900]
    assert got == [(1, 13, 53)]
    assert secrets.find_secrets(docs.limit(0), findings).count() == 0
    # Without examples of both kinds nothing can be ruled out.
    every = [tuple(r) for r in secrets.candidates(docs).select("doc_id", "start", "end").collect()]
    for some in (findings.limit(0), findings.where("is_secret = 1")):
        unsorted = secrets.find_secrets(docs, some).collect()
        assert sorted(r[:3] for r in unsorted) == sorted(every) and {r.chance for r in unsorted} == {None}


def test_a_token_ends_where_it_is_assigned(spark):
    # Invented tokens; an equals sign belongs to one only as padding.
    docs = corpus.frame(spark, [(1, "password=b7db7aa4a5fcc78305 and QUtJQWV4YW1wbGVrZXk== end", "a")]).withColumnRenamed("source", "path")
    assert [r.candidate for r in secrets.candidates(docs).orderBy("start").collect()] == ["b7db7aa4a5fcc78305", "QUtJQWV4YW1wbGVrZXk=="]


def test_personal_data_and_the_words_that_disclose_it(spark):
    # Invented people and numbers. "Zelda" stands only near one address, in four different lines.
    rows = [(1, "é 10.0.0.255 and 10.0.0.256, a@b.example.com.", "a"), (2, "4111 1111 1111 1111 or 4111 1111 1111 1112", "a"),
            (3, "call +1 (555) 010-9999 or +12 345", "a"), (4, "9" * 20_000 + " " + "1.2.3.4.5 " * 3, "a")]
    rows += [(10 + i, f"{corpus.text(8, i)} Zelda wrote from z@mail.example.com {corpus.text(8, 50 + i)}", "a") for i in range(4)]
    rows += [(20, "then zelda, left", "a"), (20, "then zelda, left", "a")]
    rows += [(30 + i, f"{corpus.text(40, 70 + i)} wrote from", "a") for i in range(40)] + corpus.odd_rows()
    docs = corpus.frame(spark, rows)
    found = private_spans(docs)
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in found.collect()}
    assert got[1] == [("email", 29, 44), ("ip", 2, 12)]
    assert got[2] == [("card", 0, 19)] and got[3] == [("phone", 5, 22)]
    assert got[4] == [("ip", 20_001 + 10 * i, 20_008 + 10 * i) for i in range(3)]
    assert got[20] == [("term", 5, 10)] and {k for k, *_ in got[11]} == {"email", "term"}
    assert not set(got) & set(range(30, 70)) and not set(got) & set(range(900, 904))
    text = docs.where("doc_id = 1").join(found, "doc_id").select(redact(F.col("text"), F.col("spans"))).first()[0]
    assert text == "é [ip] and 10.0.0.256, [email]."
    assert private_spans(docs.limit(0)).count() == 0


def test_copies_do_not_hide_a_disclosing_word(spark):
    # An invented person, named only beside one address, in four lines that are copied many times.
    rows = [(10 * i + copy, f"{corpus.text(8, i)} Zelda wrote from z@mail.example.com", "a") for i in range(4) for copy in range(8)]
    rows += [(100 + i, f"{corpus.text(40, 70 + i)} wrote from", "a") for i in range(40)]
    got = {r.doc_id: {s.kind for s in r.spans} for r in private_spans(corpus.frame(spark, rows)).collect()}
    assert got == {doc_id: {"email", "term"} for doc_id, *_ in rows[:32]}


def _plain_entities(text):
    """The same forms by simple patterns, tried from every character."""
    forms = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
             "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        doubled = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
        return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else None,
                "card": 13 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]
    return [(kind, m.start(), m.end()) for kind, form in forms.items() for m in re.finditer(form, text) if valid(kind, m.group())]


def test_personal_data_equals_a_plain_search(spark):
    rng = random.Random(1)
    rows = [(i, "".join(rng.choices("a1.@-+ é2 0", k=rng.randint(0, 120))), None) for i in range(5_000)]
    # Unbroken runs and very many matches, as in dumps and logs, take time in proportion to their length.
    rows += [(9_000, "x" * 1_000_000 + " a@b.cc", None), (9_001, " ".join(f"10.0.{i // 250}.{i % 250}" for i in range(50_000)), None)]
    got = corpus.frame(spark, rows).select("doc_id", entities(F.col("text")).alias("found")).collect()
    found = {r.doc_id: [(e.kind, e.start, e.end) for e in r.found] for r in got}
    assert found.pop(9_000) == [("email", 1_000_001, 1_000_007)]
    assert found == {i: _plain_entities(text) for i, text, _ in rows if i != 9_000}
