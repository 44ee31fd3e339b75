"""Credentials left in texts: long tokens, less those that a random forest takes for something else.

Hashes of files, identifiers, placeholders and long words look like
credentials too. The forest tells them apart by the token's length, how its characters follow
each other, how much of it is made of dictionary words, and by its path and the words around it.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.words import map_texts

# A candidate is this many characters that keys, tokens and encoded bytes are written in. An equals sign only pads
# its end: elsewhere it assigns the token to a name.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
# Characters kept of the text on either side of a candidate.
CONTEXT = 60
# Labelled findings the forest is fitted on, at most, and words in its dictionary.
FITTED_FINDINGS = 20_000
DICTIONARY_WORDS = 5_000
SECRET_WORDS = {"key", "apikey", "token", "secret", "password", "passwd", "pwd", "auth", "credential", "bearer", "private"}
OTHER_WORDS = {"commit", "sha", "sha1", "sha256", "md5", "checksum", "digest", "hash", "uuid", "id", "integrity", "order"}
TEST_PATHS = {"test", "tests", "example", "examples", "fixture", "fixtures", "docs", "sample", "mock", "lock"}
FEATURES = ["length", "digits", "upper", "marks", "changes", "distinct", "natural", "dictionary", "assigned", "quoted",
            "secret_words", "other_words", "test_path", "path_depth"]
_WORD = re.compile(r"[A-Za-z0-9]+")


def candidates(docs: DataFrame) -> DataFrame:
    """Every long token in ``docs`` (``doc_id``, ``path``, ``text``) with its place and the text around it."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for i, text in enumerate(batch.column("text").to_pylist()):
            for m in CANDIDATE.finditer(text or ""):
                a, b = m.span()
                rows.append((i, a, b, m[0], text[max(0, a - CONTEXT):a], text[b:b + CONTEXT]))
        of, start, end, *parts = zip(*rows) if rows else [[]] * 6
        of = pa.array(of, pa.int64())
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(of), batch.column("path").take(of), pa.array(start, pa.int64()),
             pa.array(end, pa.int64()), *[pa.array(p, pa.string()) for p in parts]],
            ["doc_id", "path", "start", "end", "candidate", "before", "after"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("path").cast("string"), "text").mapInArrow(
        map_texts(work), f"doc_id {kind}, path string, start long, end long, candidate string, before string, after string")


def _covered(token: str, dictionary: frozenset[str]) -> float:
    """Share of the token's characters that dictionary words cover, taking the longest word at each place."""
    token, at, covered = token.lower(), 0, 0
    while at < len(token):
        size = next((n for n in range(min(12, len(token) - at), 2, -1) if token[at:at + n] in dictionary), 0)
        covered += size
        at += size or 1
    return covered / len(token)


def _letter_pairs(dictionary: frozenset[str]) -> Counter[str]:
    return Counter(word[i:i + 2] for word in dictionary for i in range(len(word) - 1))


def _natural(token: str, pairs: Counter[str]) -> float:
    """Mean log frequency of the token's neighbouring characters in dictionary words: low for random ones."""
    token, total = token.lower(), pairs.total() + 1
    found = [math.log((pairs[token[i:i + 2]] + 0.5) / total) for i in range(len(token) - 1)]
    return sum(found) / max(len(found), 1)


def _measures(token: str, before: str, after: str, path: str, dictionary: frozenset[str], pairs: Counter[str]) -> list[float]:
    kinds = "".join("d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "m" for c in token)
    near = [w.lower() for w in _WORD.findall(before)[-3:]]
    folders = [w.lower() for w in _WORD.findall(path)]
    size = len(token)
    return [size, kinds.count("d") / size, kinds.count("u") / size, kinds.count("m") / size,
            sum(a != b for a, b in zip(kinds, kinds[1:])) / max(size - 1, 1), len(set(token)) / size,
            _natural(token, pairs), _covered(token, dictionary), bool(re.search(r"[=:]\s*[\"']?$", before)), before[-1:] in ("'", '"') and after[:1] == before[-1:],
            sum(w in SECRET_WORDS for w in near), sum(w in OTHER_WORDS for w in near),
            any(w in TEST_PATHS for w in folders), path.count("/")]


def with_features(found: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    """``found`` (as from :func:`candidates`) with the column ``features``; null texts and paths count as empty."""
    pairs = _letter_pairs(dictionary)

    @F.pandas_udf(", ".join(f"{name} double" for name in FEATURES))
    def measure(token, before, after, path):
        import pandas as pd
        columns = zip(*(c.fillna("") for c in (token, before, after, path)))
        return pd.DataFrame([_measures(t or " ", b, a, p, dictionary, pairs) for t, b, a, p in columns], columns=FEATURES, dtype=float)
    measured = found.withColumn("m", measure("candidate", "before", "after", "path")).select(
        *found.columns, *[F.col(f"m.{f}").alias(f"m_{f}") for f in FEATURES])
    return VectorAssembler(inputCols=[f"m_{f}" for f in FEATURES], outputCol="features").transform(measured).select(
        *found.columns, "features")


def fit(findings: DataFrame, fitted_findings: int = FITTED_FINDINGS) -> tuple[RandomForestClassificationModel, frozenset[str]] | None:
    """The forest and its dictionary, from findings labelled ``is_secret`` (1 or 0).

    ``findings`` also has ``candidate``, ``before``, ``after`` and ``path``. The dictionary holds the most
    frequent words around them. Other labels are ignored. Without findings of both labels there is nothing to
    learn, and the result is None.
    """
    sample = (findings.where("is_secret in (0, 1) and candidate is not null")
              .select("candidate", "before", "after", "path", F.col("is_secret").cast("double").alias("label"))
              .orderBy(F.xxhash64("candidate", "before"), "candidate", "before").limit(fitted_findings)).checkpoint()
    if sample.select("label").distinct().count() < 2:
        return None
    around = F.lower(F.concat_ws(" ", "before", "after"))
    words = (sample.select(F.explode(F.split(around, "[^a-z]+")).alias("word")).where("length(word) between 3 and 12")
             .groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS))
    dictionary = frozenset(r.word for r in words.collect())
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=7, featureSubsetStrategy="onethird")
    return forest.fit(with_features(sample, dictionary).select("features", "label")), dictionary


def find_secrets(docs: DataFrame, findings: DataFrame, least_chance: float = 0.5) -> DataFrame:
    """Columns ``doc_id``, ``start``, ``end`` and ``chance``: the tokens in ``docs`` that are secrets, in characters.

    ``docs`` has ``doc_id``, ``path`` and ``text``; see :func:`fit` for ``findings``. Null and empty texts have no
    tokens; repeated rows give repeated rows; a null path says nothing. If ``findings`` lacks secrets or
    look-alikes, no look-alike can be told: every long token is returned, with a null ``chance``.
    """
    fitted = fit(findings)
    if fitted is None:
        return candidates(docs).select("doc_id", "start", "end", F.lit(None).cast("double").alias("chance"))
    forest, dictionary = fitted
    scored = forest.transform(with_features(candidates(docs), dictionary))
    return (scored.select("doc_id", "start", "end", vector_to_array("probability")[1].alias("chance"))
            .where(F.col("chance") >= least_chance))
