"""Personal data in texts, and the words that give it away.

Addresses and numbers are found by their form. Around them, the corpus tells
which words reveal whom: a word that stands near one address again and again,
and hardly anywhere else, discloses it even where the address itself was
removed. Disclosure is the pointwise mutual information of word and entity,
as a share of the entity's own information content.

Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.session import run_folder

# Kinds of personal data and their forms. Possessive repeats (++) match the same text without retries. An address
# fails from every character of a run if it fails from the first, so only that one is tried, or where the last match ended (\G).
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A word is removed if it discloses at least this share of an entity's information ...
LEAST_DISCLOSURE = 0.8
# ... judged by at least this many different lines in which both stand.
LEAST_LINES = 3
_NOT_WORD = r"[^\p{L}\p{N}]+"
# Matches whose places are summed up together.
_STRETCH = 1_000


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _spans(text: Column, pattern: str | Column) -> Column:
    """Every match of ``pattern``: its ``value``, and ``start`` and ``end`` in code points.

    Splitting at the pattern gives what lies between the matches, so their places are running totals of lengths.
    The totals are made in stretches, since a list is copied whenever it gets one more entry.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    pieces = F.filter(F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
                                 lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value"))),
                      lambda p: p.value.isNotNull())
    span = "struct<value:string,start:int,end:int>"
    nothing = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<{span}>)").alias("found"))

    def place(done: Column, p: Column) -> Column:
        start = done.at + p.gap
        end = start + F.length(p.value)
        return F.struct(end.alias("at"), F.concat(done.found, F.array(F.struct(
            p.value.alias("value"), start.alias("start"), end.alias("end")))).alias("found"))

    # Places within each stretch, then where each stretch starts.
    stretches = _with(pieces, lambda all_: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(all_) / _STRETCH).cast("int")),
        lambda k: F.aggregate(F.slice(all_, k * _STRETCH + 1, _STRETCH), nothing, place)))
    started = F.aggregate(
        stretches, F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<struct<at:int,found:array<{span}>>>)").alias("parts")),
        lambda done, part: F.struct((done.at + part.at).alias("at"), F.concat(done.parts, F.array(F.struct(
            done.at.alias("at"), part.found.alias("found")))).alias("parts")),
        lambda done: done.parts)
    return F.flatten(F.transform(started, lambda part: F.transform(part.found, lambda s: F.struct(
        s.value.alias("value"), (part.at + s.start).alias("start"), (part.at + s.end).alias("end")))))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits, every second one from the right doubled and its digits added, sum to a multiple of 10."""
    doubled = F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))
    each = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda d: d != ""),
                       lambda d, i: F.when(i % 2 == 0, F.ascii(d) - 48).otherwise(F.get(doubled, F.ascii(d) - 48)))
    return F.aggregate(each, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.coalesce(p.try_cast("int"), F.lit(0)) <= 255))
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & _luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def entities(text: Column) -> Column:
    """Personal data in ``text``: an array of ``kind``, ``value``, ``start`` and ``end``, by kind and place."""
    # Each form needs one of these characters; most texts have none, and are not searched.
    needs = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike("[0-9]{2}|[0-9][ -][0-9]"),
             "phone": text.contains("+")}

    def of(kind: str) -> Column:
        found = F.transform(F.filter(_spans(text, FORMS[kind]), lambda s: _valid(kind, s.value)), lambda s: F.struct(
            F.lit(kind).alias("kind"), s.value.alias("value"), s.start.alias("start"), s.end.alias("end")))
        return F.coalesce(F.when(needs[kind], found), F.expr(
            "cast(array() as array<struct<kind:string,value:string,start:int,end:int>>)"))
    return F.concat(*map(of, FORMS))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _NOT_WORD), lambda w: w != "")


def _word_hashes(text: Column) -> Column:
    return F.transform(_words(text), lambda w: F.xxhash64(w))


def disclosing_words(docs: DataFrame, found: DataFrame, least_disclosure: float = LEAST_DISCLOSURE,
                     least_lines: int = LEAST_LINES) -> DataFrame:
    """Hashes (column ``word_hash``) of the words that reveal some entity.

    ``docs`` has ``text``; ``found`` has the ``text`` of those with any entity. Lines are the contexts in
    which words and entities meet. Equal lines count once throughout, so copies of a text neither prove nor hide anything.
    """
    spark = docs.sparkSession
    lines = found.select(F.explode(F.split("text", "\n")).alias("line")).distinct()
    bare = F.col("line")  # without the entities themselves
    for form in FORMS.values():
        bare = F.regexp_replace(bare, form, " ")
    met = (lines.select(F.explode(F.array_distinct(F.transform(entities(F.col("line")), lambda e: F.xxhash64(e.kind, e.value)))
                                  ).alias("entity"), _word_hashes(bare).alias("words")))
    path = run_folder(spark, "words-near-entities")
    (met.select("entity", F.explode(F.array_distinct("words")).alias("word_hash"))
     .groupBy("entity", "word_hash").agg(F.count("*").alias("n_both")).where(F.col("n_both") >= least_lines)
     .join(met.groupBy("entity").agg(F.count("*").alias("n_entity")), "entity").write.parquet(path))
    near = spark.read.parquet(path)
    path = run_folder(spark, "counted-words")
    near.select("word_hash").distinct().write.parquet(path)
    # Stored first, so that the size of the list is known when the join with the corpus is planned.
    all_lines = docs.select(F.explode(F.split("text", "\n")).alias("line"))
    counts = (all_lines.distinct().select(F.explode(F.array_distinct(_word_hashes(F.col("line")))).alias("word_hash"))
              .join(spark.read.parquet(path), "word_hash").groupBy("word_hash").agg(F.count("*").alias("n_word")))
    n_lines = all_lines.select(F.xxhash64("line")).distinct().count() or 1
    information = F.log(F.lit(float(n_lines)) / F.col("n_entity"))
    shared = F.log(F.lit(float(n_lines)) * F.col("n_both") / (F.col("n_entity") * F.greatest("n_word", "n_both")))
    return near.join(counts, "word_hash").where(shared >= least_disclosure * information).select("word_hash").distinct()


def private_spans(docs: DataFrame, least_disclosure: float = LEAST_DISCLOSURE, least_lines: int = LEAST_LINES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``doc_id``, ``text_hash`` and ``spans``, for the texts with something to hide.

    ``text_hash`` is ``xxhash64`` of the text. ``spans`` holds ``kind``, ``start`` and ``end`` in code points, by kind
    (email, ip, card, phone, then ``term`` for words that disclose an entity) and by place. A disclosing word counts
    wherever it stands, in any document. Null and empty texts and texts with nothing
    found are not returned; rows that repeat id and text are returned once. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("text is not null")
    path = run_folder(spark, "personal-data")
    docs.withColumn("entities", entities(F.col("text"))).where("size(entities) > 0").write.parquet(path)
    found = spark.read.parquet(path)
    path = run_folder(spark, "disclosing-words")
    disclosing_words(docs, found, least_disclosure, least_lines).write.parquet(path)
    terms = spark.read.parquet(path)
    text_hash = F.xxhash64("text").alias("text_hash")
    in_text = (docs.select("doc_id", text_hash, F.explode(F.array_distinct(_words(F.col("text")))).alias("word"))
               .withColumn("word_hash", F.xxhash64("word")).join(terms, "word_hash")
               .groupBy("doc_id", "text_hash").agg(F.concat_ws("|", F.collect_set("word")).alias("words")))
    path = run_folder(spark, "disclosing-words-by-text")
    in_text.write.parquet(path)
    word = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.col("words"), F.lit(r")(?![\p{L}\p{N}])"))
    marked = (docs.withColumn("text_hash", text_hash).join(spark.read.parquet(path), ["doc_id", "text_hash"])
              .select("doc_id", "text_hash", F.transform(_spans(F.col("text"), word), lambda t: F.struct(
                  F.lit(len(FORMS) + 1).alias("rank"), t.start.alias("start"), t.end.alias("end"),
                  F.lit("term").alias("kind"))).alias("spans")))
    ranks = F.array(*map(F.lit, FORMS))
    plain = found.select("doc_id", text_hash, F.transform("entities", lambda e: F.struct(
        F.array_position(ranks, e.kind).cast("int").alias("rank"), e.start.alias("start"), e.end.alias("end"),
        e.kind.alias("kind"))).alias("spans"))
    return (plain.unionByName(marked).groupBy("doc_id", "text_hash")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("spans")))).alias("spans"))
            .withColumn("spans", F.transform("spans", lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end")))))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with its ``spans`` generalised to their kind, such as ``[email]``; overlapping spans become one."""
    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))
    done = F.aggregate(
        by_place, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda d, s: F.struct(F.greatest(d.at, s.end).alias("at"), F.when(s.start < d.at, d.out).otherwise(
            F.concat(d.out, F.substring(text, d.at + 1, s.start - d.at), F.lit("["), s.kind, F.lit("]"))).alias("out")),
        lambda d: F.concat(d.out, F.substring(text, d.at + 1, F.length(text))))
    return F.when(spans.isNull(), text).otherwise(done)
