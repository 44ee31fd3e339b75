"""Typed reading of whole feed files in any declared CSV dialect, by Spark's CSV parser.

:mod:`ridelake.sources.csv_lines` works on single lines of text. Files in another
encoding, or with line breaks within quoted fields, have to be read record by record.
Small files are read from their start, each by one task. Large files are read in parts side by side:
a first pass finds for each part whether it starts within quotes.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.session import checkpoint_root
from ridelake.sources.csv_lines import typed_fields
from ridelake.sources.landing import discover_source_files, relative_path
from ridelake.sources.spec import LoadSpec, SourceSpec

# Files with more bytes are read by several tasks.
LARGE_FILE = 64 << 20


def read_records(root: str, files: DataFrame, spec: LoadSpec, source: SourceSpec, large_file: int = LARGE_FILE) -> DataFrame:
    """Records of ``files`` (``file_path`` below the folder ``root``, ``size_bytes``): file_path, line_no, the columns of ``source`` and line_ok.

    ``line_no`` is the record's place in its file. The files are read and their fields converted once; the
    result is stored, so it can be used several times.
    """
    spark = files.sparkSession
    checkpoint_root(spark)
    # Spark keeps a list of the files it reads on its driver anyway.
    sizes = {r.file_path: r.size_bytes for r in files.select("file_path", "size_bytes").distinct().collect()}
    large = [path for path, size in sizes.items() if size > large_file] if _has_plain_line_ends(spec.encoding) else []
    starts = _part_starts(spark, root, large, spec) if large else {}
    split = {path for path, _ in starts}
    parts = [_read_split(spark, root, sorted(split), spec, source, starts)] if split else []
    if len(split) < len(sizes) or not sizes:
        parts.append(_read_whole(spark, root, sorted(sizes.keys() - split), spec, source))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def _urls(root: str, paths: list[str]) -> list[str]:
    """``paths`` below ``root`` for Spark's readers: names are taken as they are, not as patterns."""
    return [f"{root.rstrip('/')}/" + re.sub(r"([*?\[\]{}\\])", r"\\\1", path) for path in paths]


def _dialect(spec: LoadSpec) -> dict[str, str | bool]:
    return {"multiLine": True, "sep": spec.field_delimiter, "quote": spec.quote_character, "escape": spec.quote_character,
            "columnNameOfCorruptRecord": "_faulty", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _schema(n_fields: int) -> T.StructType:
    return T.StructType([T.StructField(name, T.StringType()) for name in [*_names(n_fields), "_faulty"]])


def _names(n_fields: int) -> list[str]:
    return [f"_r{i}" for i in range(n_fields)]


def _fields(spec: LoadSpec, n_fields: int, prefix: str = "") -> list[Column]:
    """The number of fields ``_n`` of a parsed record (NULL unless it is ``n_fields``) and their texts."""
    # The parser gives an empty field as a missing value; it is NULL only if the marker is empty too.
    texts = {name: F.coalesce(prefix + name, F.lit("")) for name in _names(n_fields)}
    return [F.when(F.col(f"{prefix}_faulty").isNull(), n_fields).alias("_n"),
            *[F.when(text != spec.null_marker, text).alias(name) for name, text in texts.items()]]


def _read_whole(spark: SparkSession, root: str, paths: list[str], spec: LoadSpec, source: SourceSpec) -> DataFrame:
    """Records of files that are read by one task each."""
    n_fields = len(source.columns)
    if not paths:
        columns = ["file_path string", "line_no long", "_n int", *[f"{name} string" for name in _names(n_fields)]]
        return typed_fields(spark.createDataFrame([], ", ".join(columns)), source)
    rows = spark.read.schema(_schema(n_fields)).options(**_dialect(spec)).csv(_urls(root, paths), encoding=spec.encoding)
    stored = typed_fields(rows.select(
        relative_path(spark, root)(F.col("_metadata.file_path")).alias("file_path"),
        F.monotonically_increasing_id().alias("line_no"), *_fields(spec, n_fields)), source).checkpoint()
    # A file is read from start to end by one task, so ids count its records. There is one first id per file.
    first = stored.groupBy("file_path").agg(F.min("line_no").alias("_first")).checkpoint()
    return (stored.join(F.broadcast(first), "file_path")
            .withColumn("line_no", F.col("line_no") - F.col("_first") + 1).drop("_first"))


def _has_plain_line_ends(encoding: str) -> bool:
    """Whether a line feed has the same bytes everywhere in a file, so that a part of it can be read alone."""
    try:
        return "\n\n".encode(encoding) == 2 * "\n".encode(encoding)
    except LookupError:
        return False


def _lines(spark: SparkSession, root: str, paths: list[str], spec: LoadSpec) -> DataFrame:
    """Lines as bytes, with the part of the file that each is from. A task has the lines of a part in their order."""
    return (spark.read.options(encoding=spec.encoding, lineSep="\n").text(_urls(root, paths))
            .select(relative_path(spark, root)(F.col("_metadata.file_path")).alias("file_path"),
                    F.col("_metadata.file_block_start").alias("part"), F.col("value").cast("binary").alias("line")))


def _line_follower(spec: LoadSpec) -> Callable[[str, bool], bool]:
    """Tells whether a line ends within quotes, from its text and whether it starts within quotes."""
    if not spec.quote_character:
        return lambda line, quoted: False
    q, d = re.escape(spec.quote_character), re.escape(spec.field_delimiter)
    text = f"[^{q}]*+(?:{q}{q}[^{q}]*+)*+"
    # Quotes count only at the start of a field; what follows the closing one belongs to the field.
    opens = f"(?:(?:{q}{text}{q}|(?!{q}))(?:(?!{d}).)*+{d})*+{q}{text}"
    outside = re.compile(opens, re.DOTALL)
    inside = re.compile(f"{text}(?:{q}(?:(?!{d}).)*+{d}{opens})?", re.DOTALL)
    return lambda line, quoted: (inside if quoted else outside).fullmatch(line) is not None


def _part_starts(spark: SparkSession, root: str, paths: list[str], spec: LoadSpec) -> dict[tuple[str, int], tuple[bool, int, str]]:
    """For each part of the files: whether it starts within quotes, how many records start before it, and what ends a line before its feed.

    Files that cannot be split at line feeds are left out: those with carriage returns alone as line ends, and
    those where the bytes of two neighbouring characters look like a line feed.
    """
    follow, encoding, width = _line_follower(spec), spec.encoding, len("\n".encode(spec.encoding))

    def summaries(batches):
        from itertools import groupby

        import pyarrow as pa
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (path, part), lines in groupby(rows, lambda row: row[:2]):
            # What comes out if the part starts outside quotes, and if it starts within.
            quoted, records, splits, ending = [False, True], [0, 0], True, ""
            for i, (_, _, raw) in enumerate(lines):
                line = raw.decode(encoding, "replace")
                if i == part == 0 and line.endswith("\r"):
                    ending = "\r"
                splits = splits and len(raw) % width == 0 and (i > 0 or part > 0 or "\r" not in line[:-1])
                records = [n + (not q and line not in ("", "\r")) for n, q in zip(records, quoted)]
                after = {q: follow(line, q) for q in set(quoted)}
                quoted = [after[q] for q in quoted]
            yield pa.RecordBatch.from_pylist([{"file_path": path, "part": part, "quoted": quoted, "records": records,
                                               "splits": splits, "ending": ending}])
    # One row per part, however many lines it has.
    parts = _lines(spark, root, paths, spec).mapInArrow(
        summaries, "file_path string, part long, quoted array<boolean>, records array<long>, splits boolean, ending string").collect()
    whole = {r.file_path for r in parts if not r.splits}
    starts, state = {}, {}
    for r in sorted(parts, key=lambda r: (r.file_path, r.part)):
        if r.file_path not in whole:
            quoted, records, ending = starts[r.file_path, r.part] = state.get(r.file_path, (False, 0, r.ending))
            state[r.file_path] = r.quoted[quoted], records + r.records[quoted], ending
    return starts


def _read_split(spark: SparkSession, root: str, paths: list[str], spec: LoadSpec, source: SourceSpec,
                starts: dict[tuple[str, int], tuple[bool, int, str]]) -> DataFrame:
    """Records of files that are read in parts, which start as :func:`_part_starts` says."""
    follow, encoding, n_fields = _line_follower(spec), spec.encoding, len(source.columns)

    def records(batches):
        from itertools import groupby, islice

        import pyarrow as pa
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))

        def pieces():
            for (path, part), lines in groupby(rows, lambda row: row[:2]):
                quoted, number, ending = starts[path, part]
                complete, texts = not quoted, []
                for _, _, raw in lines:
                    line = raw.decode(encoding, "replace")
                    if not quoted:
                        if line in ("", "\r"):
                            continue
                        number += 1
                    quoted = follow(line, quoted)
                    # Line ends within quotes become line feeds, as in files that are read whole.
                    texts.append(line.removesuffix(ending))
                    if not quoted:
                        yield path, number, part, complete, "\n".join(texts)
                        complete, texts = True, []
                if texts:
                    yield path, number, part, False, "\n".join(texts)
        found = pieces()
        while some := list(islice(found, 10000)):
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*some)],
                                             ["file_path", "line_no", "part", "complete", "record"])
    pieces = _lines(spark, root, paths, spec).mapInArrow(
        records, "file_path string, line_no long, part long, complete boolean, record string").checkpoint()
    # Records that reach over the end of a part: at most two pieces per part.
    joined = (pieces.where("not complete").groupBy("file_path", "line_no")
              .agg(F.array_sort(F.collect_list(F.struct("part", "record"))).alias("pieces"))
              .select("file_path", "line_no", F.array_join("pieces.record", "\n").alias("record")))
    texts = pieces.where("complete").select("file_path", "line_no", "record").unionByName(joined)
    options = {name: str(value) for name, value in _dialect(spec).items()}
    parsed = F.from_csv("record", _schema(n_fields).toDDL(), {**options, "lineSep": "\n"})
    fields = texts.select("file_path", "line_no", parsed.alias("_v")).select("file_path", "line_no", *_fields(spec, n_fields, "_v."))
    return typed_fields(fields, source).checkpoint()


def parse_source_files(root: str, listing: DataFrame, spec: LoadSpec, prefix: str, large_file: int = LARGE_FILE) -> DataFrame:
    """Parse every file of feed ``prefix`` below the landing folder ``root``, as ``parse_source_lines`` does for lines.

    ``line_no`` counts records, the ``skip_leading_rows`` header records included. Blank lines are no records.
    The result is stored, as that of :func:`read_records`.
    """
    source = spec.source(prefix)
    files = discover_source_files(listing, spec).where(F.col("source_prefix") == prefix)
    return read_records(root, files, spec, source, large_file).where(F.col("line_no") > spec.skip_leading_rows)
