"""Words of many texts at once, as 64-bit hashes in flat numpy arrays.

An Arrow column of texts is one byte buffer with offsets, so all texts of a
batch are split and hashed together, without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = b" \t\n\v\f\r"
# All ASCII characters other than letters and digits.
NOT_ALPHANUMERIC = bytes(c for c in range(128) if not chr(c).isalnum())
# Bytes of text handled at once; temporary arrays take about 50 times as much. One longer text is handled alone.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """Words of consecutive texts. Text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray   # first byte of each word in ``data``
    end: np.ndarray     # byte after each word
    data: np.ndarray    # UTF-8 bytes of all texts
    offsets: np.ndarray  # text ``i`` owns bytes ``offsets[i]`` to ``offsets[i + 1]``


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit over the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd ``base`` and of its inverse, modulo 2**64."""
    both = []
    for b in (base, pow(base, -1, 1 << 64)):
        p = np.full(size, b, np.uint64)
        p[0] = 1
        both.append(np.multiply.accumulate(p))
    return both[0], both[1]


def _run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: np.uint64) -> np.ndarray:
    """A polynomial hash of each run ``values[start:end]``, whatever its length and place."""
    size = 1 << max(10, int(len(values)).bit_length())
    power, inverse = _powers(int(base), size)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def split_words(texts: pa.Array, separators: bytes = SPACE, fold_case: bool = False,
                marks_apart: bool = False) -> Words:
    """Split every text at runs of ``separators`` (ASCII); a null text has no words.

    ``fold_case`` treats A-Z as a-z; other letters stay as they are. With
    ``marks_apart``, a run of punctuation marks is a word of its own.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    table = np.arange(256, dtype=np.uint64) + np.uint64(1)
    if fold_case:
        table[65:91] += np.uint64(32)
    table[list(separators)] = 0
    values = table[data]
    inside = values != 0
    # A word ends at a separator and at the end of its text.
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1] if len(data) else False
    if marks_apart:
        marks = np.isin(np.arange(256), list(NOT_ALPHANUMERIC))[data]
        joined[1:-1] &= marks[1:] == marks[:-1]
    joined[offsets] = False
    start = np.flatnonzero(inside & ~joined[:-1])
    end = np.flatnonzero(inside & ~joined[1:]) + 1
    return Words(_run_hashes(values, start, end, _BASE), np.searchsorted(start, offsets), start, end, data, offsets)


def word_runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` consecutive words of one text, and the word each run starts at."""
    per_text = np.maximum(np.diff(words.first) - length + 1, 0)
    skipped = np.repeat(words.first[:-1] - np.r_[0, np.cumsum(per_text)[:-1]], per_text)
    start = np.arange(per_text.sum()) + skipped
    return _run_hashes(words.hashes, start, start + length, _WORD_BASE), start


def whole_hashes(words: Words) -> np.ndarray:
    """One hash for the whole word sequence of each text."""
    return _run_hashes(words.hashes, words.first[:-1], words.first[1:], _WORD_BASE)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; a text of fewer words is one shingle."""
    words = split_words(texts, fold_case=True)
    runs, start = word_runs(words, width)
    first = np.searchsorted(start, words.first)
    whole = whole_hashes(words)
    counts = np.diff(words.first)
    return [np.unique(runs[first[i]:first[i + 1]]) if counts[i] >= width else whole[i:i + 1] if counts[i]
            else runs[:0] for i in range(len(texts))]


def text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive row ranges of about ``size`` bytes of text each, at least one row long."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) if len(texts) else []
    row = done = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield slice(row, stop)
        row, done = stop, ends[stop - 1]


def map_texts(work: Callable[[pa.RecordBatch], pa.RecordBatch | None],
              column: str = "text") -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that applies ``work`` to row ranges with a bounded amount of text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_chunks(batch.column(column)):
                out = work(batch.slice(rows.start, rows.stop - rows.start))
                if out is not None and out.num_rows:
                    yield out
    return run
