"""Helpers the corpus operators share: words of a text, staged tables, and bounded Python chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.sources.workspace import run_folder

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Characters of text that Python code takes at once; keeps a worker's word lists at tens of megabytes.
CHUNK_CHARS = 2_000_000


def words(text: Column) -> Column:
    """The words of a text, runs of anything but white space; an empty array for NULL or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with value computed once per row, however often body mentions it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write df as a table in the session's shared folder and read it back, cutting its lineage.

    Later jobs reuse the rows instead of computing them again, and a lost executor costs only a reread.
    """
    folder = run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def text_chunks(texts: pd.Series, limit: int = CHUNK_CHARS) -> Iterator[pd.Series]:
    """Consecutive slices of texts of about limit characters each (a longer text stands alone)."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text) if text is not None else 0
        if size >= limit:
            yield texts.iloc[start:i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield texts.iloc[start:]


def sized_groups(items: Iterator, size: Callable[[object], int], limit: int = CHUNK_CHARS) -> Iterator[list]:
    """Lists of consecutive items whose sizes add up to about limit."""
    group, total = [], 0
    for item in items:
        group.append(item)
        total += size(item)
        if total >= limit:
            yield group
            group, total = [], 0
    if group:
        yield group


#: Bytes of text that are hashed at once.
HASH_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS = np.multiply.accumulate(np.full(2 * HASH_BYTES, _BASE, np.uint64))
_INVERSES = np.multiply.accumulate(np.full(2 * HASH_BYTES, pow(_BASE, -1, 1 << 64), np.uint64))


def separator_table(separators: bytes) -> np.ndarray:
    """Lookup table for word_hashes: which byte values stand between words."""
    table = np.zeros(256, bool)
    table[list(separators)] = True
    return table


SPACES = separator_table(WHITE_SPACE.encode("ascii"))


def word_hashes(text: str | None, lower: bool = False, separators: np.ndarray = SPACES) -> np.ndarray:
    """64-bit hash of each word of a text, in order, the same in every process.

    A word's hash is a polynomial of its UTF-8 bytes, so numpy finds all words of a text at once. lower: read
    A-Z as a-z. Long texts are hashed in pieces that end between words.
    """
    data = (text or "").encode("utf-8", "replace")
    rest = np.frombuffer(data.lower() if lower else data, np.uint8)
    out = []
    while len(rest):
        size = min(len(rest), HASH_BYTES)
        if size < len(rest):
            gaps = np.flatnonzero(separators[rest[:size]])
            if not len(gaps):  # a word longer than a piece
                following = np.flatnonzero(separators[rest])
                size = int(following[0]) if len(following) else len(rest)
                if size > len(_POWERS):
                    digest = xxhash.xxh3_64_intdigest(rest[:size].tobytes())
                    out.append(np.array([digest], np.uint64))
                    rest = rest[size:]
                    continue
            else:
                size = int(gaps[-1]) + 1
        out.append(_piece_hashes(rest[:size], separators))
        rest = rest[size:]
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def _piece_hashes(data: np.ndarray, separators: np.ndarray) -> np.ndarray:
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~separators[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _POWERS[:len(data)], out=sums[1:])
    mixed = (sums[ends] - sums[starts]) * _INVERSES[starts]
    return (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of width consecutive word hashes, built from runs of 1, 2, 4, ... words."""
    n = max(len(hashes) - width + 1, 0)
    out, done, part, size = np.full(n, width, np.uint64), 0, hashes, 1
    while n and done < width:
        if width & size:
            out = _joined(out, part[done:done + n])
            done += size
        if done < width:
            part = _joined(part[:-size], part[size:])
            size *= 2
    return out


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of pairs; their order matters."""
    mixed = (left * np.uint64(0xD6E8FEB86659FD93)) ^ right
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
