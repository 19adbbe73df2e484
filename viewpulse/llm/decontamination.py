"""Benchmark decontamination by winnowed fingerprints.

A test item leaks into a document when the document repeats a window of its words. Comparing every window
would be dear, so both sides keep few fingerprints: of each run of consecutive k-grams, only the smallest
hash. Any shared span as long as a window has the same smallest k-gram on both sides, so looking up the
documents' fingerprints among the items' misses none. Each hit is then extended word by word to both
sides, and counts only if a whole window matches.

Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z. Items with fewer words than
a window match as a whole. The items are sent to every task in blocks of bounded size, one pass over the
documents per block, so neither side has to fit in memory.

Defined results for odd input: NULL or wordless documents have no hits, NULL or wordless items never
match, items with the same id count once, and so do all without an id; repeated documents are judged each by itself, an empty
benchmark leaves every document clean. Other columns pass through, except one named like an added column,
which is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.common import separator_table, text_chunks, word_hashes

WINDOW = 13
GRAM = 7  # words of a fingerprint; a window holds WINDOW - GRAM + 1 of them
SEPARATORS = separator_table(bytes(c for c in range(128) if not chr(c).isalnum()))

#: Characters of benchmark text sent to the tasks at once.
BLOCK_CHARS = 20_000_000


def plain_words(text: str | None) -> np.ndarray:
    """Hashes of the text's words, never 0."""
    return word_hashes(text, lower=True, separators=SEPARATORS) | np.uint64(1)


def _grams(ids: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of width words; the largest value where a run holds a word of no item (0)."""
    n = max(len(ids) - width + 1, 0)
    mixed, known = np.zeros(n, np.uint64), np.ones(n, bool)
    for k in range(width):
        part = ids[k:k + n]
        mixed = (mixed ^ part) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        known &= part != 0
    return np.where(known, mixed, np.uint64(2**64 - 1))


def _winnow(hashes: np.ndarray, run: int) -> np.ndarray:
    """Positions of the smallest hash in each run of consecutive hashes, the first among equal ones."""
    n = len(hashes) - run + 1
    if n < 1:
        return np.empty(0, np.int64)
    best, at = hashes[:n].copy(), np.arange(n)
    for k in range(1, run):
        smaller = hashes[k:k + n] < best
        best[smaller] = hashes[k:k + n][smaller]
        at[smaller] = np.flatnonzero(smaller) + k
    return np.unique(at[best != np.uint64(2**64 - 1)])


class ItemBlock:
    """Test items ready for lookup: words, fingerprints, and the short items by length."""

    def __init__(self, items: list[tuple[str, str]]) -> None:
        self.items = items

    def __reduce__(self):
        return ItemBlock, (self.items,)

    @cached_property
    def index(self) -> tuple:
        stream, owner, short = [0], [-1], {}
        for n, (_, text) in enumerate(self.items):
            ids = plain_words(text).tolist()
            if len(ids) >= WINDOW:
                stream += [*ids, 0]
                owner += [n] * len(ids) + [-1]
            elif ids:
                short.setdefault(len(ids), []).append((ids, n))
        words, owners = np.array(stream, np.uint64), np.array(owner)
        hashes = _grams(words, GRAM)
        at = _winnow(hashes, WINDOW - GRAM + 1)
        order = np.argsort(hashes[at], kind="stable")
        whole = {}
        for length, entries in short.items():
            keys = _grams(np.array([x for ids, _ in entries for x in ids], np.uint64), length)[::length]
            by_key = np.argsort(keys, kind="stable")
            whole[length] = keys[by_key], [entries[i] for i in by_key]
        vocabulary = np.unique(np.concatenate([words, *[np.array(ids, np.uint64) for x in short.values() for ids, _ in x]]))
        return vocabulary[vocabulary != 0], words, owners, hashes[at][order], at[order], whole

    def hits(self, ids: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(first word, end, item number) of the windows of items found in a stream of words."""
        _, words, owners, keys, places, whole = self.index
        hashes = _grams(ids, GRAM)
        at = _winnow(hashes, WINDOW - GRAM + 1)
        low, high = np.searchsorted(keys, hashes[at], "left"), np.searchsorted(keys, hashes[at], "right")
        counts = high - low
        p = np.repeat(at, counts)
        q = places[np.repeat(low, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)]
        left, right = _matching(ids, words, p - 1, q - 1, -1), _matching(ids, words, p, q, 1)
        for i in np.flatnonzero(left + right >= WINDOW):
            yield p[i] - left[i], p[i] + right[i], owners[q[i]]
        for length, (known, entries) in whole.items():
            hashes = _grams(ids, length)
            first = np.searchsorted(known, hashes, "left")
            for i in np.flatnonzero(known[np.minimum(first, len(known) - 1)] == hashes):
                for k in range(first[i], np.searchsorted(known, hashes[i], "right")):
                    if entries[k][0] == ids[i:i + length].tolist():
                        yield i, i + length, entries[k][1]


def _matching(a: np.ndarray, b: np.ndarray, p: np.ndarray, q: np.ndarray, step: int) -> np.ndarray:
    """Equal known words of a from p and b from q on, in the direction of step, up to a window's length."""
    length, open_ = np.zeros(len(p), np.int64), np.arange(len(p))
    for k in range(WINDOW):
        i, j = p[open_] + k * step, q[open_] + k * step
        inside = (i >= 0) & (i < len(a)) & (j >= 0) & (j < len(b))
        open_, i, j = open_[inside], i[inside], j[inside]
        open_ = open_[(a[i] == b[j]) & (a[i] != 0)]
        length[open_] += 1
    return length


def _search(block: ItemBlock):
    """A UDF from text to its word count, the hit stretches of words and the items found."""
    @F.pandas_udf("n_words long, stretches array<struct<first: int, end: int>>, items array<string>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([row for chunk in text_chunks(batch) for row in found(chunk)],
                               columns=["n_words", "stretches", "items"])

    def found(texts: pd.Series) -> Iterator[tuple[int, list, list]]:
        streams = [np.append(plain_words(t), np.uint64(0)) for t in texts]
        bounds = np.cumsum([0, *map(len, streams)])
        rows = [(len(s) - 1, [], set()) for s in streams]
        stream = np.concatenate(streams)
        for first, end, item in block.hits(np.where(np.isin(stream, block.index[0]), stream, np.uint64(0))):
            n = int(np.searchsorted(bounds, first, "right")) - 1
            rows[n][1].append((int(first - bounds[n]), int(end - bounds[n])))
            rows[n][2].add(block.items[item][0])
        for n_words, stretches, items in rows:
            yield n_words, _joined(stretches), sorted(items, key=lambda item: (item is None, item))

    return search.asNondeterministic()  # keeps the planner from running it twice


def _joined(stretches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words as stretches that don't overlap."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(stretches):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((first, end))
    return out


def item_blocks(items: DataFrame, key: str, limit: int = BLOCK_CHARS) -> Iterator[ItemBlock]:
    """The items in blocks of about limit characters; the caller holds one block at a time."""
    block, size = [], 0
    for item, text in items.select(F.col(key).cast("string"), "text").filter("text IS NOT NULL").toLocalIterator():
        block.append((item, text))
        size += len(text)
        if size >= limit:
            yield ItemBlock(block)
            block, size = [], 0
    yield ItemBlock(block)


def find_contamination(docs: DataFrame, items: DataFrame, key: str = "item_id", min_percent: int = 5) -> DataFrame:
    """docs with n_words, n_hit, items (ids of the items found, sorted), n_items and contaminated.

    n_hit counts the words inside any occurrence of an item's window. A document is contaminated when
    hit words make up min_percent of its words or more.
    """
    out, names = docs, []
    for n, block in enumerate(item_blocks(items, key)):
        out = out.withColumn(f"_found{n}", _search(block)(F.col("text")))
        names.append(f"_found{n}")
    stretches = F.array_sort(F.flatten(F.array(*[F.col(x)["stretches"] for x in names])))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    covered = F.aggregate(stretches, start, lambda s, x: F.struct(
        (s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["end"], x["first"]))).alias("n"),
        F.greatest(s["end"], x["end"]).alias("end")), lambda s: s["n"])
    ids = F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(x)["items"] for x in names]))))
    return (out.withColumns({"n_words": F.col(names[0])["n_words"], "n_hit": covered, "items": ids})
            .withColumn("n_items", F.size("items").cast("long"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words")))
            .drop(*names))
