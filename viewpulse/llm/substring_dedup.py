"""Removal of passages that an earlier document already has (exact substring deduplication on words).

A window is a run of consecutive words of one document. Every word goes that lies in a window which also
starts in a document with a smaller key, so the first copy of a passage stays and later ones lose it,
whatever surrounds them.

Comparing all windows would move several times the corpus. Each window therefore has an anchor, the
smallest hash among its short runs of words; equal windows have equal anchors, and neighbouring windows
mostly share one, so there are few. Only windows whose anchor occurs in several documents are compared.

Copies of a whole text are settled before that: all but the first lose every word, and need no comparison.

Defined results for odd input: NULL or blank text has no words; documents shorter than a window lose
nothing; rows with the same key don't affect each other; rows without a key come last and don't affect
each other; an empty table gives an empty result. Other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from viewpulse.llm.common import run_hashes, staged, text_chunks, word_hashes

WINDOW = 50
ANCHOR = 16  # words of an anchor
LAST = (1 << 63) - 1  # stands for a missing key
MOST_WORDS = 1 << 30  # beyond the words of any text


def window_anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each window of a text, given by word hashes, the hash of its anchor."""
    runs = run_hashes(hashes, min(ANCHOR, window))
    n = max(len(hashes) - window + 1, 0)
    least = runs[:n].copy()
    for k in range(1, len(runs) - n + 1 if n else 0):
        np.minimum(least, runs[k:k + n], out=least)
    return least


def _anchors(rows: DataFrame, window: int) -> DataFrame:
    """(doc, row, anchor): the distinct anchors of each text."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                found = [np.unique(window_anchors(word_hashes(text), window)).view(np.int64) for text in chunk]
                n = list(map(len, found))
                yield pd.DataFrame({"doc": np.repeat(batch["doc"][chunk.index].to_numpy(), n),
                                    "row": np.repeat(batch["row"][chunk.index].to_numpy(), n),
                                    "anchor": np.concatenate(found)})

    return rows.filter("text IS NOT NULL").select("doc", "row", "text").mapInPandas(find, "doc long, row int, anchor long")


def _windows(rows: DataFrame, window: int) -> DataFrame:
    """(doc, row, start, window): the windows of each text whose anchor is among the row's anchors."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                starts, values = [], []
                for i, text in chunk.items():
                    own = word_hashes(text)
                    shared = np.asarray(batch["anchors"][i], np.int64).view(np.uint64)
                    starts.append(np.flatnonzero(np.isin(window_anchors(own, window), shared)))
                    values.append(run_hashes(own, window)[starts[-1]].view(np.int64))
                n = list(map(len, starts))
                yield pd.DataFrame({"doc": np.repeat(batch["doc"][chunk.index].to_numpy(), n),
                                    "row": np.repeat(batch["row"][chunk.index].to_numpy(), n),
                                    "start": np.concatenate(starts), "window": np.concatenate(values)})

    return rows.select("doc", "row", "text", "anchors").mapInPandas(find, "doc long, row int, start int, window long")


def _later_copies(rows: DataFrame) -> DataFrame:
    """(doc, row): the rows whose whole text an earlier document has."""
    texts = rows.filter("text IS NOT NULL").select("doc", "row", F.xxhash64("text").alias("copy"))
    first = texts.groupBy("row", "copy").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter("first < last")
    return texts.join(first.drop("last"), ["row", "copy"]).filter("first < doc").select("doc", "row").distinct()


@F.pandas_udf(ArrayType(IntegerType()))
def _joined(starts: pd.Series) -> pd.Series:
    """Runs of consecutive numbers as pairs: the first one and the one after the last."""
    def runs(numbers: np.ndarray) -> np.ndarray:
        own = np.unique(numbers)
        breaks = np.flatnonzero(np.diff(own) > 1)
        return np.column_stack([own[np.append(0, breaks + 1)], own[np.append(breaks, len(own) - 1)] + 1]).ravel()

    return starts.map(runs)


def _removal(window: int):
    """A UDF from a text and the runs of its repeated windows to counts and the words kept."""
    @F.pandas_udf("n_words long, n_removed long, kept string")
    def remove(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, runs in batches:
            yield pd.DataFrame([row(text, runs[i]) for chunk in text_chunks(texts) for i, text in chunk.items()],
                               columns=["n_words", "n_removed", "kept"])

    def row(text: str | None, runs: np.ndarray | None) -> tuple[int, int, str]:
        found = (text or "").encode("utf-8", "replace").split()
        gone = np.zeros(len(found), bool)
        for first, end in np.reshape([] if runs is None else runs, (-1, 2)).astype(int):
            if first + window <= len(found):  # a window starts there
                gone[first:end + window - 1] = True
        return len(found), int(gone.sum()), b" ".join(w for w, x in zip(found, gone.tolist()) if not x).decode("utf-8")

    return remove.asNondeterministic()


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """docs with text reduced to the words kept, joined by single spaces, and n_words and n_removed added."""
    marked = docs.withColumns({"_doc": F.coalesce(F.col(key).cast("long"), F.lit(LAST)), "_row": F.hash("text")})
    rows = marked.select(F.col("_doc").alias("doc"), F.col("_row").alias("row"), "text")
    copies = staged(_later_copies(rows), "copied-texts")
    anchors = staged(_anchors(rows, window).join(copies, ["doc", "row"], "left_anti"), "passage-anchors")
    shared = anchors.groupBy("anchor").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).filter("low < high")
    per_row = anchors.join(shared.select("anchor"), "anchor", "left_semi").groupBy("doc", "row").agg(
        F.collect_set("anchor").alias("anchors"))
    windows = staged(_windows(rows.join(per_row.hint("shuffle_hash"), ["doc", "row"]).dropDuplicates(["doc", "row"]), window), "shared-passages")
    earlier = windows.groupBy("window").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter("first < last")
    repeated = windows.join(earlier.drop("last"), "window").filter("first < doc").groupBy("doc", "row").agg(
        F.collect_list("start").alias("starts")).select("doc", "row", _joined("starts").alias("_runs"))
    whole = copies.withColumn("_runs", F.array(F.lit(0), F.lit(MOST_WORDS)))
    found = staged(repeated.unionByName(whole).withColumnsRenamed({"doc": "_of", "row": "_of_row"}), "repeated-passages")
    located = marked.join(found.hint("shuffle_hash"), (F.col("_doc") == F.col("_of")) & (F.col("_row") == F.col("_of_row")), "left")
    return (located.withColumn("_kept", _removal(window)("text", "_runs"))
            .withColumns({"text": F.col("_kept.kept"), "n_words": F.col("_kept.n_words"), "n_removed": F.col("_kept.n_removed")})
            .drop("_doc", "_row", "_of", "_of_row", "_runs", "_kept"))
