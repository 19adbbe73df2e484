"""Exact Jaccard similarity join on word shingles, as groups of linked documents (grouped prefix join).

Two documents link when their shingle sets overlap by a given percentage of their union. Documents with the
same set form one group from the start. For the rest, sets that link differ in few shingles, so when a set
is cut into more parts (by hash) than that, some parts are equal on both sides. The parts are the elements
of the prefix join: with the rarest parts first, two linked documents share an element among the first few.
Single shingles would serve too, but those of a popular passage would pair documents that share nothing
else; a part is equal only where all its shingles are.

Large sets of near copies share their parts all at once. They are not paired with each other: each is
compared with one centre document first, and afterwards only documents whose groups still differ are
compared, so the work follows the number of documents, not of pairs. A 512-bit sketch, whose differing
bits are never more than the differing shingles, rules out most pairs before their sets are fetched.

Defined results for odd input: texts that are NULL or have no words have an empty set and link with
nothing; a text shorter than a shingle is one shingle; rows with the same id are one document, linked by
any of its texts; rows without an id link with nothing; an empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.llm.common import run_hashes, staged, text_chunks, word_hashes
from viewpulse.llm.components import components

SKETCH_BITS = 512
LARGEST_SET = 1 << 40


@dataclass(frozen=True)
class Similarity:
    """What links two documents: shingles of width words that overlap by percent of their union.

    spare: parts per set as a multiple of the fewest possible. The surplus keeps common parts, such as empty
    ones, out of the prefixes.
    """

    width: int = 5
    percent: int = 80
    spare: float = 1.5

    def limits(self) -> list[int]:
        """Upper bounds of the size classes; sets that link are of the same or of neighbouring classes."""
        out = [1]
        while out[-1] < LARGEST_SET:
            out.append(max(out[-1] + 1, out[-1] * 100 // self.percent))
        return out

    def most_different(self, both_sizes: int | Column) -> int | Column:
        """Most shingles in only one of two linked sets whose sizes add up to both_sizes."""
        if isinstance(both_sizes, Column):
            return F.floor(both_sizes * (100 - self.percent) / (100 + self.percent) + 1e-9)
        return both_sizes * (100 - self.percent) // (100 + self.percent)

    def parts(self, limit: int) -> int:
        """Number of parts for sets of up to limit shingles; 0 if only equal sets can link."""
        different = self.most_different(2 * limit)
        return int((different + 1) * self.spare) if different else 0


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; A-Z count as a-z."""
    found = word_hashes(text, lower=True)
    return np.unique(run_hashes(found, min(width, len(found)))) if len(found) else found


def _part_hashes(tokens: np.ndarray, parts: int, size_class: int) -> np.ndarray:
    """One hash for the shingles of each part."""
    place = (tokens >> np.uint64(20)) % np.uint64(parts)
    order = np.argsort(place, kind="stable")
    place, sums = place[order].astype(np.int64), np.cumsum(tokens[order], dtype=np.uint64)
    ends = np.searchsorted(place, np.arange(parts), "right")
    totals = np.concatenate([[np.uint64(0)], sums])[ends]
    own = totals - np.concatenate([[np.uint64(0)], totals[:-1]])
    mixed = (own ^ (np.arange(parts, dtype=np.uint64) + np.uint64(size_class << 32))) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _elements(docs: DataFrame, key: str, by: Similarity) -> DataFrame:
    """(doc, size, set, element, class): one row per document, and one per part of each distinct set.

    The documents' own rows have class 0. A task lists the parts of equal sets once.
    """
    limits = by.limits()

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                own, listed = [], []
                for i, text in chunk.items():
                    tokens, doc = shingles(text, by.width), batch["doc"][i]
                    same = xxhash.xxh3_64_intdigest(tokens.tobytes()) - (1 << 63)
                    own.append((doc, len(tokens), same, 0, 0))
                    if same in seen or not len(tokens) or pd.isna(doc):
                        continue
                    seen.add(same)
                    first = bisect_left(limits, len(tokens))
                    for size_class in (first, first + 1):
                        if parts := by.parts(limits[size_class]):
                            listed.append((doc, size_class, _part_hashes(tokens, parts, size_class).astype(np.int64)))
                yield pd.DataFrame(own, columns=["doc", "size", "same", "element", "class"])
                if listed:
                    n = [len(x) for _, _, x in listed]
                    yield pd.DataFrame({
                        "doc": np.repeat(np.array([x[0] for x in listed], np.int64), n), "size": 0, "same": 0,
                        "element": np.concatenate([x[2] for x in listed]), "class": np.repeat([x[1] for x in listed], n)})

    return docs.select(F.col(key).cast("long").alias("doc"), "text").mapInPandas(
        rows, "doc long, size long, same long, element long, class int")


def _prefixes(shared: DataFrame, by: Similarity) -> DataFrame:
    """(element, doc, own): the elements that each document has to be compared by, rarest first.

    own: how many of its parts no other document has.
    """
    limits = by.limits()
    parts = F.get(F.array(*[F.lit(by.parts(x)) for x in limits]), F.col("class"))
    prefix = F.get(F.array(*[F.lit(by.most_different(2 * x) + 1) for x in limits]), F.col("class"))
    per_doc = shared.groupBy("doc", "class").agg(F.sort_array(F.collect_list(F.struct("n", "element"))).alias("parts"))
    counted = per_doc.withColumn("own", parts - F.size("parts")).withColumn("length", prefix - F.col("own"))
    return counted.filter("length > 0").select(
        "doc", "own", F.explode(F.slice("parts", F.lit(1), F.col("length").cast("int"))["element"]).alias("element"))


def _sets(docs: DataFrame, key: str, wanted: DataFrame, by: Similarity) -> DataFrame:
    """(doc, size, tokens, sketch) of the wanted documents (doc)."""
    @F.pandas_udf("size long, tokens binary, sketch array<long>")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([row(shingles(text, by.width)) for chunk in text_chunks(batch) for text in chunk],
                               columns=["size", "tokens", "sketch"])

    def row(tokens: np.ndarray) -> tuple:
        odd = np.bincount((tokens % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
        return len(tokens), tokens.tobytes(), np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()

    texts = docs.select(F.col(key).cast("long").alias("doc"), "text").join(wanted, "doc", "left_semi")
    return texts.select("doc", read.asNondeterministic()("text").alias("s")).select("doc", "s.*")


def _linked(pairs: DataFrame, sets: DataFrame, by: Similarity) -> DataFrame:
    """The pairs (a, b) whose sets overlap enough."""
    @F.pandas_udf("long")
    def common(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
                          for a, b in zip(left, right)], dtype="int64")

    def side(name: str, *columns: str) -> DataFrame:
        return sets.select(F.col("doc").alias(name), *[F.col(x).alias(f"{name}_{x}") for x in columns])

    likely = (pairs.join(side("a", "size", "sketch"), "a").join(side("b", "size", "sketch"), "b")
              .filter(_may_link(by, "a_size", "b_size", "a_sketch", "b_sketch")).select("a", "b").distinct())
    both = likely.join(side("a", "size", "tokens"), "a").join(side("b", "size", "tokens"), "b")
    overlap = both.withColumn("common", common.asNondeterministic()("a_tokens", "b_tokens"))
    return overlap.filter(100 * F.col("common") >= by.percent * (F.col("a_size") + F.col("b_size") - F.col("common"))).select("a", "b")


def _may_link(by: Similarity, a_size: str, b_size: str, a_sketch: str, b_sketch: str) -> Column:
    """Whether sizes and sketches allow a link."""
    bits = sum((F.bit_count(F.get(a_sketch, F.lit(i)).bitwiseXOR(F.get(b_sketch, F.lit(i)))) for i in range(SKETCH_BITS // 64)),
               F.lit(0))
    sizes = 100 * F.least(a_size, b_size) >= by.percent * F.greatest(a_size, b_size)
    return sizes & (bits <= by.most_different(F.col(a_size) + F.col(b_size)))


def similar_groups(docs: DataFrame, key: str = "doc_id", by: Similarity = Similarity()) -> DataFrame:
    """(key, n_shingles, component_id) per row of docs; component_id is the smallest key reachable by links."""
    alike = F.count("*").over(Window.partitionBy("element"))
    spread = F.when(F.col("class") == 0, F.xxhash64("doc", "same")).otherwise(F.col("element"))  # documents' own rows need no common place
    rows = staged(_elements(docs, key, by).withColumn("element", spread).withColumn("n", alike).filter(
        "class = 0 OR n > 1"), "set-elements")
    own = rows.filter("class = 0").select("doc", "size", "same")
    equal = own.filter("doc IS NOT NULL AND size > 0").groupBy("same").agg(F.min("doc").alias("b"))
    copies = own.filter("size > 0").join(equal, "same").select(F.col("doc").alias("a"), "b").filter("a <> b")

    prefixes = staged(_prefixes(rows.filter("class > 0"), by), "set-prefixes")
    sets = staged(_sets(docs, key, prefixes.select("doc").distinct(), by), "sets")
    centre = prefixes.groupBy("element").agg(F.min(F.struct("own", "doc")).alias("centre"))
    nearest = (prefixes.join(centre, "element").filter("doc <> centre.doc")
               .groupBy(F.col("doc").alias("a")).agg(F.min("centre").alias("c")).select("a", F.col("c.doc").alias("b")))
    first = staged(copies.unionByName(_linked(nearest, sets, by)), "first-links")
    groups = components(first)

    known = prefixes.join(groups.withColumnRenamed("node", "doc"), "doc", "left").withColumn(
        "group", F.coalesce("component", "doc")).join(sets.select("doc", "size", "sketch"), "doc")
    members = staged(known.select("element", "doc", "group", "size", "sketch", "own"), "group-members")
    main = members.groupBy("element").agg(F.min(F.struct("own", "doc", "group"))["group"].alias("main"),
                                          F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
    apart = members.join(main.select("element", "main"), "element")
    left = apart.filter("group <> main").select("element", F.col("doc").alias("a"), F.col("group").alias("a_group"),
                                                F.col("size").alias("a_size"), F.col("sketch").alias("a_sketch"))
    right = apart.select("element", F.col("doc").alias("b"), F.col("group").alias("b_group"),
                         F.col("size").alias("b_size"), F.col("sketch").alias("b_sketch"))
    open_pairs = left.join(right, (left["element"] == right["element"]) & (F.col("a_group") != F.col("b_group")) & _may_link(
        by, "a_size", "b_size", "a_sketch", "b_sketch")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    found = components(first.unionByName(_linked(open_pairs.distinct(), sets, by)))
    return own.join(found.withColumnRenamed("node", "doc"), "doc", "left").select(
        F.col("doc").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))


def one_per_group(docs: DataFrame, key: str = "doc_id", by: Similarity = Similarity()) -> DataFrame:
    """docs without those that link, directly or through others, with a document of a smaller key.

    Of several rows with the same key one stays; rows without a key all stay.
    """
    groups = staged(similar_groups(docs, key, by), "similar-groups")
    known = groups.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(
        F.max(F.col(key) != F.col("component_id")).alias("_copy"), F.count("*").alias("_rows"))
    marks = staged(known.filter("_copy OR _rows > 1"), "similar-marks")  # few, so the texts can stay in place
    marked = docs.join(marks, F.col(key) == F.col("_key"), "left").filter("NOT coalesce(_copy, false)")
    once = marked.filter("_rows IS NULL").drop("_key", "_copy", "_rows")
    return once.unionByName(marked.filter("_rows > 1").drop("_key", "_copy", "_rows").dropDuplicates([key]))
