"""Mixing sources to target weights by dependent (pivotal) rounding.

A source's target decides how often each of its documents should be copied on average, e.g. 1.4 times.
Every document gets the whole copies; the fraction is settled by pairing documents: a random transfer of
words between two of them makes one fraction 0 or 1 and leaves the words of the pair, and each document's
expected share, unchanged. One fractional document is left per group of documents. These residuals are
paired again, level by level, until each source has one left, so a source's words miss its target by less
than one document, however many tasks take part.

Choices depend only on a document's source, id and text and on the seed, so reruns agree. Defined results
for odd input: NULL or blank text has size 0 and is never taken; NULL is a source of its own, ordered
last; identical rows form one unit and are copied equally often; an empty table gives an empty result.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.llm.common import staged, words

#: Documents that one task pairs up; each such group passes one residual to the next level.
GROUP_UNITS = 20_000


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """sources with a weight from the cycle, by source name in code point order, NULL last.

    Ranks all sources in one task; the table has one row per source.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, cycle)), F.pmod(rank, F.lit(len(cycle)))))


def source_targets(sources: DataFrame, share: float, max_copies: float) -> DataFrame:
    """sources (source, source_size, weight) with target, the words each source should give.

    share times all words are dealt out by weight. A source stops at max_copies times its size; what it
    can't give is dealt to the others by weight, until no source is above its limit.
    """
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    limit = F.col("source_size") * max_copies
    level = 0.0
    while True:
        full = limit <= F.col("weight") * level
        given, open_weight = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        following = (share * total - (given or 0.0)) / open_weight if open_weight else level
        if following <= level:
            break
        level = following
    return sources.withColumn("target", F.least(limit, F.col("weight") * level).cast("double"))


def _pivot(units: pd.DataFrame) -> pd.DataFrame:
    """Settle all fractions of one group but one, large documents first, so that a small one is left."""
    units = units.sort_values(["size", "unit"], ascending=False, kind="stable")
    size, part, draw = units["size"].tolist(), units["part"].tolist(), units["draw"].tolist()
    held = -1
    for i, x in enumerate(part):
        if x <= 0.0 or x >= 1.0:
            continue
        if held < 0:
            held = i
            continue
        a, b = size[held], size[i]
        up = min(a * (1 - part[held]), b * x)  # words that can move from i to the held unit
        down = min(a * part[held], b * (1 - x))  # and from the held unit to i
        if draw[i] * (up + down) < down:
            settled = a * (1 - part[held]) <= b * x
            part[held], part[i] = (1.0, x - up / b) if settled else (part[held] + up / a, 0.0)
        else:
            settled = a * part[held] <= b * (1 - x)
            part[held], part[i] = (0.0, x + down / b) if settled else (part[held] - down / a, 1.0)
        if settled:
            held = i
        if not 1e-9 < part[held] < 1 - 1e-9:  # both came out whole
            part[held] = float(round(part[held]))
            held = -1
    return units.assign(part=part)[["source", "unit", "size", "copies", "part"]]


def _round_copies(units: DataFrame, seed: int) -> DataFrame:
    """units (source, unit, size, copies, part) with every part settled to 0 or 1."""
    settled, level = None, 0
    schema = units.schema
    open_units = units
    while True:
        counts = staged(open_units.groupBy("source").agg(F.count("*").alias("n")), "mix-counts")
        largest = counts.agg(F.max("n")).first()[0] or 0
        last = largest <= GROUP_UNITS
        groups = F.ceil(F.col("n") / GROUP_UNITS)
        dealt = open_units.join(counts.withColumnRenamed("source", "_source"),
                                F.col("source").eqNullSafe(F.col("_source"))).select(
            "source", "unit", "size", "copies", "part", F.pmod(F.xxhash64(F.lit(level), "unit"), groups).alias("_group"),
            (F.pmod(F.xxhash64(F.lit(seed), F.lit(level), "unit"), F.lit(1 << 52)) / float(1 << 52)).alias("draw"))
        paired = staged(dealt.groupBy("source", "_group").applyInPandas(_pivot, schema), "mix-level")
        fraction = (F.col("part") > 0) & (F.col("part") < 1)
        if last:
            final = (F.pmod(F.xxhash64(F.lit(seed), F.lit("last"), "unit"), F.lit(1 << 52)) / float(1 << 52)) < F.col("part")
            done = paired.withColumn("part", F.when(fraction, final.cast("double")).otherwise(F.col("part")))
            return done if settled is None else settled.unionByName(done)
        done = paired.filter(~fraction)
        settled = done if settled is None else settled.unionByName(done)
        open_units, level = paired.filter(fraction), level + 1


def mix(docs: DataFrame, share: float = 1.5, max_copies: float = 2.0,
        cycle: tuple[float, ...] = (3.0, 1.0, 2.0), seed: int = 17) -> DataFrame:
    """docs (doc_id, source, text and any others) with size, source_size, target, copies and taken.

    share: words of the mix per word of the input. max_copies: most copies of a document (a whole
    number). copies says how often a document enters the mix, taken how many words that gives.
    """
    key = F.xxhash64("source", "doc_id", "text")
    units = staged(docs.select("source", key.alias("unit"), F.size(words(F.col("text"))).cast("long").alias("one")).groupBy(
        "source", "unit").agg(F.sum("one").alias("size"), F.max("one").alias("one")), "mix-units")
    sizes = staged(units.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-sources")
    targets = staged(source_targets(cyclic_weights(sizes, cycle), share, max_copies), "mix-targets")
    of = targets.select(F.col("source").alias("_source"), "source_size", "target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    wanted = units.filter("size > 0").join(of, F.col("source").eqNullSafe(F.col("_source"))).select(
        "source", "unit", "size", F.floor(rate).alias("copies"), (rate - F.floor(rate)).alias("part"))
    chosen = _round_copies(wanted, seed).select(
        F.col("unit").alias("_unit"), (F.col("copies") + F.col("part")).cast("long").alias("_copies"))
    return (docs.withColumns({"_key": key, "size": F.size(words(F.col("text"))).cast("long")})
            .join(chosen, F.col("_key") == F.col("_unit"), "left")
            .join(of, docs["source"].eqNullSafe(of["_source"]), "left")
            .withColumn("copies", F.coalesce("_copies", F.lit(0).cast("long")))
            .withColumn("taken", F.col("copies") * F.col("size"))
            .drop("_key", "_unit", "_copies", "_source"))
