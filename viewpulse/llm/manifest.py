"""A manifest that proves which documents a data set holds: a Merkle tree over its rows.

Each document is a leaf, the hash of its fields. In every group the leaves stand in the order of their keys,
and each run of consecutive nodes becomes one parent, the hash of its members, until one node is left: the
group's subroot. The subroots, in the order of their groups, lead to the root in the same way. With the siblings
on its way up, a single document can be checked against the root without the rest of the data.

A node is kept on the row of its first leaf. On every level its siblings therefore stand at fixed distances, and
lag and lead columns fetch them; the node's slot in its run and the run's length tell which of them count. The
rows of a group are cut into blocks of whole subtrees, so a group of any size is spread over many tasks, and the
tops of all blocks form the next, far smaller table.

Defined results for odd input: a missing field is hashed as '-'; a missing group is a group of its own and comes
first; rows without a key come first in their group, rows with equal keys follow the order of their hashes, and
equal rows are leaves of their own; an empty table gives an empty manifest. Other columns are left out unless the
caller keeps them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.llm.common import staged

FIELDS: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")

#: Children of a node.
FANOUT = 2

#: Levels that one pass over a table builds; its blocks hold FANOUT ** LEVELS rows.
LEVELS = 8

NO_SIBLINGS = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts joined, in lower-case hex."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_of(*fields: Column) -> Column:
    """Hash of a row's fields. Each is written with its length, so no two different rows read alike."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(written, fields))


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf leads to with the siblings of each level."""
    return F.aggregate(siblings, leaf, lambda node, level: digest(level["before"], node, level["after"]))


def proof_digest(siblings: Column) -> Column:
    """One hash over all siblings, from the leaf up and from left to right."""
    return digest(F.array_join(F.transform(siblings, lambda level: F.concat(level["before"], level["after"])), ""))


def _numbered(leaves: DataFrame) -> DataFrame:
    """leaves with at, each row's place in its group from 0, and n, the rows of the group.

    Sorted ranges are counted first; a row's place is its place in its range plus the rows of earlier ones.
    """
    order = [F.col("key").asc_nulls_first(), F.col("leaf")]
    ranges = staged(leaves.repartitionByRange("group", *order).withColumn("range", F.spark_partition_id()), "manifest-leaves")
    sizes = ranges.groupBy("group", "range").agg(F.count("*").alias("rows"))
    of_group = Window.partitionBy("group")
    earlier = of_group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("group", "range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("earlier"),
                         F.sum("rows").over(of_group).alias("n"))
    place = F.row_number().over(Window.partitionBy("group", "range").orderBy(*order)) - 1
    return ranges.withColumn("place", place).join(sizes, ["group", "range"]).withColumn(
        "at", F.col("place") + F.col("earlier")).drop("range", "place", "earlier")


def _subtrees(nodes: DataFrame, levels: int, fanout: int) -> DataFrame:
    """Build some levels above nodes (group, at, n, node): adds siblings, and top on the first row of a block."""
    row = Window.partitionBy("group", "block").orderBy("at")
    rows = nodes.withColumns({"block": F.floor(F.col("at") / fanout ** levels), "top": F.col("node")})

    def masks(level: int) -> tuple[int, Column, Column, Column]:
        step = fanout ** level
        count, index = F.ceil(F.col("n") / step), F.floor(F.col("at") / step)
        slot = F.pmod(index, F.lit(fanout))
        return step, slot, F.least(F.lit(fanout), count - index + slot), (F.pmod("at", F.lit(step)) == 0) & (count > 1)

    for level in range(levels):
        step, slot, run, used = masks(level)
        near = {d: F.lag("top", d * step) if d > 0 else F.lead("top", -d * step) for d in range(fanout - 1, -fanout, -1) if d}
        rows = rows.withColumns({f"near{d}": column.over(row) for d, column in near.items()})
        known = {d: F.when(slot >= d if d > 0 else slot - d < run, F.col(f"near{d}")) for d in near}
        before = F.concat_ws("", *[known[d] for d in near if d > 0])
        after = F.concat_ws("", *[known[d] for d in near if d < 0])
        rows = rows.withColumn(f"level{level}", F.when(used, F.struct(before.alias("before"), after.alias("after"))))
        parent = F.when(used & (slot == 0), digest(F.col("top"), F.col(f"level{level}.after")))
        rows = rows.withColumn("top", F.when(F.ceil(F.col("n") / step) > 1, parent).otherwise(F.col("top"))).drop(
            *[f"near{d}" for d in near])
    # Hand the siblings of every parent down to its children.
    rows = rows.withColumn("siblings", F.array().cast(NO_SIBLINGS))
    for level in reversed(range(levels)):
        step, slot, _, used = masks(level)
        rows = rows.withColumns({f"above{d}": F.lag("siblings", d * step).over(row) for d in range(1, fanout)})
        above = F.coalesce(*[F.when(slot == d, F.col(f"above{d}")) for d in range(1, fanout)], F.col("siblings"))
        rows = rows.withColumn("siblings", F.when(used, F.concat(F.array(f"level{level}"), above)).otherwise(
            F.col("siblings"))).drop(f"level{level}", *[f"above{d}" for d in range(1, fanout)])
    return rows


def _climb(nodes: DataFrame, largest: int, fanout: int) -> DataFrame:
    """nodes (group, at, n, node, ...) with siblings, all those up to the top of the group, and top.

    largest: the rows of the largest group.
    """
    if largest <= 1:
        return nodes.withColumns({"siblings": F.array().cast(NO_SIBLINGS), "top": F.col("node")})
    levels = min(LEVELS, math.ceil(math.log(largest, fanout)) + 1)
    size = fanout ** levels
    rows = staged(_subtrees(nodes, levels, fanout), "manifest-level")
    tops = rows.filter(F.pmod("at", F.lit(size)) == 0).select(
        "group", F.col("block").alias("at"), F.ceil(F.col("n") / size).alias("n"), F.col("top").alias("node"))
    above = _climb(tops, math.ceil(largest / size), fanout).select(
        "group", F.col("at").alias("block"), F.col("siblings").alias("higher"), F.col("top").alias("highest"))
    return rows.join(above, ["group", "block"]).withColumns(
        {"siblings": F.concat("siblings", "higher"), "top": F.col("highest")}).drop("block", "higher", "highest")


def build_manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, group: str = "lang", key: str = "doc_id",
                   keep: tuple[str, ...] = (), fanout: int = FANOUT) -> DataFrame:
    """One row per document: its key, leaf, subroot, root and siblings, and the columns in keep.

    siblings holds, for every level from the leaf to the root, the joined hashes before and after the node.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # a missing group comes first
    kept = F.struct(F.lit(0).alias("_"), *[F.col(c) for c in keep])
    leaves = staged(docs.select(name.alias("group"), F.col(key).alias("key"), leaf_of(*map(F.col, fields)).alias("leaf"),
                                kept.alias("kept")), "manifest-hashes")
    largest = leaves.groupBy("group").count().agg(F.max("count"), F.count("*")).first()
    groups = _climb(_numbered(leaves).withColumn("node", F.col("leaf")), largest[0] or 0, fanout)
    subroots = groups.filter("at = 0").select(F.lit("").alias("group"), F.col("group").alias("key"), F.col("top").alias("leaf"))
    roots = _climb(_numbered(subroots).withColumn("node", F.col("leaf")), largest[1], fanout).select(
        F.col("key").alias("group"), F.col("siblings").alias("higher"), F.col("top").alias("root"))
    return groups.join(roots, "group").select(
        F.col("key").alias(key), *[F.col(f"kept.{c}").alias(c) for c in keep], "leaf", F.col("top").alias("subroot"), "root",
        F.concat("siblings", "higher").alias("siblings"))
