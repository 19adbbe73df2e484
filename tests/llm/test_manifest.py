"""The manifest equals a tree built in plain Python, and tells changed documents from unchanged ones."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from viewpulse.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    doc, text, lang, source, size = row
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, source, lang, size, text)))


def _tree(nodes, fanout):
    """The top of a tree and the siblings of each leaf, lowest first."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    paths[leaf] += [nodes[j] for j in run if j != i]
        members = [sum((members[i] for i in run), []) for run in runs]
        nodes = [_hash(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def _expected(rows, fanout):
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = []
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        trees.append(_tree([_leaf(r) for r in groups[name]], fanout))
    root, higher = _tree([top for top, _ in trees], fanout)
    return sorted((str(row[0]), _leaf(row), top, root, _hash(*path, *above))
                  for name, (top, paths), above in zip(names, trees, higher) for row, path in zip(groups[name], paths))


@pytest.mark.parametrize("fanout, n", [(2, 600), (3, 90), (2, 1)])
def test_manifest_equals_a_plain_tree(spark, fanout, n):
    rng = random.Random(n)
    rows = [(i, rng.choice([None, "", f"é text {i}"]), rng.choice(["en"] * 8 + ["de", None, "fr"]), rng.choice(["a", None]), i) for i in range(n)]
    if n > 1:  # repeated rows, one without any value, and a group of one
        rows += [rows[5], rows[5], (None,) * 5, (n, "alone", "zz", "a", 5)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"leaf": F.lit("own"), "siblings": F.lit(1)}).repartition(3)
    found = manifest.build_manifest(docs, fanout=fanout).withColumns(
        {"proof": manifest.proof_digest(F.col("siblings")), "folded": manifest.fold(F.col("leaf"), F.col("siblings"))}).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof) for r in found) == _expected(rows, fanout)
    assert all(r.folded == r.root for r in found)


def test_a_changed_document_misses_the_root(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "en", "a", i) for i in range(9)], SCHEMA)
    now = manifest.leaf_of(*[F.lit("changed") if c == "text" else F.col(c) for c in manifest.FIELDS])
    found = manifest.build_manifest(docs.withColumn("now", F.when(F.col("doc_id") == 4, now).otherwise(
        manifest.leaf_of(*map(F.col, manifest.FIELDS)))), keep=("now",))
    wrong = found.filter(manifest.fold(F.col("now"), F.col("siblings")) != F.col("root"))
    assert [r.doc_id for r in wrong.collect()] == [4]


def test_empty_table(spark):
    assert manifest.build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
