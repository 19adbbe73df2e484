"""From raw documents to a training mix: quality, boilerplate, near copies, test leaks, source weights.

STAGES lists the steps in order. Each takes the session, the documents that the step before kept, and the
data root, and returns a DataFrame; run writes each result as Parquet and reads it back for the next step.
All but the last return the columns of the documents table. Rows may have NULLs, repeats or empty texts;
each operator's module says what becomes of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm import decontamination, line_dedup, mixing, quality_rules, similarity_join
from viewpulse.llm.common import staged
from viewpulse.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality rules keep."""
    return quality_rules.judge(docs).filter("kept").select(docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that are common on their source."""
    cleaned = line_dedup.drop_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    return similarity_join.one_per_group(docs)


def without_test_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that don't repeat benchmark items."""
    found = decontamination.find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return found.filter(~F.col("contaminated")).select(docs.columns)


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, with how often each enters it (copies) and the words it gives (taken)."""
    return mixing.mix(docs).filter("copies > 0")


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_boilerplate),
    ("near copies", without_near_copies),
    ("benchmark decontamination", without_test_leaks),
    ("source mix", weighted_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the documents of a data root."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
