"""The corpus operators applied to whole tables of a data root, with production parameters.

Each function takes a session and a data root and reads '<root>/<table>.parquet'.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm import (
    decontamination, html_text, line_dedup, mixing, quality_rules, sentence_pieces, similarity_join, substring_dedup,
    token_counts, warc, whitening,
)
from viewpulse.sources.tables import read_table
from viewpulse.sources.workspace import run_folder


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of every document and whether the quality rules and its source's record keep it."""
    judged = quality_rules.quality_report(read_table(spark, root, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "source", "host_failure")


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as compressed WARC records, equal payloads once, and list the records read back."""
    folder = run_folder(spark, "page-archive")
    warc.write_archives(read_table(spark, root, "pages"), folder)
    columns = ("record_key", "payload_bytes", "payload_digest", "record_type", "refers_to_key", "url")
    return warc.read_archives(spark, folder, columns).select(
        F.col("record_key").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to_key").cast("long").alias("refers_to"), "url")


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that more than a tenth of its source's documents carry."""
    cleaned = line_dedup.drop_boilerplate(read_table(spark, root, "documents"))
    return cleaned.select("doc_id", "source", "n_lines", "n_dropped", "text")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under the unigram vocabulary in TOKENIZER_DIR."""
    scores = token_counts.rank_scored_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts.count_tokens(read_table(spark, root, "documents"), scores).select("doc_id", "source", "n_tokens")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document's word count, words lost to earlier copies of its passages, and hash of the rest."""
    left = substring_dedup.drop_repeated_passages(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document's overlap with the benchmark items, and whether it counts as contaminated."""
    found = decontamination.find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of documents that share 90 % of their three-word shingles."""
    by = similarity_join.Similarity(width=3, percent=90)
    return similarity_join.similar_groups(read_table(spark, root, "documents"), by=by)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(read_table(spark, root, "pages")).select("page_id", "url", "text", "n_chars")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document enter a mix of one and a half times the corpus."""
    mixed = mixing.mix(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of pieces under the model in TOKENIZER_DIR, and hashes of their ids and decoded text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sentence_pieces.encode_documents(read_table(spark, root, "documents").select("doc_id", "text"), model)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's coordinates along the four main components, one row per component."""
    white = whitening.whiten(read_table(spark, root, "embeddings").select("vec_id", "embedding"), components=4)
    return white.select("vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened")).select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n", F.col("deviation").cast("long").alias("deviation"),
        F.col("col").alias("whitened"), F.get("explained", F.col("pos")).alias("explained"), "identity_error")
