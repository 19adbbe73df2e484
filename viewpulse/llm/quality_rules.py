"""Quality rules whose verdict also weighs how the rest of the host's documents fare.

Each document is measured once. Rule failures are summed per host, the host's failure rate is shrunk
towards the corpus by a beta prior fitted to all hosts, and the host's verdict is joined back, so a few
bad documents cannot condemn a small host, while a host that mostly serves junk goes as a whole.

Defined results for odd input: NULL or blank text has no words and fails; NULL hosts count as one host;
repeated rows are judged each by itself; an empty table gives an empty result; other columns pass
through untouched, except that a column named like an added one is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.common import let, staged, words

#: Characters of markup, tables and decoration.
SYMBOLS = r"[#*$%&|<>]+"


@dataclass(frozen=True)
class QualityPolicy:
    """Limits of the rules.

    window: words in a repeated window. min_words: fewest words of a document. max_repeat_percent: share
    of words in repeated windows. max_symbols_per_100_words: markup and table characters per 100 words.
    max_host_failure: shrunk failure rate above which all documents of a host go.
    """

    window: int = 5
    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 10
    max_host_failure: float = 0.5


def _covered(windows: Column, width: int) -> Column:
    """Words inside windows (given by hash, in text order) whose hash occurs at least twice."""
    order = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(s: Column) -> Column:
        def at(k: Column, step: int) -> Column:
            return F.coalesce(F.get(s, k + step)["h"] == F.get(s, k)["h"], F.lit(False))

        return F.sort_array(F.array_compact(F.transform(s, lambda x, k: F.when(at(k, 1) | at(k, -1), x["i"]))))

    def union_length(starts: Column) -> Column:
        steps = F.transform(starts, lambda x, k: F.least(F.lit(width), F.coalesce(F.get(starts, k + 1) - x, F.lit(width))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    return let(let(order, repeated), union_length)


def repeat_words(text_words: Column, width: int) -> Column:
    """Number of words inside width-word windows that occur twice or more in the array, first included."""
    def count(hashes: Column) -> Column:
        n = F.size(hashes) - width + 1
        windows = F.transform(F.sequence(F.lit(0), n - 1),
                              lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)]))
        found = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _covered(w, width)).otherwise(0))
        return F.when(n >= 2, found).otherwise(0)

    return let(F.transform(text_words, lambda w: F.xxhash64(w)), count)


def measure(docs: DataFrame, policy: QualityPolicy) -> DataFrame:
    """docs with word and line counts, base_failed (length and repetition) and failed (any rule)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.withColumn("_words", words(F.col("text"))).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeat_words(F.col("_words"), policy.window).cast("long"),
    }).drop("_words")
    base = (F.col("n_words") < policy.min_words) | (
        100 * F.col("n_repeat_words") > policy.max_repeat_percent * F.col("n_words"))
    symbols = 100 * F.col("n_symbols") > policy.max_symbols_per_100_words * F.col("n_words")
    return counted.withColumn("base_failed", base).withColumn("failed", F.col("base_failed") | symbols)


def host_rates(measured: DataFrame, host: str) -> DataFrame:
    """Per host: n_docs, n_failed and host_failure, the failure rate shrunk by an empirical beta prior.

    The prior's mean and spread come from all hosts by the method of moments, each host weighted by its
    documents. Without any spread between hosts, every host gets the corpus rate.
    """
    hosts = staged(measured.groupBy(F.col(host).alias("_host")).agg(
        F.count("*").alias("n_docs"), F.count_if("failed").alias("n_failed")), "host-rates")
    rate = F.col("n_failed") / F.col("n_docs")
    n, mean, square, n_hosts = hosts.agg(
        F.sum("n_docs"), F.sum("n_failed") / F.sum("n_docs"), F.sum(F.col("n_docs") * rate * rate) / F.sum("n_docs"),
        F.count("*")).first()
    if not n:
        return hosts.withColumn("host_failure", rate)
    sampling = mean * (1 - mean) * n_hosts / n
    spread = square - mean * mean - sampling
    strength = mean * (1 - mean) / spread - 1 if spread > 0 else None
    if strength is None:
        return hosts.withColumn("host_failure", F.lit(mean))
    strength = max(strength, 1.0)
    return hosts.withColumn("host_failure", (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength))


def judge(docs: DataFrame, host: str = "source", policy: QualityPolicy = QualityPolicy(),
          rates: DataFrame | None = None) -> DataFrame:
    """docs with the counts of measure, the host's host_failure, and kept.

    A document is kept when it fails no rule and its host's shrunk failure rate is within the limit.
    rates: the result of host_rates, when the caller has it already.
    """
    measured = measure(docs, policy)
    if rates is None:
        rates = host_rates(measured, host)
    verdicts = rates.select("_host", "host_failure")
    return measured.join(verdicts, measured[host].eqNullSafe(verdicts["_host"]), "left").drop("_host").withColumn(
        "kept", ~F.col("failed") & (F.coalesce("host_failure", F.lit(0.0)) <= policy.max_host_failure))


def quality_report(docs: DataFrame, key: str = "doc_id", host: str = "source",
                   policy: QualityPolicy = QualityPolicy()) -> DataFrame:
    """judge without the texts: every document is measured once and only its counts are staged."""
    counts = staged(measure(docs.select(key, host, "text"), policy).drop("text"), "quality-counts")
    verdicts = host_rates(counts, host).select("_host", "host_failure")
    return counts.join(verdicts, counts[host].eqNullSafe(verdicts["_host"]), "left").drop("_host").withColumn(
        "kept", ~F.col("failed") & (F.coalesce("host_failure", F.lit(0.0)) <= policy.max_host_failure))
