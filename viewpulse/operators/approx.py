"""Approximate variants of the distinct-count and quantile reports, for logs too large for exact
distinct counting.

Distinct users are estimated with HyperLogLog++ sketches (``approx_count_distinct``), whose registers
merge by maximum, so the estimate does not depend on row order or partitioning. Quantiles come from
mergeable quantile summaries (``percentile_approx``). Both aggregate map-side, so no group is ever
collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.taxonomy import PAIR_SERVICE
from viewpulse.functions.timeparts import month_of, year_of
from viewpulse.operators.reports import _pivot_counts, _real_item, top_k

# Relative standard deviation of the distinct-count sketches (1%, well inside a 5% tolerance).
DISTINCT_RSD = 0.01
SKETCH_BITS = 12  # of the small distinct-count sketches; about 1.6 % error
# Accuracy of the quantile summaries: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
QUANTILES: tuple[tuple[str, float], ...] = (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))


def approx_users(col: str = "user_id", rsd: float = DISTINCT_RSD):
    return F.approx_count_distinct(col, rsd)


def approx_usage_by_key(base: DataFrame, key: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """usage_by_key with an estimated distinct-user count; the service counts stay exact."""
    return (
        base.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*_pivot_counts(), approx_users(rsd=rsd).alias("user_count"))
    )


def approx_users_by_month(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    ts = F.col("session_ts")
    return events.groupBy(year_of(ts).alias("year"), month_of(ts).alias("month")).agg(
        approx_users(rsd=rsd).alias("user_count")
    )


def approx_top_items_by_users(events: DataFrame, k: int = 10) -> DataFrame:
    # This sketch stays small for items with few users, unlike that of approx_count_distinct.
    users = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_BITS))
    per_item = events.filter(_real_item()).groupBy("item_id").agg(users.alias("total_user"))
    return top_k(per_item, "total_user", k)


def session_length_quantiles(paired: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Pair count and approximate 50th, 90th and 99th percentile of pair durations per service."""
    stacked = paired.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(svc).alias("service"), F.col(col).alias("sec")) for col, svc in PAIR_SERVICE.items()
            ])
        ).alias("p")
    ).select("p.service", "p.sec").filter(F.col("sec").isNotNull())
    probs = [q for _, q in QUANTILES]
    agg = stacked.groupBy("service").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.percentile_approx("sec", probs, accuracy).alias("_q"),
    )
    return agg.select("service", "pairs", *[F.col("_q")[i].alias(name) for i, (name, _) in enumerate(QUANTILES)])
