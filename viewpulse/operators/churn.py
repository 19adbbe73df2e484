"""How likely each box is to fall silent, learned from the boxes that fell silent before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.timeparts import day_of, year_of

#: Days that a box must be silent to count as lost.
SILENT_DAYS = 31

#: Days before a point in time that describe a box.
KNOWN_DAYS = 30

FEATURES: tuple[str, ...] = ("days_silent", "active_days", "active_last_week")


def _habits(days: DataFrame, at: dt.date) -> DataFrame:
    """How a box behaved up to a date: small whole numbers, from its active days before that date."""
    ago = F.datediff(F.lit(at), "day")
    return days.filter(ago > 0).groupBy("user_id").agg(
        F.least(F.min(ago), F.lit(KNOWN_DAYS + 1)).alias("days_silent"),
        F.count_if(ago <= KNOWN_DAYS).alias("active_days"), F.count_if(ago <= 7).alias("active_last_week"))


def churn_scores(events: DataFrame, cutoff: dt.date, year: int = 2026) -> DataFrame:
    """Each box active before cutoff, whether it was silent for the SILENT_DAYS from there on, and its score from 0 to 1.

    The model learns from an earlier date: how boxes behaved up to then, and which were silent from then to the cutoff.
    No later event has a part in the scores. Boxes that behaved alike are counted together, so the training table has
    some thousand rows at most, however many boxes there are; in one fixed order it gives the same model on every run.
    """
    timed = events.filter(F.col("user_id").isNotNull() & (year_of(F.col("session_ts")) == year))
    days = timed.select("user_id", day_of(F.col("session_ts")).alias("day")).distinct()
    earlier = cutoff - dt.timedelta(days=SILENT_DAYS)

    def silent_from(start: dt.date) -> DataFrame:
        end = start + dt.timedelta(days=SILENT_DAYS)
        back = days.filter((F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(end))).select("user_id").distinct()
        return _habits(days, start).join(back.withColumn("back", F.lit(True)), "user_id", "left").withColumn(
            "churned", F.col("back").isNull())

    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    seen = silent_from(earlier).groupBy(*FEATURES, "churned").agg(F.count("*").cast("double").alias("boxes"))
    ordered = seen.withColumn("label", F.col("churned").cast("double")).repartition(1).sortWithinPartitions(*FEATURES, "label")
    now = silent_from(cutoff)
    if ordered.isEmpty():  # no history to learn from
        return now.select("user_id", "churned", F.lit(0.5).alias("churn_score"))
    model = LogisticRegression(weightCol="boxes", regParam=0.01).fit(vectors.transform(ordered))
    score = F.get(vector_to_array("probability"), F.lit(1))
    return model.transform(vectors.transform(now)).select("user_id", "churned", score.alias("churn_score"))
