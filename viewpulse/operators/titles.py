"""What viewers of a video title also watch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VOD_PLAYS: tuple[str, ...] = ("PlayVOD", "StartVOD")

#: Titles of one box that one task pairs with each other.
BLOCK_TITLES = 200


def played_titles(events: DataFrame) -> DataFrame:
    """(user_id, item_id): the titles that each known box played, each once."""
    plays = F.col("event").isin(*VOD_PLAYS) & F.col("user_id").isNotNull() & (F.col("item_id") != "")
    return events.filter(plays).select("user_id", "item_id").distinct()


def related_titles(events: DataFrame, most: int = 10, block_titles: int = BLOCK_TITLES) -> DataFrame:
    """For each title, the titles that most of its boxes played too, with their position and the shared boxes.

    Of equally shared titles, the one that fewer boxes played comes first. A box with very many titles, such as a shop's
    demo unit, has them dealt into blocks, and each pair of blocks is a join key of its own, so its work is split.
    """
    plays = played_titles(events)
    blocks = plays.groupBy("user_id").agg(F.ceil(F.count("*") / block_titles).alias("blocks"))
    dealt = plays.join(blocks, "user_id").withColumn("block", F.pmod(F.xxhash64("item_id"), F.col("blocks")))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = dealt.select("user_id", "item_id", "block", every.alias("other_block"))
    right = dealt.select("user_id", F.col("item_id").alias("related_item_id"), F.col("block").alias("other_block"), every.alias("block"))
    shared = (left.join(right, ["user_id", "block", "other_block"]).filter("item_id < related_item_id")
              .groupBy("item_id", "related_item_id").agg(F.count("*").alias("shared_boxes")))
    both = shared.unionByName(shared.select(F.col("item_id").alias("related_item_id"), F.col("related_item_id").alias("item_id"),
                                            "shared_boxes"))
    audience = plays.groupBy(F.col("item_id").alias("related_item_id")).agg(F.count("*").alias("boxes"))
    order = Window.partitionBy("item_id").orderBy(F.desc("shared_boxes"), "boxes", "related_item_id")
    return (both.join(audience, "related_item_id").withColumn("position", F.row_number().over(order))
            .filter(F.col("position") <= most).select("item_id", "related_item_id", "position", "shared_boxes"))
