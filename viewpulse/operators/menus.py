"""Ways through the video menus: which of them lead to a play, and how often the same ones lead nowhere.

A sitting is cut at its plays. The menu events before a play are its run-up; those after the last play are a dead
end. A path is a list of event names, and a piece contains it if the names stand there in that order, with or
without others between.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.functions.taxonomy import SERVICE_EVENTS, VOD
from viewpulse.functions.timeparts import hour_index, year_of
from viewpulse.operators.audience import BREAK_MINUTES, YEAR, ends_sitting
from viewpulse.operators.events import EVENT_ORDER
from viewpulse.operators.titles import VOD_PLAYS


def menu_rows(paired: DataFrame, year: int = YEAR, break_minutes: int = BREAK_MINUTES) -> DataFrame:
    """The rows of the paired log that belong to the video menus, play a title or end a sitting; play and ends say which."""
    play = F.coalesce(F.col("event").isin(*VOD_PLAYS), F.lit(False))
    rows = paired.filter(F.col("user_id").isNotNull() & (year_of(F.col("session_ts")) == year)).select(
        "user_id", *EVENT_ORDER, hour_index(F.col("session_ts")).alias("hour"), play.alias("play"),
        ends_sitting(break_minutes).alias("ends"))
    return rows.filter(F.col("ends") | F.col("event").isin(*SERVICE_EVENTS[VOD]))


def menu_pieces(paired: DataFrame, year: int = YEAR, break_minutes: int = BREAK_MINUTES) -> DataFrame:
    """(played, names): the menu events of each piece in order, and whether a play follows. Run-ups may be empty.

    A row's piece is the number of plays and sitting ends before it. Each hour of a box is counted on its own and then
    moved up by the hours before it, so a box with very many rows is split over many tasks.
    """
    rows = menu_rows(paired, year, break_minutes)
    in_hour = Window.partitionBy("user_id", "hour").orderBy(*[F.col(c).asc_nulls_first() for c in EVENT_ORDER])
    cut = (F.col("play") | F.col("ends")).cast("long")
    earlier = F.coalesce(F.sum(cut).over(in_hour.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = rows.select("user_id", "hour", "event", "play", earlier.alias("cuts"), F.row_number().over(in_hour).alias("place"))
    hours = rows.groupBy("user_id", "hour").agg(F.sum(cut).alias("cuts"))
    hours_before = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    shifts = hours.select("user_id", "hour", F.coalesce(F.sum("cuts").over(hours_before), F.lit(0)).alias("shift"))
    menu = F.when(F.col("event").isin(*SERVICE_EVENTS[VOD]) & ~F.col("play"), F.struct("hour", "place", "event"))
    return (placed.join(shifts, ["user_id", "hour"]).groupBy("user_id", (F.col("cuts") + F.col("shift")).alias("piece"))
            .agg(F.max("play").alias("played"), F.sort_array(F.collect_list(menu))["event"].alias("names"))
            .filter("played OR size(names) > 0").select("played", "names"))


def contained_paths(names: list[str], paths: dict) -> Iterator[str]:
    """The paths that names contain, each once. paths is a tree by event name; None holds a path that ends there."""
    waiting = [(paths, 0)]
    while waiting:
        tree, start = waiting.pop()
        if None in tree:
            yield tree[None]
        for name, longer in tree.items():
            if name is not None and name in names[start:]:
                waiting.append((longer, names.index(name, start) + 1))


def paths_to_play(pieces: DataFrame, one_in: int = 1000) -> DataFrame:
    """Each path that at least one in so many run-ups contain: path, plays and dead_ends, the pieces that contain it.

    How many paths are that frequent depends on the menus, not on the size of the log, so the tasks that search the dead
    ends can hold them all.
    """
    run_ups, filled = pieces.filter("played").agg(F.count("*"), F.count_if(F.size("names") > 0)).first()
    least = max(1, -(-run_ups // one_in))
    if filled < least:
        return pieces.sparkSession.createDataFrame([], "path string, plays long, dead_ends long")
    longest = pieces.agg(F.max(F.size("names"))).first()[0]
    lists = pieces.filter("played AND size(names) > 0").select(F.transform("names", lambda name: F.array(name)).alias("sequence"))
    found = PrefixSpan(minSupport=(least - 0.5) / filled, maxPatternLength=longest).findFrequentSequentialPatterns(lists)
    frequent = found.select(F.array_join(F.flatten("sequence"), " > ").alias("path"), F.col("freq").alias("plays"))
    tree: dict = {}
    for row in frequent.collect():
        node = tree
        for name in row.path.split(" > "):
            node = node.setdefault(name, {})
        node[None] = row.path

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            totals: dict[str, int] = {}
            for names, n in zip(batch["names"], batch["n"]):
                for path in contained_paths(list(names), tree):
                    totals[path] = totals.get(path, 0) + int(n)
            yield pd.DataFrame({"path": list(totals), "n": list(totals.values())}, columns=["path", "n"])

    ends = pieces.filter("NOT played").groupBy("names").agg(F.count("*").alias("n"))
    dead = ends.mapInPandas(search, "path string, n long").groupBy("path").agg(F.sum("n").alias("dead_ends"))
    return frequent.join(dead, "path", "left").select("path", "plays", F.coalesce("dead_ends", F.lit(0)).alias("dead_ends"))
