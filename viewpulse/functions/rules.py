"""Business rules: behaviour segments and tenure buckets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SegmentRules:
    """Ordered behaviour-segment rules; the first rule that holds wins."""

    heavy_ratio: float = 0.6
    heavy_vod_plays: int = 10
    heavy_iptv_sessions: int = 10
    zapper_sessions: int = 10
    zapper_ratio: float = 0.7
    explorer_events: int = 5
    explorer_max_plays: int = 5
    inactive_events: int = 5
    zap_seconds: float = 60.0

    def segment(self) -> Column:
        """Segment of a feature row with vod_ratio, iptv_ratio, play_vod_cnt, iptv_sessions,
        zapping_ratio, explore_events and total_events."""
        c = F.col
        return (
            F.when((c("vod_ratio") >= self.heavy_ratio) & (c("play_vod_cnt") >= self.heavy_vod_plays),
                   F.lit("heavy_vod"))
            .when((c("iptv_ratio") >= self.heavy_ratio) & (c("iptv_sessions") >= self.heavy_iptv_sessions),
                  F.lit("heavy_iptv"))
            .when((c("iptv_sessions") >= self.zapper_sessions) & (c("zapping_ratio") >= self.zapper_ratio),
                  F.lit("zapper"))
            .when((c("explore_events") >= self.explorer_events) & (c("play_vod_cnt") <= self.explorer_max_plays),
                  F.lit("explorer"))
            .when(c("total_events") < self.inactive_events, F.lit("inactive"))
            .otherwise(F.lit("mixed"))
        )


DEFAULT_RULES = SegmentRules()

# Label of subscribers that sent no event at all.
NO_LOG_SEGMENT = "inactive_no_log"


@dataclass(frozen=True)
class TenureRules:
    """Tenure buckets: new below the first bound, mid below the second, loyal otherwise (NULL too)."""

    new_below: int = 30
    mid_below: int = 180

    def bucket(self, days: Column) -> Column:
        return (
            F.when(days < self.new_below, F.lit("new_user"))
            .when((days >= self.new_below) & (days < self.mid_below), F.lit("mid_user"))
            .otherwise(F.lit("loyal_user"))
        )


DEFAULT_TENURE = TenureRules()
