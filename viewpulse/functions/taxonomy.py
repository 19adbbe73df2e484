"""The service taxonomy of box events and the event groups the reports use.

Event names are matched exactly and case-sensitively; odd spellings such as 'Show schedule' and
'Turn on from Stanby' are the names boxes really send and must stay as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VOD = "VOD"
IPTV = "IPTV"
TIMESHIFT = "Timeshift"
SYSTEM = "System"
OTHER = "Other"

# Event names of each service, in the order of the service catalogue.
SERVICE_EVENTS: dict[str, tuple[str, ...]] = {
    VOD: (
        "StartVOD", "PlayVOD", "StopVOD", "PauseVOD", "NextVOD", "PreviousVOD", "EnterVOD",
        "EnterDetailVOD", "EnterFolderVOD", "EnterSearchVOD", "SearchVOD", "ChangeModule",
        "RemoveFavorite", "InsertFavorite",
    ),
    IPTV: (
        "EnterIPTV", "StartChannel", "StopChannel", "ShowChannelList", "ExitChannelList",
        "FavouriteChannelList", "ShowEPG", "ExitEPG", "Show schedule", "ExitSchedule", "PiPSwitch",
        "ExitPIP",
    ),
    TIMESHIFT: ("StartTimeshift", "StopTimeshift"),
    SYSTEM: ("Standby", "Turn on from Stanby", "SetAlarm", "GetDRMKeySuccessful", "GetDRMKeyFailed"),
}

# Services in the column order of the per-user counts; Other takes every unknown name and NULL.
SERVICES: tuple[str, ...] = (VOD, IPTV, TIMESHIFT, SYSTEM, OTHER)

# Catalogue browsing events counted as exploring.
EXPLORE_EVENTS: tuple[str, ...] = ("EnterSearchVOD", "EnterFolderVOD", "SearchVOD", "EnterDetailVOD")

# Funnel steps: output column and the event that marks it.
VOD_FUNNEL: tuple[tuple[str, str], ...] = (
    ("enter_vod", "EnterVOD"), ("start_vod", "StartVOD"), ("play_vod", "PlayVOD"), ("stop_vod", "StopVOD"),
)
IPTV_FUNNEL: tuple[tuple[str, str], ...] = (
    ("enter_iptv", "EnterIPTV"), ("start_ch", "StartChannel"), ("stop_ch", "StopChannel"),
)

# Start/stop pairs: duration column, start events, the stop event that must come next.
PAIR_RULES: tuple[tuple[str, tuple[str, ...], str], ...] = (
    ("vod_session_sec", ("PlayVOD", "StartVOD"), "StopVOD"),
    ("iptv_session_sec", ("StartChannel",), "StopChannel"),
    ("ts_session_sec", ("StartTimeshift",), "StopTimeshift"),
)

# Which service each pair duration belongs to.
PAIR_SERVICE: dict[str, str] = {
    "vod_session_sec": VOD, "iptv_session_sec": IPTV, "ts_session_sec": TIMESHIFT,
}


def service_of(event: Column) -> Column:
    """Service label of an event name; anything outside the taxonomy, NULL included, is Other."""
    expr = None
    for service, names in SERVICE_EVENTS.items():
        cond = event.isin(*names)
        expr = F.when(cond, F.lit(service)) if expr is None else expr.when(cond, F.lit(service))
    return expr.otherwise(F.lit(OTHER))
