"""Configuration for a pipeline run."""

from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from enum import StrEnum
from typing import NamedTuple
from zoneinfo import ZoneInfo

LOCAL_ZONE = "Australia/South"


class Mode(StrEnum):
    """The build mode, which determines the realtime rows to process."""

    DEMO = "demo"
    LIVE = "live"
    HISTORY = "history"


class Corridor(NamedTuple):
    """A street identified by a keyword in its stop names."""

    word: str
    name: str


# Town-centre corridors, in order of match priority.
TOWN_CORRIDORS = (
    Corridor("King William", "King William St"),
    Corridor("Grenfell", "Grenfell St"),
    Corridor("North Tce", "North Tce"),
    Corridor("Currie", "Currie St"),
    Corridor("Victoria Sq", "Victoria Sq"),
)


@dataclass(frozen=True)
class Settings:
    """The parameters that, together with the input tables, determine a run's results.

    Attributes:
        mode: ``demo`` selects the updates ingested on ``demo_day``, ``live`` those fetched since
            yesterday (local time), and ``history`` all updates.
        demo_day: The ingestion date used in demo mode.
        zone: The network's time zone, used for timetable times.
        now: The run timestamp. Set a fixed value to make a run reproducible.
        strict: Whether an unparseable value or a failed check blocks downstream tables.
        main_feed: The feed whose freshness is checked in a live run.
        ingested_on_fetch: Whether to assume that no row's partition date precedes its fetch date,
            which lets a live run prune older partitions. This is implied for tables written only
            by this library's consumer.
        corridors: The corridors included in the speed mart.
        speed_cap_kmh: Corridor segments above this speed are treated as timetable errors.
    """

    mode: Mode = Mode.DEMO
    demo_day: date = date(2026, 10, 5)
    zone: str = LOCAL_ZONE
    now: datetime = field(default_factory=lambda: datetime.now(UTC))
    strict: bool = False
    main_feed: str = "trip_updates"
    ingested_on_fetch: bool = False
    corridors: tuple[Corridor, ...] = TOWN_CORRIDORS
    speed_cap_kmh: float = 80.0

    def __post_init__(self) -> None:
        if self.mode not in tuple(Mode):
            raise ValueError(
                f"mode must be one of {', '.join(Mode)}, not {self.mode!r}"
            )
        if self.now.utcoffset() is None:
            raise ValueError("now must carry a UTC offset")

    @property
    def local_yesterday(self) -> date:
        """The first day of the live window."""
        return self.now.astimezone(ZoneInfo(self.zone)).date() - timedelta(days=1)
