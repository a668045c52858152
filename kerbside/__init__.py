"""Public transport analytics on Spark: timetables, council areas and realtime trip updates."""

from kerbside.plans.build import Build, BuildError
from kerbside.session import create_session
from kerbside.settings import Mode, Settings
from kerbside.sources.versions import Layout
from kerbside.sources.warehouse import Warehouse

__all__ = [
    "Build",
    "BuildError",
    "Layout",
    "Mode",
    "Settings",
    "Warehouse",
    "create_session",
]
