"""End-to-end realtime pipeline, from feed polls to the live delay mart."""

from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame

from kerbside.plans.build import refresh_live
from kerbside.plans.publish import publish
from kerbside.settings import Settings
from kerbside.sources.streams import DRAIN, MessageLog
from kerbside.sources.warehouse import Warehouse
from kerbside.streaming.consumer import FEED_STATUS, WIRE_TRIP_UPDATES, start_consumer
from kerbside.streaming.jobs import await_jobs


def relay_polls(
    polls_df: DataFrame,
    message_log: MessageLog,
    sources: Warehouse,
    warehouse: Warehouse,
    settings: Settings,
) -> DataFrame:
    """Publish polls as binary messages and statuses, consume both, and return the refreshed mart.

    The timetable is read from ``sources``. The consumer writes its raw tables to ``warehouse``.
    """
    publish(polls_df, message_log, wire=True)
    now = settings.now.astimezone(ZoneInfo(settings.zone))
    topics = (WIRE_TRIP_UPDATES, FEED_STATUS)
    await_jobs(*start_consumer(message_log, warehouse, topics, DRAIN, lambda: now))
    return refresh_live(sources, warehouse, settings, realtime=warehouse)
