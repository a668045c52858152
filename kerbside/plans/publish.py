"""Publish feed polls to the message log."""

from pyspark.sql import DataFrame

from kerbside.operators.messages import (
    build_poll_status_messages,
    build_trip_update_messages,
)
from kerbside.sources.streams import MessageLog


def publish_updates(
    polls_df: DataFrame, message_log: MessageLog, wire: bool = False
) -> None:
    """Publish one message per entity in each successful poll, as JSON or binary (``wire``)."""
    message_log.append(build_trip_update_messages(polls_df, wire))


def publish_status(polls_df: DataFrame, message_log: MessageLog) -> None:
    """Publish one status message per poll, whether it succeeded or failed."""
    message_log.append(build_poll_status_messages(polls_df))


def publish(polls_df: DataFrame, message_log: MessageLog, wire: bool = False) -> None:
    """Publish updates before statuses, so a status never reports success for unsent updates."""
    publish_updates(polls_df, message_log, wire)
    publish_status(polls_df, message_log)
