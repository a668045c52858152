"""Helpers for starting, triggering and awaiting streaming jobs."""

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from threading import Event
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbside.sources import storage
from kerbside.sources.streams import DRAIN, Stream
from kerbside.sources.warehouse import Warehouse


class Batch(NamedTuple):
    """One micro-batch.

    Attributes:
        number: Batch ID, which increases with each batch of a job.
        load_id: Unique per job and batch, and stable across retries.
    """

    rows: DataFrame
    number: int
    load_id: str


class PollingJob:
    """A background polling loop that can be awaited and stopped like a streaming query."""

    def __init__(self, spark: SparkSession, poll_loop: Callable[[Event], None]) -> None:
        self._stopping = Event()
        pool = ThreadPoolExecutor(1)
        self._outcome = pool.submit(
            inheritable_thread_target(spark)(poll_loop), self._stopping
        )
        pool.shutdown(wait=False)

    def awaitTermination(self, timeout: float | None = None) -> bool:
        """Return whether the job terminated within the timeout. Re-raise its error if it failed."""
        terminated = bool(wait([self._outcome], timeout).done)
        if terminated:
            self._outcome.result()
        return terminated

    def stop(self) -> None:
        """Stop the job, waiting for any in-progress flush to complete."""
        self._stopping.set()
        wait([self._outcome])


StreamingJob = StreamingQuery | PollingJob


def _progress(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.root}/_progress/{name}"


def start_query(
    name: str,
    stream: Stream,
    warehouse: Warehouse,
    write_batch: Callable[[Batch], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a query that processes each trigger's new input as a micro-batch.

    The checkpoint is stored in the warehouse under ``name``. Spark commits a batch only after
    ``write_batch`` returns, and retries the batch after a failure, so ``write_batch`` must be
    idempotent.
    """

    def process_batch(df: DataFrame, batch_id: int) -> None:
        query_id = df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(Batch(df, batch_id, f"{query_id}-{batch_id}"))

    return (
        stream.rows.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", _progress(warehouse, name))
        .trigger(**stream.policy.trigger)
        .start()
    )


def start_job(
    name: str,
    stream: Stream,
    warehouse: Warehouse,
    write_batch: Callable[[Batch], None],
    count_rows: Callable[[DataFrame], int] = lambda df: df.count(),
) -> StreamingJob:
    """Like ``start_query``, but defer writing until the stream's policy triggers a flush.

    Spark has no row-count trigger. On each poll, a second query with its own checkpoint passes new
    input to ``count_rows``, and the main query runs once the row or time threshold is reached.
    """
    if stream.policy.drain:
        return start_query(name, stream, warehouse, write_batch)
    policy = stream.policy
    count_query_name = f"{name}.count"

    def drain(query_name: str, handler: Callable[[Batch], None]) -> None:
        start_query(
            query_name, Stream(stream.rows, DRAIN), warehouse, handler
        ).awaitTermination()

    def poll_loop(stop_event: Event) -> None:
        if storage.exists(warehouse.spark, _progress(warehouse, count_query_name)):
            # A previous run may have counted input that it never flushed.
            drain(name, write_batch)
        pending_counts: list[int] = []
        flushed_at = time.monotonic()
        while not stop_event.is_set():
            drain(
                count_query_name,
                lambda batch: pending_counts.append(count_rows(batch.rows)),
            )
            if policy.is_due(sum(pending_counts), time.monotonic() - flushed_at):
                drain(name, write_batch)
                pending_counts.clear()
                flushed_at = time.monotonic()
            stop_event.wait(policy.seconds_between_polls)

    return PollingJob(warehouse.spark, poll_loop)


def await_jobs(*jobs: StreamingJob) -> None:
    """Wait for all jobs to terminate. If one fails, stop the others and re-raise its error."""
    active_jobs = list(jobs)
    try:
        while active_jobs:
            active_jobs = [job for job in active_jobs if not job.awaitTermination(1)]
    finally:
        for job in active_jobs:
            job.stop()
