"""Run a streaming query with a micro-batch consumer."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


class MicroBatchConsumer(Protocol):
    """Processes micro-batches and stores its tables under ``folder``."""

    folder: str

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent when the latest batch is retried."""


def start(
    stream: DataFrame, consumer: MicroBatchConsumer, interval: str | None = None
) -> StreamingQuery:
    """Start or resume the streaming query, with its checkpoint in the consumer's folder.

    With a trigger ``interval`` such as ``"5 minutes"``, the query runs until stopped. Otherwise it
    processes all available data and terminates.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream.writeStream.foreachBatch(consumer.process)
        .option("checkpointLocation", f"{consumer.folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def catch_up(stream: DataFrame, consumer: MicroBatchConsumer) -> None:
    """Process all data that has arrived since the last run, blocking until complete."""
    start(stream, consumer).awaitTermination()
