"""Stream trigger settings and idempotency markers for micro-batches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoprelay.storage.folders import Folder


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query.

    With an `interval` such as '1 minute', the query runs until stopped. Without one, it processes
    all available data and terminates.
    """

    interval: str | None = None
    files_per_batch: int | None = None

    def start(self, writer: DataStreamWriter, checkpoint: Folder) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint.path)
            .start()
        )


AVAILABLE_NOW = Pace()


def get_batch_marker(batch_df: DataFrame, batch_id: int) -> str:
    """Return a micro-batch marker that is stable across replays but unique to the checkpoint."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{query_id}/{batch_id}"
