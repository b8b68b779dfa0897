"""Incrementally maintained streaming aggregates.

Late data is never dropped, so there is no watermark and keys never expire. Spark's state store is
therefore used only for the daily counts, whose key cardinality is bounded by the number of days.
Aggregates keyed by record would grow the state without bound, so each micro-batch instead appends
its partial aggregates to the output table, which merges them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprelay.codes import INSERT, UPDATE
from shoprelay.operators.attributes import (
    fill_missing_attributes,
    latest_value_aggs,
    pivot_latest,
)
from shoprelay.operators.changes import compact, filter_pending_changes
from shoprelay.plans.order_items import ITEM_TEXT_ATTRIBUTES
from shoprelay.schemas import ITEM_META, CHANGE_LOG
from shoprelay.sources.shop import Source, normalize_meta_columns
from shoprelay.storage.folders import Folder
from shoprelay.storage.tables import KeyedTable, AggregateTable
from shoprelay.streaming.pace import AVAILABLE_NOW, Pace, get_batch_marker
from shoprelay.workspace import StateDir, Workspace


def stream_daily_change_counts(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain counts of inserts, updates and pending changes per table and day."""
    workspace = Workspace(spark, source, state_dir)
    keys = ["table_name", "created_at"]
    counts_df = (
        workspace.shop.stream(CHANGE_LOG, pace.files_per_batch)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_changes"),
            F.count_if(F.col("operation") == INSERT).alias("n_inserts"),
            F.count_if(F.col("operation") == UPDATE).alias("n_updates"),
            F.count_if(~F.col("is_processed")).alias("n_pending"),
        )
    )
    folder = workspace.root / "streams" / "daily_change_counts"
    table = KeyedTable(folder / "table", counts_df.schema, keys)
    # Update mode emits totals rather than increments, so replaying a micro-batch is idempotent.
    writer = counts_df.writeStream.foreachBatch(
        lambda batch_df, _: table.append(batch_df)
    )
    pace.start(writer.outputMode("update"), folder / "checkpoint").awaitTermination()
    return table.read().select(*counts_df.columns)


def stream_compact_changes(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a work queue with one row per pending key, even if changes arrive out of order."""
    workspace = Workspace(spark, source, state_dir)
    merge_aggs = {
        "first_trigger_id": F.min("first_trigger_id"),
        "last_trigger_id": F.max("last_trigger_id"),
        "operation": F.min_by("operation", "first_trigger_id"),
        "last_created_at": F.max("last_created_at"),
        "n_changes": F.sum("n_changes"),
    }
    return maintain_aggregate_table(
        filter_pending_changes(workspace.shop.stream(CHANGE_LOG, pace.files_per_batch)),
        summarize=lambda changes_df: compact(changes_df).select(
            "table_name", "id", *merge_aggs
        ),
        keys=["id", "table_name"],
        fold=[aggregate.alias(name) for name, aggregate in merge_aggs.items()],
        folder=workspace.root / "streams" / "compacted_changes",
        pace=pace,
    )


def stream_latest_item_meta(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain one pivoted row per order item with the latest text value of each attribute."""
    workspace = Workspace(spark, source, state_dir)
    key = "order_item_id"
    latest_df = maintain_aggregate_table(
        normalize_meta_columns(workspace.shop.stream(ITEM_META, pace.files_per_batch)),
        summarize=lambda meta_df: pivot_latest(meta_df, key, ITEM_TEXT_ATTRIBUTES),
        keys=[key],
        fold=latest_value_aggs(ITEM_TEXT_ATTRIBUTES),
        folder=workspace.root / "streams" / "latest_item_meta",
        pace=pace,
    )
    return fill_missing_attributes(latest_df, ITEM_TEXT_ATTRIBUTES)


def maintain_aggregate_table(
    stream_df: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    fold: Sequence[Column],
    folder: Folder,
    pace: Pace,
) -> DataFrame:
    """Append each micro-batch's aggregates exactly once; return the table when the stream ends."""
    table = AggregateTable(folder / "table", summarize(stream_df).schema, keys, fold)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        markers = [get_batch_marker(batch_df, batch_id)]
        if table.applied("stream") != markers:
            table.append(summarize(batch_df), marks={"stream": markers})

    pace.start(
        stream_df.writeStream.foreachBatch(append_batch), folder / "checkpoint"
    ).awaitTermination()
    return table.read().select(*table.schema.names)
