"""Key lookups of a sold item's refunds and CRM state, using an index maintained by a stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprelay.operators.joins import LookupScope, Scope, lookup_join
from shoprelay.plans.order_items import get_order_lines
from shoprelay.plans.refunds import KEY, LINE
from shoprelay.schemas import AMOUNT, ITEMS, ORDER_ITEM
from shoprelay.sources.shop import Source
from shoprelay.storage.folders import Scratch
from shoprelay.streaming.pace import AVAILABLE_NOW, Pace
from shoprelay.workspace import StateDir, Workspace

ItemIds = DataFrame | Sequence[int] | None


def stream_refund_lookup(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    pace: Pace = AVAILABLE_NOW,
    item_ids: ItemIds = None,
) -> DataFrame:
    """Update the refund index from streamed item attributes, then query it like `look_up_refunds`.

    Syncs that recompute refunds also read and update the index in their state directory, so do not
    run this concurrently with one of them.
    """
    workspace = Workspace(spark, source, state_dir)
    workspace.refund_index.follow(workspace.shop, pace).awaitTermination()
    return _build_refund_lookup(workspace, item_ids)


def look_up_refunds(
    spark: SparkSession, source: Source, state_dir: StateDir, item_ids: ItemIds = None
) -> DataFrame:
    """Return the refund lines of the given items, joined with each item's stored CRM values.

    `item_ids` is a list or a single-column DataFrame. It defaults to the items with a pending
    change on the item itself or on one of its refund lines. The index is only read, so this is safe
    to call while its stream is running.
    """
    workspace = Workspace(spark, source, state_dir)
    if not workspace.refund_index.exists:
        raise ValueError(
            f"{workspace.root.path} has no refund index; run stream_refund_lookup"
        )
    return _build_refund_lookup(workspace, item_ids)


def _build_refund_lookup(workspace: Workspace, item_ids: ItemIds) -> DataFrame:
    scratch = Scratch(workspace.spark)
    item_scope = LookupScope(scratch=scratch).derive(
        _resolve_item_ids(workspace, item_ids, scratch)
    )
    matches_df = scratch.table(workspace.refund_index.refund_lines(item_scope))
    lines_df = get_order_lines(
        workspace.shop,
        "quantity",
        "total",
        scope=item_scope.derive(matches_df.select(LINE)),
    )
    amounts_df = lines_df.select(KEY, "quantity", "total").toDF(
        LINE, "line_quantity", "line_total"
    )
    stored_df = workspace.stored(ORDER_ITEM, item_scope).select(
        KEY,
        F.lit(True).alias("in_target"),
        F.col("item_quantity").try_cast(AMOUNT).alias("stored_quantity"),
        F.col("refund_amount").try_cast(AMOUNT).alias("stored_refund"),
    )
    refunds_df = lookup_join(matches_df.join(amounts_df, LINE), stored_df, KEY).fillna(
        {"in_target": False}
    )
    return refunds_df.select(LINE, KEY, *amounts_df.columns[1:], *stored_df.columns[1:])


def _resolve_item_ids(
    workspace: Workspace, item_ids: ItemIds, scratch: Scratch
) -> DataFrame:
    if isinstance(item_ids, DataFrame):
        return item_ids.select(item_ids[0].cast("long").alias(KEY))
    if item_ids is not None:
        return workspace.spark.createDataFrame(zip(item_ids), f"{KEY} long")
    changed_scope = Scope(scratch=scratch).derive(
        workspace.log.pending(ITEMS).select("id")
    )
    changed_lines_df = get_order_lines(
        workspace.shop, "refunded_item_id", scope=changed_scope
    )
    return changed_scope.keys.union(changed_lines_df.select("refunded_item_id"))
