"""Replay records through the sync by enqueuing change log rows for them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprelay.codes import ACTIVE_STATUS, INSERT, UPDATE
from shoprelay.config import DEFAULT_RUN, Run
from shoprelay.jobs.handlers import load_sales_only
from shoprelay.jobs.runner import SyncRunner
from shoprelay.operators.changes import keys_to_changes
from shoprelay.operators.joins import flag_matches, semi_join
from shoprelay.operators.sets import union_tagged
from shoprelay.plans.members import is_membership
from shoprelay.plans.order_items import get_line_items, with_item_attributes
from shoprelay.plans.orders import get_all_orders
from shoprelay.schemas import CUSTOMERS, ITEMS, MEMBER, ORDER, ORDER_ITEM, POSTS
from shoprelay.sinks.csv_files import write_csv
from shoprelay.sources.manifest import MANIFEST_SCHEMA, read_manifest
from shoprelay.sources.shop import Shop, Source, open_shop
from shoprelay.storage.change_log import ChangeLog
from shoprelay.storage.folders import Scratch, make_unique_name
from shoprelay.workspace import StateDir, Workspace


def requeue_members(
    spark: SparkSession,
    source: Source,
    member_ids: Sequence[int] | DataFrame,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Log an update for each of the given members, and return the new log rows."""
    if isinstance(member_ids, Sequence):
        member_ids = spark.createDataFrame([(key,) for key in member_ids], "id long")
    changes = keys_to_changes(member_ids, CUSTOMERS, UPDATE)
    return _enqueue_changes(changes, source, state_dir, run)


def requeue_renewed_members(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Log an update for every member with multiple memberships, at least one of them active."""
    shop = open_shop(spark, source)
    return requeue_members(spark, shop, find_renewed_members(shop), state_dir, run)


def requeue_missing_members(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Log an update for every customer missing from the CRM."""
    workspace = Workspace(spark, source, state_dir)
    customers = workspace.shop.customers.selectExpr(f"customer_id AS {MEMBER.key}")
    missing = customers.join(workspace.stored(MEMBER), MEMBER.key, "left_anti")
    return requeue_members(spark, workspace.shop, missing, state_dir, run)


def replay_manifest(
    spark: SparkSession,
    source: Source,
    manifest: str,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Log an insert for each order and each item row of a manifest, and return the new log rows."""
    with Scratch(spark) as scratch:
        changes = build_replay_changes(read_manifest(spark, manifest), scratch)
        return _enqueue_changes(changes, source, state_dir, run)


def build_replay_manifest(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    manifest: str | None = None,
) -> DataFrame:
    """Write a manifest of the items that are neither in the CRM nor pending in the change log.

    Returns the manifest grouped by order, flagging whether the order itself exists in the CRM.
    """
    workspace = Workspace(spark, source, state_dir)
    manifest = manifest or (workspace.root / make_unique_name("manifest")).path
    write_csv(find_lost_items(workspace).toDF(*MANIFEST_SCHEMA.names), manifest)
    orders = group_items_by_order(read_manifest(spark, manifest))
    stored_order_ids = workspace.stored(ORDER).selectExpr(f"{ORDER.key} AS order_id")
    return flag_matches(orders, stored_order_ids, "order_id", "order_stored")


def requeue_lost_items(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Log inserts for missing items and their orders for the next sync, without a manifest file."""
    workspace = Workspace(spark, source, state_dir)
    with Scratch(spark) as scratch:
        changes = build_replay_changes(find_lost_items(workspace), scratch)
        return workspace.log.enqueue(changes, run.date)


def replay_and_resync(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Find the sales lines missing from the CRM, and sync them and their orders immediately.

    The replay uses a separate, new change log, so the regular backlog is unaffected.
    """
    workspace = Workspace(spark, source, state_dir)
    missing_items = with_item_attributes(
        find_lost_items(workspace), workspace.shop, "is_refund"
    )
    workspace.log = ChangeLog(workspace.root / make_unique_name("replay"))
    with Scratch(spark) as scratch:
        workspace.log.enqueue(
            build_replay_changes(missing_items.filter("NOT is_refund"), scratch),
            run.date,
        )

    handlers = {ORDER_ITEM.name: load_sales_only}
    sync = SyncRunner(
        "replay_and_resync", workspace, run.only("orders", "order_items"), handlers
    )
    receipts = sync.drain().check().receipts
    source_cols = {
        ORDER.name: (ORDER.key, "order_status", "order_total_value", "created"),
        ORDER_ITEM.name: (ORDER_ITEM.key, "order_item_status", "cost", "created"),
    }
    output_cols = ("external_id", "status", "total", "created")
    written = {
        name: receipts[name].written().select(*source_cols[name]).toDF(*output_cols)
        for name in source_cols
    }
    return union_tagged("object_name", written)


def find_renewed_members(shop: Shop) -> DataFrame:
    """Return the `customer_id` of customers with multiple memberships, at least one active."""
    is_renewed = (F.count("*") > 1) & F.bool_or(F.col("post_status") == ACTIVE_STATUS)
    users = (
        shop.posts.filter(is_membership())
        .groupBy(F.col("post_author").alias("user_id"))
        .agg(is_renewed.alias("renewed"))
    )
    return semi_join(shop.customers, users.filter("renewed"), "user_id").select(
        "customer_id"
    )


def find_lost_items(workspace: Workspace) -> DataFrame:
    """Return (order_id, order_item_id) for order lines with no stored record or pending change."""
    key = ORDER_ITEM.key
    pending_keys = workspace.log.pending(ITEMS).selectExpr(f"id AS {key}")
    known_keys = workspace.stored(ORDER_ITEM).select(key).union(pending_keys).distinct()
    missing_items = get_line_items(workspace.shop).join(known_keys, key, "left_anti")
    orders = get_all_orders(workspace.shop).selectExpr("id AS order_id")
    return missing_items.join(orders, "order_id", "left_semi").select("order_id", key)


def build_replay_changes(
    manifest: DataFrame, scratch: Scratch | None = None
) -> DataFrame:
    """Build an insert change for each distinct order and each item row, skipping null ids.

    The ids are materialized so Spark doesn't compute the manifest twice, for orders and for items.
    """
    scratch = scratch or Scratch(manifest.sparkSession)
    manifest = scratch.table(manifest.select("order_id", "order_item_id"))
    orders = keys_to_changes(manifest.select("order_id").distinct(), POSTS, INSERT)
    items = keys_to_changes(manifest.select("order_item_id"), ITEMS, INSERT)
    return orders.unionByName(items).dropna()


def group_items_by_order(manifest: DataFrame) -> DataFrame:
    """Return each order's `order_item_ids`, sorted ascending with duplicates, and their count."""
    return manifest.groupBy("order_id").agg(
        F.sort_array(F.collect_list("order_item_id")).alias("order_item_ids"),
        F.count("order_item_id").alias("n_items"),
    )


def _enqueue_changes(
    changes: DataFrame, source: Source, state_dir: StateDir, run: Run
) -> DataFrame:
    """Write only the new rows to the log. A dry run (no `state_dir`) copies the full log first."""
    log = Workspace(changes.sparkSession, source, state_dir).log
    if state_dir is None:
        log.take_over()
    return log.enqueue(changes, run.date)
