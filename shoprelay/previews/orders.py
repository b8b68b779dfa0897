"""Previews of the steps that transform order posts and lines into order and item records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprelay.config import DEFAULT_RUN, Run
from shoprelay.functions.formatting import (
    format_date,
    format_iso_timestamp,
    to_json_record,
)
from shoprelay.functions.parsing import read_amount
from shoprelay.jobs.replay import group_items_by_order
from shoprelay.operators.attributes import (
    fill_missing_attributes,
    pivot_greatest,
    pivot_latest,
)
from shoprelay.operators.changes import get_changed_ids
from shoprelay.operators.joins import Scope, lookup_join
from shoprelay.plans import order_items, orders, refunds
from shoprelay.plans.members import map_users_to_members
from shoprelay.schemas import ITEMS, ORDER_ITEM
from shoprelay.sources.shop import Source, open_shop
from shoprelay.workspace import StateDir, Workspace


def order_statuses(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Show the orders whose status maps to a label; only these are synced."""
    synced_orders = orders.get_synced_orders(open_shop(spark, source), run.site)
    return synced_orders.select("id", "post_status", "order_status")


def order_attribute_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Show the raw value selected for each payment attribute of each order."""
    shop = open_shop(spark, source)
    raw_values = pivot_greatest(shop.post_meta, "id", orders.PAYMENT_KEYS)
    return orders.get_all_orders(shop).select("id").join(raw_values, "id", "left")


def order_total_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Show every raw order total with its parsed amount."""
    totals = open_shop(spark, source).post_meta.filter("meta_key = '_order_total'")
    return totals.select(
        "meta_id", "meta_value", read_amount(F.col("meta_value")).alias("amount")
    )


def order_members(spark: SparkSession, source: Source) -> DataFrame:
    """Show the user and member that each order belongs to."""
    shop = open_shop(spark, source)
    order_users = orders.with_payment(orders.get_all_orders(shop), shop, "user_id")
    return lookup_join(order_users, map_users_to_members(shop), "user_id").select(
        "id", "user_id", "member_id"
    )


def order_days(spark: SparkSession, source: Source) -> DataFrame:
    """Show the `completed_date` sent for each order."""
    completed_date = format_date(F.col("post_date")).alias("completed_date")
    return orders.get_all_orders(open_shop(spark, source)).select(
        "id", "post_date", completed_date
    )


def order_timestamps(spark: SparkSession, source: Source) -> DataFrame:
    """Show the `order_date` timestamp sent for each order."""
    order_date = format_iso_timestamp(F.col("post_date")).alias("order_date")
    return orders.get_all_orders(open_shop(spark, source)).select(
        "id", "post_date", order_date
    )


def order_json(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Show every order record in the JSON format used to store rejected records."""
    records = orders.order_records(open_shop(spark, source), run)
    return records.select(
        "order_number", to_json_record(records.schema).alias("record")
    )


def order_line_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Show the lines of each order or refund collected into one list."""
    return group_items_by_order(order_items.get_line_items(open_shop(spark, source)))


def line_posts(spark: SparkSession, source: Source) -> DataFrame:
    """Show each line with its order or refund; lines whose post is missing are never synced."""
    shop = open_shop(spark, source)
    lines = order_items.with_post(order_items.get_line_items(shop), shop)
    return lines.select("order_item_id", "order_id", "post_type", "post_status")


def line_attribute_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Show the raw value selected for each attribute of each line."""
    shop = open_shop(spark, source)
    attributes = order_items.ITEM_TEXT_ATTRIBUTES
    raw_values = pivot_latest(shop.item_meta, ORDER_ITEM.key, attributes)
    return fill_missing_attributes(
        order_items.get_line_items(shop).join(raw_values, ORDER_ITEM.key, "left"),
        attributes,
    )


def line_kinds(spark: SparkSession, source: Source) -> DataFrame:
    """Show whether each line is a sale or a refund, and which line a refund references."""
    columns = ("is_refund", "refunded_item_id")
    lines = order_items.get_order_lines(open_shop(spark, source), *columns)
    return lines.select(ORDER_ITEM.key, *columns)


def line_products(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Show each line's product and variation ids, and which one is sent."""
    id_columns = ("product_id", "variation_id")
    lines = order_items.get_order_lines(
        open_shop(spark, source), *id_columns, "no_variation"
    )
    original_product_id = order_items.sold_product_id(run.site).alias(
        "original_product_id"
    )
    return lines.select(ORDER_ITEM.key, *id_columns, original_product_id)


def sales_as_sold(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Show every sales line's record before refunds, including constant and copied fields."""
    return order_items.build_sales_records(
        order_items.get_order_lines(open_shop(spark, source)), run
    )


def refund_prior_states(
    spark: SparkSession, source: Source, state_dir: StateDir = None
) -> DataFrame:
    """Show where each line with a pending refund was found, and its prior state."""
    workspace = Workspace(spark, source, state_dir)
    return refunds.with_prior_state(
        _get_changed_lines(workspace), workspace.stored(ORDER_ITEM)
    )


def refund_patches(
    spark: SparkSession, source: Source, state_dir: StateDir = None
) -> DataFrame:
    """Show the patches that the pending refunds would produce, without writing anything."""
    workspace = Workspace(spark, source, state_dir)
    return refunds.build_adjustment_patches(
        _get_changed_lines(workspace), workspace.stored(ORDER_ITEM)
    )


def _get_changed_lines(workspace: Workspace) -> DataFrame:
    changed_scope = Scope(get_changed_ids(workspace.due(ORDER_ITEM, ITEMS)))
    lines = order_items.get_order_lines(
        workspace.shop, *refunds.REFUND_ATTRIBUTES, scope=changed_scope
    )
    return workspace.refund_ledger.uncounted(lines)
