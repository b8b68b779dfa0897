"""Reconciliation reports that detect drift between the shop and the CRM.

Without a state directory, the CRM export is used as the current CRM state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprelay import schemas as S
from shoprelay.config import DEFAULT_RUN, Run
from shoprelay.functions.parsing import read_datetime
from shoprelay.operators.joins import flag_matches
from shoprelay.operators.sets import union_tagged
from shoprelay.plans.members import with_member_since
from shoprelay.plans.order_items import (
    get_line_items,
    get_order_lines,
    with_item_attributes,
)
from shoprelay.plans.orders import get_synced_orders, with_payment
from shoprelay.plans.products import get_product_posts
from shoprelay.plans.refunds import REFUND_ATTRIBUTES, aggregate_net_lines, net_quantity
from shoprelay.plans.teachers import get_teacher_terms
from shoprelay.sources.shop import Source, open_shop
from shoprelay.workspace import StateDir, Workspace


def reconcile_target_keys(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Find missing and surplus CRM records, flagging those with a pending change."""
    workspace = Workspace(spark, source, state_dir)
    shop = workspace.shop
    sales = get_order_lines(shop, "is_refund").filter("NOT is_refund")
    expected = (
        (S.MEMBER, S.CUSTOMERS, shop.customers.select("customer_id")),
        (S.ORDER, S.POSTS, get_synced_orders(shop, run.site).select("id")),
        (S.ORDER_ITEM, S.ITEMS, sales.select("order_item_id")),
        (S.PRODUCT, S.POSTS, get_product_posts(shop).select("id")),
        (S.TEACHER, S.TAXONOMY, get_teacher_terms(shop, run.site).select("term_id")),
    )
    keys = {}
    for crm_object, table, shop_keys in expected:
        crm_keys = workspace.stored(crm_object).select(crm_object.key)
        combined = shop_keys.withColumn("side", F.lit(1)).union(
            crm_keys.withColumn("side", F.lit(-1))
        )
        keys[crm_object.name] = combined.toDF("id", "side").withColumn(
            "table_name", F.lit(table)
        )
    unmatched = (
        union_tagged("object_name", keys)
        .groupBy("object_name", "table_name", "id")
        .agg(F.sum("side").alias("balance"))
        .filter("balance != 0")
    )
    pending = workspace.log.pending(*sorted({table for _, table, _ in expected}))
    return flag_matches(unmatched, pending, ["id", "table_name"], "has_pending").select(
        "object_name",
        F.col("id").alias("external_id"),
        F.when(F.col("balance") > 0, "missing").otherwise("surplus").alias("problem"),
        "has_pending",
    )


def reconcile_refund_drift(
    spark: SparkSession, source: Source, state_dir: StateDir = None
) -> DataFrame:
    """Find stored items whose quantity or refund amount disagrees with their sale and refund lines."""
    workspace = Workspace(spark, source, state_dir)
    key = S.ORDER_ITEM.key
    lines = get_order_lines(workspace.shop, *REFUND_ATTRIBUTES)
    pending = workspace.log.pending(S.ITEMS).selectExpr(f"id AS {key}")
    lines = flag_matches(lines, pending, key, "has_pending")
    return (
        aggregate_net_lines(lines, has_pending=F.bool_or("has_pending"))
        .filter("has_sale")
        .join(workspace.stored(S.ORDER_ITEM), key)
        .select(
            key,
            F.zeroifnull("item_quantity").alias("stored_quantity"),
            net_quantity().alias("expected_quantity"),
            F.zeroifnull("refund_amount").alias("stored_refund"),
            F.zeroifnull("refund_total").alias("expected_refund"),
            "has_pending",
        )
        .filter(
            "stored_quantity != expected_quantity OR stored_refund != expected_refund"
        )
        .withColumns(
            {
                c: F.col(c).try_cast(S.AMOUNT)
                for c in ("stored_quantity", "stored_refund")
            }
        )
    )


def reconcile_member_since(
    spark: SparkSession, source: Source, state_dir: StateDir = None
) -> DataFrame:
    """Find the stored `member_since` dates that a backfill would change, and by how many days."""
    workspace = Workspace(spark, source, state_dir)
    expected = with_member_since(workspace.shop.customers, workspace.shop).selectExpr(
        "customer_id AS member_id", "member_since AS expected_since"
    )
    stored = workspace.stored(S.MEMBER).selectExpr(
        "member_id", "member_since AS stored_since"
    )
    dates = [
        read_datetime(F.col(name)).cast("date")
        for name in ("stored_since", "expected_since")
    ]
    return (
        stored.join(expected, "member_id")
        .filter("stored_since IS DISTINCT FROM expected_since")
        .withColumn("days_off", F.datediff(*dates).cast("long"))
    )


def reconcile_order_totals(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find orders whose total is missing, unparseable or differs from the sum of their sales lines."""
    shop = open_shop(spark, source)
    line_stats = (
        with_item_attributes(get_line_items(shop), shop, "total", "is_refund")
        .filter("NOT is_refund")
        .groupBy(F.col("order_id").alias("id"))
        .agg(F.count("*").alias("n_lines"), F.sum("total").alias("lines_total"))
    )
    lines_total = F.zeroifnull("lines_total")
    return (
        with_payment(get_synced_orders(shop, run.site), shop, "order_total")
        .join(line_stats, "id", "left")
        .select(
            F.col("id").alias("order_number"),
            "order_total",
            F.zeroifnull("n_lines").alias("n_lines"),
            lines_total.alias("lines_total"),
            (F.col("order_total") - lines_total).cast(S.TOTAL).alias("difference"),
        )
        .filter("difference IS DISTINCT FROM 0")
    )
