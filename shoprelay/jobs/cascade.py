"""Cascade upstream changes to the dependent records that they made stale.

Both jobs read pending changes without marking them processed, so they must run before the sync.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprelay.config import DEFAULT_RUN, Run
from shoprelay.functions.text import label
from shoprelay.operators.joins import Scope, lookup_join, semi_join
from shoprelay.operators.merge import Load
from shoprelay.operators.sets import union_tagged
from shoprelay.operators.taxonomy import owner_post_id, aggregate_teacher_and_tags
from shoprelay.plans.order_items import get_line_items
from shoprelay.plans.orders import get_all_orders
from shoprelay.plans.products import (
    INHERITED_FIELDS,
    get_product_posts,
    get_teacher_and_tag_links,
)
from shoprelay.schemas import ORDER_ITEM, POSTS, PRODUCT, TAXONOMY
from shoprelay.sources.shop import Source
from shoprelay.storage.folders import Scratch
from shoprelay.workspace import StateDir, Workspace


def cascade_order_status_to_items(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Propagate the status of changed orders to their stored items and return the changes.

    The item sync only sees item changes, so it never does this. Refunded items keep their status.
    """
    workspace = Workspace(spark, source, state_dir)
    key = ORDER_ITEM.key
    shop = workspace.shop
    target = workspace.target(ORDER_ITEM)
    changed_scope = Scope(workspace.log.pending(POSTS).select("id").distinct())
    orders_df = changed_scope.limit(get_all_orders(shop), "id").select(
        F.col("id").alias("order_id"),
        label(F.col("post_status"), run.site.order_statuses).alias("new_status"),
    )
    stale_df = (
        lookup_join(get_line_items(shop), orders_df, "order_id", how="inner")
        .join(target.read().filter("refund_amount IS NULL"), key)
        .filter("order_item_status IS DISTINCT FROM new_status")
        .selectExpr(
            key,
            "order_id AS parent_order_number",
            "order_item_status AS old_status",
            "new_status",
        )
    )
    stale_df = Scratch(spark).table(stale_df)
    status_updates = Load(stale_df.selectExpr(key, "new_status AS order_item_status"))
    target.upsert(status_updates, delivery=run.delivery)
    return stale_df


def cascade_changes_to_products(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Refresh the teacher and tags of unchanged products whose parent or linked term changed."""
    workspace = Workspace(spark, source, state_dir)
    scratch = Scratch(spark)
    shop = workspace.shop
    pending_df = workspace.log.pending(POSTS, TAXONOMY).select("table_name", "id")
    changed_df = scratch.table(pending_df.distinct())
    post_ids, term_ids = (
        changed_df.filter(F.col("table_name") == t).select("id")
        for t in (POSTS, TAXONOMY)
    )

    links_df = get_teacher_and_tag_links(shop, run.site)
    ids_by_cause = {
        "via_parent": post_ids.toDF("object_id"),
        "via_term": semi_join(links_df, term_ids.toDF("term_id"), "term_id").select(
            "object_id"
        ),
    }
    owners_df = (
        union_tagged("cause", ids_by_cause)
        .groupBy("object_id")
        .agg(
            *[F.bool_or(F.col("cause") == cause).alias(cause) for cause in ids_by_cause]
        )
        .join(aggregate_teacher_and_tags(links_df), "object_id", "left")
    )
    unchanged_df = get_product_posts(shop).join(post_ids, "id", "left_anti")
    products_df = unchanged_df.select(
        F.col("id").alias(PRODUCT.key), owner_post_id("id").alias("object_id")
    )
    stale_df = lookup_join(products_df, owners_df, "object_id", how="inner")
    stale_df = scratch.table(
        stale_df.select(PRODUCT.key, *ids_by_cause, *INHERITED_FIELDS)
    )
    workspace.target(PRODUCT).upsert(
        Load(stale_df, notes=list(ids_by_cause)), delivery=run.delivery
    )
    return stale_df
