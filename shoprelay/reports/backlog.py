"""Reports on the size and age of the change log backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoprelay import codes
from shoprelay.config import DEFAULT_RUN, Run, SiteConfig
from shoprelay.operators.changes import compact
from shoprelay.operators.joins import flag_matches, lookup_join
from shoprelay.operators.sets import union_tagged
from shoprelay.plans.members import is_membership, map_users_to_members
from shoprelay.plans.teachers import get_teacher_terms
from shoprelay.schemas import CUSTOMERS, ITEMS, POSTS, TAXONOMY
from shoprelay.sources.shop import Shop, Source
from shoprelay.workspace import StateDir, Workspace


def scan_pending_changes(
    spark: SparkSession, source: Source, state_dir: StateDir = None, table: str = POSTS
) -> DataFrame:
    """List one table's pending changes as logged, without deduplication."""
    pending = Workspace(spark, source, state_dir).log.pending(table)
    return pending.select("trigger_id", "id", "created_at", "operation")


def compact_changes(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Compact the backlog of the polled tables to one change per key."""
    pending = Workspace(spark, source, state_dir).log.pending(*run.site.polled_tables)
    return compact(pending).select(
        "table_name",
        "id",
        "first_trigger_id",
        "operation",
        "last_created_at",
        "n_changes",
    )


def change_backlog_report(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Report backlog size, lag and late-arriving row counts per table and operation."""
    log = _with_late_flag(Workspace(spark, source, state_dir).log.read())
    is_pending = ~F.col("is_processed")
    oldest_pending = F.min(F.when(is_pending, F.col("created_at")))
    return log.groupBy("table_name", "operation").agg(
        F.count("*").alias("total_rows"),
        F.count_if(is_pending).alias("pending_rows"),
        F.count_distinct(F.when(is_pending, F.col("id"))).alias("pending_keys"),
        oldest_pending.alias("oldest_pending"),
        F.datediff(F.lit(run.date), oldest_pending).cast("long").alias("lag_days"),
        F.count_if("is_late").alias("late_rows"),
    )


def stuck_changes(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """List the pending keys for which no handler will write a record, with the reason."""
    workspace = Workspace(spark, source, state_dir)
    skip_reasons = _get_skip_reasons(workspace.shop, run.site).withColumn(
        "found", F.lit(True)
    )
    reason = (
        F.when(~F.col("table_name").isin(*run.site.consumers), "unrouted")
        .when(F.col("found").isNull(), "missing_row")
        .otherwise(F.col("reason"))
    )
    return (
        compact(workspace.log.pending())
        .join(skip_reasons, ["id", "table_name"], "left")
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .selectExpr(
            "table_name", "id", "reason", "n_changes", "first_created_at AS oldest"
        )
    )


def _with_late_flag(log: DataFrame) -> DataFrame:
    """Add `is_late`: whether a row with a later date was logged before this one.

    A row is late exactly when its `trigger_id` exceeds the minimum `trigger_id` of any later day.
    The window and the broadcast therefore need only one row per calendar day, and the log itself is
    never sorted or shuffled.
    """
    later_days = Window.orderBy(F.desc("created_at")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    daily_thresholds = (
        log.groupBy("created_at")
        .agg(F.min("trigger_id").alias("first_id"))
        .select("created_at", F.min("first_id").over(later_days).alias("overtaken_at"))
    )
    is_late = F.col("trigger_id") > F.col("overtaken_at")
    return log.join(F.broadcast(daily_thresholds), "created_at").withColumn(
        "is_late", is_late
    )


def _get_skip_reasons(shop: Shop, site: SiteConfig) -> DataFrame:
    """Return (table_name, id, reason) for each source row that a change can reference.

    `reason` is null if the row would be synced.
    """
    post_type = F.col("post_type")
    is_unlisted = (post_type == codes.ORDER_TYPE) & ~F.col("post_status").isin(
        *site.order_statuses
    )
    is_wrong_type = ~post_type.isin(codes.ORDER_TYPE, *codes.PRODUCT_TYPES)
    other_posts = shop.posts.filter(~is_membership()).select(
        "id", F.when(is_wrong_type, "wrong_type").when(is_unlisted, "unlisted_status")
    )
    memberships = shop.posts.filter(is_membership()).selectExpr(
        "id", "post_author AS user_id"
    )
    memberships = lookup_join(
        memberships, map_users_to_members(shop), "user_id"
    ).select("id", F.when(F.col("member_id").isNull(), "missing_member"))
    orders = shop.posts.selectExpr("id AS order_id", "post_type")
    is_non_line_item = F.col("order_item_type") != codes.LINE_TYPE
    items = shop.items.join(orders, "order_id", "left").select(
        "order_item_id",
        F.when(is_non_line_item, "wrong_type").when(
            post_type.isNull(), "missing_order"
        ),
    )
    terms = flag_matches(
        shop.terms, get_teacher_terms(shop, site), "term_id", "is_teacher"
    )
    reasons = {
        CUSTOMERS: shop.customers.select("customer_id", F.lit(None).cast("string")),
        POSTS: other_posts.union(memberships),
        ITEMS: items,
        TAXONOMY: terms.select("term_id", F.when(~F.col("is_teacher"), "wrong_type")),
    }
    return union_tagged(
        "table_name", {table: df.toDF("id", "reason") for table, df in reasons.items()}
    )
