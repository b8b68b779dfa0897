"""Previews of the tables and pending changes that the sync reads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprelay.codes import INSERT
from shoprelay.operators.changes import get_changed_ids, compact
from shoprelay.operators.joins import Scope
from shoprelay.plans.refunds import PATCH_FIELDS
from shoprelay.schemas import CUSTOMERS, ORDER_ITEM, POSTS
from shoprelay.sources.shop import Source, open_shop
from shoprelay.workspace import StateDir, Workspace


def table_rows(
    spark: SparkSession,
    source: Source,
    table: str = CUSTOMERS,
    columns: Sequence[str] = ("*",),
    where: Column | str = "true",
) -> DataFrame:
    """Read a shop table with its declared schema, using column pruning and predicate pushdown."""
    return open_shop(spark, source).table(table).filter(where).select(*columns)


def stored_item_state(
    spark: SparkSession, source: Source, state_dir: StateDir = None
) -> DataFrame:
    """Show the status, quantity and refund amount stored in the CRM for each item."""
    stored_items = Workspace(spark, source, state_dir).stored(ORDER_ITEM)
    return stored_items.select(ORDER_ITEM.key, *PATCH_FIELDS)


def changed_posts(
    spark: SparkSession, source: Source, state_dir: StateDir = None
) -> DataFrame:
    """Show the posts that have a pending change."""
    workspace = Workspace(spark, source, state_dir)
    posts = Scope(get_changed_ids(workspace.log.pending(POSTS))).limit(
        workspace.shop.posts, "id"
    )
    return posts.select("id", "post_type", "post_status", "post_title")


def post_changes_by_operation(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    operation: str = INSERT,
) -> DataFrame:
    """Show the compacted pending post changes for the given operation (insert or update)."""
    changes = compact(Workspace(spark, source, state_dir).log.pending(POSTS))
    return changes.filter(F.col("operation") == operation).select(
        "id", "operation", "n_changes"
    )
