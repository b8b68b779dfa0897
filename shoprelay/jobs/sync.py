"""Incremental sync jobs. Each returns the records it wrote, read back from the targets.

`sync_incremental` is the job to schedule. The others are for a CRM that needs only a subset of
the data, and each of them requires its own state directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoprelay.config import DEFAULT_RUN, STAGING_RUN, Run
from shoprelay.jobs.handlers import (
    load_refunds_only,
    load_sales_only,
    recompute_net_lines,
    build_recomputed_refund_load,
)
from shoprelay.jobs.runner import SyncRunner
from shoprelay.operators.joins import Scope, flag_matches
from shoprelay.operators.sets import union_tagged
from shoprelay.plans import refunds
from shoprelay.schemas import (
    AMOUNT,
    ITEMS,
    LONG,
    MEMBER,
    ORDER,
    ORDER_ITEM,
    PRODUCT,
    TEACHER,
    TEXT,
    CrmObject,
    make_schema,
)
from shoprelay.sources.shop import Source
from shoprelay.storage.folders import Scratch, empty_dataframe
from shoprelay.workspace import StateDir, Workspace


def sync_incremental(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
    objects: Sequence[str] | None = None,
) -> DataFrame:
    """Load all pending changes into the five CRM objects.

    Returns the key of each record written and whether it was created. If an object fails, the
    others are still loaded and acknowledged before the error is raised. `objects` limits the run;
    changes to the other objects stay pending.
    """
    runner = SyncRunner("sync_incremental", Workspace(spark, source, state_dir), run)
    written_dfs = {
        name: receipt.written().selectExpr(
            f"{receipt.target.kind.key} AS external_id", "created"
        )
        for name, receipt in sorted(runner.drain(objects).check().receipts.items())
    }
    return union_tagged("object_name", written_dfs)


def sync_members(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Upsert changed customers as members, with contact data, plan and membership dates."""
    runner = SyncRunner(
        "sync_members", Workspace(spark, source, state_dir), run.only("members")
    )
    return _sync_and_get_written(runner, MEMBER).select(*MEMBER.columns)


def sync_members_from_posts(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Upsert members whose membership changed. Such changes do not update the customer row."""
    workspace = Workspace(spark, source, state_dir)
    runner = SyncRunner(
        "sync_members_from_posts", workspace, run.only("members_from_posts")
    )
    return _sync_and_get_written(runner, MEMBER).select(*MEMBER.columns)


def sync_orders(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Upsert changed orders with their payment data and member."""
    runner = SyncRunner(
        "sync_orders", Workspace(spark, source, state_dir), run.only("orders")
    )
    return _sync_and_get_written(runner, ORDER).select(*ORDER.columns)


def sync_teachers(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Upsert the changed taxonomy terms that represent teachers."""
    runner = SyncRunner(
        "sync_teachers", Workspace(spark, source, state_dir), run.only("teachers")
    )
    return _sync_and_get_written(runner, TEACHER).select(*TEACHER.columns, "created")


def sync_new_products(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Upsert newly inserted products and variations, with their initial stock."""
    runner = SyncRunner(
        "sync_new_products",
        Workspace(spark, source, state_dir),
        run.only("new_products"),
    )
    return _sync_and_get_written(runner, PRODUCT).select(*PRODUCT.columns)


def sync_updated_products(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Upsert updated products and variations without overwriting the stock tracked by the CRM."""
    workspace = Workspace(spark, source, state_dir)
    runner = SyncRunner(
        "sync_updated_products", workspace, run.only("updated_products")
    )
    return _sync_and_get_written(runner, PRODUCT).select(*PRODUCT.columns)


def sync_products_staging(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = STAGING_RUN,
) -> DataFrame:
    """Upsert changed products using the staging site's facet lists, always including stock."""
    runner = SyncRunner(
        "sync_products_staging",
        Workspace(spark, source, state_dir),
        run.only("products"),
    )
    return _sync_and_get_written(runner, PRODUCT).select(
        PRODUCT.key,
        "regular_price",
        "available_stock",
        "teacher_id",
        "tags",
        *run.site.facets,
    )


def sync_order_items(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Upsert changed sales lines as originally sold, ignoring refunds."""
    workspace = Workspace(spark, source, state_dir)
    handlers = {ORDER_ITEM.name: load_sales_only}
    runner = SyncRunner(
        "sync_order_items", workspace, run.only("order_items"), handlers
    )
    return _to_sold_items(_sync_and_get_written(runner, ORDER_ITEM))


def sync_items_from_meta_changes(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = STAGING_RUN,
) -> DataFrame:
    """Upsert order lines using the staging site's rules, including metadata changes and refunds."""
    workspace = Workspace(spark, source, state_dir)
    runner = SyncRunner(
        "sync_items_from_meta_changes", workspace, run.only("order_items")
    )
    return _to_sold_items(_sync_and_get_written(runner, ORDER_ITEM)).drop(
        "order_item_status"
    )


def sync_items_then_refunds(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Upsert changed sales lines, apply changed refunds, and return all rows of the target."""
    workspace = Workspace(spark, source, state_dir)
    SyncRunner(
        "sync_items_then_refunds", workspace, run.only("order_items")
    ).drain().check()
    return workspace.stored(ORDER_ITEM).selectExpr(
        ORDER_ITEM.key,
        "order_item_status AS status",
        "item_quantity AS quantity",
        "refund_amount",
    )


def sync_refunds(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Add changed refunds to the CRM's record of each refunded line.

    Returns each accepted patch with its source refund line and where the refunded line was found.
    """
    workspace = Workspace(spark, source, state_dir)
    handlers = {ORDER_ITEM.name: load_refunds_only}
    runner = SyncRunner("sync_refunds", workspace, run.only("order_items"), handlers)
    runner.read_changes()
    batches = runner.queue.batches()
    with Scratch(spark) as scratch:
        receipt = runner.load_object(ORDER_ITEM, batches, scratch, keep_sent=True)
    workspace.acknowledge({ORDER_ITEM.name: [batch.name for batch in batches]})

    if not receipt.sent:
        lineage_schema = make_schema(
            order_item_id=LONG, refund_line_id=LONG, found_in=TEXT
        )
        patch_fields = [ORDER_ITEM.fields[name] for name in refunds.PATCH_FIELDS]
        return empty_dataframe(spark, StructType([*lineage_schema, *patch_fields]))
    rejected_df = receipt.rejected().withColumnRenamed("external_id", ORDER_ITEM.key)
    return receipt.sent_records()[0].join(rejected_df, ORDER_ITEM.key, "left_anti")


def sync_refunds_idempotent(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Recompute every refunded line that has a pending change, from its sale and all its refunds.

    The patches don't depend on the target's current state, so the job is idempotent. It leaves
    the changes pending for `sync_order_items`, the only sync that may share its state directory:
    any other would double-count the refunds.
    """
    workspace = Workspace(spark, source, state_dir)
    scratch = Scratch(spark)
    key = ORDER_ITEM.key
    workspace.log.register("sync_order_items")
    changed_ids_df = scratch.table(
        workspace.log.pending(ITEMS).selectExpr(f"id AS {key}").distinct()
    )
    scope = Scope(changed_ids_df, scratch)
    refund_index = workspace.refund_index
    net_df = recompute_net_lines(
        workspace.shop, run.site, scope, refund_index, *refunds.REFUND_ATTRIBUTES
    )
    refunded_df = flag_matches(
        net_df.filter("n_refunds > 0 OR is_stray"), changed_ids_df, key, "id_changed"
    )
    load = build_recomputed_refund_load(
        scratch.table(refunded_df), wanted="changed OR id_changed"
    )
    workspace.target(ORDER_ITEM).upsert(load, delivery=run.delivery)
    return load.records


def _sync_and_get_written(runner: SyncRunner, crm_object: CrmObject) -> DataFrame:
    return runner.drain().check().receipts[crm_object.name].written()


def _to_sold_items(items_df: DataFrame) -> DataFrame:
    sold_df = items_df.select(*ORDER_ITEM.columns).drop("refund_amount")
    return sold_df.withColumn("item_quantity", F.col("item_quantity").cast(AMOUNT))
