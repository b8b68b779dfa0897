"""Ad hoc loads of individual fields or record lists into the targets, outside the regular sync."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprelay.config import DEFAULT_RUN, Run
from shoprelay.functions.parsing import read_amount
from shoprelay.functions.text import label
from shoprelay.operators.attributes import Attribute, pivot_latest
from shoprelay.operators.joins import FULL_SCOPE, Scope, lookup_join
from shoprelay.operators.merge import Load
from shoprelay.operators.sets import union_all
from shoprelay.plans.members import grants_plan, map_users_to_members
from shoprelay.plans.orders import get_synced_orders
from shoprelay.plans.records import build_full_records
from shoprelay.schemas import AMOUNT, MEMBER, ORDER, ORDER_ITEM, POSTS, PRODUCT
from shoprelay.sinks.audit import write_audit
from shoprelay.sinks.inserts import InsertLoad, get_latest_chunk_plan
from shoprelay.sinks.journal import IN_DOUBT_SCHEMA, resolve_in_doubt_chunks
from shoprelay.sources.crm_export import get_exported_rows
from shoprelay.sources.shop import Source
from shoprelay.storage.folders import Scratch, empty_dataframe
from shoprelay.storage.tables import Table
from shoprelay.workspace import StateDir, Workspace


def refresh_stock(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Overwrite the CRM's stock with the shop's, e.g. after a stocktake; return the full target."""
    workspace = Workspace(spark, source, state_dir)
    stock = workspace.shop.prices.selectExpr(
        f"product_id AS {PRODUCT.key}", "stock_quantity AS available_stock"
    )
    target = workspace.target(PRODUCT)
    version_before = target.state.version
    target.upsert(
        Load(stock.withColumn("synced_on", F.lit(run.date))), delivery=run.delivery
    )
    return target.with_outcomes(since=version_before).selectExpr(
        f"{PRODUCT.key} AS external_id",
        "record_id",
        "available_stock",
        "synced_on",
        "outcome",
    )


def refresh_quantities(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
    ignore_nulls: bool = True,
) -> DataFrame:
    """Patch every item's quantity with the shop's value, and return the full target.

    With `ignore_nulls`, an unparseable quantity leaves the CRM's value unchanged.
    """
    workspace = Workspace(spark, source, state_dir)
    key = ORDER_ITEM.key
    attributes = {"item_quantity": Attribute("_qty", read_amount)}
    target = workspace.target(ORDER_ITEM)
    patch = pivot_latest(workspace.shop.item_meta, key, attributes).select(
        key, *attributes
    )
    target.upsert(Load(patch, ignore_nulls=ignore_nulls), delivery=run.delivery)
    return target.read().select(
        key,
        F.col("item_quantity").try_cast(AMOUNT).alias("quantity"),
        F.col("order_item_status").alias("status"),
        F.col("refund_amount").try_cast(AMOUNT).alias("refund_amount"),
    )


def load_active_plans(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Upsert each active post's plan into its member record, and return each record's outcome.

    Posts without a member are rejected, as are all posts of a member who has more than one.
    """
    workspace = Workspace(spark, source, state_dir)
    active_posts = workspace.shop.posts.filter(grants_plan(run.site)).select(
        F.col("id").alias("post_id"),
        F.col("post_author").alias("user_id"),
        label(F.col("post_parent"), run.site.plans).alias("plan"),
    )
    plans = lookup_join(active_posts, map_users_to_members(workspace.shop), "user_id")
    records = Scratch(spark).table(plans.select("post_id", MEMBER.key, "plan"))
    load = Load(records, notes=["post_id"])
    receipt = workspace.target(MEMBER).upsert(
        load, delivery=run.delivery, expect_faults=True
    )
    return receipt.outcomes_of(records).select(
        *records.columns, F.col("error").isNull().alias("accepted"), "error", "created"
    )


def append_order_statuses(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Write changed orders' statuses to an append-only journal, and return the full journal.

    The journal is seeded from the CRM's orders and gains a row each time an order is sent. If
    delivery is configured, records are sent as inserts and only the accepted ones are appended.
    """
    workspace = Workspace(spark, source, state_dir)
    job = "append_order_statuses"
    shop = workspace.shop
    statuses = get_synced_orders(shop, run.site).selectExpr(
        f"id AS {ORDER.key}", "order_status"
    )
    journal = Table(workspace.root / "order_journal", statuses.schema)
    if journal.state.version == 0:
        journal.replace(get_exported_rows(shop.crm_export, ORDER))
    _insert_changed_orders(
        workspace, job, run, journal, lambda scope: scope.limit(statuses, ORDER.key)
    )
    return journal.read().selectExpr(
        ORDER.key, "written_in > 1 AS appended", "order_status"
    )


def insert_orders(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Send the full record of each changed order as a plain insert, and store the results.

    If the receiver rejects a chunk, the job fails and acknowledges nothing; the next run sends only
    the remaining chunks. Returns the records of the loads that this run completed, each with the
    receiver's `record_id`, `created` and `error`.
    """
    workspace = Workspace(spark, source, state_dir)

    def build_records(scope: Scope) -> DataFrame:
        return build_full_records(ORDER, workspace.shop, run, scope)

    journal = Table(
        workspace.root / "inserted_orders", build_records(FULL_SCOPE).schema
    )
    return _insert_changed_orders(
        workspace, "insert_orders", run, journal, build_records
    )


def settle_inserts(
    spark: SparkSession, source: Source, state_dir: StateDir, journal: str
) -> DataFrame:
    """Use the CRM export to determine whether in-doubt `insert_orders` requests were delivered.

    The export must have been taken after the load stopped, and should contain only records created
    since it began: any order in it counts as delivered. Returns the orders that were in doubt.
    """
    workspace = Workspace(spark, source, state_dir)
    if (plan := get_latest_chunk_plan(workspace.inserts)) is None:
        return empty_dataframe(spark, IN_DOUBT_SCHEMA)
    exported_keys = get_exported_rows(workspace.shop.crm_export, ORDER).select(
        ORDER.key
    )
    return resolve_in_doubt_chunks(plan, journal, exported_keys)


def _insert_changed_orders(
    workspace: Workspace,
    job: str,
    run: Run,
    journal: Table,
    build_records: Callable[[Scope], DataFrame],
) -> DataFrame:
    """Resume any unfinished load, then load the remaining changes."""
    queue = workspace.log.queue
    load = InsertLoad(workspace.inserts, ORDER, journal.schema)
    workspace.log.claim({POSTS: [ORDER.name]}, job)
    outcomes = [load.outcomes().limit(0)]
    while pending_batches := [batch.name for batch in queue.batches()]:
        if not set(load.state.inputs) & set(pending_batches):
            with Scratch(workspace.spark) as scratch:
                scope = Scope(scratch=scratch).derive(
                    queue.read(pending_batches).select("id")
                )
                load.begin(build_records(scope), pending_batches)
        input_batches = load.state.inputs
        if run.delivery:
            load.send(run.delivery)
            write_audit(
                load.outcomes(), ORDER, workspace.root / "audit", load.state.records
            )
        outcomes.append(load.outcomes())
        if journal.applied(job) != input_batches:
            journal.append(
                outcomes[-1].filter("error IS NULL"), marks={job: input_batches}
            )
        queue.settle({ORDER.name: input_batches})
    workspace.hand_back()
    return union_all(outcomes)
