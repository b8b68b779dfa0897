"""Full rebuilds from the shop tables, regardless of the change log, for initial loads or repairs.

A rebuilt target records the changes that were pending when the rebuild began, and the next sync
acknowledges them without loading them. The item target also keeps a ledger of applied refund lines,
so a refund that arrives in a live shop meanwhile is counted once, whichever job reads it first.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoprelay.config import DEFAULT_RUN, Run
from shoprelay.operators.sets import union_tagged
from shoprelay.plans.order_items import get_order_lines
from shoprelay.plans.records import drop_unsupported_fields, build_full_records
from shoprelay.plans.refunds import aggregate_net_order_lines, build_net_records
from shoprelay.schemas import (
    MEMBER,
    CRM_OBJECTS,
    ORDER,
    ORDER_ITEM,
    PRODUCT,
    TEACHER,
    CrmObject,
)
from shoprelay.session import run_in_parallel
from shoprelay.sources.shop import Source
from shoprelay.storage.folders import Scratch
from shoprelay.workspace import StateDir, Workspace


def first_load(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Populate all of the site's targets before incremental sync starts; return the keys written."""
    workspace = Workspace(spark, source, state_dir, from_export=False)
    object_names = run.site.objects
    rebuilt_dfs = run_in_parallel(
        spark,
        [partial(_replace, workspace, run, CRM_OBJECTS[name]) for name in object_names],
    )
    keys = (df.select(df[0].alias("external_id")) for df in rebuilt_dfs)
    return union_tagged("object_name", dict(zip(object_names, keys, strict=True)))


def rebuild_members(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Overwrite the member target with one record per customer."""
    return _rebuild_target(spark, source, state_dir, run, MEMBER)


def rebuild_orders(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Overwrite the order target with one record per order that has a configured status."""
    return _rebuild_target(spark, source, state_dir, run, ORDER)


def rebuild_order_items(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Overwrite the order item target with one record per sales line, net of all its refunds."""
    return _rebuild_target(spark, source, state_dir, run, ORDER_ITEM)


def rebuild_products(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Overwrite the product target with the full catalogue; all variations inherit from parents."""
    return _rebuild_target(spark, source, state_dir, run, PRODUCT)


def rebuild_teachers(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Overwrite the teacher target with one record per teacher."""
    return _rebuild_target(spark, source, state_dir, run, TEACHER)


def _rebuild_target(
    spark: SparkSession, source: Source, state_dir: StateDir, run: Run, kind: CrmObject
) -> DataFrame:
    return _replace(Workspace(spark, source, state_dir, from_export=False), run, kind)


def _replace(workspace: Workspace, run: Run, kind: CrmObject) -> DataFrame:
    tables = {route.table for route in run.site.routes_to(kind.name)}
    covered_changes = workspace.cover(
        workspace.log.pending(*tables) if tables else None
    )
    target = workspace.target(kind)
    ledger = workspace.refund_ledger
    if kind is not ORDER_ITEM:
        records = build_full_records(kind, workspace.shop, run)
        return target.rebuild(
            records, run.delivery, lambda _: covered_changes
        ).written()[kind.columns]
    with Scratch(workspace.spark) as scratch:
        # Read the shop once, so the ledger holds exactly the refunds applied to the records.
        lines = scratch.table(
            get_order_lines(workspace.shop).drop("post_type", "post_date")
        )
        records = drop_unsupported_fields(
            build_net_records(aggregate_net_order_lines(lines, run.site), run),
            kind,
            run,
        )
        receipt = target.rebuild(
            records,
            run.delivery,
            lambda written: {**covered_changes, **ledger.enter(lines, written)},
        )
    return receipt.written()[kind.columns]
