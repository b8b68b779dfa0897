"""Dry-run reports of the field-level CRM changes that a sync or a rule change would cause."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoprelay.config import CORRECTED, DEFAULT_RUN, Run, SiteConfig
from shoprelay.jobs.changed_keys import ChangedKeys
from shoprelay.jobs.handlers import HANDLERS, HandlerContext, build_loads
from shoprelay.operators.merge import merge
from shoprelay.operators.sets import conform_to_schema, diff_records, union_tagged
from shoprelay.plans.members import member_records
from shoprelay.plans.orders import order_records
from shoprelay.plans.products import product_records
from shoprelay.plans.refunds import net_item_records
from shoprelay.schemas import MEMBER, CRM_OBJECTS, ORDER, ORDER_ITEM, PRODUCT, CrmObject
from shoprelay.session import run_in_parallel
from shoprelay.sources.shop import Source, open_shop
from shoprelay.storage.folders import Scratch
from shoprelay.workspace import StateDir, Workspace


def pending_overwrites(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """List each stored value the next sync would overwrite or clear, without modifying any target."""
    workspace = Workspace(spark, source, state_dir)
    scratch = Scratch(spark)

    def find_overwrites(crm_object: CrmObject) -> DataFrame:
        stored = conform_to_schema(workspace.stored(crm_object), crm_object.fields)
        tables = {route.table for route in run.site.routes_to(crm_object.name)}
        pending = scratch.table(workspace.due(crm_object, *tables))
        changes = {
            table: ChangedKeys(
                pending.filter(pending.table_name == table), table, run.site, scratch
            )
            for table in sorted(tables)
        }
        ledger = workspace.refund_ledger
        ctx = HandlerContext(
            crm_object, workspace.shop, run, changes, lambda _: stored, scratch, ledger
        )
        merged = merge(
            stored, build_loads(HANDLERS[crm_object.name], ctx), crm_object.key
        )
        diff = diff_records(stored, merged, crm_object.key, crm_object.columns[1:])
        return scratch.table(diff.filter("old_value IS NOT NULL"))

    names = run.site.objects
    overwrites = run_in_parallel(
        spark, [partial(find_overwrites, CRM_OBJECTS[name]) for name in names]
    )
    return union_tagged("object_name", dict(zip(names, overwrites, strict=True)))


def corrected_rule_effects(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    other_site: SiteConfig = CORRECTED,
) -> DataFrame:
    """List each value that would differ in a full rebuild under another site configuration."""
    shop = open_shop(spark, source)
    other_run = replace(run, site=other_site)
    builders = (
        (MEMBER, member_records),
        (ORDER, order_records),
        (ORDER_ITEM, net_item_records),
        (PRODUCT, product_records),
    )
    diffs = {
        obj.name: diff_records(
            build(shop, run), build(shop, other_run), obj.key, obj.columns[1:]
        )
        for obj, build in builders
    }
    return union_tagged("object_name", diffs)
