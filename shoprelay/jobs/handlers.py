"""Handlers that build the upsert loads for each CRM object from a batch of changes."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from shoprelay import schemas
from shoprelay.config import RefundRule, Run, SiteConfig, StockRule
from shoprelay.jobs.changed_keys import ChangedKeys
from shoprelay.operators.joins import LookupScope, Scope
from shoprelay.operators.merge import Load
from shoprelay.operators.sets import union_all
from shoprelay.plans import refunds
from shoprelay.plans.members import member_records, members_of_posts
from shoprelay.plans.order_items import (
    get_order_lines,
    build_plain_item_records,
    build_sales_records,
)
from shoprelay.plans.orders import order_records
from shoprelay.plans.products import limit_inheritance_to_batch, product_records
from shoprelay.plans.records import drop_unsupported_fields
from shoprelay.plans.teachers import teacher_records
from shoprelay.refunds.index import RefundIndex
from shoprelay.refunds.ledger import RefundLedger
from shoprelay.sources.shop import Shop
from shoprelay.storage.folders import Scratch


@dataclass(frozen=True)
class HandlerContext:
    """Inputs to a handler, including changed keys by table and a lookup for stored records."""

    kind: schemas.CrmObject
    shop: Shop
    run: Run
    changes: Mapping[str, ChangedKeys]
    stored_for: Callable[[DataFrame], DataFrame]
    scratch: Scratch
    refund_ledger: RefundLedger
    refund_index: RefundIndex | None = None

    @property
    def keys(self) -> dict[str, DataFrame]:
        """The `get_routed_keys` result for each table routed to this object."""
        return {
            table: keys.rows(self.kind.name) for table, keys in self.changes.items()
        }

    def scope(self, *tables: str) -> Scope:
        """Return a scope of the changed ids in the given tables (all tables by default)."""
        scopes = [
            self.changes[table].scope(self.kind.name)
            for table in tables or self.changes
        ]
        if len(scopes) == 1:
            return scopes[0]
        return Scope(union_all(scope.keys for scope in scopes).distinct(), self.scratch)


Handler = Callable[[HandlerContext], list[Load]]


def build_loads(handler: Handler, work: HandlerContext) -> list[Load]:
    """Run the handler and drop the fields that the site's CRM does not support from its loads."""
    loads = handler(work)
    return [
        replace(
            load, records=drop_unsupported_fields(load.records, work.kind, work.run)
        )
        for load in loads
    ]


def load_members(work: HandlerContext) -> list[Load]:
    """Build a single load for changed customers and members whose memberships changed."""
    if schemas.POSTS in work.changes:
        post_scope = work.scope(schemas.POSTS)
        member_keys = members_of_posts(work.shop, post_scope)
        if schemas.CUSTOMERS in work.changes:
            member_keys = member_keys.union(work.scope(schemas.CUSTOMERS).keys)
        scope = post_scope.derive(member_keys)
    else:
        scope = work.scope()
    return [Load.within(scope, member_records(work.shop, work.run, scope))]


def load_orders(work: HandlerContext) -> list[Load]:
    """Build the load for changed orders."""
    scope = work.scope()
    return [Load.within(scope, order_records(work.shop, work.run, scope))]


def load_teachers(work: HandlerContext) -> list[Load]:
    """Build the load for changed teachers."""
    scope = work.scope()
    return [Load.within(scope, teacher_records(work.shop, work.run, scope))]


def load_products(work: HandlerContext) -> list[Load]:
    """Build changed product records once, then split them into loads with and without stock."""
    site, key = work.run.site, schemas.PRODUCT.key
    sends_stock_expr = {
        StockRule.FIRST_IS_INSERT: "first_is_insert",
        StockRule.ANY_IS_INSERT: "any_is_insert",
        StockRule.ALWAYS: "true",
    }[site.stock_rule]
    batch = work.keys[schemas.POSTS].selectExpr(
        "id", f"{sends_stock_expr} AS sends_stock"
    )
    scope = work.scope(schemas.POSTS)
    records = product_records(work.shop, work.run, scope)
    records = records.join(batch.withColumnRenamed("id", key), key)
    if site.inherit_within_batch:
        records = limit_inheritance_to_batch(records, batch, "sends_stock")
    if site.stock_rule is StockRule.ALWAYS:
        return [Load.within(scope, records.drop("sends_stock"))]
    records = work.scratch.table(records)
    splits = records.filter("sends_stock"), records.filter("NOT sends_stock").drop(
        "available_stock"
    )
    return [Load(df.drop("sends_stock"), keys=df.select(key)) for df in splits]


def load_order_items(work: HandlerContext) -> list[Load]:
    """Build loads for changed order lines and their refunds, using the site's refund rule."""
    match work.run.site.refund_rule:
        case RefundRule.ADJUST:
            lines = work.scratch.table(get_order_lines(work.shop, scope=work.scope()))
            sales = build_sales_records(lines, work.run)
            load = replace(
                _build_item_load(sales), records=work.refund_ledger.net(sales)
            )
            return [load, _build_refund_adjustment_load(lines, work)]
        case RefundRule.RECOMPUTE:
            net_lines = recompute_net_lines(
                work.shop, work.run.site, work.scope(), work.refund_index
            )
            net_lines = work.scratch.table(net_lines.filter("changed OR is_stray"))
            return [
                _build_item_load(
                    refunds.build_net_records(net_lines.filter("changed"), work.run)
                ),
                build_recomputed_refund_load(
                    net_lines, wanted="changed AND NOT has_sale"
                ),
            ]
        case RefundRule.NONE:
            scope = work.scope()
            return [
                Load.within(scope, build_plain_item_records(work.shop, work.run, scope))
            ]


def load_sales_only(work: HandlerContext) -> list[Load]:
    """Build the load for changed sales lines before refunds. Stored refund amounts are preserved."""
    scope = work.scope()
    return [
        Load.within(
            scope,
            build_sales_records(get_order_lines(work.shop, scope=scope), work.run),
        )
    ]


def load_refunds_only(work: HandlerContext) -> list[Load]:
    """Build the load that adds changed refund lines to the values stored in the target."""
    lines = get_order_lines(work.shop, *refunds.REFUND_ATTRIBUTES, scope=work.scope())
    return [_build_refund_adjustment_load(work.scratch.table(lines), work)]


def recompute_net_lines(
    shop: Shop,
    site: SiteConfig,
    changed_scope: Scope,
    index: RefundIndex | None,
    *attributes: str,
) -> DataFrame:
    """Call `get_affected_net_lines` for the changed lines, using index lookups when cheaper.

    The first batch that is small relative to the shop builds the index, reusing the full scan of
    refund references that it needs anyway. Every later batch updates the index and uses it.
    """
    if not index or not (
        index.exists or changed_scope.is_few_of(shop.items.select(refunds.KEY))
    ):
        return refunds.get_affected_net_lines(shop, site, changed_scope, *attributes)
    changed_scope = LookupScope(scratch=changed_scope.scratch).derive(
        changed_scope.keys
    )
    index.catch_up(shop, changed_scope)
    return refunds.get_affected_net_lines(
        shop, site, changed_scope, *attributes, refunds_of=index.candidates
    )


def build_recomputed_refund_load(net_lines: DataFrame, wanted: str) -> Load:
    """Build patches for `get_affected_net_lines` rows matching `wanted`; reject orphan refunds."""
    patches = refunds.build_recomputed_patches(net_lines.filter(wanted))
    rejects = refunds.orphan_refunds_to_rejects(net_lines.filter("is_stray"))
    return replace(_build_item_load(patches), notes=["n_refunds"], rejects=rejects)


def _build_item_load(records: DataFrame) -> Load:
    """Build a load from records derived from materialized lines, whose keys are cheap to read."""
    return Load(records, keys=records.select(refunds.KEY))


def _build_refund_adjustment_load(lines: DataFrame, work: HandlerContext) -> Load:
    refunded_keys = (
        Scope(scratch=work.scratch).derive(lines.select("refunded_item_id")).keys
    )
    unapplied_refunds = work.refund_ledger.uncounted(lines)
    return Load(
        refunds.build_adjustment_patches(
            unapplied_refunds, work.stored_for(refunded_keys)
        ),
        notes=["refund_line_id", "found_in"],
        keys=refunded_keys,
        rejects=refunds.orphan_refunds_to_rejects(
            lines.filter(refunds.IS_ORPHAN_REFUND)
        ),
    )


HANDLERS: dict[str, Handler] = {
    schemas.MEMBER.name: load_members,
    schemas.ORDER.name: load_orders,
    schemas.ORDER_ITEM.name: load_order_items,
    schemas.PRODUCT.name: load_products,
    schemas.TEACHER.name: load_teachers,
}
