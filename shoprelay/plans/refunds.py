"""Apply refund lines to the sales lines they reference."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprelay.codes import REFUNDED
from shoprelay.config import Run, SiteConfig
from shoprelay.operators.joins import FULL_SCOPE, Scope, flag_matches
from shoprelay.plans.order_items import (
    ITEM_ATTRIBUTES,
    to_item_records,
    get_order_lines,
    build_sale_fields,
)
from shoprelay.schemas import TOTAL
from shoprelay.sources.shop import Shop

KEY, LINE = "order_item_id", "refund_line_id"
PATCH_FIELDS = ("order_item_status", "item_quantity", "refund_amount")
REFUND_ATTRIBUTES = ("quantity", "total", "refunded_item_id", "is_refund")
IS_ORPHAN_REFUND = "is_refund AND refunded_item_id IS NULL"


def with_prior_state(lines: DataFrame, stored_records: DataFrame) -> DataFrame:
    """Return the latest refund and the prior state of each line refunded in a batch.

    The refunded line is looked up in `stored_records` first, then in the batch's `lines`.
    `found_in` names the source that matched; the prior quantity and amount both come from it.
    """
    latest_refunds = (
        lines.filter("refunded_item_id IS NOT NULL")
        .groupBy("refunded_item_id")
        .agg(
            F.max(KEY).alias("refund_line_id"),
            F.max_by("quantity", KEY).alias("refund_quantity"),
            F.max_by("total", KEY).alias("refund_total"),
        )
        .withColumnRenamed("refunded_item_id", KEY)
    )
    target_state = stored_records.selectExpr(
        KEY, "'target' AS in_target", "item_quantity", "refund_amount AS earlier_amount"
    )
    batch_state = lines.selectExpr(KEY, "'batch' AS in_batch", "quantity")
    return (
        latest_refunds.join(target_state, KEY, "left")
        .join(batch_state, KEY, "left")
        .selectExpr(
            *latest_refunds.columns,
            "coalesce(in_target, in_batch, 'none') AS found_in",
            "IF(in_target IS NOT NULL, item_quantity, quantity) AS earlier_quantity",
            "earlier_amount",
        )
    )


def build_adjustment_patches(lines: DataFrame, stored_records: DataFrame) -> DataFrame:
    """Build patches that add a batch's refunds to each line's prior state; see `RefundRule.ADJUST`."""
    is_found = F.col("found_in") != "none"
    refund_total = F.col("refund_total")
    quantity = F.when(is_found, F.col("earlier_quantity")).otherwise(0) + F.col(
        "refund_quantity"
    )
    amount = (
        F.when(
            F.col("earlier_amount").isNotNull(), F.col("earlier_amount") + refund_total
        )
        .when(is_found, F.abs(refund_total))
        .otherwise(refund_total)
    )
    refunds = with_prior_state(lines, stored_records)
    return refunds.select(
        KEY, "refund_line_id", "found_in", *_build_patch_columns(quantity, amount)
    )


def aggregate_net_lines(lines: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Group each sales line with the refunds that reference it, in a single aggregation.

    Each row has the sales line's columns (null unless `has_sale`) and the count, summed quantity
    and summed absolute total of its refunds. `extra_aggs` are computed over both sales and refunds.
    """
    is_sale = ~F.col("is_refund")
    is_refund = F.col("refunded_item_id").isNotNull()
    sale_columns = [
        F.max(F.when(is_sale, F.col(name))).alias(name)
        for name in lines.columns
        if name not in (KEY, "is_refund", "refunded_item_id", *extra_aggs)
    ]
    return lines.groupBy(F.coalesce("refunded_item_id", KEY).alias(KEY)).agg(
        F.bool_or(is_sale).alias("has_sale"),
        F.count_if(is_refund).alias("n_refunds"),
        F.sum(F.when(is_refund, F.zeroifnull("quantity"))).alias("refund_quantity"),
        F.sum(F.when(is_refund, F.abs(F.zeroifnull("total")))).alias("refund_total"),
        *sale_columns,
        *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
    )


def aggregate_net_order_lines(
    lines: DataFrame, site: SiteConfig, **extra_aggs: Column
) -> DataFrame:
    """Apply `aggregate_net_lines` to the output of `get_order_lines`.

    Of the sale's post columns, only the status is kept, and it is null unless configured for the
    site. It is encoded as an integer because aggregating a string makes Spark sort all lines twice.
    """
    statuses = F.lit(list(site.order_statuses))
    encoded_lines = lines.withColumn(
        "post_status", F.array_position(statuses, F.col("post_status"))
    )
    net_lines = aggregate_net_lines(
        encoded_lines.drop("post_type", "post_date"), **extra_aggs
    )
    return net_lines.withColumn(
        "post_status", F.get(statuses, F.col("post_status").cast("int") - 1)
    )


def get_refund_references(meta: DataFrame) -> DataFrame:
    """Return each stored reference's `refund_line_id`, `meta_id` and sale id (null if unparseable)."""
    attribute = ITEM_ATTRIBUTES["refunded_item_id"]
    return meta.filter(F.col("meta_key") == attribute.key).select(
        F.col("owner_id").alias(LINE),
        attribute.read(F.col("meta_value")).alias(KEY),
        "meta_id",
    )


def get_affected_net_lines(
    shop: Shop,
    site: SiteConfig,
    changed_scope: Scope,
    *attributes: str,
    refunds_of: Callable[[Scope], DataFrame] | None = None,
) -> DataFrame:
    """Return net lines for at least the changed lines and the sales they refund, with all refunds.

    `changed` is true if the sale or any of its refunds changed. `is_stray` is true if the row's id
    belongs to a changed refund line with an unparseable reference. `refunds_of` must return at
    least the refund lines of the given sales; without it, all refund references are scanned.
    """
    changed_ids = changed_scope.keys.toDF(KEY)
    related_scope = FULL_SCOPE
    if changed_scope.is_worth_following(shop.items.select(KEY), into=shop.item_meta):
        # Superseded references only widen the scope, so there is no need to pivot to the latest.
        changed_refs = changed_scope.limit(
            get_refund_references(shop.around(changed_scope).item_meta), LINE
        )
        affected_scope = changed_scope.derive(
            changed_ids.union(changed_refs.select(KEY))
        )
        if refunds_of:
            related_refunds = refunds_of(affected_scope)
        else:
            related_refunds = affected_scope.limit(
                get_refund_references(shop.item_meta), KEY
            )
        related_scope = changed_scope.derive(
            affected_scope.keys.union(related_refunds.select(LINE))
        )
    return aggregate_net_order_lines(
        flag_matches(
            get_order_lines(shop, *attributes, scope=related_scope),
            changed_ids,
            KEY,
            "changed",
        ),
        site,
        changed=F.expr(f"bool_or(changed AND NOT ({IS_ORPHAN_REFUND}))"),
        is_stray=F.expr(f"bool_or(changed AND {IS_ORPHAN_REFUND})"),
    )


def net_quantity() -> Column:
    """Return a net line's quantity after refunds, treating null quantities as 0."""
    return (F.zeroifnull("quantity") + F.zeroifnull("refund_quantity")).cast(TOTAL)


def build_net_records(net_lines: DataFrame, run: Run) -> DataFrame:
    """Build a full record for each net line with a sale. An unparseable quantity stays null."""
    fields = build_sale_fields(run.site)
    status = F.when(F.col("n_refunds") > 0, REFUNDED).otherwise(
        fields["order_item_status"]
    )
    fields |= {
        "order_item_status": status,
        "item_quantity": F.col("quantity") + F.zeroifnull("refund_quantity"),
        "refund_amount": F.col("refund_total"),
    }
    return to_item_records(net_lines.filter("has_sale"), run, **fields)


def net_item_records(shop: Shop, run: Run) -> DataFrame:
    """Build a record for every sales line, net of all its refunds."""
    return build_net_records(
        aggregate_net_order_lines(get_order_lines(shop), run.site), run
    )


def build_recomputed_patches(net_lines: DataFrame) -> DataFrame:
    """Build a patch for each net line that has refunds; see `RefundRule.RECOMPUTE`."""
    refunded_lines = net_lines.filter("n_refunds > 0")
    return refunded_lines.select(
        KEY, "n_refunds", *_build_patch_columns(net_quantity(), F.col("refund_total"))
    )


def orphan_refunds_to_rejects(orphan_refunds: DataFrame) -> DataFrame:
    """Convert orphan refund lines to the target's format for rejected records."""
    return orphan_refunds.selectExpr(
        f"BIGINT(NULL) AS {KEY}",
        f"{KEY} AS refund_line_id",
        "'unreadable_pointer' AS error",
    )


def _build_patch_columns(quantity: Column, amount: Column) -> list[Column]:
    values = (F.lit(REFUNDED), quantity.cast(TOTAL), amount.cast(TOTAL))
    return [value.alias(name) for name, value in zip(PATCH_FIELDS, values, strict=True)]
