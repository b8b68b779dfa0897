"""Build order item records from order lines and the refund lines that reference them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprelay.codes import LINE_TYPE
from shoprelay.config import Run, SiteConfig
from shoprelay.functions.parsing import read_amount, read_id
from shoprelay.functions.text import label
from shoprelay.operators.attributes import (
    Attribute,
    fill_missing_attributes,
    pivot_latest,
)
from shoprelay.operators.joins import FULL_SCOPE, Scope
from shoprelay.schemas import ORDER_ITEM, TOTAL
from shoprelay.sources.shop import Shop

ITEM_ATTRIBUTES = {
    "quantity": Attribute("_qty", read_amount, absent=0),
    "subtotal": Attribute("_line_subtotal", read_amount, absent=0),
    "total": Attribute("_line_total", read_amount, absent=0),
    "product_id": Attribute("_product_id", read_id, absent=0),
    "named_product": Attribute("_product_id", read_id),
    "variation_id": Attribute("_variation_id", read_id, absent=0),
    "no_variation": Attribute("_variation_id", lambda value: value.eqNullSafe("0")),
    "refunded_item_id": Attribute("_refunded_item_id", read_id),
    "is_refund": Attribute("_refunded_item_id", F.isnotnull, absent=False),
}

# The same meta keys as raw, unparsed strings.
ITEM_TEXT_ATTRIBUTES = {
    "qty": Attribute("_qty", absent="0"),
    "line_subtotal": Attribute("_line_subtotal", absent="0"),
    "line_total": Attribute("_line_total", absent="0"),
    "product_id": Attribute("_product_id", absent="0"),
    "variation_id": Attribute("_variation_id", absent="0"),
    "refunded_item_id": Attribute("_refunded_item_id"),
}


def get_line_items(shop: Shop) -> DataFrame:
    """Return (order_item_id, order_id) for product lines, excluding fees, shipping, tax and coupons."""
    return shop.items.filter(F.col("order_item_type") == LINE_TYPE).drop(
        "order_item_type"
    )


def with_item_attributes(
    items: DataFrame, shop: Shop, *attribute_names: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Add the named `ITEM_ATTRIBUTES` (all by default), reading only their meta keys."""
    attributes = {
        name: ITEM_ATTRIBUTES[name] for name in attribute_names or ITEM_ATTRIBUTES
    }
    item_meta = scope.prefilter(shop.around(scope).item_meta, "owner_id")
    pivoted_df = pivot_latest(item_meta, "order_item_id", attributes)
    return fill_missing_attributes(
        items.join(pivoted_df, "order_item_id", "left"), attributes
    )


def with_post(items: DataFrame, shop: Shop, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Inner join items to their order or refund post, adding its type, status and date."""
    post_cols = ("id AS order_id", "post_type", "post_status", "post_date")
    items, order_scope = scope.follow_from(
        items, "order_id", into=shop.posts.selectExpr(*post_cols)
    )
    posts = shop.around(order_scope).posts.selectExpr(*post_cols)
    return items.join(order_scope.prefilter(posts, "order_id"), "order_id")


def get_order_lines(
    shop: Shop, *attribute_names: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the sales and refund lines in scope, with their post columns and attributes."""
    items = scope.limit(get_line_items(shop.around(scope)), "order_item_id")
    return with_item_attributes(
        with_post(items, shop, scope), shop, *attribute_names, scope=scope
    )


def build_sales_records(lines: DataFrame, run: Run) -> DataFrame:
    """Build a record for each sales line from `get_order_lines`, before any refunds are applied."""
    return to_item_records(
        lines.filter(~F.col("is_refund")), run, **build_sale_fields(run.site)
    )


def build_plain_item_records(
    shop: Shop, run: Run, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Build a record for each line in scope, for sites without statuses, refunds or variations."""
    items = scope.limit(get_line_items(shop.around(scope)), "order_item_id")
    lines = with_item_attributes(
        items, shop, "quantity", "subtotal", "total", "product_id", scope=scope
    )
    return to_item_records(
        lines,
        run,
        item_quantity=F.col("quantity"),
        original_product_id=F.col("product_id"),
    )


def build_sale_fields(site: SiteConfig) -> dict[str, Column]:
    """Return the status, quantity and product expressions for a sales line before any refund."""
    return {
        "order_item_status": label(F.col("post_status"), site.order_statuses),
        "item_quantity": F.col("quantity"),
        "original_product_id": sold_product_id(site),
    }


def sold_product_id(site: SiteConfig) -> Column:
    """Return the line's variation ID, or its product ID if the raw variation ID is exactly '0'."""
    has_no_variation = F.coalesce(
        "no_variation", F.lit(not site.absent_variation_is_zero)
    )
    return F.when(has_no_variation, F.col("product_id")).otherwise(
        F.col("variation_id")
    )


def to_item_records(lines: DataFrame, run: Run, **fields: Column) -> DataFrame:
    """Convert lines to records with the given fields plus those common to all line types."""
    fields |= {
        "order_item_id": F.col("order_item_id"),
        "item_quantity": fields["item_quantity"].cast(TOTAL),
        "parent_order_number": F.col("order_id"),
        "cost": F.col("total"),
        "item_cost": F.col("total"),
        "revenue": F.col("subtotal"),
        "source": F.lit(run.stamp),
        "custom_flag": F.lit(False),
    }
    return lines.withColumns(fields).select(
        *[c for c in ORDER_ITEM.columns if c in fields]
    )
