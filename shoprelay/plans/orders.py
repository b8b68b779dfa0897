"""Build order records from order posts, their payment data and their members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprelay.codes import ORDER_TYPE
from shoprelay.config import Run, SiteConfig
from shoprelay.functions.formatting import format_date, format_iso_timestamp
from shoprelay.functions.parsing import read_amount, read_id
from shoprelay.functions.text import label
from shoprelay.operators.attributes import pivot_greatest
from shoprelay.operators.joins import FULL_SCOPE, Scope, lookup_join
from shoprelay.plans.members import map_users_to_members
from shoprelay.schemas import ORDER
from shoprelay.sources.shop import Shop

PAYMENT_KEYS = {
    "user_id": "_customer_user",
    "order_total": "_order_total",
    "transaction_id": "_transaction_id",
    "created_via": "_created_via",
    "payment_method": "_payment_method",
}
_PARSERS = {"user_id": read_id, "order_total": read_amount}


def order_records(shop: Shop, run: Run, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Build one record for each order in scope with a configured status. Missing data is null."""
    scoped_shop = shop.around(scope)
    user_scope = FULL_SCOPE
    posts = get_synced_orders(scoped_shop, run.site).select(
        "id", "post_date", "post_excerpt", "order_status"
    )
    orders = with_payment(scope.limit(posts, "id"), shop, scope=scope)
    if scope.is_worth_following(shop.posts.select("id"), into=shop.customers):
        orders, user_scope = scope.derive_from(orders, "user_id")
    placed_at = F.col("post_date")
    return (
        lookup_join(orders, map_users_to_members(shop, user_scope), "user_id")
        .withColumns(
            {
                "order_date": (
                    format_iso_timestamp(placed_at)
                    if run.site.sends_order_time
                    else format_date(placed_at)
                ),
                "completed_date": format_date(placed_at),
            }
        )
        .withColumnsRenamed(
            {
                "id": "order_number",
                "post_excerpt": "customer_note",
                "created_via": "source",
                "order_total": "order_total_value",
            }
        )
        .select(*ORDER.columns)
    )


def get_all_orders(shop: Shop) -> DataFrame:
    """Return all order posts, regardless of status."""
    return shop.posts.filter(F.col("post_type") == ORDER_TYPE)


def get_synced_orders(shop: Shop, site: SiteConfig) -> DataFrame:
    """Return the order posts with a configured status, adding its label as `order_status`."""
    status = F.col("post_status")
    synced_orders = get_all_orders(shop).filter(status.isin(*site.order_statuses))
    return synced_orders.withColumn("order_status", label(status, site.order_statuses))


def with_payment(
    orders: DataFrame, shop: Shop, *columns: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Add the given `PAYMENT_KEYS` columns (all by default). Duplicates resolve to the max string."""
    meta_keys = {name: PAYMENT_KEYS[name] for name in columns or PAYMENT_KEYS}
    pivoted_df = pivot_greatest(
        scope.prefilter(shop.around(scope).post_meta, "owner_id"), "id", meta_keys
    )
    parsed_cols = {
        name: parse(F.col(name))
        for name, parse in _PARSERS.items()
        if name in meta_keys
    }
    return orders.join(pivoted_df.withColumns(parsed_cols), "id", "left")
