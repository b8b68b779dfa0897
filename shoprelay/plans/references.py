"""Traverse record references: items to orders and products, then to members and teachers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprelay.config import SiteConfig
from shoprelay.operators.graph import compute_min_depths
from shoprelay.operators.joins import lookup_join
from shoprelay.operators.sets import union_all
from shoprelay.operators.taxonomy import get_lowest_id_teacher, owner_post_id
from shoprelay.plans.members import map_users_to_members
from shoprelay.plans.order_items import get_order_lines, sold_product_id
from shoprelay.plans.orders import get_synced_orders, with_payment
from shoprelay.plans.products import get_product_posts, get_teacher_and_tag_links
from shoprelay.schemas import MEMBER, ORDER, ORDER_ITEM, PRODUCT, TEACHER, CrmObject
from shoprelay.sources.shop import Shop
from shoprelay.storage.folders import Scratch


def find_reachable_keys(
    shop: Shop,
    site: SiteConfig,
    read_stored: Callable[[CrmObject], DataFrame],
    scratch: Scratch,
) -> dict[str, DataFrame]:
    """Return, per object type, each `id` reachable from stored records and its minimum `depth`.

    References are read from the shop, so traversal stops at keys with no record there. Missing,
    unparseable and zero ids are ignored. The result may include the stored keys themselves.
    """

    def get_seed_keys(crm_object: CrmObject) -> DataFrame:
        return read_stored(crm_object).selectExpr(
            f"{crm_object.key} AS id", "0 AS depth"
        )

    lines = get_order_lines(
        shop, "product_id", "variation_id", "no_variation", "is_refund"
    )
    sales = lines.filter("NOT is_refund").withColumnRenamed(ORDER_ITEM.key, "id")
    items = (
        get_seed_keys(ORDER_ITEM)
        .join(sales, "id")
        .withColumn("product", sold_product_id(site))
    )
    items = scratch.table(items.select("depth", "order_id", "product"))

    orders = scratch.table(
        _nearest(get_seed_keys(ORDER), _follow_reference(items, "order_id"))
    )
    order_users = with_payment(
        orders.join(get_synced_orders(shop, site), "id"), shop, "user_id"
    )
    buyers = lookup_join(
        order_users.filter(_has_reference("user_id")),
        map_users_to_members(shop),
        "user_id",
        how="inner",
    )

    posts = get_product_posts(shop).select("id", "post_parent")
    seed_products = _nearest(
        get_seed_keys(PRODUCT), _follow_reference(items, "product")
    )
    products = compute_min_depths(
        seed_products, posts.filter(_has_reference("post_parent")), scratch
    )
    owners = products.join(posts, "id").withColumn("object_id", owner_post_id("id"))
    teachers = get_lowest_id_teacher(get_teacher_and_tag_links(shop, site))
    product_teachers = lookup_join(owners, teachers, "object_id", how="inner")
    return {
        MEMBER.name: _nearest(_follow_reference(buyers, "member_id")),
        TEACHER.name: _nearest(_follow_reference(product_teachers, "teacher_id")),
        ORDER.name: orders,
        PRODUCT.name: products,
    }


def _has_reference(column: str) -> Column:
    return F.col(column) != 0


def _follow_reference(records: DataFrame, column: str) -> DataFrame:
    return records.filter(_has_reference(column)).selectExpr(
        f"{column} AS id", "depth + 1 AS depth"
    )


def _nearest(*depth_dfs: DataFrame) -> DataFrame:
    return union_all(depth_dfs).groupBy("id").agg(F.min("depth").alias("depth"))
