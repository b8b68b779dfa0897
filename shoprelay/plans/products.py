"""Build product and variation records with their price, stock, teacher, tags and facets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprelay.codes import PRODUCT_TYPES
from shoprelay.config import Run, SiteConfig
from shoprelay.functions.formatting import format_date, format_time
from shoprelay.operators.joins import FULL_SCOPE, Scope, lookup_join
from shoprelay.operators.taxonomy import (
    facet_labels,
    get_linked_terms,
    owner_post_id,
    aggregate_teacher_and_tags,
)
from shoprelay.schemas import PRODUCT
from shoprelay.sources.shop import Shop

INHERITED_FIELDS = ("teacher_id", "tags")


def product_records(shop: Shop, run: Run, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Build one record for each product and variation in scope, regardless of status.

    The teacher and tags are inherited from the parent, if any. Facets are never inherited.
    """
    posts = scope.limit(get_product_posts(shop.around(scope)), "id")
    posts, owner_scope = scope.follow_from(
        posts, owner_post_id("id").alias("id"), into=shop.links
    )
    products = with_facets(with_price(posts, shop, scope), shop, run.site, scope)

    posted_at = F.col("post_date")
    midnight = F.when(posted_at.isNotNull(), "00:00:00")
    return (
        with_inherited_fields(products, shop, run.site, owner_scope)
        .withColumns(
            {
                "post_time": (
                    format_time(posted_at) if run.site.sends_post_time else midnight
                ),
                "post_date": format_date(posted_at),
                "did_not_run": F.lit(False),
                "source": F.lit(run.stamp),
            }
        )
        .withColumnsRenamed(
            {
                "id": "product_identifier",
                "post_title": "name",
                "guid": "product_page_url",
                "post_type": "product_type",
                "max_price": "regular_price",
                "stock_quantity": "available_stock",
            }
        )
        .select(*PRODUCT.columns)
    )


def get_product_posts(shop: Shop) -> DataFrame:
    """Return the product and variation posts."""
    return shop.posts.filter(F.col("post_type").isin(*PRODUCT_TYPES))


def with_price(posts: DataFrame, shop: Shop, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Add `max_price` and `stock_quantity`."""
    prices = scope.prefilter(
        shop.around(scope).prices.withColumnRenamed("product_id", "id"), "id"
    )
    return posts.join(prices, "id", "left")


def with_facets(
    posts: DataFrame, shop: Shop, site: SiteConfig, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Add a column for each of the site's facets."""
    facets = facet_labels(
        scope.prefilter(shop.around(scope).links, "object_id"), site.facets
    )
    return posts.join(facets.withColumnRenamed("object_id", "id"), "id", "left")


def get_teacher_and_tag_links(
    shop: Shop, site: SiteConfig, post_scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the links from posts to teachers or tags, joined to their terms."""
    links = post_scope.prefilter(shop.around(post_scope).links, "object_id")
    return get_linked_terms(links, shop.taxonomy, shop.terms, site.teacher_parent)


def with_inherited_fields(
    posts: DataFrame, shop: Shop, site: SiteConfig, owner_scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Add each post's owner as `object_id`, and the owner's `teacher_id` and `tags`."""
    inherited_df = aggregate_teacher_and_tags(
        get_teacher_and_tag_links(shop, site, owner_scope)
    )
    return lookup_join(
        posts.withColumn("object_id", owner_post_id("id")), inherited_df, "object_id"
    )


def limit_inheritance_to_batch(
    records: DataFrame, batch: DataFrame, group_col: str
) -> DataFrame:
    """Null out the teacher and tags of records whose owner is not in the same group of the batch.

    `batch` has one row per changed `id`, and both DataFrames must contain `group_col`.
    """
    owners = batch.selectExpr("id AS object_id", f"{group_col} AS owner_group")
    joined_df = lookup_join(
        records.withColumn("object_id", owner_post_id(PRODUCT.key)), owners, "object_id"
    )
    is_same_group = F.col("owner_group") == F.col(group_col)
    masked_cols = {
        name: F.when(is_same_group, F.col(name)) for name in INHERITED_FIELDS
    }
    return joined_df.withColumns(masked_cols).select(*records.columns)
