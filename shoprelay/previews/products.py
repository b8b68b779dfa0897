"""Previews of the steps that transform a post and its terms into a product record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprelay.config import DEFAULT_RUN, Run
from shoprelay.functions.formatting import format_time
from shoprelay.operators.taxonomy import (
    get_lowest_id_teacher,
    aggregate_teacher_and_tags,
)
from shoprelay.plans import products, teachers
from shoprelay.sources.shop import Source, open_shop


def catalogue_posts(spark: SparkSession, source: Source) -> DataFrame:
    """Show all product posts, regardless of status."""
    posts = products.get_product_posts(open_shop(spark, source))
    return posts.select("id", "post_type", "post_status", "post_title")


def product_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Show each product's price and stock."""
    shop = open_shop(spark, source)
    return products.with_price(products.get_product_posts(shop).select("id"), shop)


def product_times(spark: SparkSession, source: Source) -> DataFrame:
    """Show each product's `post_time`, as formatted for sites that send this field."""
    post_time = format_time(F.col("post_date")).alias("post_time")
    return products.get_product_posts(open_shop(spark, source)).select(
        "id", "post_date", post_time
    )


def product_facets(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Show each product's own category, weekday, trimester and year."""
    shop = open_shop(spark, source)
    return products.with_facets(
        products.get_product_posts(shop).select("id"), shop, run.site
    )


def product_inheritance(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Show each product's teacher and tags, and the post it inherits them from."""
    shop = open_shop(spark, source)
    enriched_products = products.with_inherited_fields(
        products.get_product_posts(shop), shop, run.site
    )
    return enriched_products.selectExpr(
        "id", "object_id AS owner_id", *products.INHERITED_FIELDS
    )


def facet_links(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Show the distinct links from posts to the terms of any configured facet."""
    facet_codes = [code for labels in run.site.facets.values() for code in labels]
    return (
        open_shop(spark, source)
        .links.filter(F.col("term_taxonomy_id").isin(facet_codes))
        .distinct()
    )


def term_links(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Show every link from a post to a teacher or a tag."""
    links = products.get_teacher_and_tag_links(open_shop(spark, source), run.site)
    return links.select("object_id", "term_id", "name", "is_teacher", "is_tag")


def post_tags(spark: SparkSession, source: Source, run: Run = DEFAULT_RUN) -> DataFrame:
    """Show the concatenated tags of every tagged post."""
    tags = term_links(spark, source, run).filter("is_tag")
    return aggregate_teacher_and_tags(tags).select("object_id", "tags")


def post_teachers(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Show the teacher selected for each post that has at least one."""
    return get_lowest_id_teacher(term_links(spark, source, run))


def teacher_posts(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Show each teacher term and the number of posts linked to it."""
    shop = open_shop(spark, source)
    teacher_links = term_links(spark, shop, run).filter("is_teacher")
    post_counts = teacher_links.groupBy("term_id").agg(
        F.count_distinct("object_id").alias("n_posts")
    )
    return (
        teachers.get_teacher_terms(shop, run.site)
        .join(post_counts, "term_id", "left")
        .fillna(0)
    )
