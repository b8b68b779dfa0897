"""Reports on how products are distributed across the taxonomy hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprelay.operators.graph import transitive_closure
from shoprelay.plans.products import get_product_posts
from shoprelay.sources.shop import Source, open_shop
from shoprelay.storage.folders import Scratch


def taxonomy_subtree_products(spark: SparkSession, source: Source) -> DataFrame:
    """Count the descendant terms and products in each term's subtree.

    This traverses the full hierarchy, whereas the sync only considers direct children.
    """
    shop = open_shop(spark, source)
    scratch = Scratch(spark)
    terms = shop.taxonomy.select("term_id").distinct()
    edges = shop.taxonomy.filter("parent != 0").select("parent", "term_id")
    closure = transitive_closure(edges, scratch).withColumnRenamed(
        "ancestor", "term_id"
    )
    subtree_stats = closure.groupBy("term_id").agg(
        F.count("*").alias("n_descendants"), F.max("steps").alias("height")
    )

    entries = shop.taxonomy.selectExpr("term_taxonomy_id", "term_id AS descendant")
    direct = shop.taxonomy.selectExpr(
        "term_taxonomy_id", "term_id", "true AS is_direct"
    )
    inherited = closure.join(entries, "descendant").selectExpr(
        "term_taxonomy_id", "term_id", "false"
    )
    # Materialize the mapping so Spark knows its size and can broadcast it, not shuffle the links.
    term_mapping = scratch.table(direct.union(inherited))
    products = get_product_posts(shop).selectExpr("id AS object_id")
    counts = (
        shop.links.join(products, "object_id", "left_semi")
        .join(term_mapping, "term_taxonomy_id")
        .groupBy("term_id", "object_id")
        .agg(F.bool_or("is_direct").alias("is_direct"))
        .groupBy("term_id")
        .agg(
            F.count_if("is_direct").alias("direct_products"),
            F.count("*").alias("subtree_products"),
        )
    )
    return (
        terms.join(subtree_stats, "term_id", "left")
        .join(counts, "term_id", "left")
        .fillna(0)
    )
