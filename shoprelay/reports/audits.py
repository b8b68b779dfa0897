"""Data quality audits for issues in the shop that a sync would silently ignore."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprelay import schemas as S
from shoprelay.config import DEFAULT_RUN, Run
from shoprelay.operators.joins import lookup_join
from shoprelay.operators.sets import union_all, union_tagged
from shoprelay.plans.members import grants_plan
from shoprelay.plans.orders import get_all_orders
from shoprelay.plans.products import get_product_posts, get_teacher_and_tag_links
from shoprelay.sources.shop import Shop, Source, open_shop
from shoprelay.storage.folders import Scratch

TableColumn = tuple[str, str]

# Maps each key column to the foreign key columns that reference it.
FOREIGN_KEYS = {
    (S.POSTS, "id"): (
        (S.POST_META, "post_id"),
        (S.POSTS, "post_parent"),
        (S.ITEMS, "order_id"),
        (S.PRICES, "product_id"),
        (S.TERM_RELATIONSHIPS, "object_id"),
    ),
    (S.ITEMS, "order_item_id"): ((S.ITEM_META, "order_item_id"),),
    (S.CUSTOMERS, "user_id"): ((S.USER_META, "user_id"), (S.POSTS, "post_author")),
    (S.TAXONOMY, "term_taxonomy_id"): ((S.TERM_RELATIONSHIPS, "term_taxonomy_id"),),
    (S.TERMS, "term_id"): ((S.TAXONOMY, "term_id"), (S.TAXONOMY, "parent")),
}


def audit_orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find foreign key values with no matching parent row, and count the rows that use them."""
    shop = open_shop(spark, source)
    return union_all(
        _find_orphan_references(shop, key, foreign_keys)
        for key, foreign_keys in FOREIGN_KEYS.items()
    )


def audit_repeated_meta(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate attributes and flag those whose latest and greatest values differ."""
    key_columns = ("owner_id", "meta_table", "meta_key")
    meta = open_shop(spark, source).all_meta().filter("meta_key IS NOT NULL")
    meta = meta.withColumn("hash", F.xxhash64(*key_columns))
    # Duplicates are rare. Counting key hashes finds them without shuffling any values; hash
    # collisions at worst add a few false positives.
    duplicate_hashes = Scratch(spark).table(
        meta.groupBy("hash").count().filter("count > 1").drop("count")
    )
    value_counts = (
        lookup_join(meta, duplicate_hashes, "hash", how="left_semi")
        .groupBy(*key_columns, "meta_value")
        .agg(F.count("*").alias("n_rows"), F.max("meta_id").alias("meta_id"))
    )
    latest = F.max_by("meta_value", "meta_id")
    greatest = F.max("meta_value")
    aggregates = {
        "n_rows": F.sum("n_rows"),
        "n_values": F.count("meta_value"),
        "latest_value": latest,
        "greatest_value": greatest,
        "rules_disagree": ~latest.eqNullSafe(greatest),
    }
    return (
        value_counts.groupBy(*key_columns)
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
        .select("meta_table", "owner_id", "meta_key", *aggregates)
        .filter("n_rows > 1")
    )


def audit_unmapped_codes(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """List the state, plan and order status codes without a label, and their share of the rows."""
    shop, site = open_shop(spark, source), run.site
    checks = {
        "state": (shop.customers, "customer_id", "state", site.states),
        "plan": (shop.posts.filter(grants_plan(site)), "id", "post_parent", site.plans),
        "order_status": (
            get_all_orders(shop),
            "id",
            "post_status",
            site.order_statuses,
        ),
    }
    results_by_check = {
        name: df.select(
            F.col(key).alias("id"),
            F.when(~F.col(column).isin(*labels), F.col(column).cast("string")).alias(
                "code"
            ),
        )
        for name, (df, key, column, labels) in checks.items()
    }
    checked_rows = union_tagged("code_list", results_by_check)
    totals_by_list = checked_rows.groupBy("code_list").agg(
        F.count("*").alias("n_checked")
    )
    return (
        checked_rows.filter("code IS NOT NULL")
        .groupBy("code_list", "code")
        .agg(F.count("*").alias("n_rows"), F.min("id").alias("example_id"))
        .join(F.broadcast(totals_by_list), "code_list")
        .selectExpr(
            "code_list", "code", "n_rows", "example_id", "n_rows / n_checked AS share"
        )
    )


def audit_ambiguous_picks(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find where the sync must choose among multiple active memberships, teachers or facet values."""
    shop, site = open_shop(spark, source), run.site
    active_memberships = shop.posts.filter(
        grants_plan(site) & (F.col("post_author") != 0)
    )
    ambiguous_members = _find_ambiguous_owners(
        {"membership": active_memberships.select("post_author", "id")}
    )

    teacher_links = (
        get_teacher_and_tag_links(shop, site)
        .filter("is_teacher")
        .select("object_id", "term_id")
    )
    facet_links = {
        facet: shop.links.filter(F.col("term_taxonomy_id").isin(*labels))
        for facet, labels in site.facets.items()
    }
    ambiguous_posts = _find_ambiguous_owners({"teacher": teacher_links, **facet_links})
    product_ids = get_product_posts(shop).selectExpr("id AS owner_id")
    return ambiguous_members.unionByName(
        ambiguous_posts.join(product_ids, "owner_id", "left_semi")
    )


def _find_orphan_references(
    shop: Shop, key: TableColumn, foreign_keys: Sequence[TableColumn]
) -> DataFrame:
    """Find orphan ids by counting references from all columns in one aggregation, avoiding joins."""
    ids = union_all(
        shop.table(table).selectExpr(f"{column} AS missing_id", f"{index} AS number")
        for index, (table, column) in enumerate([key, *foreign_keys])
    )
    reference_counts = [
        F.struct(
            F.lit(".".join(foreign_key)).alias("from_column"),
            F.count_if(F.col("number") == index).alias("n_rows"),
        )
        for index, foreign_key in enumerate(foreign_keys, start=1)
    ]
    return (
        ids.filter("missing_id != 0")
        .groupBy("missing_id")
        .agg(
            F.bool_or(F.col("number") == 0).alias("found"),
            F.array(*reference_counts).alias("uses"),
        )
        .filter("NOT found")
        .select("missing_id", F.inline("uses"))
        .select("from_column", "missing_id", "n_rows")
        .filter("n_rows > 0")
    )


def _find_ambiguous_owners(pairs_by_kind: dict[str, DataFrame]) -> DataFrame:
    """Given (owner, candidate) pairs per kind, return the owners with multiple distinct candidates."""
    renamed_pairs = {
        kind: df.toDF("owner_id", "candidate") for kind, df in pairs_by_kind.items()
    }
    return (
        union_tagged("kind", renamed_pairs)
        .groupBy("kind", "owner_id")
        .agg(F.sort_array(F.collect_set("candidate")).alias("candidate_ids"))
        .withColumn("n_candidates", F.size("candidate_ids").cast("long"))
        .filter("n_candidates > 1")
    )
