"""Build member records from customers, their contact details, plans and membership dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprelay.codes import GUEST_PLAN, MEMBERSHIP_TYPE
from shoprelay.config import Run, SiteConfig
from shoprelay.functions.parsing import read_datetime
from shoprelay.functions.text import label, lenient
from shoprelay.operators.attributes import Attribute, pivot_latest
from shoprelay.operators.joins import FULL_SCOPE, Scope, lookup_join, semi_join
from shoprelay.schemas import MEMBER
from shoprelay.sources.shop import Shop

RENAMED_COLUMNS = {"customer_id": "member_id", "postcode": "zipcode"}

CONTACT_ATTRIBUTES = {
    key: Attribute(key)
    for key in (
        "billing_phone",
        "billing_address_1",
        "billing_address_2",
        "shipping_address_1",
        "shipping_address_2",
    )
}


def member_records(shop: Shop, run: Run, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Build one record for each customer in scope, including guests."""
    customers = scope.limit(shop.around(scope).customers, "customer_id")
    customers, user_scope = scope.follow_from(customers, "user_id", into=shop.post_meta)
    accounts = get_contact_details(shop, user_scope).join(
        get_membership_status(shop, run.site, user_scope), "user_id", "full"
    )
    return (
        lookup_join(customers, accounts, "user_id")
        .withColumnsRenamed(RENAMED_COLUMNS)
        .withColumns(
            {
                "state": label(F.col("state"), run.site.states),
                "plan": plan_label(F.col("plan_id"), run.site),
                "member_status": F.lit("Active"),
                "source": F.lit(run.stamp),
            }
        )
        .select(*MEMBER.columns)
    )


def get_contact_details(shop: Shop, user_scope: Scope = FULL_SCOPE) -> DataFrame:
    """Return each user's phone and address, using shipping where billing is null (but not empty)."""
    user_meta = user_scope.prefilter(shop.around(user_scope).user_meta, "owner_id")
    return pivot_latest(user_meta, "user_id", CONTACT_ATTRIBUTES).select(
        "user_id",
        F.col("billing_phone").alias("primary_phone"),
        F.coalesce("billing_address_1", "shipping_address_1").alias("street"),
        F.coalesce("billing_address_2", "shipping_address_2").alias("landmark"),
    )


def get_membership_status(
    shop: Shop, site: SiteConfig, user_scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the plan and expiry of each user's latest active post, and their earliest start date.

    A renewal, upgrade or cancellation changes the plan but never changes `member_since`.
    """
    is_active = grants_plan(site)
    is_membership_post = is_membership()
    posts = user_scope.prefilter(
        shop.posts.filter(is_active | is_membership_post), "post_author"
    )
    posts = posts.select("id", "post_author", "post_parent", "post_status", "post_type")
    posts, post_scope = user_scope.follow_from(posts, "id", into=shop.post_meta)
    dates = get_membership_dates(shop, post_scope)
    active_post_id = F.when(is_active, F.col("id"))
    return (
        posts.join(dates, "id", "left")
        .groupBy(F.col("post_author").alias("user_id"))
        .agg(
            F.max_by("post_parent", active_post_id).alias("plan_id"),
            F.max_by("end_text", active_post_id).alias("membership_expiration"),
            F.min(F.when(is_membership_post, F.col("start_text"))).alias(
                "member_since"
            ),
        )
    )


def get_active_plans(shop: Shop, site: SiteConfig) -> DataFrame:
    """Return the `plan_id` of each user's latest active post, if any, without reading any dates."""
    return (
        shop.posts.filter(grants_plan(site))
        .groupBy(F.col("post_author").alias("user_id"))
        .agg(F.max_by("post_parent", "id").alias("plan_id"))
    )


def get_membership_dates(shop: Shop, posts: Scope = FULL_SCOPE) -> DataFrame:
    """Return the minimum start date (raw and parsed) and last recorded end date of each dated post."""
    key = F.col("meta_key")
    value = F.col("meta_value")
    is_start = key == "_start_date"
    is_end = key == "_end_date"
    return (
        posts.prefilter(shop.around(posts).post_meta, "owner_id")
        .filter(is_start | is_end)
        .groupBy(F.col("owner_id").alias("id"))
        .agg(
            F.bool_or(is_start).alias("has_start"),
            F.min(F.when(is_start, value)).alias("start_text"),
            F.min(F.when(is_start, read_datetime(value))).alias("starts_at"),
            F.max_by(value, F.when(is_end, F.col("meta_id"))).alias("end_text"),
        )
    )


def memberships(shop: Shop) -> DataFrame:
    """Return membership posts of any status that have a start date row, joined to their dates."""
    posts = shop.posts.filter(is_membership()).selectExpr(
        "id", "post_author AS user_id", "post_parent AS plan_id"
    )
    posts_with_dates = posts.join(get_membership_dates(shop).filter("has_start"), "id")
    return posts_with_dates.withColumnRenamed("id", "membership_id").drop("has_start")


def get_first_membership_starts(shop: Shop) -> DataFrame:
    """Return the minimum `start_text` across each user's `memberships` as `member_since`."""
    return (
        memberships(shop)
        .groupBy("user_id")
        .agg(F.min("start_text").alias("member_since"))
    )


def with_member_since(customers: DataFrame, shop: Shop) -> DataFrame:
    """Add `member_since`, keeping only the customers who have ever had a membership."""
    return lookup_join(
        customers, get_first_membership_starts(shop), "user_id", how="inner"
    )


def members_of_posts(shop: Shop, posts: Scope) -> DataFrame:
    """Return the `customer_id` of each customer who owns a membership post in scope."""
    membership_posts = posts.limit(
        shop.around(posts).posts.filter(is_membership()), "id"
    )
    user_ids = membership_posts.selectExpr("post_author AS user_id")
    user_scope = posts.follow(user_ids, into=shop.customers)
    customers = user_scope.prefilter(shop.customers, "user_id")
    user_ids = user_ids if user_scope.keys is None else user_scope.keys
    return semi_join(customers, user_ids, "user_id").select("customer_id")


def map_users_to_members(shop: Shop, user_scope: Scope = FULL_SCOPE) -> DataFrame:
    """Map each `user_id` to its canonical `member_id`, which is its lowest customer ID."""
    accounts = user_scope.prefilter(
        shop.customers.filter("user_id IS NOT NULL"), "user_id"
    )
    return accounts.groupBy("user_id").agg(F.min("customer_id").alias("member_id"))


def with_name_keys(df: DataFrame) -> DataFrame:
    """Add the join keys `first_key` and `last_key`, normalized to the shop database's collation."""
    return df.withColumns(
        {
            "first_key": lenient(F.col("first_name")),
            "last_key": lenient(F.col("last_name")),
        }
    )


def filter_customers_by_name(customers: DataFrame, names: DataFrame) -> DataFrame:
    """Return the customers that match any (first_name, last_name) row in `names`."""
    join_keys = ("first_key", "last_key")
    return semi_join(with_name_keys(customers), with_name_keys(names), *join_keys).drop(
        *join_keys
    )


def plan_label(plan_id: Column, site: SiteConfig) -> Column:
    """Map a plan ID to its label. A null ID maps to the guest plan, and an unknown ID to null."""
    return F.when(plan_id.isNull(), GUEST_PLAN).otherwise(label(plan_id, site.plans))


def grants_plan(site: SiteConfig) -> Column:
    """Return a predicate for posts of any type that grant their author a plan."""
    return F.col("post_status") == site.plan_status if site.plan_status else F.lit(True)


def is_membership() -> Column:
    """Return a predicate for membership posts."""
    return F.col("post_type") == MEMBERSHIP_TYPE
