"""Reports on member orders, membership history and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprelay.codes import COMPLETED_STATUS
from shoprelay.config import DEFAULT_RUN, Run
from shoprelay.functions.parsing import read_datetime
from shoprelay.functions.text import split_full_name
from shoprelay.operators.attributes import Attribute, pivot_latest
from shoprelay.operators.graph import connected_components
from shoprelay.operators.joins import lookup_join
from shoprelay.operators.sequence import with_group_sequence
from shoprelay.plans.members import (
    get_active_plans,
    filter_customers_by_name,
    memberships,
    plan_label,
    with_name_keys,
)
from shoprelay.plans.orders import get_synced_orders, with_payment
from shoprelay.plans.teachers import get_teacher_terms
from shoprelay.sources.shop import Shop, Source, open_shop
from shoprelay.storage.folders import Scratch

MIN_PHONE_DIGITS = 7


def member_order_summary(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each member's plan, order count, completed order value, and first and last order dates."""
    shop = open_shop(spark, source)
    completed_total = F.when(
        F.col("post_status") == COMPLETED_STATUS, F.col("order_total")
    )
    order_stats = (
        with_payment(get_synced_orders(shop, run.site), shop, "user_id", "order_total")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_orders"),
            F.sum(completed_total).alias("completed_value"),
            F.min("post_date").alias("first_order"),
            F.max("post_date").alias("last_order"),
        )
    )
    accounts = order_stats.join(get_active_plans(shop, run.site), "user_id", "full")
    return lookup_join(shop.customers, accounts, "user_id").select(
        F.col("customer_id").alias("member_id"),
        plan_label(F.col("plan_id"), run.site).alias("plan"),
        F.zeroifnull("n_orders").alias("n_orders"),
        F.zeroifnull("completed_value").alias("completed_value"),
        "first_order",
        "last_order",
    )


def membership_history(spark: SparkSession, source: Source) -> DataFrame:
    """List each member's memberships in order, with the previous plan and the days since it ended."""
    shop = open_shop(spark, source)
    periods = (
        memberships(shop)
        .filter("starts_at IS NOT NULL")
        .withColumn("ends_at", read_datetime(F.col("end_text")))
        .drop("start_text", "end_text")
    )
    sequenced = with_group_sequence(
        periods,
        "user_id",
        ["starts_at", "membership_id"],
        ["plan_id", "ends_at"],
        Scratch(spark),
    )
    gap_days = F.datediff(
        F.col("starts_at").cast("date"), F.col("previous.ends_at").cast("date")
    )
    return sequenced.join(shop.customers, "user_id").select(
        F.col("customer_id").alias("member_id"),
        "membership_id",
        "seq",
        "plan_id",
        "starts_at",
        "ends_at",
        F.col("previous.plan_id").alias("previous_plan_id"),
        gap_days.cast("long").alias("gap_days"),
    )


def match_teachers_to_members(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Match teachers to customers by name, ignoring case, accents and trailing spaces."""
    shop = open_shop(spark, source)
    join_keys = ["first_key", "last_key"]
    teachers = get_teacher_terms(shop, run.site).withColumns(
        split_full_name(F.col("name"))
    )
    name_matches = (
        with_name_keys(filter_customers_by_name(shop.customers, teachers))
        .groupBy(*join_keys)
        .agg(F.count("*").alias("n_matches"), F.min("customer_id").alias("member_id"))
    )
    return (
        with_name_keys(teachers)
        .join(name_matches, join_keys, "left")
        .select(
            F.col("term_id").alias("teacher_id"),
            "first_name",
            "last_name",
            F.zeroifnull("n_matches").alias("n_matches"),
            "member_id",
            F.col("member_id").isNotNull().alias("also_a_member"),
        )
    )


def member_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster customers who share an email or phone number, directly or transitively."""
    shop = open_shop(spark, source)
    scratch = Scratch(spark)
    contacts = scratch.table(_get_contact_identifiers(shop))
    # Link each customer to the lowest customer id with the same contact to avoid generating all pairs.
    min_customer_ids = contacts.groupBy("contact").agg(
        F.min("customer_id").alias("first_holder")
    )
    edges = lookup_join(contacts, min_customer_ids, "contact").select(
        "customer_id", "first_holder"
    )
    components = connected_components(edges, scratch).toDF("member_id", "root")

    sizes = components.groupBy(F.col("root").alias("cluster_id")).agg(
        F.count("*").alias("others")
    )
    clusters = (
        shop.customers.selectExpr("customer_id AS member_id")
        .join(components, "member_id", "left")
        .withColumn("cluster_id", F.coalesce("root", "member_id"))
    )
    return lookup_join(clusters, sizes, "cluster_id").select(
        "member_id", "cluster_id", (F.zeroifnull("others") + 1).alias("cluster_size")
    )


def _get_contact_identifiers(shop: Shop) -> DataFrame:
    """Return (customer_id, contact) for each usable email and phone number.

    Only emails contain an '@', so the two types cannot collide.
    """
    phones = pivot_latest(
        shop.user_meta, "user_id", {"phone": Attribute("billing_phone")}
    )
    email = F.lower(F.trim("email"))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    is_valid_phone = (F.length(digits) >= MIN_PHONE_DIGITS) & digits.rlike("[1-9]")
    contacts = F.array(
        F.when(email.contains("@"), email), F.when(is_valid_phone, digits)
    )
    customers = lookup_join(shop.customers, phones, "user_id")
    return customers.select(
        "customer_id", F.explode(contacts).alias("contact")
    ).dropna()
