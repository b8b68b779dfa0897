"""Previews of the steps that transform a customer into a member record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprelay.config import DEFAULT_RUN, Run
from shoprelay.functions.formatting import format_all_cells
from shoprelay.functions.text import label, split_full_name
from shoprelay.jobs.backfill import backfill_member_since
from shoprelay.operators.attributes import pivot_latest
from shoprelay.operators.changes import get_changed_ids
from shoprelay.operators.joins import Scope, lookup_join
from shoprelay.plans import members
from shoprelay.plans.teachers import get_teacher_terms
from shoprelay.schemas import CUSTOMERS, MEMBER, POSTS
from shoprelay.sources.shop import Shop, Source, open_shop
from shoprelay.workspace import StateDir, Workspace


def customer_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Show the member fields sourced from the customer table, using the CRM's column names."""
    renamed = open_shop(spark, source).customers.withColumnsRenamed(
        members.RENAMED_COLUMNS
    )
    return renamed.select(*[name for name in MEMBER.columns if name in renamed.columns])


def customer_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Show each customer's latest phone and address attributes."""
    shop = open_shop(spark, source)
    attributes = members.CONTACT_ATTRIBUTES
    contacts = _join_to_customers(
        shop, pivot_latest(shop.user_meta, "user_id", attributes)
    )
    return contacts.select("customer_id", *attributes)


def customer_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Show each customer's phone and address lines, falling back from billing to shipping."""
    shop = open_shop(spark, source)
    return _join_to_customers(shop, members.get_contact_details(shop))


def customer_plans(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Show the plan and expiry of each customer's latest active membership post."""
    shop = open_shop(spark, source)
    return _join_to_customers(
        shop, members.get_membership_status(shop, run.site).drop("member_since")
    )


def user_first_starts(spark: SparkSession, source: Source) -> DataFrame:
    """Show each user's first membership start date, including users who are not customers."""
    return members.get_first_membership_starts(open_shop(spark, source))


def customer_first_starts(spark: SparkSession, source: Source) -> DataFrame:
    """Show each customer's first membership start date, or null if they never had a membership."""
    shop = open_shop(spark, source)
    return _join_to_customers(shop, members.get_first_membership_starts(shop))


def customer_memberships(spark: SparkSession, source: Source) -> DataFrame:
    """Show the start date of every membership for each customer."""
    shop = open_shop(spark, source)
    memberships = shop.customers.join(members.memberships(shop), "user_id")
    return memberships.select("customer_id", "membership_id", "start_text")


def customer_labels(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Show each customer's state and plan codes with their labels."""
    shop = open_shop(spark, source)
    return lookup_join(
        shop.customers, members.get_active_plans(shop, run.site), "user_id"
    ).select(
        "customer_id",
        "state",
        label(F.col("state"), run.site.states).alias("state_label"),
        "plan_id",
        members.plan_label(F.col("plan_id"), run.site).alias("plan_label"),
    )


def holders_of_changed_memberships(
    spark: SparkSession, source: Source, state_dir: StateDir = None
) -> DataFrame:
    """Show the customers affected by changed membership posts."""
    workspace = Workspace(spark, source, state_dir)
    changed_scope = Scope(get_changed_ids(workspace.due(MEMBER, POSTS)))
    return members.members_of_posts(workspace.shop, changed_scope)


def changed_member_stamps(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Show the `source` value that a run would set on each changed member."""
    workspace = Workspace(spark, source, state_dir)
    changed_scope = Scope(get_changed_ids(workspace.due(MEMBER, CUSTOMERS)))
    records = members.member_records(workspace.shop, run, changed_scope)
    return records.select("member_id", "source")


def member_cells(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Show every member record with its fields formatted as strings for delivery."""
    return format_all_cells(members.member_records(open_shop(spark, source), run))


def member_since_patches(spark: SparkSession, source: Source) -> DataFrame:
    """Show the patches that a backfill of all members would send, without writing anything."""
    return backfill_member_since(spark, source)


def customer_name_parts(spark: SparkSession, source: Source) -> DataFrame:
    """Show how a backfill would split each customer's full name."""
    full_name = F.concat_ws(" ", "first_name", "last_name").alias("full_name")
    names = open_shop(spark, source).customers.select("customer_id", full_name)
    return names.withColumns(split_full_name(F.col("full_name")))


def teacher_namesakes(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Show the customers whose name matches a teacher's."""
    shop = open_shop(spark, source)
    teacher_names = get_teacher_terms(shop, run.site).withColumns(
        split_full_name(F.col("name"))
    )
    matched_customers = members.filter_customers_by_name(shop.customers, teacher_names)
    return matched_customers.select("customer_id", "first_name", "last_name")


def _join_to_customers(shop: Shop, user_data: DataFrame) -> DataFrame:
    customers = shop.customers.select("customer_id", "user_id")
    return lookup_join(customers, user_data, "user_id").drop("user_id")
