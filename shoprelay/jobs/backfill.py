"""Backfill each member's first membership date in the CRM, bypassing the change log."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprelay.config import DEFAULT_RUN, Run
from shoprelay.functions.text import split_full_name
from shoprelay.operators.merge import Load
from shoprelay.plans.members import filter_customers_by_name, with_member_since
from shoprelay.plans.teachers import get_teacher_terms
from shoprelay.schemas import MEMBER
from shoprelay.sources.shop import Shop, Source, open_shop
from shoprelay.storage.folders import fresh_folder
from shoprelay.workspace import StateDir, Workspace

logger = logging.getLogger(__name__)

Names = Sequence[str] | DataFrame | None


def backfill_member_since(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    names: Names = None,
    commit: bool = False,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Set `member_since` to the start date of each member's earliest membership.

    By default this is a dry run that returns the records it would update. With `commit`, it upserts
    them and returns all members in the target with a `patched` flag. `names` restricts the job to
    these full names; invalid names are written to a report, whose path is logged.
    """
    workspace = Workspace(spark, source, state_dir)
    members_df = _get_first_membership_starts(workspace.shop, names)
    updates_df = members_df.selectExpr("customer_id AS member_id", "member_since")
    if not commit:
        return _log_backfill_records(updates_df)
    target = workspace.target(MEMBER)
    target.upsert(Load(updates_df), delivery=run.delivery)
    is_patched = (F.col("loaded_in") == target.state.version).alias("patched")
    return target.read().select(
        "member_id", "member_since", "member_status", is_patched
    )


def commit_member_since(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Run `backfill_member_since` for all members and commit the updates."""
    return backfill_member_since(spark, source, state_dir, commit=True, run=run)


def backfill_named_members_dry_run(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN, names: Names = None
) -> DataFrame:
    """Preview the members and dates that a backfill for the given full names would write.

    `names` defaults to the teachers' names, a small group whose dates are easy to verify.
    """
    shop = open_shop(spark, source)
    requested_names = (
        get_teacher_terms(shop, run.site).select("name") if names is None else names
    )
    members_df = _log_backfill_records(
        _get_first_membership_starts(shop, requested_names)
    )
    return members_df.select(
        "customer_id", "user_id", "first_name", "last_name", "member_since"
    )


def _get_first_membership_starts(shop: Shop, names: Names) -> DataFrame:
    """Return current and former members with `member_since`, filtered by `names` if any are given."""
    if isinstance(names, Sequence):
        names = shop.spark.createDataFrame([(name,) for name in names], "name string")
    if names is None or names.isEmpty():
        return with_member_since(shop.customers, shop)
    parsed_names_df = names.toDF("name").withColumns(split_full_name(F.col("name")))
    _report_invalid_names(parsed_names_df.filter("first_name IS NULL").select("name"))
    return with_member_since(
        filter_customers_by_name(shop.customers, parsed_names_df), shop
    )


def _report_invalid_names(names: DataFrame) -> None:
    if count := names.count():
        report_path = fresh_folder(names.sparkSession, "invalid-names").path
        names.write.parquet(report_path)
        logger.warning(
            "%d names lack a first or last name and match nobody; see %s",
            count,
            report_path,
        )


def _log_backfill_records(df: DataFrame) -> DataFrame:
    logger.info("dry run: %d records would be written", df.count())
    return df
