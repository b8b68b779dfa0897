"""Change log maintenance jobs: change capture, routing, acknowledgement and archiving."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprelay.config import DEFAULT_RUN, Run
from shoprelay.functions.formatting import format_month
from shoprelay.operators.capture import (
    ALL_EDIT_RULES,
    CaptureRule,
    compare_fingerprints,
    compare_snapshots,
    fingerprints,
)
from shoprelay.operators.changes import compact, with_handlers
from shoprelay.operators.joins import flag_matches
from shoprelay.operators.sets import union_all, union_tagged
from shoprelay.plans.orders import get_synced_orders
from shoprelay.schemas import CUSTOMERS, POSTS
from shoprelay.session import run_in_parallel
from shoprelay.sources.shop import Source, open_shop
from shoprelay.storage.folders import Scratch
from shoprelay.workspace import StateDir, Workspace

_CAPTURED_COLUMNS = (
    "table_name",
    "row_key",
    "id",
    "operation",
    "created_at",
    "is_processed",
)


def capture_snapshot_changes(
    spark: SparkSession,
    source: Source,
    previous: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
    rules: Sequence[CaptureRule] = ALL_EDIT_RULES,
) -> DataFrame:
    """Log the rows that were inserted or updated since the `previous` snapshot of the shop."""
    workspace = Workspace(spark, source, state_dir)
    previous_shop = open_shop(spark, previous)
    with Scratch(spark) as scratch:
        changes = union_all(
            compare_snapshots(
                previous_shop.table(rule.table),
                workspace.shop.table(rule.table),
                rule,
                scratch,
            )
            for rule in rules
        )
        return workspace.log.enqueue(changes, run.date).select(*_CAPTURED_COLUMNS)


def capture_since_last_run(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
    rules: Sequence[CaptureRule] = ALL_EDIT_RULES,
) -> DataFrame:
    """Log the rows inserted or updated since this job last ran. The first run logs all rows.

    The job stores a fingerprint per row, so it needs no earlier snapshot and works on a live shop.
    """
    if any(rule.lenient for rule in rules) or len({rule.table for rule in rules}) < len(
        rules
    ):
        raise ValueError(
            "fingerprints serve one rule per table, and none that is lenient"
        )
    workspace = Workspace(spark, source, state_dir)
    log, baselines = workspace.log, {}

    def detect_changes(rule: CaptureRule) -> DataFrame:
        current = fingerprints(workspace.shop.table(rule.table), rule)
        # Compare the persisted fingerprints, so the baseline exactly matches what was logged.
        new_baseline = baselines[rule.table] = log.root.add_parquet(
            "fingerprints", current
        )
        old_baseline = log.state.baselines.get(rule.table)
        previous = log.root.read_parquet(
            [old_baseline] if old_baseline else [], current.schema
        )
        return compare_fingerprints(
            previous, log.root.read_parquet([new_baseline], current.schema), rule
        )

    changes = run_in_parallel(spark, [partial(detect_changes, rule) for rule in rules])
    return log.enqueue(union_all(changes), run.date, baselines).select(
        *_CAPTURED_COLUMNS
    )


def route_changes(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Write the pending keys as work items partitioned by handler, and return them all."""
    workspace = Workspace(spark, source, state_dir)
    routed = with_handlers(
        compact(workspace.log.pending(*run.site.consumers)), run.site.routes
    )
    work_items = routed.select("handler", "id", "table_name", "operation")
    folder = workspace.root / workspace.root.add_parquet(
        "work", work_items, partition_by=["handler"]
    )
    return (
        spark.read.schema(work_items.schema)
        .parquet(folder.path)
        .select(*work_items.columns)
    )


def ack_changes(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Acknowledge all member and order changes. Run this after rebuilding those objects.

    Returns the full log, with `acked_now` flagging the rows that this call acknowledged.
    """
    workspace = Workspace(spark, source, state_dir)
    loaded_keys = {
        CUSTOMERS: workspace.shop.customers.selectExpr("customer_id AS id"),
        POSTS: get_synced_orders(workspace.shop, run.site).select("id"),
    }
    acked = workspace.log.acknowledge_keys(loaded_keys)
    workspace.hand_back()
    log = flag_matches(workspace.log.read(), acked, "trigger_id", "acked_now")
    return log.select("trigger_id", "id", "table_name", "is_processed", "acked_now")


def archive_change_log(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
    keep_days: int = 365,
) -> DataFrame:
    """Archive processed changes older than `keep_days`, and summarize the archive and live log."""
    log = Workspace(spark, source, state_dir).log
    log.archive(before=run.date - datetime.timedelta(days=keep_days))
    return (
        union_tagged("store", {"archive": log.archived(), "live": log.read()})
        .groupBy(
            "store", "table_name", format_month(F.col("created_at")).alias("log_month")
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~F.col("is_processed")).alias("n_pending"),
            F.min("trigger_id").alias("min_trigger_id"),
            F.max("trigger_id").alias("max_trigger_id"),
        )
    )
