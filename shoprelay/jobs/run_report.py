"""Sync jobs that report on the records they loaded."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprelay.config import DEFAULT_RUN, LEGACY_RUN, Run
from shoprelay.jobs.runner import SyncRunner
from shoprelay.operators.sets import union_all, union_tagged
from shoprelay.schemas import CRM_OBJECTS, CrmObject
from shoprelay.session import run_in_parallel
from shoprelay.sinks.audit import write_audit
from shoprelay.sinks.delivery import Delivery, received_records
from shoprelay.sinks.receivers import FolderReceiver
from shoprelay.sinks.target import UpsertReceipt
from shoprelay.sources.shop import Source
from shoprelay.storage.folders import Scratch, make_unique_name
from shoprelay.storage.tables import publish
from shoprelay.storage.work_queue import Batch
from shoprelay.workspace import StateDir, Workspace


def sync_load_summary(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Run `sync_incremental`, and count each object's accepted, created and rejected records."""
    report = (
        SyncRunner("sync_incremental", Workspace(spark, source, state_dir), run)
        .drain()
        .check()
    )
    # The all-null row doesn't affect the counts, but keeps objects with no records in the summary.
    placeholder_df = spark.sql("SELECT BOOLEAN(NULL) AS created, STRING(NULL) AS error")
    outcomes = {
        name: placeholder_df.union(receipt.outcomes().select(placeholder_df.columns))
        for name, receipt in report.receipts.items()
    }
    return (
        union_tagged("object_name", outcomes)
        .groupBy("object_name")
        .agg(
            F.count("created").alias("n_accepted"),
            F.count_if("created").alias("n_created"),
            F.count("error").alias("n_rejected"),
        )
    )


def sync_and_deliver(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
    chunk_size: int = 500,
) -> DataFrame:
    """Run `sync_incremental` with a new outbox folder as its receiver; return the delivered keys."""
    workspace = Workspace(spark, source, state_dir)
    outbox = workspace.root / make_unique_name("outbox")
    delivery = Delivery(FolderReceiver(outbox.uri()), chunk_size)
    SyncRunner(
        "sync_incremental", workspace, replace(run, delivery=delivery)
    ).drain().check()
    return received_records(outbox).selectExpr(
        "object_name", "BIGINT(key) AS external_id"
    )


def sync_run_report(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = LEGACY_RUN,
) -> DataFrame:
    """Sync with one load per table and object, and report what each load read and sent.

    The report is written as a table, and each load's records and outcomes as an audit trail.
    Any error aborts the run before anything is acknowledged; the next run then also reports the
    loads that this one completed.
    """
    workspace = Workspace(spark, source, state_dir)
    sync = SyncRunner("sync_run_report", workspace, run)
    sync.read_changes()
    batches = sync.queue.batches()
    objects = run.site.objects
    summaries = run_in_parallel(
        spark, [partial(_load, sync, CRM_OBJECTS[name], batches) for name in objects]
    )
    report = (
        union_tagged("object_name", dict(zip(objects, summaries, strict=True)))
        .groupBy("table_name", "object_name")
        .agg(
            F.count("changed_id").alias("changes_read"),
            F.count_distinct("changed_id").alias("keys_read"),
            F.count("is_new").alias("records_sent"),
            F.count_if("is_new").alias("records_new"),
        )
    )
    published_report = publish(workspace.root / "run_report", report)
    workspace.acknowledge({name: [batch.name for batch in batches] for name in objects})
    return published_report


def _load(sync: SyncRunner, kind: CrmObject, queued: list[Batch]) -> DataFrame:
    """Run one object's loads, and return one row per change read and per record sent."""
    workspace = sync.workspace
    target = sync.workspace.target(kind)
    batches_by_table = {
        table: [batch for batch in queued if batch.table == table]
        for table, consumers in sync.run.site.consumers.items()
        if kind.name in consumers
    }
    for batches in batches_by_table.values():
        with Scratch(workspace.spark) as scratch:
            sync.load_object(kind, batches, scratch, keep_sent=True)

    versions = [
        receipt.version for receipt in target.receipts_for([b.name for b in queued])
    ]
    summaries = {}
    for table, batches in batches_by_table.items():
        batch_names = [batch.name for batch in batches]
        audit_folder = workspace.root / "audit" / table
        receipts = target.receipts_for(batch_names)
        for receipt in receipts:
            for load_index, records in enumerate(receipt.sent_records()):
                write_audit(
                    receipt.outcomes_of(records),
                    kind,
                    audit_folder,
                    f"{receipt.version}.{load_index}",
                )
        summaries[table] = _build_load_summary(
            sync.queue.read(batch_names), receipts, versions
        )
    return union_tagged("table_name", summaries)


def _build_load_summary(
    changes: DataFrame, receipts: list[UpsertReceipt], versions: list[int]
) -> DataFrame:
    # The all-null row doesn't affect the counts, but keeps empty loads in the report.
    placeholder_df = changes.sparkSession.sql(
        "SELECT BIGINT(NULL) AS changed_id, BOOLEAN(NULL) AS is_new"
    )
    changes_read = changes.selectExpr("id AS changed_id", "NULL AS is_new")
    columns = F.lit(None).alias("changed_id"), F.col("created_in").isin(versions).alias(
        "is_new"
    )
    return union_all(
        [
            placeholder_df,
            changes_read,
            *(receipt.written().select(*columns) for receipt in receipts),
        ]
    )
