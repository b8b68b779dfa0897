"""Tests for syncs, rebuilds, repairs, streams and reports that share a state directory."""

import csv
import io
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shoprelay import schemas as S
from shoprelay.config import DEFAULT_RUN, Run
from shoprelay.jobs import run_report
from shoprelay.jobs.loads import append_order_statuses, insert_orders
from shoprelay.jobs.log_upkeep import ack_changes, archive_change_log
from shoprelay.jobs.rebuild import first_load, rebuild_order_items
from shoprelay.jobs.replay import requeue_members
from shoprelay.jobs.sync import (
    sync_incremental,
    sync_items_then_refunds,
    sync_members,
    sync_refunds,
    sync_refunds_idempotent,
)
from shoprelay.previews.orders import order_line_lists, refund_patches
from shoprelay.previews.tables import changed_posts
from shoprelay.reports.backlog import scan_pending_changes
from shoprelay.reports.reconcile import reconcile_refund_drift
from shoprelay.reports.what_if import pending_overwrites
from shoprelay.sinks.delivery import Delivery, LoadRefused, received_rows
from shoprelay.sinks.receivers import FolderReceiver, Reply
from shoprelay.sources.shop import ParquetShop
from shoprelay.storage import work_queue
from shoprelay.streaming import sync as streams
from shoprelay.streaming.pace import Pace
from shoprelay.workspace import Workspace
from tests.helpers import rows


class ProcessedFlagShop(ParquetShop):
    """Test source that records acknowledged changes and sets `is_processed` on them when read."""

    takes_acknowledgements = True
    flagged = frozenset()

    def mark_processed(self, changes):
        self.flagged |= {row.trigger_id for row in changes.collect()}

    def _read(self, name):
        table = super()._read(name)
        is_processed = F.col("is_processed") | F.col("trigger_id").isin(*self.flagged)
        return (
            table.withColumn("is_processed", is_processed)
            if name == S.CHANGE_LOG
            else table
        )


def stop(*_, **__):
    raise RuntimeError("made to stop")


def read_audit_lines(state_dir):
    files = Path(state_dir, "audit").rglob("part-*")
    return sorted(line for file in files for line in file.read_text().splitlines())


@pytest.fixture
def refunded(shop):
    """Return a shop with a pending sale of 3 units and a pending refund of 1 unit for 10.00."""
    return (
        shop.order(1)
        .line(10, 1, _qty="3")
        .refund(11, 10, -1, -10)
        .change(S.ITEMS, 10, 11)
    )


@pytest.mark.parametrize("upkeep", ["archive", "copy", "requeue"])
def test_out_of_order_change_is_synced_once(spark, shop, state, upkeep):
    for key in (100, 102):
        source = shop.customer(key).change(S.CUSTOMERS, key, trigger_id=key).write()
    sync_members(spark, source, state)
    match upkeep:
        case "archive":
            archive_change_log(spark, source, state, keep_days=0)
        case "copy":
            Workspace(spark, source, state).log.take_over()
        case "requeue":
            requeue_members(spark, source, [7], state)
    shop.customer(101).change(S.CUSTOMERS, 101, trigger_id=101).write()
    assert rows(sync_members(spark, source, state), "member_id") == [(101,)]
    archive_change_log(spark, source, state, keep_days=0)
    log = Workspace(spark, source, state).log
    assert rows(log.archived().filter("id > 7"), "trigger_id") == [
        (100,),
        (101,),
        (102,),
    ]
    assert log.read().filter("id > 7").isEmpty() and log.pending().isEmpty()


@pytest.mark.parametrize("rebuild", [rebuild_order_items, first_load])
def test_sync_applies_only_refunds_that_arrive_after_rebuild(
    spark, refunded, state, rebuild
):
    def run_sync():
        return rows(
            sync_items_then_refunds(spark, source, state), "quantity", "refund_amount"
        )

    source = refunded.write()
    rebuild(spark, source, state)
    assert refund_patches(spark, source, state).isEmpty()
    assert run_sync() == [(2, 10)]
    refunded.refund(12, 10, -1, -4).change(S.ITEMS, 12).write()
    assert run_sync() == run_sync() == [(1, 6)]
    assert Workspace(spark, source, state).log.pending().isEmpty()


@pytest.mark.parametrize(
    "job", [streams.stream_sync_order_items, sync_refunds_idempotent]
)
def test_incremental_sync_raises_if_another_job_recomputes_refunds(
    spark, refunded, state, job
):
    job(spark, refunded.write(), state)
    with pytest.raises(ValueError, match="drained by .*sync_order_items"):
        sync_incremental(spark, refunded.write(), state)
    stored = Workspace(spark, refunded.write(), state).stored(S.ORDER_ITEM)
    assert rows(stored, "item_quantity", "refund_amount") == [(2, 10)]


def test_running_stream_processes_requeue_and_records_progress(
    spark, shop, state, monkeypatch
):
    monkeypatch.setattr(work_queue, "MAX_LOOSE_BATCHES", 1)
    source = shop.customer(1).customer(2).customer(3).change(S.CUSTOMERS, 1).write()
    workspace = Workspace(spark, source, state)
    stream = streams.StreamingSync("test", workspace, DEFAULT_RUN.only("members"))
    query = stream.start(Pace("1 second"))
    try:
        query.processAllAvailable()
        requeue_members(spark, source, [2], state)
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(workspace.stored(S.MEMBER), "member_id") == [(1,), (2,)]
    assert scan_pending_changes(
        spark, source, state_dir=state, table=S.CUSTOMERS
    ).isEmpty()
    assert rows(spark.read.parquet(f"{state}/log/rows-*"), "id") == [(2,)]
    assert len(workspace.log.queue.state.finished) == 1


def test_reports_account_for_rows_loaded_by_interrupted_sync(
    spark, refunded, state, monkeypatch
):
    source = refunded.write()
    with (
        monkeypatch.context() as patcher,
        pytest.raises(RuntimeError, match="made to stop"),
    ):
        patcher.setattr(Workspace, "acknowledge", stop)
        sync_incremental(spark, source, state)
    assert refund_patches(spark, source, state).isEmpty()

    refunded.refund(9, 10, -2, -4).change(S.ITEMS, 9).write()
    assert rows(pending_overwrites(spark, source, state)) == [
        ("order_item", 10, "item_quantity", "2.00", "0.00"),
        ("order_item", 10, "refund_amount", "10.00", "6.00"),
    ]
    drift = reconcile_refund_drift(spark, source, state).select(
        "stored_quantity", "stored_refund"
    )
    assert (rows(drift), {dtype for _, dtype in drift.dtypes}) == (
        [(2, 10)],
        {"decimal(16,2)"},
    )


@pytest.mark.parametrize("broken_step", ["write_audit", "publish"])
def test_restarted_run_report_matches_uninterrupted_run(
    spark, shop, state, monkeypatch, broken_step
):
    source = shop.customer(1).change(S.CUSTOMERS, 1, 1).write()
    with (
        monkeypatch.context() as patcher,
        pytest.raises(RuntimeError, match="made to stop"),
    ):
        patcher.setattr(run_report, broken_step, stop)
        run_report.sync_run_report(spark, source, state)
    report = run_report.sync_run_report(spark, source, state)
    assert rows(report.filter("changes_read > 0")) == [
        (S.CUSTOMERS, "member", 2, 1, 1, 1)
    ]
    assert [json.loads(line)["outcome"] for line in read_audit_lines(state)] == [
        {"created": True}
    ]


def test_load_summary_reports_zeros_for_unchanged_objects(spark, shop):
    summary = run_report.sync_load_summary(
        spark, shop.customer(1).change(S.CUSTOMERS, 1).write()
    )
    zero_rows = [
        (name, 0, 0, 0) for name in ("order", "order_item", "product", "teacher")
    ]
    assert rows(summary) == [("member", 1, 1, 0), *zero_rows]


def test_previews_list_complete_orders_and_exclude_acknowledged_changes(
    spark, shop, state
):
    source = shop.order(1).line(9999, 1).line(10_000, 1).change(S.POSTS, 1).write()
    assert rows(order_line_lists(spark, source)) == [(1, [9999, 10_000], 2)]
    ack_changes(spark, source, state)
    assert changed_posts(spark, source, state).isEmpty()


@pytest.mark.parametrize(
    ("job", "flagged"),
    [
        (sync_refunds, {1}),
        (run_report.sync_run_report, {1, 2}),
        (append_order_statuses, {2}),
        (ack_changes, {2}),
        (streams.stream_sync_orders, {2}),
    ],
)
def test_jobs_propagate_acknowledgements_to_source(spark, shop, state, job, flagged):
    shop.order(5).change(S.ITEMS, 6, trigger_id=1).change(S.POSTS, 5, trigger_id=2)
    source = ProcessedFlagShop(spark, shop.write())
    job(spark, source, state)
    assert source.flagged == flagged
    assert Workspace(spark, source, state).log.queue.state.finished == []


@pytest.mark.parametrize("job", [insert_orders, append_order_statuses])
def test_refused_insert_load_resumes_without_duplicates(
    spark, shop, state, folder, job
):
    folder_receiver = FolderReceiver(folder.uri())

    def make_run_config(refused_key):
        def receive(chunk):
            (key,) = [
                row["order_number"]
                for row in csv.DictReader(io.StringIO(chunk.content))
            ]
            if key == refused_key:
                return Reply(refusal="full")
            folder_receiver(chunk)
            return Reply(accepted=f"record_id,order_number\nid{key},{key}\n")

        return Run(delivery=Delivery(receive, chunk_size=1))

    source = shop.order(1).order(2).order(3).change(S.POSTS, 1, 2, 3).write()
    for refused_key in "23":
        with pytest.raises(LoadRefused):
            job(spark, source, state, make_run_config(refused_key))
    assert Workspace(spark, source, state).log.pending().count() == 3

    job(spark, shop.order(4).change(S.POSTS, 4).write(), state, make_run_config(None))
    received = received_rows(folder).selectExpr(
        "cells.order_number", "operation", "key_field"
    )
    assert rows(received) == [(key, "insert", None) for key in "1234"]
    outcomes = [json.loads(line)["outcome"] for line in read_audit_lines(state)]
    assert outcomes == [{"record_id": f"id{key}"} for key in "1234"]
    assert Workspace(spark, source, state).log.pending().isEmpty()
