import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shoprelay import schemas as S
from shoprelay.config import PRODUCTION, STAGING, Run
from shoprelay.jobs.log_upkeep import (
    ack_changes,
    archive_change_log,
    capture_snapshot_changes,
    route_changes,
)
from shoprelay.jobs.replay import requeue_members
from shoprelay.jobs.sync import sync_members
from shoprelay.operators.capture import VISIBLE_CUSTOMER_EDIT_RULE
from shoprelay.operators.changes import keys_to_changes, assign_trigger_ids
from shoprelay.sources.shop import open_shop
from shoprelay.storage.change_log import FIRST_LOCAL_TRIGGER_ID, ChangeLog
from shoprelay.storage.versions import VersionStore
from shoprelay.storage.work_queue import WorkQueue
from shoprelay.workspace import Workspace
from tests.helpers import measured, rows
from tests.shops import ShopRows

OLD_DATE = datetime.date(2020, 1, 31)


def stop(*_, **__):
    raise RuntimeError("made to stop")


def test_enqueued_ids_are_unique_and_exceed_existing_ids(spark, shop, state):
    source = shop.change(S.POSTS, 1, 2).change(S.POSTS, 3, trigger_id=2**50).write()
    before = rows(Workspace(spark, source).log.read())
    first_ids = [
        row.trigger_id
        for row in requeue_members(spark, source, [7] * 50, state).collect()
    ]
    second_ids = [
        row.trigger_id
        for row in requeue_members(spark, source, [8, 9], state).collect()
    ]
    assert len(set(first_ids + second_ids)) == 52
    assert 2**50 < min(first_ids) <= max(first_ids) < min(second_ids)
    after = rows(Workspace(spark, source, state).log.read())
    assert (after[:3], len(after)) == (before, 55)


def test_enqueue_does_not_scan_upstream_changes_below_local_id_range(
    spark, shop, state, tmp_path
):
    source = shop.change(S.POSTS, *range(5_000)).write()
    with measured(spark, tmp_path) as metrics:
        enqueued_df = requeue_members(spark, source, [7], state)
    assert rows(enqueued_df, "trigger_id") == [(FIRST_LOCAL_TRIGGER_ID,)]
    assert metrics["rows_read"] < 100


@pytest.mark.parametrize(
    ("taken", "offset"),
    [
        ([], 0),
        ([None, -1, FIRST_LOCAL_TRIGGER_ID - 1], 0),
        ([None, 1, FIRST_LOCAL_TRIGGER_ID, FIRST_LOCAL_TRIGGER_ID], 1),
    ],
)
def test_enqueued_ids_start_after_edge_case_upstream_ids(spark, folder, taken, offset):
    upstream = spark.createDataFrame([(value,) for value in taken], "trigger_id long")
    changes = keys_to_changes(spark.range(1), S.POSTS, "UPDATE")
    enqueued_df = ChangeLog(folder, lambda: upstream).enqueue(changes, OLD_DATE)
    assert rows(enqueued_df, "trigger_id") == [(FIRST_LOCAL_TRIGGER_ID + offset,)]


def test_sync_processes_enqueued_and_later_upstream_changes(spark, shop, state):
    source = shop.customer(1).customer(2).customer(3).change(S.CUSTOMERS, 1).write()
    sync_members(spark, source, state)
    requeue_members(spark, source, [2], state)
    shop.change(S.CUSTOMERS, 3).write()
    assert rows(sync_members(spark, source, state), "member_id") == [(2,), (3,)]


def test_progress_distinguishes_acknowledged_from_pending_rows(spark, shop, folder):
    changes = open_shop(spark, shop.change(S.POSTS, 7, 7, 7, 8).write()).log
    log = ChangeLog(folder)
    log.append(changes.filter("trigger_id <= 2"))
    log.claim({S.POSTS: ["order"]}, "test")
    log.append(changes.filter("trigger_id > 2"))
    log.queue.settle({"order": [batch.name for batch in log.queue.batches()]})
    assert rows(ChangeLog(folder).progress()) == [
        (S.POSTS, 7, 2, 1, 3),
        (S.POSTS, 8, 0, 1, 4),
    ]


def test_ack_changes_is_idempotent(spark, shop, state):
    source = shop.customer(1).change(S.CUSTOMERS, 1, 1, 2).change(S.POSTS, 1).write()
    assert ack_changes(spark, source, state).filter("acked_now").count() == 2
    rerun_df = ack_changes(spark, source, state)
    assert (
        rerun_df.filter("acked_now").count(),
        rerun_df.filter("is_processed").count(),
    ) == (0, 2)


@pytest.mark.parametrize(
    "broken_step", [None, (VersionStore, "publish"), (WorkQueue, "forget")]
)
def test_archiving_neither_loses_nor_duplicates_rows(
    spark, shop, state, monkeypatch, broken_step
):
    shop.customer(1).change(S.CUSTOMERS, 1, 2, created_at=OLD_DATE).change(
        S.CUSTOMERS, 1
    )
    source = shop.change(S.POSTS, 5, created_at=OLD_DATE, is_processed=True).write()
    ack_changes(spark, source, state)
    if broken_step:
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="made to stop"
        ):
            patch.setattr(*broken_step, stop)
            archive_change_log(spark, source, state)

    summary = rows(archive_change_log(spark, source, state))
    assert [row[:5] for row in summary] == [
        ("archive", S.POSTS, "2020-01", 1, 0),
        ("archive", S.CUSTOMERS, "2020-01", 1, 0),
        ("live", S.CUSTOMERS, "2020-01", 1, 1),
        ("live", S.CUSTOMERS, "2025-06", 1, 0),
    ]
    assert rows(archive_change_log(spark, source, state)) == summary

    log = Workspace(spark, shop.change(S.POSTS, 6).write(), state).log
    assert (rows(log.pending(), "id"), log.queue.state.finished) == ([(2,), (6,)], [])
    assert Path(
        log.root.path, log.state.archive[0], "table=posts", "month=2020-01"
    ).is_dir()


@pytest.mark.parametrize(
    ("site", "lists"),
    [(PRODUCTION, ["members"]), (STAGING, ["members", "order_items"])],
)
def test_route_changes_writes_one_partition_per_site_handler(
    spark, shop, state, site, lists
):
    source = shop.change(S.CUSTOMERS, 1).change(S.ITEM_META, 2).write()
    route_changes(spark, source, state, Run(site))
    assert sorted(path.name for path in Path(state).glob("work-*/handler=*")) == [
        f"handler={name}" for name in lists
    ]


def test_snapshot_diff_captures_inserts_and_updates_but_not_deletes(
    spark, shop, tmp_path
):
    old_shop = ShopRows(tmp_path / "old").order(1).order(2).order(3)
    old_shop.add(S.ITEM_META, 1, 70, "_qty", None).add(S.TAXONOMY, 8, 80, "product_tag")
    shop.order(1).order(2, post_excerpt=" ").order(4)
    shop.add(S.ITEM_META, 1, 70, "_qty", "").add(S.ITEM_META, 2, 71)
    shop.add(S.TAXONOMY, 8, 80, "Product_tag")
    changes = capture_snapshot_changes(spark, shop.write(), old_shop.write())
    assert rows(changes, "table_name", "row_key", "id", "operation") == [
        (S.POSTS, 2, 2, "UPDATE"),
        (S.POSTS, 4, 4, "INSERT"),
        (S.TAXONOMY, 8, 80, "UPDATE"),
        (S.ITEM_META, 1, 70, "UPDATE"),
    ]


def test_only_visible_customer_edits_are_logged(spark, shop, tmp_path):
    old_shop = ShopRows(tmp_path / "old")
    edits = [
        ("city", "York", "Leeds"),
        ("city", "York", " York"),
        ("city", "York", "yórk  "),
        ("email", None, "a@example.org"),
        ("username", "a", "b"),
    ]
    for customer_id, (column, before, after) in enumerate(edits):
        old_shop.customer(customer_id, **{column: before})
        shop.customer(customer_id, **{column: after})
    rules = [VISIBLE_CUSTOMER_EDIT_RULE]
    visible_changes = capture_snapshot_changes(
        spark, shop.write(), old_shop.write(), rules=rules
    )
    assert rows(visible_changes, "id") == [(0,), (1,)]
    assert capture_snapshot_changes(
        spark, shop.write(), old_shop.write()
    ).count() == len(edits)


def test_assign_trigger_ids_scales_partitions_with_row_count(spark):
    numbered_df = assign_trigger_ids(
        spark.range(3000, numPartitions=1), first_id=50, rows_per_task=100
    )
    partition_ids, ids = zip(
        *numbered_df.select(F.spark_partition_id(), "trigger_id").collect()
    )
    assert (len(set(partition_ids)), len(set(ids)), min(ids)) == (31, 3000, 50)
