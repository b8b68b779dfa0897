"""Tests for progress tracking, failures and restarts across sync runs that share a state directory."""

import pytest

from shoprelay import schemas as S
from shoprelay.config import CORRECTED, DEFAULT_RUN, Run
from shoprelay.jobs import rebuild
from shoprelay.jobs.runner import SyncRunner
from shoprelay.jobs.sync import sync_incremental, sync_orders, sync_teachers
from shoprelay.storage.versions import VersionStore
from shoprelay.workspace import Workspace
from tests.awkward import IDS, build_edge_case_shop
from tests.helpers import rows


@pytest.fixture
def busy(shop):
    shop.customer(1, 10).order(2, meta={"_customer_user": "10"}).post(3, "product")
    shop.line(4, 2, _qty="3").refund(5, of=4, quantity=-1, total=-10).term(
        6, "Al Ost", parent=248
    )
    shop.change(S.CUSTOMERS, 1).change(S.POSTS, 2, 3).change(S.ITEMS, 5).change(
        S.TAXONOMY, 6
    )
    return shop.stored("order_item", 4, quantity=3).change("wc_order_stats", 2)


@pytest.fixture
def open_sync(spark, busy, state):
    def create_runner(run_config=DEFAULT_RUN, **kwargs):
        return SyncRunner(
            "sync_incremental",
            Workspace(spark, busy.write(), state),
            run_config,
            **kwargs
        )

    return create_runner


def pending(runner):
    return rows(runner.workspace.log.pending(), "table_name", "id")


def fail(*_, **__):
    raise RuntimeError("made to fail")


def test_rerun_without_new_changes_writes_nothing(spark, busy, state, open_sync):
    assert sync_incremental(spark, busy.write(), state).count() == 5
    assert pending(open_sync()) == [("wc_order_stats", 2)]
    assert sync_incremental(spark, busy.write(), state).count() == 0
    assert open_sync().workspace.target(S.ORDER).state.version == 2


def test_changes_logged_during_run_stay_pending_regardless_of_trigger_id(
    busy, open_sync
):
    runner = open_sync(DEFAULT_RUN.only("members"))
    runner.read_changes()
    busy.change(S.CUSTOMERS, 1).change(S.CUSTOMERS, 1, trigger_id=-1).write()
    runner.acknowledge(runner.load().check())
    assert pending(open_sync()).count((S.CUSTOMERS, 1)) == 2


def test_failed_object_does_not_block_or_reprocess_other_objects(busy, open_sync):
    runner = open_sync(handlers={"order": fail})
    report = runner.drain()
    assert sorted(report.receipts) == ["member", "order_item", "product", "teacher"]
    assert runner.queue.state.errors == {"order": "RuntimeError: made to fail"}
    assert pending(runner) == [(S.POSTS, 2), (S.POSTS, 3), ("wc_order_stats", 2)]
    assert runner.workspace.stored(S.ORDER).isEmpty()
    with pytest.raises(ExceptionGroup, match="could not load order"):
        report.check()

    busy.post(7, "product").change(S.POSTS, 7)
    runner = open_sync()
    load_results = runner.drain().check().receipts
    assert rows(load_results["order"].written(), "order_number") == [(2,)]
    assert rows(load_results["product"].written(), "product_identifier") == [(7,)]
    assert (pending(runner), runner.queue.state.errors) == ([("wc_order_stats", 2)], {})


def test_changes_for_excluded_objects_stay_pending(spark, busy, state):
    first_run_df = sync_incremental(
        spark, busy.write(), state, objects=["order", "teacher"]
    )
    assert rows(first_run_df, "object_name") == [("order",), ("teacher",)]
    second_run_df = sync_incremental(
        spark, busy.write(), state, objects=["order", "product"]
    )
    assert rows(second_run_df, "object_name") == [("product",)]


def test_refunds_are_applied_exactly_once_across_restarts(busy, open_sync):
    run_config = DEFAULT_RUN.only("order_items")
    for refund_id in (8, 9):
        interrupted_runner = open_sync(run_config)
        interrupted_runner.read_changes()
        interrupted_runner.load().check()
        busy.refund(refund_id, of=4, quantity=-0.5, total=-1).change(S.ITEMS, refund_id)
    restarted_runner = open_sync(run_config)
    assert restarted_runner.workspace.log.pending(S.ITEMS).count() == 3
    restarted_runner.drain().check()
    assert rows(restarted_runner.workspace.stored(S.ORDER_ITEM), "item_quantity") == [
        (1,)
    ]
    assert restarted_runner.workspace.log.pending(S.ITEMS).isEmpty()


def test_load_failure_before_commit_leaves_target_unchanged(open_sync, monkeypatch):
    runner = open_sync(DEFAULT_RUN.only("order_items"))
    runner.read_changes()
    with monkeypatch.context() as patch:
        patch.setattr(VersionStore, "publish", fail)
        assert list(runner.load().errors) == ["order_item"]
    assert rows(open_sync().workspace.stored(S.ORDER_ITEM), "item_quantity") == [(3,)]
    runner.drain().check()
    assert rows(open_sync().workspace.stored(S.ORDER_ITEM), "item_quantity") == [(2,)]


def test_duplicate_source_rows_are_rejected_without_failing_load(spark, busy, state):
    source = busy.order(20).order(20).change(S.POSTS, 20).write()
    assert rows(sync_orders(spark, source, state), "order_number") == [(2,)]
    rejected_df = Workspace(spark, source, state).target(S.ORDER).rejected()
    assert rows(rejected_df, "external_id", "error") == [(20, "duplicate_key")] * 2


def test_different_jobs_cannot_consume_same_change_log(spark, busy, state):
    sync_teachers(spark, busy.write(), state)
    with pytest.raises(ValueError, match="drained by sync_teachers"):
        sync_orders(spark, busy.write(), state)


def test_incremental_sync_of_all_keys_matches_full_rebuild(spark, tmp_path, state):
    shop = build_edge_case_shop(tmp_path / "shop", seed=2)
    run_config = Run(CORRECTED)
    del shop.rows[S.CHANGE_LOG], shop.rows[S.CRM_EXPORT]
    for batch_keys in (IDS[::2], [*IDS[1::2], 248]):
        for table_name in run_config.site.consumers:
            shop.change(table_name, *batch_keys, operation="INSERT")
        sync_incremental(spark, shop.write(), state, run_config)

    workspace = Workspace(spark, shop.write(), state)
    for object_type, rebuild_job in [
        (S.MEMBER, rebuild.rebuild_members),
        (S.ORDER, rebuild.rebuild_orders),
        (S.PRODUCT, rebuild.rebuild_products),
        (S.TEACHER, rebuild.rebuild_teachers),
    ]:
        rebuilt_df = rebuild_job(spark, shop.write(), run=run_config)
        assert rows(workspace.stored(object_type), *object_type.columns) == rows(
            rebuilt_df
        )
    # Exclude refunds with no matching line item: a sync retains them but a rebuild does not.
    rebuilt_df = rebuild.rebuild_order_items(spark, shop.write(), run=run_config)
    sales_df = workspace.stored(S.ORDER_ITEM).filter("parent_order_number IS NOT NULL")
    assert rows(sales_df, *S.ORDER_ITEM.columns) == rows(rebuilt_df)
