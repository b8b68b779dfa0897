"""Tests for the state persisted by backfill, replay, cascade and quarantine jobs."""

import logging
from pathlib import Path

import pytest

from shoprelay import schemas as S
from shoprelay.jobs import cascade, replay
from shoprelay.jobs.backfill import backfill_member_since, commit_member_since
from shoprelay.jobs.loads import append_order_statuses
from shoprelay.jobs.quarantine import quarantine_bad_meta
from shoprelay.jobs.sync import sync_incremental
from shoprelay.reports.reconcile import reconcile_member_since, reconcile_target_keys
from shoprelay.storage.tables import Table
from shoprelay.workspace import Workspace
from tests.helpers import collect_as_dict, rows


@pytest.fixture
def members(shop):
    shop.customer(1, 10, first_name="Ánn", last_name="van Dyk ").customer(
        2, 20
    ).customer(3, 30)
    shop.membership(100, 10, 411, _start_date="2019").membership(
        101, 20, 411, _start_date="2020"
    )
    return shop.stored("member", 2, member_since="2024", status="Active").write()


def test_dry_run_reports_all_invalid_names_and_writes_no_state(
    spark, members, state, caplog
):
    invalid_names = [f"Ann{number:02}" for number in range(25)]
    with caplog.at_level(logging.INFO, "shoprelay"):
        patch = backfill_member_since(
            spark, members, state, ["ann VAN DYK", *invalid_names]
        )
    assert rows(patch) == [(1, "2019")]
    total, report_path = caplog.records[0].args
    assert (total, rows(spark.read.parquet(report_path))) == (
        25,
        [(name,) for name in invalid_names],
    )
    assert "1 records would be written" in caplog.text
    assert not Path(state).exists()


@pytest.mark.parametrize(("names", "patched"), [([], 2), (["Ann"], 0)])
def test_empty_name_filter_matches_all_and_invalid_names_match_none(
    spark, members, names, patched
):
    assert (
        backfill_member_since(spark, members, names=names, commit=False).count()
        == patched
    )


def test_backfill_resolves_reconciliation_mismatches(spark, members, state):
    assert reconcile_member_since(spark, members, state).count() == 1
    first_result = rows(backfill_member_since(spark, members, state, commit=True))
    assert first_result == [(1, "2019", None, True), (2, "2020", "Active", True)]
    assert reconcile_member_since(spark, members, state).isEmpty()
    assert rows(commit_member_since(spark, members, state)) == first_result


def test_manifest_replay_restores_missing_items(spark, shop, state, tmp_path):
    source = shop.order(1).line(10, 1).line(11, 1).write()
    manifest = str(tmp_path / "manifest")
    assert reconcile_target_keys(spark, source, state).count() == 3
    replay.build_replay_manifest(spark, source, state, manifest)
    assert replay.replay_manifest(spark, source, manifest, state).count() == 3
    sync_incremental(spark, source, state)
    assert reconcile_target_keys(spark, source, state).isEmpty()


def test_manifest_replay_deduplicates_orders_but_not_items(spark, shop, tmp_path):
    manifest = tmp_path / "manifest.csv"
    manifest.write_bytes(b"ID,order_item_id\r\n1,10\r\n1,11\r\n1,11\r\n2,\r\n")
    queued = replay.replay_manifest(spark, shop.write(), str(manifest))
    assert rows(queued, "table_name", "id") == [
        *[(S.POSTS, order_id) for order_id in (1, 2)],
        *[(S.ITEMS, item_id) for item_id in (10, 11, 11)],
    ]


def test_manifest_replay_accepts_parquet(spark, shop, tmp_path):
    manifest = str(tmp_path / "manifest.parquet")
    spark.sql("SELECT 10L AS order_item_id, 1L AS ID").write.parquet(manifest)
    queued = replay.replay_manifest(spark, shop.write(), manifest)
    assert rows(queued, "table_name", "id") == [(S.POSTS, 1), (S.ITEMS, 10)]


@pytest.mark.parametrize(
    "text", ["order_item_id,ID\n1,10\n", "ID,order_item_id\n1,10\n2,x\n"]
)
def test_malformed_manifest_queues_nothing(spark, shop, state, tmp_path, text):
    (manifest := tmp_path / "manifest.csv").write_text(text)
    with pytest.raises(Exception, match="manifest.csv"):
        replay.replay_manifest(spark, shop.write(), str(manifest), state)
    assert Workspace(spark, shop.write(), state).log.read().isEmpty()


def test_resync_does_not_consume_regular_backlog(spark, shop, state):
    source = shop.order(1).line(10, 1).order(2).change(S.POSTS, 2).write()
    assert rows(replay.replay_and_resync(spark, source, state), "external_id") == [
        (1,),
        (10,),
    ]
    assert replay.replay_and_resync(spark, source, state).isEmpty()
    assert rows(Workspace(spark, source, state).log.pending(), "id") == [(2,)]


def test_cascades_patch_only_their_own_fields(spark, shop, state):
    shop.order(1, "wc-cancelled").line(10, 1)
    shop.stored("order_item", 10, status="Completed", quantity=3)
    shop.post(2, "product").term(30, "clay", "product_tag", linked_to=[2])
    shop.stored("product", 2, available_stock=4)
    source = shop.change(S.POSTS, 1).change(S.TAXONOMY, 30).write()
    assert cascade.cascade_order_status_to_items(spark, source, state).count() == 1
    assert cascade.cascade_order_status_to_items(spark, source, state).isEmpty()
    cascade.cascade_changes_to_products(spark, source, state)
    read_stored = Workspace(spark, source, state).stored
    assert rows(read_stored(S.ORDER_ITEM), "order_item_status", "item_quantity") == [
        ("Cancelled", 3)
    ]
    assert rows(read_stored(S.PRODUCT), "tags", "available_stock", "name") == [
        ("clay", 4, None)
    ]


def test_order_journal_appends_one_row_per_delivery(spark, shop, state):
    source = (
        shop.order(1).stored("order", 1, status="On Hold").change(S.POSTS, 1, 1).write()
    )
    assert append_order_statuses(spark, source, state).count() == 2
    assert append_order_statuses(spark, source, state).count() == 2
    assert (
        append_order_statuses(spark, shop.change(S.POSTS, 1).write(), state).count()
        == 3
    )


def test_every_meta_row_is_either_clean_or_quarantined(spark, awkward, state):
    invalid_df = quarantine_bad_meta(spark, awkward, state)
    workspace = Workspace(spark, awkward, state)
    for name in (S.POST_META, S.ITEM_META):
        clean_df = (
            Table(workspace.root / "clean" / name, S.TABLE_SCHEMAS[name])
            .read()
            .drop("written_in")
        )
        quarantined_df = invalid_df.filter(invalid_df.meta_table == name).drop(
            "meta_table", "reason"
        )
        assert rows(clean_df.union(quarantined_df)) == rows(workspace.shop.table(name))
    assert set(collect_as_dict(invalid_df, "meta_id", "reason").values()) == {
        "blank",
        "unreadable",
        "out_of_range",
    }
