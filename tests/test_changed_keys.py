"""Each key set is computed once per run and reused across objects and steps."""

import pytest
from pyspark.sql import functions as F

from shoprelay import schemas as S
from shoprelay.config import DEFAULT_RUN, PRODUCTION
from shoprelay.jobs import rebuild
from shoprelay.jobs.changed_keys import ChangedKeys
from shoprelay.jobs.runner import SyncRunner
from shoprelay.operators.joins import Scope, estimate_size_bytes, fits_broadcast
from shoprelay.operators.thinning import IdRanges
from shoprelay.storage.folders import Scratch
from shoprelay.workspace import Workspace
from tests.helpers import NO_BROADCAST, measured, rows, settings


@pytest.fixture
def posts(shop):
    shop.customer(1, 10).membership(2, 10, plan=7).order(3).order(4).post(5, "product")
    return shop


def create_sync(spark, shop, state, **options):
    return SyncRunner(
        "sync_incremental",
        Workspace(spark, shop.write(), state),
        DEFAULT_RUN,
        **options,
    )


def written(report):
    return {
        name: [key for (key,) in rows(receipt.written(), S.CRM_OBJECTS[name].key)]
        for name, receipt in report.check().receipts.items()
        if receipt.parts
    }


def test_post_changes_are_scanned_once_for_three_objects(spark, posts, state, tmp_path):
    sync = create_sync(spark, posts.change(S.POSTS, *[2, 3, 5] * 10_000), state)
    sync.read_changes()
    with settings(spark, NO_BROADCAST), measured(spark, tmp_path) as metrics:
        report = sync.load()
    assert written(report) == {"member": [1], "order": [3], "product": [5]}
    assert 30_000 <= metrics["rows_read"] < 31_000


def test_source_and_target_are_pruned_with_the_same_id_ranges(
    spark, posts, state, monkeypatch
):
    sync = create_sync(spark, posts.change(S.POSTS, 3), state)
    calls = []
    original_of = IdRanges.of
    sync.read_changes()
    monkeypatch.setattr(
        IdRanges, "of", lambda ids: calls.append(ids) or original_of(ids)
    )
    with settings(spark, NO_BROADCAST):
        assert written(sync.load(["order"])) == {"order": [3]}
    assert len(calls) == 1


def test_small_key_set_does_not_rescan_large_source_table(spark, tmp_path):
    with Scratch(spark) as scratch:
        text_columns = [
            F.sha2(F.concat("id", F.lit(n)), 256).alias(f"text_{n}") for n in range(4)
        ]
        table = scratch.table(spark.range(5_000).select("id", *text_columns))
        keys = table.filter("id % 1000 = 0").select("id")
        broadcast_conf = {
            "spark.sql.autoBroadcastJoinThreshold": str(estimate_size_bytes(table) // 2)
        }
        with settings(spark, broadcast_conf), measured(spark, tmp_path) as metrics:
            assert fits_broadcast(keys)
            scope = Scope(scratch=scratch).derive(keys)
            assert [scope.keys.count() for _ in range(3)] == [5, 5, 5]
    assert metrics["rows_read"] < 5_100


def test_objects_with_different_pending_changes_get_separate_keys(spark, posts, state):
    posts.post(6, "product").change(S.POSTS, 2, 3, 5)
    create_sync(spark, posts, state).drain(["product"])
    rebuild.rebuild_members(spark, posts.write(), state)
    report = create_sync(spark, posts.change(S.POSTS, 4, 6), state).drain()
    assert written(report) == {"member": [], "order": [3, 4], "product": [6]}


@pytest.mark.parametrize("broadcast", [{}, NO_BROADCAST])
def test_edge_case_changes_are_filtered_by_operation_per_object(spark, broadcast):
    log = [
        (1, 1, "INSERT"),
        (1, 1, "INSERT"),
        (2, 1, "UPDATE"),
        (3, 2, "DELETE"),
        (4, 2, "INSERT"),
    ]
    log += [(5, 3, None), (6, None, "UPDATE"), (None, 4, "UPDATE")]
    changes = spark.createDataFrame(log, "trigger_id long, id long, operation string")
    with settings(spark, broadcast), Scratch(spark) as scratch:
        changes = scratch.table(changes)
        keys = ChangedKeys(changes, S.POSTS, PRODUCTION, scratch)
        assert rows(keys.scope("order").keys) == [(1,), (2,), (3,), (4,), (None,)]
        assert keys.scope("member") is keys.scope("order")
        products = rows(keys.rows("product"), "id", "first_is_insert", "any_is_insert")
        assert products == [(1, True, True), (None, False, False)]
        assert not rows(
            ChangedKeys(changes.limit(0), S.POSTS, PRODUCTION, scratch).rows("order")
        )
