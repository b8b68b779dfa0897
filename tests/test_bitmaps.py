"""Bitmaps filter acknowledged changes out of the log exactly, without shuffling its history."""

import datetime
from pathlib import Path

import pytest

from shoprelay import schemas as S
from shoprelay.operators.bitmaps import (
    build_bitmap,
    flag_in_bitmap,
    explode_bitmap,
    anti_join_bitmap,
)
from shoprelay.operators.sets import union_all
from shoprelay.storage import work_queue
from shoprelay.workspace import Workspace
from tests.helpers import NO_BROADCAST, measured, rows, settings

CONSUMERS = {S.POSTS: ["order"]}
HISTORY_SIZE = 320_000


def drain(workspace):
    """Read and acknowledge the pending changes, and return their trigger ids."""
    workspace.shop.refresh()
    workspace.log.claim(CONSUMERS, "test")
    batch_names = [batch.name for batch in workspace.log.queue.batches()]
    workspace.acknowledge({"order": batch_names})
    return workspace.log.queue.read(batch_names).select("trigger_id")


@pytest.mark.parametrize("session", [{}, NO_BROADCAST], ids=["broadcast", "subtracted"])
def test_bitmap_membership_is_exact(spark, session):
    ids = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 127, 2**48, 2**63 - 1]
    absent_ids = [-(2**63) + 1, -63, 2, 62, 128, 128, 2**63 - 2]
    members_df = spark.createDataFrame([(key,) for key in ids * 2], "id long")
    all_ids_df = spark.createDataFrame([(key,) for key in ids + absent_ids], "id long")
    bitmap = union_all(
        build_bitmap(members_df.filter(predicate), "id")
        for predicate in ("id < 1", "id > 0")
    )
    with settings(spark, session):
        assert rows(explode_bitmap(bitmap, "id")) == [(key,) for key in ids]
        assert rows(anti_join_bitmap(all_ids_df, "id", bitmap)) == [
            (key,) for key in absent_ids
        ]
        flagged_df = flag_in_bitmap(all_ids_df, "id", bitmap, "is_in")
        assert rows(flagged_df) == [
            (key, key in ids) for key in sorted(ids + absent_ids)
        ]


@pytest.mark.parametrize(
    ("threshold", "archived", "most_shuffled"),
    [
        ("200KB", False, 0),
        ("3KB", False, HISTORY_SIZE / 30),
        ("3KB", True, HISTORY_SIZE / 30),
    ],
)
def test_finds_late_arriving_change_without_shuffling_history(
    spark, shop, state, tmp_path, threshold, archived, most_shuffled
):
    workspace = Workspace(spark, shop.write(), state)
    literals = "DATE'2025-01-01'", "'UPDATE'", f"'{S.POSTS}'", "false"
    history = (
        spark.range(HISTORY_SIZE)
        .filter("id != 77")
        .selectExpr("id", "id % 1000", *literals)
    )
    history = history.toDF(*S.TABLE_SCHEMAS[S.CHANGE_LOG].names)
    history.write.mode("append").parquet(
        str(Path(shop.folder, f"{S.CHANGE_LOG}.parquet"))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert drain(workspace).count() == HISTORY_SIZE - 1
        if archived:
            workspace.log.archive(before=datetime.date(2026, 1, 1))
        shop.change(S.POSTS, 5, trigger_id=77).change(
            S.POSTS, 6, trigger_id=HISTORY_SIZE
        ).write()
        with measured(spark, tmp_path) as metrics:
            claimed = drain(workspace)
        assert (
            rows(claimed) == [(77,), (HISTORY_SIZE,)]
            and workspace.log.pending().isEmpty()
        )
    assert (
        metrics["rows_read"] >= HISTORY_SIZE
        and metrics["rows_shuffled"] <= most_shuffled
    )


def test_bitmaps_are_compacted_when_count_exceeds_limit(
    spark, shop, state, monkeypatch
):
    monkeypatch.setattr(work_queue, "MAX_LOOSE_BATCHES", 0)
    monkeypatch.setattr(work_queue, "MAX_BITMAPS", 2)
    workspace = Workspace(spark, shop.write(), state)
    bitmap_counts = []
    for trigger_id in (9, 3, 700, 4):
        shop.change(S.POSTS, 1, trigger_id=trigger_id).write()
        assert rows(drain(workspace)) == [(trigger_id,)]
        bitmap_counts.append(len(workspace.log.queue.state.finished))
    assert bitmap_counts == [1, 2, 1, 2]
    assert rows(workspace.log.progress()) == [(S.POSTS, 1, 4, 0, None)]
