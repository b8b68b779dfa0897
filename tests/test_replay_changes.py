"""Tests that a manifest is evaluated only once to produce both order and item changes."""

from shoprelay import schemas as S
from shoprelay.jobs.replay import build_replay_changes
from shoprelay.storage.folders import Scratch
from tests.helpers import measured, rows


def test_manifest_source_table_is_scanned_once(spark, tmp_path):
    with Scratch(spark) as scratch:
        items = spark.range(5_000).selectExpr(
            "id DIV 2000 AS order_id", "id AS order_item_id"
        )
        missing_items = scratch.table(items).filter("order_item_id % 1000 = 0")
        with measured(spark, tmp_path) as metrics:
            assert len(rows(build_replay_changes(missing_items))) == 3 + 5
    assert metrics["rows_read"] < 5_100


def test_keeps_duplicate_items_and_skips_null_ids(spark):
    data = [(1, 10), (1, 10), (None, 11), (2, None), (None, None)]
    manifest = spark.createDataFrame(data, "order_id long, order_item_id long")
    with Scratch(spark) as scratch:
        changes = rows(build_replay_changes(manifest, scratch), "id", "table_name")
        assert changes == [
            (1, S.POSTS),
            (2, S.POSTS),
            (10, S.ITEMS),
            (10, S.ITEMS),
            (11, S.ITEMS),
        ]
        assert not rows(build_replay_changes(manifest.limit(0), scratch))
