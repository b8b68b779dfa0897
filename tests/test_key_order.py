"""Test that keyed tables are sorted by key, so point lookups read few Parquet pages."""

from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoprelay.operators.merge import Load
from shoprelay.operators.thinning import IdRanges
from shoprelay.schemas import TEACHER
from shoprelay.sinks.target import Target
from shoprelay.storage.tables import KEYED_PAGE_ROW_LIMIT
from tests.helpers import measured, rows, settings

NUM_ROWS = 400_000
MANY_FILES_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "20KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def names(keys_df, name):
    return keys_df.selectExpr("id AS teacher_id", f"'{name}' AS name")


def assert_sorted_by_key(target, part):
    files = Path(target.root.path, part).glob("part-*")
    keys_per_file = sorted(
        pq.read_table(file)[TEACHER.key].to_pylist() for file in files
    )
    assert len(keys_per_file) == 8 and all(
        keys == sorted(keys) for keys in keys_per_file
    )
    assert all(
        prev_keys[-1] < next_keys[0] for prev_keys, next_keys in pairwise(keys_per_file)
    )


@pytest.mark.parametrize("origin", ["export", "rebuild", "compaction"])
def test_upsert_of_ten_sparse_keys_reads_ten_pages(spark, folder, tmp_path, origin):
    target = Target(folder, TEACHER)
    shuffled_df = spark.range(NUM_ROWS).repartition(8)
    with settings(spark, MANY_FILES_CONF):
        if origin == "rebuild":
            target.rebuild(names(shuffled_df, "old"))
        else:
            target.start_from(names(shuffled_df, "old"))
        if origin == "compaction":
            target.upsert(Load(names(shuffled_df.filter("id % 2 = 0"), "newer")))
            target.compact()
        (part,) = target.state.parts
        assert_sorted_by_key(target, part)

        keys_df = spark.range(7, NUM_ROWS, NUM_ROWS // 10, numPartitions=1)
        with measured(spark, tmp_path) as metrics:
            receipt = target.upsert(Load(names(keys_df, "new"), keys=keys_df))
    assert 10 <= metrics["rows_read"] < 11 * KEYED_PAGE_ROW_LIMIT
    assert rows(receipt.written(), "name", "created") == [("new", False)] * 10


def test_id_ranges_are_exact_for_few_large_ids(spark):
    ids = [(10**12 + offset,) for offset in (0, 1, 2, 2, 900, 5000)]
    bounds = IdRanges.of(spark.createDataFrame(ids, "id long")).bounds
    assert [(low - 10**12, high - low) for low, high in bounds] == [
        (0, 2),
        (900, 0),
        (5000, 0),
    ]
