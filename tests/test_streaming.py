"""Streaming results match the reference SQL regardless of micro-batch boundaries, restarts and replays."""

import os
import random
from pathlib import Path

import pytest

from shoprelay import schemas as S
from shoprelay.config import DEFAULT_RUN
from shoprelay.storage.tables import Table
from shoprelay.streaming import aggregates, sync
from shoprelay.streaming.pace import Pace
from shoprelay.workspace import Workspace
from tests.awkward import build_edge_case_shop
from tests.helpers import SPECS, assert_tables_equal, run_duckdb_query, rows

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def fail_stream_after(monkeypatch, cls, method_name):
    """Patch a method to raise after it runs, failing the stream before Spark commits the micro-batch."""
    original_method = getattr(cls, method_name)

    def call_then_raise(*args, **kwargs):
        original_method(*args, **kwargs)
        raise RuntimeError("made to stop")

    monkeypatch.setattr(cls, method_name, call_then_raise)


def make_chunk_writers(shop, table_name, num_chunks):
    """Remove the table's rows from the shop and return functions that each write back one random chunk."""
    table_rows = shop.rows.pop(table_name)
    random.Random(0).shuffle(table_rows)

    def make_writer(chunk):
        return lambda: shop.rows[table_name].extend(chunk) or shop.write()

    return [make_writer(table_rows[i::num_chunks]) for i in range(num_chunks)]


def test_all_targets_match_reference_sql_after_micro_batches_and_replay(
    spark, tmp_path, state, monkeypatch
):
    write_first_chunk, *remaining_writers = make_chunk_writers(
        build_edge_case_shop(tmp_path / "shop", seed=4), S.CHANGE_LOG, 3
    )
    source = write_first_chunk()
    with monkeypatch.context() as patch, pytest.raises(Exception, match="made to stop"):
        fail_stream_after(patch, sync.StreamingSync, "process")
        sync.stream_sync_incremental(spark, source, state)
    for write_chunk in remaining_writers:
        write_chunk()
    outcomes_df = sync.stream_sync_incremental(
        spark, source, state, pace=ONE_FILE_PER_BATCH
    )
    assert_tables_equal(
        outcomes_df.toArrow(),
        run_duckdb_query(source, SPECS.statement("stream_sync_incremental")),
    )

    workspace = Workspace(spark, source, state)
    for object_type in (S.MEMBER, S.ORDER, S.ORDER_ITEM, S.PRODUCT):
        expected = run_duckdb_query(
            source, SPECS.statement(f"stream_sync_{object_type.name}s")
        )
        target = workspace.target(object_type)
        loaded_df = target.read().filter("loaded_in > 0").select(*expected.column_names)
        assert_tables_equal(loaded_df.toArrow(), expected)
        assert target.state.version == 4


def test_failed_object_is_retried_on_restart_without_new_changes(spark, shop, state):
    def failing_handler(_):
        raise RuntimeError("made to fail")

    source = shop.order(1).post(2, "product").change(S.POSTS, 1, 2).write()
    workspace = Workspace(spark, source, state)
    run_config = DEFAULT_RUN.only("orders", "updated_products")
    with pytest.raises(ExceptionGroup, match="could not load order"):
        sync.StreamingSync(
            "test", workspace, run_config, handlers={"order": failing_handler}
        ).follow()
    assert (workspace.stored(S.ORDER).count(), workspace.stored(S.PRODUCT).count()) == (
        0,
        1,
    )
    sync.StreamingSync("test", Workspace(spark, source, state), run_config).follow()
    assert rows(workspace.stored(S.ORDER), "order_number") == [(1,)]


def test_file_is_processed_regardless_of_modification_time(spark, shop, state):
    aggregates.stream_compact_changes(spark, shop.change(S.POSTS, 1).write(), state)
    source = shop.change(S.POSTS, 2).write()
    os.utime(max(Path(source, f"{S.CHANGE_LOG}.parquet").iterdir()), (1, 1))
    assert rows(aggregates.stream_compact_changes(spark, source, state), "id") == [
        (1,),
        (2,),
    ]


def test_running_stream_reads_latest_source_rows(spark, shop, state):
    workspace = Workspace(spark, shop.order(1).change(S.POSTS, 1).write(), state)
    stream = sync.StreamingSync("test", workspace, DEFAULT_RUN.only("orders"))
    query = stream.start(Pace("1 second"))
    try:
        query.processAllAvailable()
        shop.order(2).write()
        shop.change(S.POSTS, 2).write()
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(workspace.stored(S.ORDER), "order_number") == [(1,), (2,)]
