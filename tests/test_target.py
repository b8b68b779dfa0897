import json
import random

import pytest
from pyspark.sql import functions as F

from shoprelay.operators.merge import Load
from shoprelay.schemas import LONG, PRODUCT, TEXT, make_schema
from shoprelay.sinks.target import Target
from shoprelay.storage.tables import KeyedTable, AggregateTable, Table
from shoprelay.storage.versions import ConcurrentWriteError, VersionStore
from shoprelay.workspace import Workspace
from tests.helpers import collect_as_dict, rows
from tests.shops import DAY

KEY = PRODUCT.key


@pytest.fixture
def products(spark):
    def create_df(columns_ddl, *records):
        return spark.createDataFrame(records, f"{KEY} long, {columns_ddl}")

    return create_df


@pytest.fixture
def target(folder, products):
    target = Target(folder, PRODUCT)
    target.start_from(
        products("name string, available_stock long", (1, "a", 5), (2, "b", 6))
    )
    return target


def content(target):
    return rows(target.with_outcomes(), KEY, "name", "available_stock", "outcome")


def test_upsert_modifies_only_supplied_keys_and_columns(target, products):
    result = target.upsert(Load(products("available_stock long", (1, None), (3, 7))))
    assert content(target) == [
        (1, "a", None, "updated"),
        (2, "b", 6, "kept"),
        (3, None, 7, "inserted"),
    ]
    assert rows(result.outcomes()) == [(1, False, None), (3, True, None)]


def test_ignore_nulls_preserves_existing_values(target, products):
    target.upsert(
        Load(products("available_stock long", (1, None), (2, 0)), ignore_nulls=True)
    )
    assert collect_as_dict(target.read(), KEY, "available_stock") == {1: 5, 2: 0}


def test_later_loads_take_precedence_per_column(target, products):
    first_df = products("name string, available_stock long", (1, "x", 1), (3, "y", 1))
    target.upsert(
        Load(first_df), Load(products("available_stock long", (3, 9), (4, 9)))
    )
    stored_rows = rows(target.read(), KEY, "name", "available_stock")
    assert stored_rows == [(1, "x", 1), (2, "b", 6), (3, "y", 9), (4, None, 9)]


@pytest.mark.parametrize("expect_faults", [False, True])
def test_each_record_has_one_outcome(target, products, expect_faults):
    input_df = products(
        "name string, note int", (1, "x", 1), (2, "y", 2), (2, "z", 3), (None, "n", 4)
    )
    result = target.upsert(Load(input_df, notes=["note"]), expect_faults=expect_faults)
    assert rows(result.outcomes_of(input_df), "note", "created", "error") == [
        (1, False, None),
        (2, None, "duplicate_key"),
        (3, None, "duplicate_key"),
        (4, None, "missing_key"),
    ]
    assert collect_as_dict(target.read(), KEY, "name") == {1: "x", 2: "b"}
    rejected_records = [json.loads(row.record) for row in target.rejected().collect()]
    assert sorted(record["note"] for record in rejected_records) == [2, 3, 4]


def test_values_are_cast_or_rejected(target, products):
    result = target.upsert(
        Load(products("available_stock string", (1, "8"), (2, "many")))
    )
    assert collect_as_dict(target.read(), KEY, "available_stock") == {1: 8, 2: 6}
    assert rows(result.rejected(), "external_id", "error") == [(2, "invalid_value")]


def test_keys_equal_after_cast_are_rejected_as_duplicates(spark, target):
    input_df = spark.createDataFrame(
        [("1", "x"), ("01", "y"), ("two", "z"), ("3", "c")], [KEY, "name"]
    )
    result = target.upsert(Load(input_df))
    assert collect_as_dict(target.read(), KEY, "name") == {1: "a", 2: "b", 3: "c"}
    assert rows(result.rejected(), "error") == [("duplicate_key",)] * 2 + [
        ("missing_key",)
    ]


def test_upsert_raises_on_unknown_columns(target, products):
    with pytest.raises(ValueError, match="colour"):
        target.upsert(Load(products("colour string", (1, "red"))))


def test_writes_are_atomic_and_reads_are_snapshot_isolated(spark, target, products):
    snapshot_df = target.read()
    error_expr = "raise_error('made to fail')"
    with pytest.raises(Exception, match="made to fail"):
        target.rebuild(
            spark.range(9).selectExpr(f"IF(id = 8, {error_expr}, id) AS {KEY}")
        )
    assert rows(Target(target.root, PRODUCT).read(), KEY) == [(1,), (2,)]
    target.rebuild(products("name string", (7, "new")))
    assert (rows(snapshot_df, KEY), rows(target.read(), KEY)) == ([(1,), (2,)], [(7,)])


def test_second_concurrent_writer_fails_to_commit(target, products, monkeypatch):
    concurrent_writer = Target(target.root, PRODUCT)
    original_publish = VersionStore.publish

    def publish_after_concurrent_write(*args, **kwargs):
        monkeypatch.undo()
        concurrent_writer.upsert(Load(products("name string", (1, "first"))))
        return original_publish(*args, **kwargs)

    monkeypatch.setattr(VersionStore, "publish", publish_after_concurrent_write)
    with pytest.raises(ConcurrentWriteError):
        target.upsert(Load(products("name string", (1, "second"))))
    assert collect_as_dict(target.read(), KEY, "name")[1] == "first"


def test_export_is_deduplicated_to_latest_record_per_key(spark, shop):
    shop.stored("product", 1, available_stock=2, synced_on=DAY.replace(day=2))
    shop.stored("product", 1, available_stock=9)
    target = Workspace(spark, shop.write()).target(PRODUCT)
    assert rows(target.read(), KEY, "available_stock") == [(1, 2)]


def test_append_does_not_rewrite_existing_files(spark, folder):
    table = Table(folder, make_schema(id=LONG))
    table.replace(spark.range(2))
    (first_part,) = table.state.parts
    table.append(spark.range(1))
    assert table.state.parts[0] == first_part
    assert rows(table.read()) == [(0, 1), (0, 2), (1, 1)]


@pytest.mark.parametrize(("size", "rewrites_first_part"), [(5, True), (40_000, False)])
def test_compaction_limits_part_count_and_preserves_rows(
    spark, folder, size, rewrites_first_part
):
    table = KeyedTable(folder, make_schema(id=LONG, text=TEXT), ["id"], max_parts=3)
    table.replace(spark.range(size).selectExpr("id", "md5(STRING(id)) AS text"))
    (first_part,) = table.state.parts
    expected = collect_as_dict(table.read(), "id", "text")
    rng = random.Random(0)
    for write_index in range(5):
        updates = {key: f"write {write_index}" for key in rng.sample(range(8), 3)}
        table.append(
            spark.createDataFrame(list(updates.items()), table.schema).coalesce(1)
        )
        expected |= updates
        assert len(table.state.parts) <= 3
    assert rows(table.read(), "id", "text") == sorted(expected.items())
    assert (table.state.parts[0] != first_part) == rewrites_first_part


@pytest.mark.parametrize("size", [3, 40_000])
def test_compaction_preserves_aggregate_table_totals(spark, folder, size):
    schema = make_schema(id=LONG, n=LONG)
    sum_expr = F.sum("n").alias("n")
    table = AggregateTable(folder, schema, ["id"], [sum_expr], max_parts=3)
    for num_rows in (size, 2, 2, 1, 1):
        table.append(spark.range(num_rows, numPartitions=1).selectExpr("id", "1 AS n"))
    assert rows(table.read().filter("id < 3"), "id", "n") == [(0, 5), (1, 3), (2, 1)]
