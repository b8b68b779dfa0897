"""Test that fingerprint-based snapshot diffs are exact and their cost is independent of row size."""

from dataclasses import replace
from itertools import product

import pytest

from shoprelay import schemas as S
from shoprelay.functions.fingerprints import fingerprint
from shoprelay.jobs.log_upkeep import capture_since_last_run
from shoprelay.operators.capture import (
    VISIBLE_CUSTOMER_EDIT_RULE,
    CaptureRule,
    compare_snapshots,
    find_edited_rows,
)
from shoprelay.storage.folders import Scratch
from shoprelay.storage.versions import VersionStore
from shoprelay.workspace import Workspace
from tests.helpers import NO_BROADCAST, measured, rows, settings
from tests.shops import ShopRows

POSTS_CAPTURE = CaptureRule(S.POSTS, "id")


def test_fingerprint_depends_on_column_position(spark):
    strings = [None, "", " ", "a", "A", "aa"]
    df = spark.createDataFrame(
        product(strings, strings, [None, 0, 1]), "x string, y string, z int"
    )
    assert df.select(fingerprint(df.columns)).distinct().count() == 6 * 6 * 3


@pytest.mark.parametrize("lenient", [False, True])
def test_shuffle_size_is_independent_of_row_size(spark, tmp_path, lenient):
    scratch, shuffle_bytes = Scratch(spark), []
    for n_words in (1, 40):
        note_expr = f"array_join(transform(sequence(1, {n_words}), n -> md5(id || '.' || n)), ' ')"
        old_df = scratch.table(
            spark.range(10_000).selectExpr("id", f"{note_expr} AS note")
        )
        edit_expr = (
            "CASE id WHEN 3 THEN 'other' WHEN 4 THEN upper(note) ELSE note END AS note"
        )
        new_df = old_df.selectExpr("IF(id = 5, -5, id) AS id", edit_expr)
        with settings(spark, NO_BROADCAST), measured(spark, tmp_path) as metrics:
            changes_df = compare_snapshots(
                old_df, new_df, replace(POSTS_CAPTURE, lenient=lenient), scratch
            )
            actual = rows(changes_df, "id", "operation")
        assert actual == [(-5, "INSERT"), (3, "UPDATE")] + [(4, "UPDATE")] * (
            not lenient
        )
        shuffle_bytes.append(metrics["bytes_shuffled"])
    assert 0 < shuffle_bytes[1] < 1.05 * shuffle_bytes[0]


def test_edited_rows_include_deletes_and_changed_duplicate_counts(spark):
    old_df = spark.createDataFrame(
        [(1, 7), (2, 7), (2, 7), (3, None), (4, 7), (4, 7)], "a int, b int"
    )
    new_df = spark.createDataFrame(
        [(2, 7), (3, None), (4, 7), (4, 7), (5, 7)], old_df.schema
    )
    assert rows(find_edited_rows(old_df, new_df, "a")) == [(1,), (2,), (5,)]


def test_captures_changes_since_last_run(spark, shop, state, tmp_path, monkeypatch):
    def capture_changes(source):
        changes_df = capture_since_last_run(spark, source, state, rules=[POSTS_CAPTURE])
        return rows(changes_df, "id", "operation")

    def fail_publish(*_, **__):
        raise RuntimeError("made to stop")

    assert capture_changes(shop.order(1).order(2).write()) == [
        (1, "INSERT"),
        (2, "INSERT"),
    ]
    new_source = (
        ShopRows(tmp_path / "later").order(2, post_excerpt="edited").order(3).write()
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made to stop"
    ):
        patch.setattr(VersionStore, "publish", fail_publish)
        capture_changes(new_source)
    assert (capture_changes(new_source), capture_changes(new_source)) == (
        [(2, "UPDATE"), (3, "INSERT")],
        [],
    )
    assert Workspace(spark, new_source, state).log.pending().count() == 4
    with pytest.raises(ValueError, match="lenient"):
        capture_since_last_run(
            spark, new_source, state, rules=[VISIBLE_CUSTOMER_EDIT_RULE]
        )
