"""All conversations in this module are synthetic test data."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoprelay.llm.prefix_trie import build_prefix_trie
from shoprelay.llm.range_minimum import RangeMinimum
from shoprelay.llm.trie_blocks import COUNT_COLUMNS
from tests.helpers import rows, settings
from tests.llm.corpora import sha256, with_extra_columns
from tests.llm.plain import reference_trie

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
NO_COALESCE = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def table(spark, conversations):
    turns = [
        (conv_id, n, *turn)
        for conv_id, messages in conversations.items()
        for n, turn in enumerate(messages)
    ]
    random.Random(0).shuffle(turns)
    return spark.createDataFrame(turns, TURNS_SCHEMA)


def summarize_trie(trie):
    nodes_df = trie.nodes.join(trie.end_digests(), "node_id", "left").fillna(sha256(""))
    return rows(
        nodes_df, "conv_id", "depth", "parent_conv_id", *COUNT_COLUMNS, "ends_sha256"
    )


@given(st.lists(st.integers(0, 4), min_size=1, max_size=40), st.integers(0, 5))
def test_sparse_table_matches_linear_scan(values, threshold):
    sparse_table = RangeMinimum(np.array(values))
    positions = np.arange(len(values) + 1)
    boundaries = [
        -1,
        *(i for i, value in enumerate(values) if value < threshold),
        len(values),
    ]
    expected_ends = [min(n for n in boundaries if n >= pos) for pos in positions]
    assert sparse_table.run_ends(positions, threshold).tolist() == expected_ends
    expected_starts = [max(n for n in boundaries if n < pos) + 1 for pos in positions]
    assert sparse_table.run_starts(positions, threshold).tolist() == expected_starts
    starts, ends = np.triu_indices(len(positions), 1)
    assert sparse_table.between(starts, ends).tolist() == [
        min(values[a:b]) for a, b in zip(starts, ends)
    ]


@pytest.mark.parametrize(("block_size", "storey_height"), [(4096, 128), (7, 3), (1, 1)])
def test_counts_and_members_match_reference_for_any_partitioning(
    spark, block_size, storey_height
):
    rng = random.Random(block_size)
    turns = [("user", "hi"), ("user", "hé"), ("assistant", "hi")]
    conv_ids = rng.sample(range(-9, 400), 90)
    conversations = {
        conv_id: rng.choices(turns, k=rng.randint(0, 7)) for conv_id in conv_ids
    }
    conversations |= {
        500: turns * 9,
        501: turns * 9,
        502: turns * 6,
        503: turns * 6 + turns[::-1],
    }
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    with settings(spark, NO_COALESCE):
        trie = build_prefix_trie(
            table(spark, conversations), ids_df, None, block_size, storey_height
        )
    assert summarize_trie(trie) == reference_trie(conversations)

    conv_id_by_position = {
        (row.storey, row.place): row.conv_id for row in trie.places.collect()
    }
    for node in trie.nodes.collect():
        prefix = conversations[node.conv_id][: node.depth]
        interval = range(node.first_place, node.last_place + 1)
        members = {
            conv_id
            for conv_id, messages in conversations.items()
            if messages[: node.depth] == prefix
        }
        assert {conv_id_by_position[node.storey, pos] for pos in interval} == members


def test_handles_many_duplicates_and_very_long_conversation(spark):
    prefix = [("system", "be brief"), ("user", "hello")]
    conversations = {
        conv_id: prefix + [("assistant", str(conv_id))] * (conv_id % 3 > 0)
        for conv_id in range(9000)
    }
    conversations[-1] = prefix + [("user", str(n)) for n in range(1500)]
    assert summarize_trie(
        build_prefix_trie(table(spark, conversations), block_size=512)
    ) == reference_trie(conversations)


def test_handles_edge_case_rows(spark):
    long_text = "word " * 400_000
    turns = [
        (1, 5, "user", "a"),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", "a"),
    ]
    turns += [(3, 0, "user", long_text)] * 2 + [
        (4, 0, "user", long_text),
        (None, 0, "user", "lost"),
    ]
    turns += [
        (5, 0, "user", "b"),
        (5, 0, "system", "c"),
        (6, 0, "ab", ""),
        (7, 0, "a", "b"),
    ]
    conversations = {
        **dict.fromkeys((1, 2), [("", ""), ("user", "a")]),
        3: [("user", long_text)] * 2,
        4: [("user", long_text)],
        5: [("system", "c"), ("user", "b")],
        6: [("ab", "")],
        7: [("a", "b")],
    }
    turns_df = with_extra_columns(
        spark.createDataFrame(turns, TURNS_SCHEMA),
        "a",
        "depth",
        "seq",
        "tokens",
        "path",
    )
    assert summarize_trie(build_prefix_trie(turns_df)) == reference_trie(conversations)
    assert summarize_trie(build_prefix_trie(turns_df.limit(0))) == []


def test_saved_tokens_uses_custom_token_count_expression(spark):
    conversations = {
        conv_id: [("user", "one two three"), ("assistant", str(conv_id))]
        for conv_id in range(3)
    }
    trie = build_prefix_trie(
        table(spark, conversations), tokens=F.size(F.split("text", " "))
    )
    assert rows(trie.nodes.filter("depth < 2"), "depth", "saved_tokens") == [
        (0, 6),
        (1, 6),
    ]
