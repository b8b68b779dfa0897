"""Build a prefix trie over conversation turns and measure the tokens saved by prefix sharing.

Conversations are sorted as sequences of 128-bit turn hashes, so text is never shuffled. In that
order, the conversations sharing a prefix form a contiguous range, which `trie_blocks` finds within
blocks of bounded size. A prefix that spans several blocks, such as a common opening or a large
group of duplicates, is counted per block and the partial counts are merged afterwards.

Depth is bounded too. The trie is split into fixed-height tiers (the `storey` column), and a long
conversation has one path in each tier it reaches. Each path starts from an anchor: the id of the
node where the previous tier's path ended.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shoprelay.llm.frames import CheckpointStore, materialize_result, text_or_empty
from shoprelay.llm.trie_blocks import (
    BLOCK_NODE_SCHEMA,
    COUNT_COLUMNS,
    NODE_ID_TYPE,
    build_block_nodes,
)
from shoprelay.operators.joins import lookup_join
from shoprelay.operators.sequence import with_group_sequence

_DIGESTS_SCHEMA = pa.schema({"node_id": NODE_ID_TYPE, "ends_sha256": pa.string()})
_IDS_PER_RUN = 512


@dataclass(frozen=True)
class PrefixTrie:
    """The materialized `nodes` of a trie and the sort positions (`places`) of its conversations.

    Each row of `nodes` has a `node_id` and `parent_id`, the minimum `conv_id` of the node and of
    its parent, its `depth`, and its member, child and leaf counts. `saved_tokens` is the number of
    tokens in its subtree that prefix sharing avoids reprocessing. Its members are the `places` rows
    in the same `storey` from `first_place` to `last_place`.

    Each row of `places` has a `conv_id`, `storey` (tier), `place` (sort position) and `ends_at`,
    the conversation's terminal node, which is null if it continues into the next tier. Batching
    conversations by their position in tier 0 groups those that can share a prefix cache.
    """

    nodes: DataFrame
    places: DataFrame

    def end_digests(self) -> DataFrame:
        """Return, per terminal `node_id`, the SHA-256 of the ids ending there, e.g. '3,14,15'.

        The ids are serialized in parallel, in chunks of adjacent positions. SHA-256 is sequential,
        so a single task then streams each node's chunks through it without buffering them all.
        """
        joined_ids = F.array_join(
            F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
        )
        chunks = (
            self.places.where("ends_at IS NOT NULL")
            .groupBy(
                "ends_at.a",
                "ends_at.b",
                F.expr(f"place DIV {_IDS_PER_RUN}").alias("run"),
            )
            .agg(joined_ids.cast("binary").alias("ids"))
        )
        sorted_chunks = chunks.repartition("a", "b").sortWithinPartitions(
            "a", "b", "run"
        )
        return sorted_chunks.select("a", "b", "ids").mapInArrow(
            _compute_digests, from_arrow_schema(_DIGESTS_SCHEMA)
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    block_size: int = 4096,
    storey_height: int = 128,
) -> PrefixTrie:
    """Build a trie from (`conv_id`, `turn`, `role`, `text`) rows, with one node per distinct prefix.

    Two turns are equal if their role and text match, treating null as empty. Turns are ordered by
    `turn`, nulls first, with ties broken by role and then text hash. Duplicate rows count as
    separate turns, and text length is unlimited. `tokens` gives the token count of a turn and must
    be the same for equal turns; it defaults to the text's length in UTF-8 bytes. A `conv_id` that
    appears only in `conversations` has no turns and ends at the root. Rows with a null id are
    dropped, and other columns are ignored. With no conversations, the trie has no nodes, not even
    a root.

    A task holds at most `block_size` paths of `storey_height` turns. Neither affects the counts.
    """
    if min(block_size, storey_height) < 1:
        raise ValueError("block_size and storey_height must be positive")
    with CheckpointStore(turns.sparkSession) as checkpoints:
        paths = _build_paths(
            _hash_turns(turns, tokens, checkpoints),
            conversations,
            storey_height,
            checkpoints,
        )
        sorted_paths = checkpoints.table(_sort_paths(paths, checkpoints))
        deeper_tier_aggs = {
            "saved_below": F.sum("common_tokens"),
            "leaves_below": F.count_if("is_leaf"),
        }
        blocks = _with_cross_tier_totals(
            sorted_paths, F.desc("storey"), deeper_tier_aggs
        ).groupBy("storey", F.expr(f"place DIV {block_size}"))
        block_nodes = blocks.applyInArrow(
            lambda block: build_block_nodes(block, storey_height),
            from_arrow_schema(BLOCK_NODE_SCHEMA),
        )
        nodes = materialize_result(
            _aggregate_nodes(checkpoints.table(block_nodes), checkpoints)
        )
        return PrefixTrie(
            nodes,
            materialize_result(
                sorted_paths.select("conv_id", "storey", "place", "ends_at")
            ),
        )


def _hash_turns(
    turns: DataFrame, tokens: Column | None, checkpoints: CheckpointStore
) -> DataFrame:
    """Return each turn's `depth`, `tokens` and depth-salted hash, as 64-bit halves `a` and `b`."""
    role = text_or_empty("role")
    text = text_or_empty("text")
    hashed = turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        role.alias("role"),
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), text, role).alias("b"),
        F.zeroifnull(F.octet_length(text) if tokens is None else tokens).alias(
            "tokens"
        ),
    )
    hashed = checkpoints.table(hashed.where("conv_id IS NOT NULL"))
    return with_group_sequence(
        hashed, "conv_id", ["turn", "role", "a", "b"], [], checkpoints
    ).selectExpr(
        "conv_id",
        "seq AS depth",
        "xxhash64(seq, a, b) AS a",
        "xxhash64(b, a, seq) AS b",
        "BIGINT(tokens) AS tokens",
        "next IS NOT NULL AS goes_on",
    )


def _build_paths(
    turns: DataFrame,
    conversations: DataFrame | None,
    storey_height: int,
    checkpoints: CheckpointStore,
) -> DataFrame:
    """Return the `path`, per-turn `tokens` and terminal node (`ends_at`) per conversation and tier.

    A node id is the XOR of its turn hashes, so partial results can be combined in any order.
    """
    segments = turns.groupBy(
        "conv_id", F.expr(f"(depth - 1) DIV {storey_height} AS storey")
    ).agg(
        F.expr(
            "sort_array(collect_list(struct(depth, array(a, b) AS hash, tokens))) AS turns"
        ),
        F.bit_xor("a").alias("a"),
        F.bit_xor("b").alias("b"),
        F.bool_and("goes_on").alias("goes_on"),
    )
    segments = checkpoints.table(segments)
    if conversations is not None:
        conv_ids = (
            conversations.select(F.col("conv_id").cast("long")).dropna().distinct()
        )
        empty_conversations = conv_ids.join(
            segments.where("storey = 0"), "conv_id", "left_anti"
        )
        segments = segments.union(
            empty_conversations.selectExpr("conv_id", "0", "array()", "0", "0", "false")
        )
    anchor_aggs = {"anchor_a": F.bit_xor("a"), "anchor_b": F.bit_xor("b")}
    paths = _with_cross_tier_totals(segments, F.asc("storey"), anchor_aggs).selectExpr(
        "conv_id",
        "storey",
        "goes_on",
        "concat(array(anchor_a, anchor_b), flatten(turns.hash)) AS path",
        "concat(array(0L), turns.tokens) AS tokens",
        "IF(goes_on, NULL, struct(anchor_a ^ a AS a, anchor_b ^ b AS b)) AS ends_at",
    )
    return checkpoints.table(paths)


def _with_cross_tier_totals(
    paths: DataFrame, order_by: Column, aggs: dict[str, Column]
) -> DataFrame:
    """Add running aggregates over each conversation's preceding tiers, ordered by `order_by`.

    The window processes only the few numeric columns being aggregated, with one row per tier.
    """
    window = Window.partitionBy("conv_id").orderBy(order_by)
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    running_totals = paths.where("storey > 0 OR goes_on").select(
        "conv_id",
        "storey",
        *[agg.over(window).alias(name) for name, agg in aggs.items()],
    )
    return paths.join(running_totals, ["conv_id", "storey"], "left").fillna(
        0, list(aggs)
    )


def _sort_paths(paths: DataFrame, checkpoints: CheckpointStore) -> DataFrame:
    """Add each path's sort position (`place`) and its common prefix length with each neighbour.

    Among equal paths, those that terminate sort first, by id, so only the last can mark a leaf.
    """

    def common_prefix_length(neighbour: str) -> Column:
        matches = F.zip_with(
            "path", f"{neighbour}.path", lambda left, right: left.eqNullSafe(right)
        )
        first_mismatch = F.array_position(F.array_append(matches, False), False)
        return F.zeroifnull(F.floor((first_mismatch - 1) / 2))

    return (
        with_group_sequence(
            paths, "storey", ["path", "goes_on", "conv_id"], [], checkpoints
        )
        .withColumn("common_before", common_prefix_length("previous"))
        .withColumn("common_after", common_prefix_length("next"))
        .selectExpr(
            "* EXCEPT (seq, previous, next)",
            "seq - 1 AS place",
            "aggregate(slice(tokens, 1, common_before), 0L, (sum, n) -> sum + n) AS common_tokens",
            "common_after < size(tokens) AND NOT goes_on AS is_leaf",
        )
    )


def _aggregate_nodes(block_nodes: DataFrame, checkpoints: CheckpointStore) -> DataFrame:
    """Merge per-block results into one row per node.

    Anchor rows contribute only their child count, since the previous tier supplies all other values.
    """

    def mask_anchor_values(name: str) -> Column:
        return (
            F.col(name)
            if name == "n_children"
            else F.when(~F.col("is_anchor"), F.col(name))
        )

    columns = [
        name for name in block_nodes.columns if name not in ("is_anchor", "is_partial")
    ]
    agg_funcs = {**dict.fromkeys(COUNT_COLUMNS, F.sum), "last_place": F.max}
    merged = block_nodes.where("is_partial").groupBy("node_id")
    merged = merged.agg(
        *[
            agg_funcs.get(name, F.min)(mask_anchor_values(name)).alias(name)
            for name in columns[1:]
        ]
    )
    merged = checkpoints.table(merged)

    nodes = block_nodes.where("NOT is_partial").select(columns).union(merged)
    parents = merged.selectExpr("node_id AS parent_id", "conv_id AS parent_conv_id")
    unresolved = nodes.where("parent_is_partial").drop("parent_conv_id")
    resolved = lookup_join(unresolved, parents, "parent_id", how="inner")
    return (
        nodes.where("NOT parent_is_partial")
        .unionByName(resolved)
        .drop("parent_is_partial")
    )


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_chunks(chunks: Iterator[tuple[int, int, bytes]]) -> str:
        hasher = hashlib.sha256(next(chunks)[2])
        for _, _, ids in chunks:
            hasher.update(b"," + ids)
        return hasher.hexdigest()

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    digests = (
        (node_id, hash_chunks(chunks))
        for node_id, chunks in groupby(rows, lambda row: row[:2])
    )
    for digest_batch in batched(digests, 10_000):
        yield pa.record_batch(
            list(map(list, zip(*digest_batch))), schema=_DIGESTS_SCHEMA
        )
