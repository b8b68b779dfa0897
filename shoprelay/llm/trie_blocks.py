"""Build the trie nodes for one block of sorted paths from its longest common prefix (LCP) array.

The paths that share a prefix of length n form a contiguous interval in which every LCP is at least
n. Both ends of each interval are found by an independent binary search over a sparse table, so no
stack is needed and all prefixes are processed in one vectorized pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shoprelay.llm.batches import sizes_to_offsets
from shoprelay.llm.range_minimum import RangeMinimum

NODE_ID_TYPE = pa.struct({"a": pa.int64(), "b": pa.int64()})
COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
BLOCK_NODE_SCHEMA = pa.schema(
    {
        "node_id": NODE_ID_TYPE,
        "parent_id": NODE_ID_TYPE,
        **dict.fromkeys(
            ("conv_id", "depth", "parent_conv_id", *COUNT_COLUMNS), pa.int64()
        ),
        **dict.fromkeys(("storey", "first_place", "last_place"), pa.int64()),
        **dict.fromkeys(("is_anchor", "is_partial", "parent_is_partial"), pa.bool_()),
    }
)


def build_block_nodes(block: pa.Table, tier_height: int) -> pa.Table:
    """Return one row per distinct path prefix, with counts aggregated within the block.

    A path is an anchor followed by its turns, each encoded as two integers. `is_partial` marks
    nodes that may also have rows in other blocks. `is_anchor` marks nodes that only duplicate a
    node from the previous depth tier (`storey`).
    """
    block = block.sort_by("place")
    tokens = block["tokens"].combine_chunks()
    tier = block["storey"][0].as_py()
    offsets = sizes_to_offsets(tokens.value_lengths().to_numpy())
    # Entry j is the LCP of path j and its predecessor, which may be in another block.
    lcp = np.append(
        block["common_before"].to_numpy(), block["common_after"][-1].as_py()
    )

    # Each path emits a node for every prefix not seen in an earlier path of the block.
    seen_lengths = np.append(0, lcp[1:-1])
    node_offsets = sizes_to_offsets(np.diff(offsets) - seen_lengths)
    path_indices = np.repeat(np.arange(len(block)), np.diff(node_offsets))
    lengths = (
        np.arange(len(path_indices))
        - node_offsets[path_indices]
        + seen_lengths[path_indices]
        + 1
    )

    lcp_rmq = RangeMinimum(lcp)
    lefts = lcp_rmq.run_starts(path_indices + 1, lengths)
    rights = lcp_rmq.run_ends(path_indices + 1, lengths)
    starts = np.maximum(lefts - 1, 0)
    ends = np.minimum(rights, len(block))
    has_parent = lengths > 1
    parent_lengths = np.maximum(lengths - 1, 1)
    parent_paths = np.maximum(
        lcp_rmq.run_starts(path_indices + 1, parent_lengths) - 1, 0
    )
    parents = (
        node_offsets[parent_paths] + parent_lengths - seen_lengths[parent_paths] - 1
    )

    def range_sum(column: str, range_starts: np.ndarray) -> np.ndarray:
        prefix_sums = sizes_to_offsets(block[column].to_numpy())
        return prefix_sums[ends] - prefix_sums[range_starts]

    # Each path after the first saves the tokens it shares with its predecessor, from this turn on.
    cumulative_tokens = sizes_to_offsets(tokens.flatten().to_numpy())
    ancestor_tokens = (
        cumulative_tokens[offsets[path_indices] + lengths - 1]
        - cumulative_tokens[offsets[path_indices]]
    )
    saved_tokens = (
        range_sum("common_tokens", lefts)
        - (ends - lefts) * ancestor_tokens
        + range_sum("saved_below", starts)
    )

    symbols = block["path"].combine_chunks().flatten().to_numpy().reshape(-1, 2)
    prefix_xor = np.bitwise_xor.accumulate(np.vstack([[0, 0], symbols]))
    node_ids = (
        prefix_xor[offsets[path_indices] + lengths] ^ prefix_xor[offsets[path_indices]]
    )
    min_conv_ids = RangeMinimum(block["conv_id"].to_numpy()).between(starts, ends)
    is_partial = (
        (lefts == 0) | (rights > len(block)) | ~has_parent | (lengths > tier_height)
    )
    sort_positions = block["place"].to_numpy()
    columns = {
        "node_id": _to_node_id_array(node_ids),
        "parent_id": _to_node_id_array(node_ids[parents], pa.array(~has_parent)),
        "conv_id": min_conv_ids,
        "depth": tier * tier_height + lengths - 1,
        "parent_conv_id": pa.array(min_conv_ids[parents], mask=~has_parent),
        "n_convs": ends - starts,
        "n_children": np.bincount(
            parents[has_parent & (lefts > 0)], minlength=len(path_indices)
        ),
        "n_leaves": range_sum("is_leaf", starts) + range_sum("leaves_below", starts),
        "saved_tokens": saved_tokens,
        "storey": np.full(len(path_indices), tier),
        "first_place": sort_positions[starts],
        "last_place": sort_positions[ends - 1],
        "is_anchor": ~has_parent & (tier > 0),
        "is_partial": is_partial,
        "parent_is_partial": has_parent & is_partial[parents],
    }
    return pa.table(columns, schema=BLOCK_NODE_SCHEMA)


def _to_node_id_array(
    ids: np.ndarray, is_null: pa.BooleanArray | None = None
) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        list(ids.T), fields=list(NODE_ID_TYPE), mask=is_null
    )
