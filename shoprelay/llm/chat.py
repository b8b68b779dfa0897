"""Minimum-cost repair of role order in conversations, and rendering them for training.

No task holds more than one block of a conversation. Long conversations are still repaired
globally: each block is reduced to a cost matrix, the matrices are combined by tree aggregation,
and the optimal state at each block boundary is propagated back down the tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprelay.llm.batches import with_arrow_columns
from shoprelay.llm.frames import CheckpointStore, text_or_empty
from shoprelay.llm.turn_grammar import (
    END,
    TurnGrammar,
    min_plus_product,
    find_min_cost_path,
)
from shoprelay.operators.joins import lookup_join
from shoprelay.operators.sequence import with_group_sequence

# A role and the texts of its merged turns.
Message = tuple[str, list[str]]

_COSTS_SCHEMA = pa.schema({"costs": pa.binary()})
_PATH_SCHEMA = pa.schema({"path": pa.list_(pa.int32())})
_RENDERED_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "roles": pa.list_(pa.string()),
        "trained_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "n_turns": pa.int64(),
        "n_merged": pa.int64(),
        "n_relabelled": pa.int64(),
        "n_inserted": pa.int64(),
        "cost": pa.int64(),
        "n_padded_before": pa.int64(),
        "n_padded_after": pa.int64(),
        "continues_message": pa.bool_(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """The prefix and suffix of each message, and the separator between merged turns.

    Any `markers` found in a turn's text are escaped with a space to prevent special token injection.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    markers: Sequence[str] = ("<|im_start|>", "<|im_end|>")
    trained_role: str = "assistant"


def format_chats(
    turns_df: DataFrame,
    grammar: TurnGrammar = TurnGrammar(),
    template: ChatTemplate = ChatTemplate(),
    block_size: int = 512,
) -> DataFrame:
    """Repair and render conversations given as (`conv_id`, `turn`, `role`, `text`) rows.

    Returns one row per `conv_id` and `part`, the zero-based index among `n_parts` blocks of
    `block_size` turns. Each row has the rendered `text`, the `roles` of its messages, the trained
    role's character offsets as `trained_spans`, and repair counts and `cost`. No turn is dropped.

    Repairs are computed over the whole conversation, and each part is also valid on its own. To
    ensure this, a part may be padded with `n_padded_before` and `n_padded_after` empty messages,
    which do not count as repairs. `continues_message` is true if the part's first turn is merged
    with the last turn of the previous part.

    Turns are sorted by `turn` (nulls last), then by the grammar's role order and a hash of the
    text. Role matching ignores case and surrounding spaces; a null or unknown role is inferred and
    counts as relabelled. Null text is treated as empty, exact duplicate rows are deduplicated, and
    null ids form one conversation. Other columns are ignored, and empty input gives empty output.
    """
    if block_size < 2:
        raise ValueError("block_size must be at least 2")
    checkpoints = CheckpointStore(turns_df.sparkSession)
    end_state = len(grammar.states) - 1
    turns_df = _normalise_turns(turns_df, grammar)
    sort_keys = [name for name in turns_df.columns if name not in ("conv", "text")]
    sorted_turns = F.sort_array(F.collect_set(F.struct(*sort_keys, "text"))).alias(
        "turns"
    )

    long_convs_df = checkpoints.table(
        turns_df.groupBy("conv").count().filter(F.col("count") > block_size)
    )
    max_turns = long_convs_df.agg(F.max("count")).first()[0]
    short_turns_df = (
        lookup_join(turns_df, long_convs_df, "conv", how="left_anti")
        if max_turns
        else turns_df
    )
    single_block_cols = {
        "part": F.lit(0),
        "is_last": F.lit(True),
        "first": F.lit(0),
        "last": F.lit(end_state),
    }
    blocks_df = (
        short_turns_df.groupBy("conv")
        .agg(sorted_turns)
        .withColumns(single_block_cols | {"n_parts": F.lit(1)})
    )
    if max_turns:
        long_turns_df = lookup_join(
            turns_df, long_convs_df, "conv", how="left_semi"
        ).distinct()
        long_blocks_df = checkpoints.table(
            with_group_sequence(long_turns_df, "conv", sort_keys, [], checkpoints)
            .groupBy("conv", F.expr(f"(seq - 1) DIV {block_size}").alias("part"))
            .agg(sorted_turns, F.bool_or(F.isnull("next")).alias("is_last"))
        )
        inputs = [F.col("turns.state"), F.col("is_last")]
        costs_df = with_arrow_columns(
            long_blocks_df,
            inputs,
            partial(_compute_block_costs, grammar=grammar),
            _COSTS_SCHEMA,
        )
        boundaries_df = _find_boundary_states(
            costs_df, -(-max_turns // block_size), block_size, end_state, checkpoints
        )
        part_counts_df = long_blocks_df.filter("is_last").selectExpr(
            "conv", "part + 1 AS n_parts"
        )
        boundaries_df = lookup_join(boundaries_df, part_counts_df, "conv", how="inner")
        blocks_df = blocks_df.unionByName(
            long_blocks_df.join(boundaries_df, ["conv", "part"])
        )

    inputs = [
        F.col(name)
        for name in ("turns.state", "turns.text", "is_last", "first", "last")
    ]
    render = partial(_render_batch, grammar=grammar, template=template)
    return with_arrow_columns(blocks_df, inputs, render, _RENDERED_SCHEMA).selectExpr(
        "conv.conv_id", "BIGINT(part)", "BIGINT(n_parts)", *_RENDERED_SCHEMA.names
    )


def _normalise_turns(turns_df: DataFrame, grammar: TurnGrammar) -> DataFrame:
    """Select `conv`, the turn sort keys (including the input role's `state`), and `text`."""
    role_to_state = {role: grammar.states.index(role) for role in grammar.states[1:-1]}
    role_to_state |= {
        alias: role_to_state[role]
        for alias, role in grammar.aliases.items()
        if role in role_to_state
    }
    state_lookup = F.map_from_arrays(
        F.lit(list(role_to_state)), F.lit(list(role_to_state.values()))
    )
    return turns_df.select(
        F.struct("conv_id").alias("conv"),
        F.isnull("turn").alias("is_unnumbered"),
        "turn",
        F.zeroifnull(F.try_element_at(state_lookup, F.lower(F.trim("role")))).alias(
            "state"
        ),
        F.xxhash64(text_or_empty("text")).alias("tiebreak"),
        text_or_empty("text").alias("text"),
    )


def _find_boundary_states(
    costs_df: DataFrame,
    max_parts: int,
    fanout: int,
    end_state: int,
    checkpoints: CheckpointStore,
) -> DataFrame:
    """Find the `first` and `last` state on the min-cost path for each (`conv`, `part`, `costs`)."""
    groups_df = checkpoints.table(
        costs_df.groupBy("conv", F.expr(f"part DIV {fanout}").alias("group"))
        .agg(
            F.sort_array(F.collect_list(F.struct("part", "costs")))["costs"].alias(
                "children"
            )
        )
        .withColumnRenamed("group", "part")
    )

    def decode_matrices(children: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(children)).reshape(
            -1, end_state + 1, end_state + 1
        )

    def combine_costs(child_costs: pa.ListArray) -> list[list[bytes]]:
        return [
            [
                min_plus_product(decode_matrices(children)).tobytes()
                for children in child_costs.to_pylist()
            ]
        ]

    def find_paths(*columns: pa.Array) -> list[list[list[int]]]:
        rows = zip(*(column.to_pylist() for column in columns))
        return [
            [
                find_min_cost_path(decode_matrices(children), first, last)
                for children, first, last in rows
            ]
        ]

    if max_parts <= fanout:
        groups_df = groups_df.withColumns({"first": F.lit(0), "last": F.lit(end_state)})
    else:
        parent_costs_df = with_arrow_columns(
            groups_df, [F.col("children")], combine_costs, _COSTS_SCHEMA
        )
        boundaries_df = _find_boundary_states(
            parent_costs_df, -(-max_parts // fanout), fanout, end_state, checkpoints
        )
        groups_df = groups_df.join(boundaries_df, ["conv", "part"])
    paths_df = with_arrow_columns(
        groups_df,
        list(map(F.col, ("children", "first", "last"))),
        find_paths,
        _PATH_SCHEMA,
    )
    return paths_df.select(
        "*", F.posexplode("children").alias("i", "child")
    ).selectExpr(
        "conv",
        f"part * {fanout} + i AS part",
        "path[i] AS first",
        "path[i + 1] AS last",
    )


def _get_cost_matrices(
    input_states: list[int], is_last: bool, grammar: TurnGrammar
) -> np.ndarray:
    return grammar.matrices[[*input_states, -1] if is_last else input_states]


def _compute_block_costs(
    states: pa.ListArray, is_last: pa.BooleanArray, grammar: TurnGrammar
) -> list[list]:
    blocks = zip(states.to_pylist(), is_last.to_pylist())
    return [
        [
            min_plus_product(_get_cost_matrices(*block, grammar)).tobytes()
            for block in blocks
        ]
    ]


def _render_batch(
    *columns: pa.Array, grammar: TurnGrammar, template: ChatTemplate
) -> list[list]:
    blocks = zip(*(column.to_pylist() for column in columns))
    rows = [_render_block(*block, grammar, template) for block in blocks]
    return [[row[name] for row in rows] for name in _RENDERED_SCHEMA.names]


def _render_block(
    input_states: list[int],
    texts: list[str],
    is_last: bool,
    first_state: int,
    last_state: int,
    grammar: TurnGrammar,
    template: ChatTemplate,
) -> dict:
    matrices = _get_cost_matrices(input_states, is_last, grammar)
    path = find_min_cost_path(matrices, first_state, last_state)
    insertions = [grammar.moves[transition][1] for transition in pairwise(path)]
    continues_message = insertions[0] is None
    messages: list[Message] = (
        [(grammar.states[first_state], [])] if continues_message else []
    )
    for inserted_roles, next_state, text in zip(insertions, path[1:], [*texts, ""]):
        if inserted_roles is None:
            messages[-1][1].append(text)
        else:
            messages += [
                *((role, []) for role in inserted_roles),
                (grammar.states[next_state], [text]),
            ]
    messages = [message for message in messages if message[0] != END]

    opening_state, closing_state = (
        grammar.states.index(messages[i][0]) for i in (0, -1)
    )
    padding_before, padding_after = (
        [(role, []) for role in grammar.moves[transition][1]]
        for transition in ((0, opening_state), (closing_state, len(grammar.states) - 1))
    )
    n_merged = insertions.count(None)
    return {
        **_apply_template([*padding_before, *messages, *padding_after], template),
        "n_turns": len(texts),
        "n_merged": n_merged,
        "n_relabelled": sum(a != b for a, b in zip(input_states, path[1:])),
        "n_inserted": len(messages) - continues_message + n_merged - len(texts),
        "cost": int(matrices[range(len(matrices)), path[:-1], path[1:]].sum()),
        "n_padded_before": len(padding_before),
        "n_padded_after": len(padding_after),
        "continues_message": continues_message,
    }


def _apply_template(messages: Sequence[Message], template: ChatTemplate) -> dict:
    rendered, spans = "", []
    for role, texts in messages:
        rendered += template.opening.format(role=role)
        for i, text in enumerate(texts):
            for marker in template.markers:
                text = text.replace(marker, f"{marker[0]} {marker[1:]}")
            rendered += template.joiner if i and text else ""
            if text and role == template.trained_role:
                spans.append((len(rendered), len(rendered) + len(text)))
            rendered += text
        rendered += template.closing
    return {
        "text": rendered,
        "roles": [role for role, _ in messages],
        "trained_spans": spans,
    }
