"""Byte-level BPE encoding and decoding using a token rank file.

Each task splits a few megabytes of text at a time into pieces with `pretokenizer` and merges the
pieces that are not cached. Each token's starting byte offset is recorded, so any span of a text can
later be decoded from its own tokens. Rows are processed independently, without a shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprelay.llm.batches import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    with_arrow_columns,
)
from shoprelay.llm.frames import text_or_empty
from shoprelay.llm.pretokenizer import Pretokenizer, pretokenizer
from shoprelay.llm.rank_merging import MergeCache, Vocabulary, read_ranks

_ENCODED_SCHEMA = pa.schema(
    {"token_ids": pa.list_(pa.int32()), "token_offsets": pa.list_(pa.int32())}
)
_DECODED_SCHEMA = pa.schema({"decoded": pa.binary()})
_ROUND_TRIP_SCHEMA = pa.schema({"packed_ids": pa.binary(), "decoded": pa.binary()})


def get_default_rank_file() -> str:
    """Return the path of the multilingual 50k rank file in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode(df: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """Tokenize each text, adding `token_ids` and their starting byte offsets as `token_offsets`.

    No special tokens are used. Null text is treated as empty and yields no tokens, and invalid
    UTF-8 is treated as the replacement character. Texts are never truncated, and memory use is
    proportional to text length. Duplicate rows get identical results. Other columns pass through
    unless they share a name with an output column. Empty input produces empty output.
    """

    def encode_with_offsets(codec: Codec, texts: pa.StringArray) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.offsets(ids)]

    return _apply_codec(
        df, text_or_empty(text_col), rank_file, _ENCODED_SCHEMA, encode_with_offsets
    )


def decode(df: DataFrame, rank_file: str, ids_col: str = "token_ids") -> DataFrame:
    """Decode each row's token ids to bytes, adding a `decoded` column.

    A null list is treated as empty, and null or unknown ids are skipped. Other columns are handled
    as in `encode`.
    """
    return _decode_ids(df, F.col(ids_col), rank_file)


def decode_span(
    encoded_df: DataFrame, rank_file: str, start: Column, end: Column
) -> DataFrame:
    """Add `decoded` to the output of `encode`, using only the tokens that start within a span.

    The span is the half-open byte range [start, end), so adjacent spans decode to adjacent bytes.
    """

    def count_tokens_before(offset: Column) -> Column:
        return F.array_size(
            F.filter("token_offsets", lambda token_offset: token_offset < offset)
        )

    n_skipped = count_tokens_before(start)
    n_tokens = F.greatest(count_tokens_before(end) - n_skipped, F.lit(0))
    return _decode_ids(
        encoded_df, F.slice("token_ids", n_skipped + 1, n_tokens), rank_file
    )


def round_trip(df: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """Encode and decode in a single pass, packing the ids for training data loaders.

    `packed_ids` stores each id as a little-endian unsigned 32-bit integer.
    """

    def encode_and_decode(codec: Codec, texts: pa.StringArray) -> list[pa.Array]:
        ids = codec.encode(texts)
        packed = to_binary_array(
            ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()[:-1]
        )
        return [packed, codec.decode(ids)]

    return _apply_codec(
        df, text_or_empty(text_col), rank_file, _ROUND_TRIP_SCHEMA, encode_and_decode
    )


class Codec:
    """BPE encoder and decoder for Arrow arrays."""

    def __init__(self, vocabulary: Vocabulary, splitter: Pretokenizer):
        self._splitter = splitter
        self._cache = MergeCache(vocabulary)
        # The last entry is an empty sentinel for null and out-of-range ids.
        self._tokens = pa.concat_arrays(
            [vocabulary.tokens.fill_null(b""), pa.array([b""])]
        )
        self._lengths = pc.binary_length(self._tokens).to_numpy()

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each text."""
        pieces = self._splitter.split(texts)
        ids = self._cache.merge(pieces.slices)
        return pa.ListArray.from_arrays(ids.offsets.take(pieces.firsts), ids.values)

    def offsets(self, id_lists: pa.ListArray) -> pa.ListArray:
        """Return each token's starting byte offset within its text, given the output of `encode`."""
        sizes = id_lists.value_lengths().to_numpy()
        starts = sizes_to_offsets(self._lengths[id_lists.flatten().to_numpy()])
        relative_starts = starts[:-1] - np.repeat(
            starts[sizes_to_offsets(sizes)[:-1]], sizes
        )
        return to_list_array(relative_starts.astype(np.int32), sizes)

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy().astype(np.uint32)
        tokens = self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        return pc.binary_join(
            to_list_array(tokens, id_lists.value_lengths().to_numpy()), b""
        )


def _decode_ids(df: DataFrame, ids: Column, rank_file: str) -> DataFrame:
    id_lists = F.coalesce(ids.try_cast("array<int>"), F.array())
    return _apply_codec(
        df,
        id_lists,
        rank_file,
        _DECODED_SCHEMA,
        lambda codec, values: [codec.decode(values)],
    )


def _apply_codec(
    df: DataFrame,
    column: Column,
    rank_file: str,
    schema: pa.Schema,
    codec_fn: Callable[[Codec, pa.Array], Sequence[pa.Array]],
) -> DataFrame:
    # Workers reuse broadcast values across tasks, so the merge cache is reused too.
    codec = Codec(Vocabulary(read_ranks(rank_file)), pretokenizer())
    broadcast_codec = df.sparkSession.sparkContext.broadcast(codec)
    return with_arrow_columns(
        df, [column], lambda values: codec_fn(broadcast_codec.value, values), schema
    )
