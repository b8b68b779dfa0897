"""Vectorized rank-based BPE merging for batches of pieces, with a result cache.

A rank file lists tokens rather than merge rules. Two adjacent tokens can be merged if their
concatenated bytes form a token. The lowest-ranked merge is applied first, with ties going to the
leftmost pair. A token's id is its rank.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from shoprelay.llm.batches import to_list_array, sizes_to_offsets

_NO_TOKEN = np.iinfo(np.int32).max
# Pieces up to this many bytes use the vectorized merge, which is quadratic in piece length.
_SHORT_PIECE_LIMIT = 96


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Read token ranks from a file with one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(rank_file).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Vocabulary:
    """BPE tokens indexed by rank, with a lookup from token pairs to their merged token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        if len(tokens_by_rank) < len(ranks) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                "each token needs a rank of its own, and each byte must be a token"
            )
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pairs = {
            ranks[token[:split_at]] << 32 | ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        self._pair_index = pd.Index(list(self._pairs), dtype=np.int64)
        self._pair_ranks = np.array([*self._pairs.values(), _NO_TOKEN])

    def merge(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each piece. A piece that is already a token is not split."""
        exact_ids = pc.index_in(pieces, self.tokens).fill_null(-1).to_numpy()
        is_long = pc.binary_length(pieces).to_numpy() > _SHORT_PIECE_LIMIT
        short_indices = np.flatnonzero((exact_ids < 0) & ~is_long)
        results = [(exact_ids[exact_ids >= 0], np.flatnonzero(exact_ids >= 0))]
        results += self._merge_in_step(pieces.take(short_indices), short_indices)
        for piece_index in np.flatnonzero((exact_ids < 0) & is_long):
            ids = self._merge_by_heap(pieces[piece_index].as_py())
            results.append((ids, np.full(len(ids), piece_index)))
        ids, piece_indices = map(np.concatenate, zip(*results))
        ordered_ids = ids[np.argsort(piece_indices, kind="stable")].astype(np.int32)
        return to_list_array(
            ordered_ids, np.bincount(piece_indices, minlength=len(pieces))
        )

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[self._pair_index.get_indexer(left << 32 | right)]

    def _merge_in_step(
        self, pieces: pa.BinaryArray, piece_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply one merge per piece per iteration, yielding finished ids and their piece indices."""
        sizes = pc.binary_length(pieces).to_numpy()
        ids = self._byte_ids[np.frombuffer(b"".join(pieces.to_numpy(False)), np.uint8)]
        ranks = self._joined(ids, np.roll(ids, -1))
        ranks[sizes_to_offsets(sizes)[1:] - 1] = _NO_TOKEN
        while len(sizes):
            offsets = sizes_to_offsets(sizes)
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            can_merge = best >> 32 != _NO_TOKEN
            is_active = np.repeat(can_merge, sizes)
            yield ids[~is_active], np.repeat(
                piece_indices[~can_merge], sizes[~can_merge]
            )

            pos = best[can_merge] & 0xFFFFFFFF
            ids[pos], ranks[pos], is_active[pos + 1] = ranks[pos], _NO_TOKEN, False
            with_next = pos[pos + 2 < offsets[1:][can_merge]]
            with_prev = pos[pos > offsets[:-1][can_merge]]
            ranks[with_next] = self._joined(ids[with_next], ids[with_next + 2])
            ranks[with_prev - 1] = self._joined(ids[with_prev - 1], ids[with_prev])
            ids, ranks = ids[is_active], ranks[is_active]
            sizes = sizes[can_merge] - 1
            piece_indices = piece_indices[can_merge]

    def _merge_by_heap(self, piece: bytes) -> np.ndarray:
        """Merge one piece using a min-heap of candidates, with tokens keyed by start offset."""
        ids = dict(enumerate(self._byte_ids[np.frombuffer(piece, np.uint8)].tolist()))
        end_of = list(range(1, len(piece) + 1))
        start_of = list(range(-1, len(piece)))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start in ids and (middle := end_of[start]) in ids:
                if (
                    rank := self._pairs.get(ids[start] << 32 | ids[middle])
                ) is not None:
                    heapq.heappush(heap, (rank, start, end_of[middle]))

        for start in ids:
            push_candidate(start)
        while heap:
            rank, start, end = heapq.heappop(heap)
            if (
                start in ids
                and (middle := end_of[start]) in ids
                and end_of[middle] == end
            ):
                del ids[middle]
                ids[start], end_of[start], start_of[end] = rank, end, start
                push_candidate(start_of[start])
                push_candidate(start)
        return np.array(list(ids.values()))


class MergeCache:
    """Per-worker LFU cache of token ids for up to `max_pieces` short pieces."""

    def __init__(self, vocabulary: Vocabulary, max_pieces: int = 1 << 18):
        self._vocabulary = vocabulary
        self._max_pieces = max_pieces
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.empty(0, np.int64)

    def __len__(self) -> int:
        return len(self._pieces)

    def merge(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each piece, merging only the distinct cache misses."""
        n_cached = len(self)
        # Dictionary indices follow first appearance, so cached pieces keep their indices.
        encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        dictionary = encoded.dictionary
        indices = encoded.indices[n_cached:]
        ids = pa.concat_arrays(
            [self._ids, self._vocabulary.merge(dictionary[n_cached:])]
        )

        use_counts = np.bincount(indices.to_numpy(), minlength=len(dictionary))
        use_counts[:n_cached] += self._uses
        to_cache = np.flatnonzero(
            pc.binary_length(dictionary).to_numpy() <= _SHORT_PIECE_LIMIT
        )
        if len(to_cache) > self._max_pieces:
            to_cache = to_cache[
                np.argpartition(-use_counts[to_cache], self._max_pieces)[
                    : self._max_pieces
                ]
            ]
        self._pieces, self._ids, self._uses = (
            dictionary.take(to_cache),
            ids.take(to_cache),
            use_counts[to_cache],
        )
        return ids.take(indices)
