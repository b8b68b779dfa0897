"""Vectorised byte-pair encoding using speculative greedy matching and verification.

A token sequence is the encoding of its bytes if and only if each adjacent pair is the encoding of
its own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). So the greedy
longest match can be verified pair by pair, and only the words that fail need full BPE merging.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping, Sequence

import numpy as np

from shoprelay.llm.batches import sizes_to_offsets

# Parallel arrays: token ids, and the index of the word that each token belongs to.
Tokens = tuple[np.ndarray, np.ndarray]

_NO_MERGE = np.iinfo(np.int32).max
# Words up to this many bytes use the vectorised merge, which is quadratic in word length.
_SHORT_WORD_LIMIT = 48


class _PairHashTable:
    """A linear-probing hash table from integer pairs to integers, with vectorised lookups."""

    def __init__(self, entries: Mapping[tuple[int, int], int]):
        keys = np.array([left << 32 | right for left, right in entries], np.int64)
        self._bits = len(keys).bit_length() + 2
        self._keys = np.full(2**self._bits + len(keys), -1)
        self._values = np.full(len(self._keys), _NO_MERGE)
        for slot, key, value in zip(self._home(keys).tolist(), keys, entries.values()):
            while self._keys[slot] >= 0:
                slot += 1
            self._keys[slot], self._values[slot] = key, value

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the value of each pair, or `_NO_MERGE` for a missing pair."""
        keys = (left << 32 | right).ravel()
        slots = self._home(keys)
        slot_keys = self._keys[slots]
        probing = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(probing):
            slots[probing] += 1
            slot_keys = self._keys[slots[probing]]
            probing = probing[(slot_keys != keys[probing]) & (slot_keys >= 0)]
        return self._values[slots].reshape(left.shape)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys * 0x2545F4914F6CDD1D >> 64 - self._bits) + 2 ** (self._bits - 1)


class MergeTable:
    """A BPE vocabulary, which must include all 256 bytes, and its merges in rank order."""

    def __init__(self, ids: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]):
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)])
        merge_rules = [
            (ids[left], ids[right], ids[left + right]) for left, right in merges
        ]
        self._rank_of = {
            (left, right): rank for rank, (left, right, _) in enumerate(merge_rules)
        }
        self._ranks = _PairHashTable(self._rank_of)

        left_ids, right_ids, merged_ids = (
            np.array(merge_rules, np.int64).reshape(-1, 3).T
        )
        ranks = np.arange(len(merged_ids))
        self._joined = merged_ids
        # Per token: the rank of the merge that produces it and its two children, or -1 for a byte.
        self._made, self._left, self._right = np.full((3, max(ids.values()) + 1), -1)
        self._made[merged_ids], self._left[merged_ids], self._right[merged_ids] = (
            ranks,
            left_ids,
            right_ids,
        )
        max_child_ranks = np.maximum(self._made[left_ids], self._made[right_ids])
        if (self._made[merged_ids] != ranks).any() or (max_child_ranks >= ranks).any():
            raise ValueError(
                "each token must come from one merge, after those of its parts"
            )

        # Some tokens are unreachable by merging, even from their own bytes. Never propose those.
        reachable = set(self._byte_ids.tolist())
        for (left, right, token), is_compatible in zip(
            merge_rules, self.compatible(left_ids, right_ids, ranks)
        ):
            if is_compatible and left in reachable and right in reachable:
                reachable.add(token)
        # The first 256 nodes of the trie are the single bytes.
        prefixes = {text[:n] for text in ids for n in range(2, len(text) + 1)}
        nodes = {
            text: n
            for n, text in enumerate([*(bytes([b]) for b in range(256)), *prefixes])
        }
        self._edges = _PairHashTable(
            {(nodes[text[:-1]], text[-1]): nodes[text] for text in prefixes}
        )
        self._token_at = np.array(
            [ids[text] if ids.get(text) in reachable else -1 for text in nodes]
        )

    def encode(self, words: Sequence[bytes]) -> Tokens:
        """Return the tokens of all words, in order."""
        tokens, word_indices = self.propose(words)
        pair_starts = np.flatnonzero(word_indices[1:] == word_indices[:-1])
        has_failed = np.zeros(len(words), bool)
        has_failed[
            word_indices[
                pair_starts[
                    ~self.compatible(tokens[pair_starts], tokens[pair_starts + 1])
                ]
            ]
        ] = True
        failed = np.flatnonzero(has_failed)
        is_valid = ~has_failed[word_indices]
        merged, merged_indices = self.merge([words[i] for i in failed.tolist()])
        return _concat_in_order(
            [
                (tokens[is_valid], word_indices[is_valid]),
                (merged, failed[merged_indices]),
            ]
        )

    def propose(self, words: Sequence[bytes]) -> Tokens:
        """Tokenize each word by greedy longest match, from left to right."""
        data, offsets = _flatten_words(words)
        word_indices = np.repeat(np.arange(len(words)), np.diff(offsets))
        word_ends = offsets[1:][word_indices]

        # Traverse the trie from every byte position at once.
        starts = np.arange(len(data))
        nodes = data.astype(np.int64)
        length = 1
        longest_match = self._byte_ids[data]
        match_ends = starts + 1
        while len(starts):
            nodes = self._edges.get(nodes, data.take(starts + length, mode="clip"))
            active = np.flatnonzero(
                (nodes != _NO_MERGE) & (starts + length < word_ends[starts])
            )
            starts = starts[active]
            nodes = nodes[active]
            length = length + 1
            tokens = self._token_at[nodes]
            matched = starts[tokens >= 0]
            longest_match[matched], match_ends[matched] = (
                tokens[tokens >= 0],
                matched + length,
            )

        is_token_start = np.zeros(len(data), bool)
        starts = offsets[:-1]
        while len(starts):
            is_token_start[starts] = True
            starts = match_ends[starts][match_ends[starts] < word_ends[starts]]
        return longest_match[is_token_start], word_indices[is_token_start]

    def compatible(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int = _NO_MERGE
    ) -> np.ndarray:
        """Check, for each token pair, that no merge ranked below `limit` would cross its boundary.

        Merges at the boundary are undone in reverse order. The two tokens that become adjacent must
        not be mergeable before the merge that was just undone. Rank ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            crosses_boundary = self._ranks.get(left, right) < limit
            is_compatible[pending[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.maximum(self._made[left], self._made[right]) >= 0
            )
            pending = pending[active]
            left = left[active]
            right = right[active]
            left_is_later = self._made[left] > self._made[right]
            limit = np.where(left_is_later, self._made[left], self._made[right] + 1)
            left = np.where(left_is_later, self._right[left], left)
            right = np.where(left_is_later, right, self._left[right])
        return is_compatible

    def merge(self, words: Sequence[bytes]) -> Tokens:
        """Run exact BPE: merge the lowest-ranked adjacent pair until no merge applies."""
        parts = list(self._merge_short(words))
        for word_index, word in enumerate(words):
            if len(word) > _SHORT_WORD_LIMIT:
                tokens = self._merge_long(word)
                parts.append((tokens, np.full(len(tokens), word_index)))
        return _concat_in_order(parts)

    def _merge_short(self, words: Sequence[bytes]) -> Iterator[Tokens]:
        """Merge short words together as the rows of a matrix that shrinks by one column per step.

        Each word is added to the matrix when the width equals its length.
        """
        data, offsets = _flatten_words(words)
        sizes = np.diff(offsets)
        tokens = np.empty(0, np.int64)
        word_indices = np.empty(0, np.int64)
        for width in range(_SHORT_WORD_LIMIT, 0, -1):
            new_indices = np.flatnonzero(sizes == width)
            columns = np.arange(width)
            byte_tokens = self._byte_ids[data[offsets[new_indices, None] + columns]]
            tokens = np.vstack([tokens.reshape(-1, width), byte_tokens])
            word_indices = np.concatenate([word_indices, new_indices])
            ranks = self._ranks.get(tokens[:, :-1], tokens[:, 1:])
            min_ranks = ranks.min(axis=1, initial=_NO_MERGE)
            is_done = min_ranks == _NO_MERGE
            yield tokens[is_done].ravel(), np.repeat(word_indices[is_done], width)
            tokens = tokens[~is_done]
            word_indices = word_indices[~is_done]
            if len(tokens):
                merge_pos = ranks[~is_done].argmin(axis=1)
                tokens[np.arange(len(merge_pos)), merge_pos] = self._joined[
                    min_ranks[~is_done]
                ]
                tokens = tokens[columns != merge_pos[:, None] + 1]

    def _merge_long(self, word: bytes) -> np.ndarray:
        tokens = [None, *self._byte_ids[np.frombuffer(word, np.uint8)].tolist(), None]
        prev_pos = list(range(-1, len(word) + 1))
        next_pos = list(range(1, len(word) + 3))
        ranks = map(self._rank_of.get, zip(tokens, tokens[1:]))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank is not None)
        while heap:
            rank, pos = heapq.heappop(heap)
            if self._rank_of.get((tokens[pos], tokens[next_pos[pos]])) != rank:
                continue
            tokens[pos], tokens[next_pos[pos]] = int(self._joined[rank]), None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for pair_start in (prev_pos[pos], pos):
                if (
                    rank := self._rank_of.get(
                        (tokens[pair_start], tokens[next_pos[pair_start]])
                    )
                ) is not None:
                    heapq.heappush(heap, (rank, pair_start))
        return np.array([token for token in tokens if token is not None])


def _flatten_words(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, words), np.int64)
    return np.frombuffer(b"".join(words), np.uint8), sizes_to_offsets(sizes)


def _concat_in_order(parts: Sequence[Tokens]) -> Tokens:
    tokens, word_indices = map(np.concatenate, zip(*parts))
    order = np.argsort(word_indices, kind="stable")
    return tokens[order], word_indices[order]
