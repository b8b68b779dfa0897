"""Count how many of each document's hashes also occur elsewhere in the corpus.

Equal hashes must end up in the same group. They are packed into binary blocks, since one row per
hash would be several times larger, and routed through a butterfly network of shuffles. A group's
address has one digit per shuffle, and each shuffle sets one digit to the matching digit of the
hash. This bounds each group's fan-in and keeps blocks large at any corpus size. To limit skew, a
frequent hash is capped at two occurrences before every shuffle.

A document's hashes are spread over more groups as the corpus grows, and each group computes only a
partial count. These partial counts, at most one per shared hash, are sent back in blocks through a
second butterfly network, keyed by owner and summed at every level. Only the totals become rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprelay.llm.batches import to_binary_array, mix_hash64, slices

# Each group receives the hashes of roughly this many bytes of text.
_TEXT_BYTES_PER_GROUP = 8 << 20
# Maximum number of output blocks per slice or group. At this fan-out, two shuffles cover 128 TB.
_MAX_FAN = 4096
# A group has far fewer counts than hashes, so a lower fan-out is needed to keep blocks large.
_MAX_FAN_BACK = 64

_BLOCKS_SCHEMA = "address long, hashes binary, owners binary, surplus binary"
_COUNTS_SCHEMA = "address long, owners binary, counts binary"

type Hasher = Callable[[pa.StringArray], list[np.ndarray]]


def count_shared_hashes(texts: DataFrame, hasher: Hasher) -> DataFrame:
    """Return `n_shared`, an upper bound on the number of shared hashes, for each `owner` with any.

    `hasher` returns the distinct unsigned 64-bit hashes of each `text`. Hashes are truncated for
    the last shuffle, so collisions can cause an overcount but never an undercount.
    """
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_groups = text_bytes // _TEXT_BYTES_PER_GROUP + 1
    *_, hash_blocks = _ButterflyNetwork.with_groups(n_groups).blocks_by_level(
        texts, hasher
    )
    *_, count_blocks = _ButterflyNetwork.with_groups(
        n_groups, _MAX_FAN_BACK
    ).tallies_by_level(hash_blocks)
    return count_blocks.groupBy("address").applyInArrow(
        _sum_shared_counts, "owner long, n_shared long"
    )


@dataclass(frozen=True)
class _HashOccurrences:
    """`hashes` and their `owners`. `surplus` holds owners of occurrences known to be shared."""

    hashes: np.ndarray
    owners: np.ndarray
    surplus: np.ndarray

    @classmethod
    def unpack(cls, blocks: pa.Table, hash_dtype: str) -> _HashOccurrences:
        hashes = _blocks_to_numpy(blocks["hashes"], hash_dtype)
        return cls(
            hashes, _delta_decode(blocks["owners"]), _blocks_to_numpy(blocks["surplus"])
        )

    def ordered(self) -> _HashOccurrences:
        """Sort by owner and hash, so a retried task emits the same blocks for any input order."""
        order = np.lexsort((self.hashes, self.owners))
        return _HashOccurrences(
            self.hashes[order], self.owners[order], np.sort(self.surplus)
        )

    def reduced(self) -> _HashOccurrences:
        """Keep two occurrences per hash, enough to prove it shared; move the rest to `surplus`."""
        order = np.argsort(self.hashes)
        sorted_hashes = self.hashes[order]
        keep_mask = np.ones(len(order), bool)
        keep_mask[order[2:]] = sorted_hashes[2:] != sorted_hashes[:-2]
        surplus = np.concatenate([self.surplus, self.owners[~keep_mask]])
        return _HashOccurrences(self.hashes[keep_mask], self.owners[keep_mask], surplus)


@dataclass(frozen=True)
class _SharedHashCounter:
    """Distinct `owners` in ascending order, with partial `counts` of their shared hashes."""

    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_hashes(cls, blocks: pa.Table) -> _SharedHashCounter:
        occurrences = _HashOccurrences.unpack(blocks, "<u4")
        _, inverse, counts = np.unique(
            occurrences.hashes, return_inverse=True, return_counts=True
        )
        shared_hash_owners = np.concatenate(
            [occurrences.owners[counts[inverse] > 1], occurrences.surplus]
        )
        return cls(*np.unique(shared_hash_owners, return_counts=True))

    @classmethod
    def of_tallies(cls, blocks: pa.Table) -> _SharedHashCounter:
        owners, inverse = np.unique(
            _delta_decode(blocks["owners"]), return_inverse=True
        )
        counts = np.zeros(len(owners), np.int64)
        np.add.at(counts, inverse, _blocks_to_numpy(blocks["counts"]))
        return cls(owners, counts)


@dataclass(frozen=True)
class _ButterflyNetwork:
    """Multi-level shuffle between groups whose addresses have `n_levels` digits in base `fan`."""

    fan: int
    n_levels: int

    @classmethod
    def with_groups(
        cls, n_groups: int, max_fan_out: int | None = None
    ) -> _ButterflyNetwork:
        max_fan_out = max_fan_out or _MAX_FAN
        n_levels = next(n for n in count(1) if max_fan_out**n >= n_groups)
        return cls(min(math.ceil(n_groups ** (1 / n_levels)), max_fan_out), n_levels)

    def blocks_by_level(self, texts: DataFrame, hasher: Hasher) -> Iterator[DataFrame]:
        """Yield the hash blocks that are the input to each shuffle."""
        blocks = texts.select("owner", "text").mapInArrow(
            partial(self._start, hasher), _BLOCKS_SCHEMA
        )
        yield blocks
        for level in range(1, self.n_levels):
            blocks = blocks.groupBy("address").applyInArrow(
                self._relay(level), _BLOCKS_SCHEMA
            )
            yield blocks

    def tallies_by_level(self, hash_blocks: DataFrame) -> Iterator[DataFrame]:
        """Yield the count blocks that are the input to each shuffle, given the final hash blocks."""
        blocks = hash_blocks
        for level in range(self.n_levels):
            blocks = blocks.groupBy("address").applyInArrow(
                self._send_back(level), _COUNTS_SCHEMA
            )
            yield blocks

    def _start(
        self, hasher: Hasher, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        address = TaskContext.get().partitionId() * self.fan % self.fan**self.n_levels
        for chunk in (chunk for batch in batches for chunk in slices(batch)):
            hash_sets = hasher(chunk["text"])
            owners = np.repeat(chunk["owner"].to_numpy(), list(map(len, hash_sets)))
            yield self._pack(
                _HashOccurrences(np.concatenate(hash_sets), owners, owners[:0]),
                address,
                0,
            )

    def _relay(self, level: int) -> Callable[[pa.Table], pa.Table]:
        def route_hashes(blocks: pa.Table) -> pa.Table:
            occurrences = _HashOccurrences.unpack(blocks, "<u8").ordered()
            return pa.table(
                self._pack(occurrences, blocks["address"][0].as_py(), level)
            )

        return route_hashes

    def _send_back(self, level: int) -> Callable[[pa.Table], pa.Table]:
        def route_counts(blocks: pa.Table) -> pa.Table:
            counter = (
                _SharedHashCounter.of_tallies(blocks)
                if level
                else _SharedHashCounter.of_hashes(blocks)
            )
            # The network that routed the hashes may have a larger address space than this one.
            address = blocks["address"][0].as_py() % self.fan**self.n_levels
            # Mix twice: one round would skew owners differing only in high bits into few groups.
            order, starts = self._deal(
                mix_hash64(mix_hash64(counter.owners.view(np.uint64))), level
            )
            columns = {
                "address": self._targets(address, level),
                "owners": _delta_encode(counter.owners[order], starts),
                "counts": to_binary_array(counter.counts[order], starts),
            }
            return pa.table(columns).filter(np.diff(starts, append=len(order)) > 0)

        return route_counts

    def _pack(
        self, occurrences: _HashOccurrences, address: int, level: int
    ) -> pa.RecordBatch:
        """Pack occurrences into one block per value of this level's digit, dropping empty blocks.

        The surplus is spread evenly over all blocks, so duplicates do not skew any single group.
        """
        occurrences = occurrences.reduced()
        order, starts = self._deal(occurrences.hashes, level)
        surplus_starts = np.arange(self.fan) * len(occurrences.surplus) // self.fan
        hash_dtype = "<u4" if level == self.n_levels - 1 else "<u8"
        blocks = {
            "address": self._targets(address, level),
            "hashes": to_binary_array(
                occurrences.hashes[order].astype(hash_dtype), starts
            ),
            "owners": _delta_encode(occurrences.owners[order], starts),
            "surplus": to_binary_array(occurrences.surplus, surplus_starts),
        }
        has_hashes = np.diff(starts, append=len(order)) > 0
        has_surplus = np.diff(surplus_starts, append=len(occurrences.surplus)) > 0
        return pa.record_batch(blocks).filter(has_hashes | has_surplus)

    def _deal(self, hashes: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Partition hashes by this level's digit; return the stable sort order and start offsets."""
        digits = (hashes >> 32) // self.fan**level % self.fan
        digits = digits.astype(np.min_scalar_type(self.fan))
        order = np.argsort(digits, kind="stable")
        return order, np.searchsorted(
            digits[order], np.arange(self.fan, dtype=digits.dtype)
        )

    def _targets(self, address: int, level: int) -> np.ndarray:
        """Return the destination addresses: `address` with this level's digit set to each value."""
        stride = self.fan**level
        return address + (np.arange(self.fan) - address // stride % self.fan) * stride


def _sum_shared_counts(blocks: pa.Table) -> pa.Table:
    counter = _SharedHashCounter.of_tallies(blocks)
    return pa.table({"owner": counter.owners, "n_shared": counter.counts})


def _delta_encode(owners: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    """Encode each block as its first owner followed by deltas, which compress well."""
    deltas = np.diff(owners, prepend=0)
    first_indices = starts[starts < len(owners)]
    deltas[first_indices] = owners[first_indices]
    return to_binary_array(deltas, starts)


def _delta_decode(blocks: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate(
        [np.frombuffer(block, np.int64).cumsum() for block in blocks.to_pylist()]
    )


def _blocks_to_numpy(blocks: pa.ChunkedArray, kind: str = "int64") -> np.ndarray:
    return np.frombuffer(b"".join(blocks.to_pylist()), kind)
