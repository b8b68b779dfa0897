"""Skew-tolerant joins, and key scopes that restrict a plan to changed keys.

A join side is broadcast only after its size has been checked against the session's threshold, or
if it is bounded by construction.
"""

from __future__ import annotations

from functools import cached_property
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprelay.operators.thinning import (
    IdBlockPartitioning,
    IdRanges,
    apply_bloom_filter,
)
from shoprelay.storage.folders import Scratch


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *join_keys: str, how: str = "left"
) -> DataFrame:
    """Join a DataFrame that may be skewed on a key or null to a lookup with one row per key.

    Adaptive query execution splits a skewed partition only if both sides are shuffled for the join.
    A lookup that was just grouped by the key would reuse its partitioning, sending the hot key to a
    single task. Wrapping the key in `greatest` preserves its value but forces the shuffle.
    """
    return df.join(
        lookup_df.withColumns({key: F.greatest(key, key) for key in join_keys}),
        list(join_keys),
        how,
    )


def semi_join(df: DataFrame, keys: DataFrame, *join_keys: str) -> DataFrame:
    """Return the rows whose join key appears in `keys`. Either side may be skewed."""
    return lookup_join(
        df, keys.select(*join_keys).distinct(), *join_keys, how="left_semi"
    )


def flag_matches(
    df: DataFrame, keys: DataFrame, on: str | list[str], flag_col: str
) -> DataFrame:
    """Add a boolean column marking the rows that appear in `keys`. `df` must be unique on `on`."""
    flagged_keys = keys.select(on).distinct().withColumn(flag_col, F.lit(True))
    return df.join(flagged_keys, on, "left").fillna({flag_col: False})


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and ignores most filters."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the auto-broadcast join threshold of the DataFrame's session, in bytes."""
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast threshold."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df)


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size of the plan's inputs. Unlike the estimate, joins do not inflate it."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def is_cheap_to_broadcast(df: DataFrame) -> bool:
    """Return whether both the DataFrame and its inputs are within the broadcast threshold."""
    return fits_broadcast(df) and get_input_bytes(df) <= get_broadcast_threshold(df)


class Scope:
    """The keys a plan is restricted to: a single column of distinct IDs, or None for all rows.

    A scope can be shared between plans and across threads. Its ID ranges are computed only once.
    """

    def __init__(self, keys: DataFrame | None = None, scratch: Scratch | None = None):
        self.keys = keys
        self.scratch = scratch
        self._known_ranges: IdRanges | None = None
        self._lock = Lock()

    def limit(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return exactly the rows whose `key_col` is in scope."""
        if self.keys is None:
            return df
        prefiltered_df = self.prefilter(df, key_col)
        if prefiltered_df is not df and self._is_small:
            return prefiltered_df
        return prefiltered_df.join(self.keys.toDF(key_col), key_col, "left_semi")

    def prefilter(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return a superset of the rows in scope, to reduce a table ahead of a join.

        The key ranges are pushed down to the scan. The scanned rows are then filtered without a
        shuffle: by a broadcast semi join if the keys are small enough, otherwise by a Bloom filter.
        """
        if not self._can_thin(df):
            return df
        df = df.filter(self._ranges.cover(key_col))
        if self._is_small:
            return df.join(F.broadcast(self.keys.toDF(key_col)), key_col, "left_semi")
        return apply_bloom_filter(df, F.col(key_col), self.keys, self._ranges.n_ids)

    def prune(self, df: DataFrame) -> DataFrame:
        """Prune a table that uses `IdBlockPartitioning` to the partitions with a key in scope.

        Unlike range filters, this works for any number of scattered keys: Spark computes their
        partitions first, then skips the files of all other partitions.
        """
        partitioning = IdBlockPartitioning.of(df)
        if self.keys is None or partitioning is None:
            return df
        partition_scope = self.derive(
            self.keys.toDF("id").select(partitioning.holding("id"))
        )
        if not partition_scope._is_small:
            return df
        # Dynamic partition pruning only applies if the other side of the join has a filter.
        partition_keys = partition_scope.keys.filter(
            partition_scope._ranges.cover(partitioning.column)
        )
        return df.join(F.broadcast(partition_keys), partitioning.column, "left_semi")

    def derive(self, keys: DataFrame) -> Scope:
        """Return a scope of exactly the given IDs, which were computed from this scope.

        Spark estimates keys derived from a large table to be large too. Materializing them reveals
        their actual size and avoids rescanning that table each time they are used.
        """
        keys = keys.dropna().distinct()
        if self.scratch and not is_cheap_to_broadcast(keys):
            keys = self.scratch.table(keys)
        return Scope(keys, self.scratch)

    def derive_from(self, df: DataFrame, key: Column | str) -> tuple[DataFrame, Scope]:
        """Return the in-scope rows `df` and a scope of their `key`, scanning their sources once."""
        if self.scratch and not is_cheap_to_broadcast(df):
            df = self.scratch.table(df)
        return df, self.derive(df.select(key))

    def follow(self, keys: DataFrame, into: DataFrame) -> Scope:
        """Return a scope of `keys` if it is worth using to `prefilter` `into`, else `FULL_SCOPE`."""
        return self.derive(keys) if self.is_worth_following(keys, into) else FULL_SCOPE

    def follow_from(
        self, df: DataFrame, key: Column | str, into: DataFrame
    ) -> tuple[DataFrame, Scope]:
        """Like `follow`, for the `key` of a DataFrame the plan reuses. Use the returned DataFrame."""
        if self.is_worth_following(df.select(key), into):
            return self.derive_from(df, key)
        return df, FULL_SCOPE

    def is_worth_following(self, ids_df: DataFrame, into: DataFrame) -> bool:
        """Return whether `into` is large and this scope is small next to `ids_df` (`is_few_of`)."""
        return self._can_thin(into) and self.is_few_of(ids_df)

    def is_few_of(self, ids_df: DataFrame) -> bool:
        """Return whether this scope's estimated size is less than a tenth of an ID column's."""
        return self.keys is not None and 10 * estimate_size_bytes(
            self.keys
        ) < estimate_size_bytes(ids_df)

    def _can_thin(self, df: DataFrame) -> bool:
        return self.keys is not None and not fits_broadcast(df)

    @property
    def _ranges(self) -> IdRanges:
        with self._lock:
            self._known_ranges = self._known_ranges or IdRanges.of(self.keys)
            return self._known_ranges

    @cached_property
    def _is_small(self) -> bool:
        return fits_broadcast(self.keys)


class LookupScope(Scope):
    """A lookup scope that filters every table and follows every foreign key, regardless of size."""

    def derive(self, keys: DataFrame) -> Scope:
        return LookupScope(self.scratch.table(keys.dropna().distinct()), self.scratch)

    def is_worth_following(self, ids_df: DataFrame, into: DataFrame) -> bool:
        return True

    def _can_thin(self, df: DataFrame) -> bool:
        return True


FULL_SCOPE = Scope()
