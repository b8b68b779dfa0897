"""Cheap key prefilters that reduce a table early, with few false positives and no false negatives."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 48
# Up to this many IDs are collected to the driver, so that the ranges can be exact.
_SMALL_ID_COUNT = 1024
# Larger sets are grouped into log-scale buckets about 0.5% wide: at most 16,384 buckets in total.
_BLOCKS_PER_DOUBLING = 128

# Maximum Bloom filter size in 64-bit words, which is about 80 MB once broadcast.
MAX_BLOOM_FILTER_WORDS = 2**21
# These numbers of keys per word give false positive rates of 1% and 50%, respectively.
_FEW_KEYS_PER_WORD, _MANY_KEYS_PER_WORD = 4, 34


@dataclass(frozen=True)
class IdRanges:
    """A small set of ranges covering all `n_ids` IDs, for predicate pushdown to the source."""

    bounds: list[tuple[int, int]]
    n_ids: int

    @classmethod
    def of(cls, ids_df: DataFrame) -> IdRanges:
        """Compute the ranges of a single-column DataFrame by splitting at its widest gaps."""
        ids_df, id_col = ids_df.toDF("id").dropna(), F.col("id")
        buckets = sorted(
            (row.id, row.id, 1) for row in ids_df.take(_SMALL_ID_COUNT + 1)
        )
        if len(buckets) > _SMALL_ID_COUNT:
            magnitude = F.floor(
                F.log2(F.abs(id_col.cast("double"))) * _BLOCKS_PER_DOUBLING
            )
            by_bucket = ids_df.groupBy((F.signum(id_col) * magnitude).alias("block"))
            bucket_stats = by_bucket.agg(
                F.min(id_col), F.max(id_col), F.count("*")
            ).drop("block")
            buckets = sorted(bucket_stats.collect())
        gaps = {i: buckets[i][0] - buckets[i - 1][1] for i in range(1, len(buckets))}
        indices_by_gap = sorted(
            (i for i, gap in gaps.items() if gap > 1), key=gaps.get, reverse=True
        )
        split_points = sorted({0, *indices_by_gap[: MAX_RANGES - 1], len(buckets)})
        bounds = [
            (buckets[start][0], buckets[end - 1][1])
            for start, end in pairwise(split_points)
        ]
        return cls(bounds, sum(count for _, _, count in buckets))

    def cover(self, id_col: str) -> Column:
        """Return a predicate that is true if `id_col` falls within any of the ranges."""
        predicates = [
            f"`{id_col}` >= {low}L AND `{id_col}` <= {high}L"
            for low, high in self.bounds
        ]
        return F.expr(" OR ".join(predicates) or "false")


@dataclass(frozen=True)
class IdBlockPartitioning:
    """Partitioning by blocks of `width` consecutive IDs. The column name encodes the width."""

    width: int

    @classmethod
    def of(cls, df: DataFrame) -> IdBlockPartitioning | None:
        """Infer a table's partitioning from its column names, or return None if it has none."""
        matches = filter(
            None, (re.fullmatch(r"id_block_(\d+)", name) for name in df.columns)
        )
        return next((cls(int(match[1])) for match in matches), None)

    @property
    def column(self) -> str:
        return f"id_block_{self.width}"

    def holding(self, id_col: str) -> Column:
        """Return the partition value for an ID column."""
        return F.expr(f"`{id_col}` DIV {self.width}").alias(self.column)


def apply_bloom_filter(
    df: DataFrame, key: Column, keys_df: DataFrame, n_keys: int
) -> DataFrame:
    """Return a superset of the rows whose key is in single-column `keys_df`, without shuffling `df`.

    The keys are aggregated into a size-bounded Bloom filter, each setting three bits in one word.
    If there are too many keys for the filter to be selective, all rows are returned.
    """
    n_words = min(n_keys // _FEW_KEYS_PER_WORD + 1, MAX_BLOOM_FILTER_WORDS)
    if n_keys > _MANY_KEYS_PER_WORD * n_words:
        return df

    def word_index(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(n_words))

    def bitmask(value: Column) -> Column:
        positions = (
            F.shiftright(F.xxhash64(value), shift).cast("int") for shift in (40, 46, 52)
        )
        masks = (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in positions
        )
        return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)

    build_key = keys_df[0].cast(df.select(key).dtypes[0][1])
    bloom_df = keys_df.groupBy(word_index(build_key).alias("_word")).agg(
        F.bit_or(bitmask(build_key)).alias("_bits")
    )
    might_contain = (word_index(key) == F.col("_word")) & (
        bitmask(key).bitwiseAND(F.col("_bits")) == bitmask(key)
    )
    return df.join(F.broadcast(bloom_df), might_contain, "left_semi")
