"""Row numbering and lag/lead lookups that scale to groups of any size."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoprelay.storage.folders import Scratch

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 2**33


def position_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return F.monotonically_increasing_id() % _ROWS_PER_PARTITION


def with_global_rank(
    df: DataFrame, order_cols: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Add `rank`, a zero-based row number across all partitions, ordered by `order_cols`.

    Each task numbers one range partition, and only the partition sizes are collected to the
    driver. The input is scanned twice, so it should be cheap to read.
    """
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    position_cols = {
        "_block": F.spark_partition_id(),
        "_place": position_in_partition(),
    }
    partitioned_df = scratch.table(sorted_df.withColumns(position_cols))
    row_counts = dict(partitioned_df.groupBy("_block").count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    offset = F.from_json(F.lit(json.dumps(list(offsets))), "array<long>")[
        F.col("_block")
    ]
    return partitioned_df.withColumn("rank", offset + F.col("_place")).drop(
        *position_cols
    )


def with_group_sequence(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    scratch: Scratch,
) -> DataFrame:
    """Add a one-based row number `seq` per group, and the `previous` and `next` rows as structs.

    `group_col` must not be null, and `order_cols` must be unique within a group. The structs
    contain `order_cols` and `value_cols`.

    A window partitioned only by group would sort a skewed group in a single task. Instead, the
    rows are range-partitioned evenly, the window runs within each partition, and per-partition
    summaries supply the offsets and adjacent rows across partition boundaries.
    """
    # Range boundaries are sampled, so materialize the partitions before reusing them.
    partitioned_df = scratch.table(
        df.repartitionByRange(group_col, *order_cols).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    row_struct = F.struct(*order_cols, *value_cols)

    # Only a partition's first and last groups can cross its boundaries: at most two rows each.
    boundary_groups = (
        partitioned_df.groupBy("_block")
        .agg(F.array(F.min(group_col), F.max(group_col)).alias("ends"))
        .select(F.explode("ends").alias(group_col), "_block")
    )
    group_window = Window.partitionBy(group_col).orderBy("_block")
    boundary_df = (
        partitioned_df.join(
            F.broadcast(boundary_groups), [group_col, "_block"], "left_semi"
        )
        .groupBy(group_col, "_block")
        .agg(
            F.count("*").alias("n"),
            F.min(row_struct).alias("head"),
            F.max(row_struct).alias("tail"),
        )
        .select(
            group_col,
            "_block",
            (F.sum("n").over(group_window) - F.col("n")).alias("_offset"),
            F.lag("tail").over(group_window).alias("_before"),
            F.lead("head").over(group_window).alias("_after"),
        )
    )

    local_window = Window.partitionBy(group_col, "_block").orderBy(*order_cols)
    return partitioned_df.join(
        F.broadcast(boundary_df), [group_col, "_block"], "left"
    ).select(
        *df.columns,
        (F.zeroifnull("_offset") + F.row_number().over(local_window)).alias("seq"),
        F.coalesce(F.lag(row_struct).over(local_window), "_before").alias("previous"),
        F.coalesce(F.lead(row_struct).over(local_window), "_after").alias("next"),
    )
