"""Partition a shop snapshot so that a sync reads only the partitions affected by its changes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprelay.operators.sets import union_tagged
from shoprelay.operators.thinning import IdBlockPartitioning
from shoprelay.schemas import CHANGE_LOG, LOOKUP_KEYS, TABLE_SCHEMAS
from shoprelay.session import run_in_parallel
from shoprelay.sources.shop import Source, open_shop
from shoprelay.storage.folders import Folder


def partition_shop(
    spark: SparkSession,
    source: Source,
    destination: str,
    ids_per_block: int = 1_000_000,
) -> DataFrame:
    """Copy the shop to a new folder, partitioning each growing table by id block.

    Any job can use the copy as its source. Returns the row count and id range of each block.
    """
    if ids_per_block < 1:
        raise ValueError("ids_per_block must be positive")
    shop = open_shop(spark, source)
    folder = Folder(spark, destination)
    partitioning = IdBlockPartitioning(ids_per_block)

    def copy_table(name: str) -> None:
        df = shop.table(name)
        partition_cols = ["table_name"] if name == CHANGE_LOG else []
        if key := LOOKUP_KEYS.get(name):
            # Rebalancing writes few files per block, but still splits a block skewed by a hot id.
            df = df.select("*", partitioning.holding(key)).hint(
                "rebalance", partitioning.column
            )
            df = df.sortWithinPartitions(partitioning.column, key)
            partition_cols = [partitioning.column]
        df.write.partitionBy(*partition_cols).parquet((folder / f"{name}.parquet").path)

    run_in_parallel(spark, [partial(copy_table, name) for name in TABLE_SCHEMAS])
    partitioned_shop = open_shop(spark, destination)
    ids = {
        name: partitioned_shop.table(name).select(key).toDF("id")
        for name, key in LOOKUP_KEYS.items()
    }
    return (
        union_tagged("table_name", ids)
        .groupBy("table_name", partitioning.holding("id").alias("id_block"))
        .agg(
            F.count("*").alias("n_rows"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )
