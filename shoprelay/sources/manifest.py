"""Replay manifests: CSV or Parquet files that list orders and their items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoprelay.schemas import LONG, make_schema

MANIFEST_SCHEMA = make_schema(ID=LONG, order_item_id=LONG)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read (order_id, order_item_id) rows from a file or folder, keeping duplicates.

    A mismatched header or non-numeric cell fails the job to prevent a partial replay.
    """
    reader = spark.read.schema(MANIFEST_SCHEMA)
    if path.endswith(".parquet"):
        manifest_df = reader.parquet(path)
    else:
        manifest_df = reader.csv(
            path, header=True, enforceSchema=False, mode="FAILFAST"
        )
    return manifest_df.toDF("order_id", "order_item_id")
