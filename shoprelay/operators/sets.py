"""Union, schema alignment and diff helpers for DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_tagged(tag_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a `tag_col` column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def conform_to_schema(df: DataFrame, schema: StructType, **constants: int) -> DataFrame:
    """Select and cast exactly the schema's columns, filling missing columns with nulls."""
    source_exprs = {name: f"`{name}`" for name in df.columns} | constants
    return df.selectExpr(
        *[
            f"CAST({source_exprs.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        ]
    )


def diff_records(
    old_df: DataFrame, new_df: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Return (external_id, field, old_value, new_value) for each changed field of a record."""
    diff_exprs = [
        f"IF(old.{name} <=> new.{name}, NULL, named_struct('field', '{name}',"
        f" 'old_value', STRING(old.{name}), 'new_value', STRING(new.{name})))"
        for name in fields
    ]
    return (
        old_df.alias("old")
        .join(new_df.alias("new"), key)
        .selectExpr(f"{key} AS external_id", f"inline(array({', '.join(diff_exprs)}))")
        .filter("field IS NOT NULL")
    )
