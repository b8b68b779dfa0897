"""Validate upsert loads and merge them with the existing rows for their keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoprelay.operators.joins import Scope, lookup_join
from shoprelay.operators.sets import union_all

MISSING_KEY = "missing_key"
DUPLICATE_KEY = "duplicate_key"
INVALID_VALUE = "invalid_value"


@dataclass(frozen=True)
class Load:
    """A batch of records to upsert. Target columns missing from the load keep their values.

    `notes` lists diagnostic columns that are not sent but help trace a rejected record. Nulls
    overwrite existing values unless `ignore_nulls` is set. `keys` optionally supplies the records'
    keys, or a superset, from a cheaper source, so that expensive records are computed only once.
    `rejects` holds rows with an `error` that could not be converted to records; they are stored
    with the records that fail later. `scope` is the scope of `keys`, if the records were built
    for one.
    """

    records: DataFrame
    notes: Sequence[str] = ()
    ignore_nulls: bool = False
    keys: DataFrame | None = None
    rejects: DataFrame | None = None
    scope: Scope | None = None

    @classmethod
    def within(cls, scope: Scope, records: DataFrame) -> Load:
        """Create a load from records whose keys are all in scope."""
        return cls(records, keys=scope.keys, scope=scope)

    @property
    def columns(self) -> list[str]:
        return [name for name in self.records.columns if name not in self.notes]

    @property
    def sent(self) -> DataFrame:
        return self.records.select(*self.columns)

    def columns_to_convert(self, target_schema: StructType) -> list[str]:
        """Return the columns whose data type differs from the target schema."""
        source_schema = self.records.schema
        return [
            name
            for name in self.columns
            if source_schema[name].dataType != target_schema[name].dataType
        ]


def find_invalid_keys(load: Load, key: str, target_schema: StructType) -> DataFrame:
    """Return the keys that fail validation, with their `error`.

    All records that share a key are rejected, since there is no way to tell which is correct.
    """
    cast_failures = [
        F.col(name).isNotNull()
        & F.col(name).try_cast(target_schema[name].dataType).isNull()
        for name in load.columns_to_convert(target_schema)
    ]
    error = (
        F.when(F.col(key).isNull(), MISSING_KEY)
        .when(F.count("*") > 1, DUPLICATE_KEY)
        .when(F.bool_or(reduce(or_, cast_failures, F.lit(False))), INVALID_VALUE)
    )
    return load.records.groupBy(key).agg(error.alias("error")).dropna(subset="error")


def with_errors(records: DataFrame, validation_df: DataFrame, key: str) -> DataFrame:
    """Join records to per-key validation results. Null keys never match but always get an `error`."""
    error = F.when(F.col(key).isNull(), MISSING_KEY).otherwise(F.col("error"))
    return lookup_join(records, validation_df, key).withColumn("error", error)


def get_affected_keys(loads: Sequence[Load], key: str) -> DataFrame:
    """Return a superset of the keys in all loads."""
    return union_all(
        load.records.select(key) if load.keys is None else load.keys.toDF(key)
        for load in loads
    )


def merge(target_df: DataFrame, loads: Sequence[Load], key: str) -> DataFrame:
    """Apply the loads in order and return the upserted rows.

    Keys must be unique within each load. `target_df` only needs the rows for `get_affected_keys`.
    """
    target_types = {
        field.name: field.dataType.simpleString() for field in target_df.schema
    }
    load_dfs = [
        _cast_and_alias_load(load, index, key, target_types)
        for index, load in enumerate(loads)
    ]
    source_df = reduce(lambda left, right: left.join(right, key, "full"), load_dfs)
    joined_df = source_df.join(target_df, key, "left")

    def build_merge_expr(name: str) -> str:
        expr = name
        for index, load in enumerate(loads):
            if name != key and name in load.columns:
                source_col = f"_{index}_{name}"
                condition = (
                    f"{source_col} IS NOT NULL" if load.ignore_nulls else f"_{index}"
                )
                expr = f"IF({condition}, {source_col}, {expr})"
        return f"{expr} AS {name}"

    return joined_df.selectExpr(*map(build_merge_expr, target_types))


def _cast_and_alias_load(
    load: Load, index: int, key: str, target_types: dict[str, str]
) -> DataFrame:
    """Cast the load to the target types and prefix its non-key columns to avoid name collisions."""
    aliases = {
        name: name if name == key else f"_{index}_{name}" for name in load.columns
    }
    return load.records.selectExpr(
        f"true AS _{index}",
        *[
            f"TRY_CAST({name} AS {target_types[name]}) AS {alias}"
            for name, alias in aliases.items()
        ],
    )
