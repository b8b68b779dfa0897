"""Read, compact, route and create change log rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprelay.codes import INSERT
from shoprelay.config import Route
from shoprelay.operators.sequence import position_in_partition


def filter_pending_changes(change_log: DataFrame, *tables: str) -> DataFrame:
    """Return the unprocessed changes for the given tables, or for all tables if none are given."""
    pending = change_log.filter(~F.col("is_processed"))
    return pending.filter(F.col("table_name").isin(*tables)) if tables else pending


def get_changed_ids(change_log: DataFrame, *tables: str) -> DataFrame:
    """Return the distinct ids that have a pending change in any of the tables."""
    return filter_pending_changes(change_log, *tables).select("id").distinct()


def compact(changes: DataFrame) -> DataFrame:
    """Compact to one row per table and id, keeping the earliest operation (INSERT over a later UPDATE)."""
    return changes.groupBy("id", "table_name").agg(
        F.min("trigger_id").alias("first_trigger_id"),
        F.max("trigger_id").alias("last_trigger_id"),
        F.min_by("operation", "trigger_id").alias("operation"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
        F.count("*").alias("n_changes"),
    )


def get_routed_keys(changes: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """Return one table's changed ids that match any of its routes, with first-operation and insert flags.

    Unlike `compact`, this aggregates booleans rather than strings, so Spark can avoid a sort.
    """
    operations = {INSERT, *(route.operation for route in routes if route.operation)}
    first_op_flags = [
        F.min_by(F.col("operation") == operation, "trigger_id").alias(
            _first_operation_flag_name(operation)
        )
        for operation in sorted(operations)
    ]
    any_is_insert = F.bool_or(F.col("operation") == INSERT).alias("any_is_insert")
    return filter_keys_by_routes(
        changes.groupBy("id").agg(*first_op_flags, any_is_insert), routes
    )


def filter_keys_by_routes(keys: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """Filter the output of `get_routed_keys` to the keys that match a subset of its routes."""
    if any(route.operation is None for route in routes):
        return keys
    flags = (F.col(_first_operation_flag_name(route.operation)) for route in routes)
    return keys.filter(reduce(or_, flags, F.lit(False)))


def with_handlers(compacted: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """Explode each compacted change into one row per `handler` that consumes it."""

    def matches_route(route: Route) -> Column:
        matches_table = F.col("table_name") == route.table
        return (
            matches_table & (F.col("operation") == route.operation)
            if route.operation
            else matches_table
        )

    handlers = F.array(
        *[F.when(matches_route(route), route.handler) for route in routes]
    )
    return compacted.withColumn("handler", F.explode(handlers)).dropna(subset="handler")


def keys_to_changes(keys: DataFrame, table: str, operation: str) -> DataFrame:
    """Convert a single-column DataFrame of ids into change rows ready to be enqueued."""
    return keys.toDF("id").withColumns(
        {"table_name": F.lit(table), "operation": F.lit(operation)}
    )


def assign_trigger_ids(
    changes: DataFrame, first_id: int, rows_per_task: int = 2_000_000
) -> DataFrame:
    """Assign unique trigger ids starting at `first_id`, without a global sort.

    Partition p of n uses offsets p, p + n, p + 2n and so on. The partitions are balanced, so there
    are few gaps. The input is counted first, so it should be cheap to scan.
    """
    n_partitions = changes.count() // rows_per_task + 1
    trigger_id = (
        position_in_partition() * n_partitions + F.spark_partition_id() + first_id
    )
    return changes.repartition(n_partitions).select(trigger_id.alias("trigger_id"), "*")


def _first_operation_flag_name(operation: str) -> str:
    return f"first_is_{operation.lower()}"
