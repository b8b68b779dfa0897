"""Snapshot-based change data capture (CDC) of inserts and updates, for shops without database triggers.

Rows are compared by fingerprint, so only a few numbers per row are shuffled regardless of row size,
and the previous snapshot does not need to be retained.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from shoprelay.codes import INSERT, UPDATE
from shoprelay.functions.fingerprints import fingerprint
from shoprelay.functions.text import lenient
from shoprelay.operators.joins import Scope
from shoprelay.schemas import CUSTOMERS, ITEM_META, ITEMS, POSTS, TAXONOMY
from shoprelay.storage.folders import Scratch


@dataclass(frozen=True)
class CaptureRule:
    """Change capture settings for one table.

    Rows are joined on the unique `row_key` and logged under `logged_key` (default: `row_key`).
    An update is a difference in any `watched` column (default: all columns). With `lenient`, values
    are compared as in the shop database: case, accents and trailing spaces are ignored, as are
    changes to or from null.
    """

    table: str
    row_key: str
    logged_key: str | None = None
    operations: tuple[str, ...] = (INSERT, UPDATE)
    watched: tuple[str, ...] | None = None
    lenient: bool = False


ALL_EDIT_RULES = (
    CaptureRule(CUSTOMERS, "customer_id"),
    CaptureRule(POSTS, "id"),
    CaptureRule(ITEMS, "order_item_id"),
    CaptureRule(ITEM_META, "meta_id", logged_key="order_item_id", operations=(UPDATE,)),
    CaptureRule(TAXONOMY, "term_taxonomy_id", logged_key="term_id"),
)

# The shop updates the customer row on every visit; only these columns should trigger a sync.
VISIBLE_CUSTOMER_EDIT_RULE = CaptureRule(
    CUSTOMERS,
    "customer_id",
    watched=("first_name", "last_name", "email", "city", "state", "postcode"),
    lenient=True,
)


def fingerprints(df: DataFrame, rule: CaptureRule) -> DataFrame:
    """Return each row's `row_key`, its change log `id`, and a `fingerprint` of its watched columns."""
    return df.select(
        *_keys(rule), fingerprint(_get_watched_columns(df, rule)).alias("fingerprint")
    )


def compare_fingerprints(
    old: DataFrame, new: DataFrame, rule: CaptureRule
) -> DataFrame:
    """Return the (table_name, row_key, id, operation) changes from `old` to `new`, ignoring deletes."""
    old_hash = F.col("before")
    new_hash = F.col("fingerprint")
    joined = new.join(
        old.select("row_key", new_hash.alias("before")), "row_key", "left"
    )
    return _changes(
        joined,
        rule,
        F.when(old_hash.isNull(), INSERT).when(old_hash != new_hash, UPDATE),
    )


def compare_snapshots(
    old: DataFrame, new: DataFrame, rule: CaptureRule, scratch: Scratch
) -> DataFrame:
    """Return the changes between two snapshots of a table, using `compare_fingerprints`.

    Fingerprints cannot express lenient equality, so for a lenient rule, only the rows whose
    fingerprints differ are read again and compared by value.
    """
    changes = compare_fingerprints(
        fingerprints(old, rule), fingerprints(new, rule), rule
    )
    if not rule.lenient:
        return changes
    changes = scratch.table(changes)
    is_update = F.col("operation") == UPDATE
    update_scope = Scope(scratch=scratch).derive(
        changes.filter(is_update).select("row_key")
    )
    watched_cols = _get_watched_columns(new, rule)
    old_values, new_values = (
        update_scope.limit(df, rule.row_key).select(
            *_keys(rule), F.struct(*watched_cols).alias(name)
        )
        for name, df in (("before", old), ("now", new))
    )
    is_changed = reduce(
        or_, [_differs_leniently(new.schema[name]) for name in watched_cols]
    )
    updates = _changes(
        new_values.join(old_values.drop("id"), "row_key"),
        rule,
        F.when(is_changed, UPDATE),
    )
    return changes.filter(~is_update).union(updates)


def find_edited_rows(old: DataFrame, new: DataFrame, *keep_cols: str) -> DataFrame:
    """Return `keep_cols` for each row whose number of occurrences differs between the snapshots.

    This requires no key and also detects deletes. An updated row appears in both its old and new
    versions.
    """
    old_hashes, new_hashes = (
        df.select(
            *keep_cols,
            fingerprint(df.columns).alias("_print"),
            F.lit(sign).alias("_sign"),
        )
        for sign, df in ((-1, old), (1, new))
    )
    deltas = (
        old_hashes.union(new_hashes)
        .groupBy(*keep_cols, "_print")
        .agg(F.sum("_sign").alias("_sign"))
    )
    return deltas.filter("_sign != 0").select(*keep_cols)


def _keys(rule: CaptureRule) -> list[Column]:
    logged_key = F.col(rule.logged_key or rule.row_key)
    return [F.col(rule.row_key).alias("row_key"), logged_key.alias("id")]


def _get_watched_columns(df: DataFrame, rule: CaptureRule) -> list[str]:
    return list(rule.watched or (name for name in df.columns if name != rule.row_key))


def _changes(joined: DataFrame, rule: CaptureRule, operation: Column) -> DataFrame:
    table = F.lit(rule.table).alias("table_name")
    changes = joined.select(table, "row_key", "id", operation.alias("operation"))
    return changes.filter(F.col("operation").isin(*rule.operations))


def _differs_leniently(field: StructField) -> Column:
    old = F.col("before")[field.name]
    new = F.col("now")[field.name]
    return (
        lenient(old) != lenient(new)
        if isinstance(field.dataType, StringType)
        else old != new
    )
