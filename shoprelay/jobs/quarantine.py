"""Validate the numbers, ids and dates that the shop stores as text, before they are synced."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprelay.functions.parsing import (
    is_amount,
    needs_clamping,
    read_datetime,
    read_id,
)
from shoprelay.operators.sets import union_tagged
from shoprelay.schemas import ITEM_META, POST_META
from shoprelay.session import run_in_parallel
from shoprelay.sources.shop import Source
from shoprelay.storage.tables import publish
from shoprelay.workspace import StateDir, Workspace


@dataclass(frozen=True)
class MetaFormats:
    """A table's meta keys grouped by expected value type, and those that may be null or empty."""

    amounts: tuple[str, ...] = ()
    ids: tuple[str, ...] = ()
    datetimes: tuple[str, ...] = ()
    may_be_null: tuple[str, ...] = ()
    may_be_empty: tuple[str, ...] = ()


META_FORMATS = {
    POST_META: MetaFormats(
        amounts=("_order_total",),
        ids=("_customer_user",),
        datetimes=("_start_date", "_end_date"),
        may_be_null=("_end_date",),
        may_be_empty=("_end_date",),
    ),
    ITEM_META: MetaFormats(
        amounts=("_qty", "_line_subtotal", "_line_total"),
        ids=("_product_id", "_variation_id", "_refunded_item_id"),
        may_be_null=("_refunded_item_id",),
    ),
}


def quarantine_bad_meta(
    spark: SparkSession, source: Source, state_dir: StateDir = None
) -> DataFrame:
    """Split post and item meta into clean and quarantine tables; return the quarantined rows."""
    workspace = Workspace(spark, source, state_dir)
    shop = workspace.shop
    reasons = {
        table: get_validation_error(formats) for table, formats in META_FORMATS.items()
    }
    validated = {
        table: shop.meta(table).withColumn("reason", reason)
        for table, reason in reasons.items()
    }
    outputs = {
        "quarantine": union_tagged("meta_table", validated).filter("reason IS NOT NULL")
    }
    for table, reason in reasons.items():
        outputs[f"clean/{table}"] = shop.table(table).filter(reason.isNull())
    writes = [
        partial(publish, workspace.root / name, df) for name, df in outputs.items()
    ]
    return run_in_parallel(spark, writes)[0]


def get_validation_error(formats: MetaFormats) -> Column:
    """Return a meta row's error: 'blank', 'unreadable', 'out_of_range', or null if it is valid."""
    key = F.col("meta_key")
    value = F.col("meta_value")
    is_parseable = (
        F.when(key.isin(*formats.amounts), value.isNotNull() & is_amount(value))
        .when(key.isin(*formats.ids), read_id(value).isNotNull())
        .when(key.isin(*formats.datetimes), read_datetime(value).isNotNull())
        .otherwise(True)
    )
    is_allowed_blank = F.when(value.isNull(), key.isin(*formats.may_be_null)).otherwise(
        (value == "") & key.isin(*formats.may_be_empty)
    )
    is_blank = value.isNull() | (F.trim(value) == "")
    return F.when(
        ~is_parseable & ~is_allowed_blank,
        F.when(is_blank, "blank").otherwise("unreadable"),
    ).when(key.isin(*formats.amounts) & needs_clamping(value), "out_of_range")
