"""Sizing and profiling reports, mostly using fixed-size sketches to avoid large shuffles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprelay.config import DEFAULT_RUN, Run
from shoprelay.functions.formatting import format_month
from shoprelay.operators.attributes import pivot_to_map
from shoprelay.operators.sets import union_tagged
from shoprelay.plans.orders import get_synced_orders, with_payment
from shoprelay.schemas import AMOUNT, META_TABLES
from shoprelay.sources.shop import Source, open_shop

# 2**14 HyperLogLog registers give distinct counts with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# A KLL sketch of this size has a rank error below 0.1%.
_KLL_SIZE = 4096
# A frequent-items sketch of this size has a count error below 0.1% of all rows.
_MAX_TRACKED_KEYS = 4096

HOT_KEY_MIN_SHARE = 0.0075
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_changed_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct changed keys per table, by month and over the whole log."""
    monthly = (
        open_shop(spark, source)
        .log.groupBy("table_name", F.trunc("created_at", "month").alias("month"))
        .agg(
            F.count("*").alias("n_changes"),
            F.hll_sketch_agg("id", _HLL_LG_CONFIG_K).alias("ids"),
        )
    )
    periods = F.array(format_month(F.col("month")), F.lit("(all)"))
    return (
        monthly.withColumn("log_month", F.explode(periods))
        .groupBy("table_name", "log_month")
        .agg(
            F.sum("n_changes").alias("n_changes"),
            F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("approx_keys"),
        )
    )


def approx_hot_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find the keys that account for about 1% or more of their table's changes."""
    max_candidates = 2 * int(1 / HOT_KEY_MIN_SHARE)
    top_keys = F.call_function(
        "approx_top_k", F.col("id"), F.lit(max_candidates), F.lit(_MAX_TRACKED_KEYS)
    )
    return (
        open_shop(spark, source)
        .log.groupBy("table_name")
        .agg(top_keys.alias("frequent"), F.count("*").alias("table_rows"))
        .select(
            "table_name",
            F.inline("frequent").alias("id", "approx_changes"),
            "table_rows",
        )
        .filter(F.col("approx_changes") >= HOT_KEY_MIN_SHARE * F.col("table_rows"))
    )


def approx_order_total_quantiles(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Estimate order total quantiles per status, using observed values without interpolation."""
    shop = open_shop(spark, source)
    # Use integer cents, because a sketch of doubles would lose precision on the largest totals.
    cents = (F.col("order_total") * 100).cast("long")
    quantiles = {
        name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).cast(
            "decimal(18,0)"
        )
        / 100
        for name, rank in QUANTILES.items()
    }
    return (
        with_payment(get_synced_orders(shop, run.site), shop, "order_total")
        .groupBy("order_status")
        .agg(
            F.count("order_total").alias("n_orders"),
            F.min("order_total").alias("min_total"),
            F.max("order_total").alias("max_total"),
            F.kll_sketch_agg_bigint(cents, _KLL_SIZE).alias("sketch"),
        )
        .filter("n_orders > 0")
        .withColumns({name: value.cast(AMOUNT) for name, value in quantiles.items()})
        .drop("sketch")
    )


def approx_meta_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each meta key: row count, blank count, maximum length and approximate cardinality."""
    value = F.col("meta_value")
    # Hash the values first, because the HLL sketch ignores empty strings.
    value_hash = F.when(value.isNotNull(), F.xxhash64(value))
    return (
        open_shop(spark, source)
        .all_meta()
        .filter("meta_key IS NOT NULL")
        .groupBy("meta_table", "meta_key")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(value.isNull() | (value == "")).alias("n_blank"),
            F.max(F.length(value)).cast("long").alias("max_length"),
            _approx_distinct(F.col("owner_id")).alias("approx_owners"),
            _approx_distinct(value_hash).alias("approx_values"),
        )
    )


def pivot_meta_map(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot the key/value tables into one attribute map per owner."""
    shop = open_shop(spark, source)
    return union_tagged(
        "meta_table", {name: pivot_to_map(shop.meta(name)) for name in META_TABLES}
    )


def _approx_distinct(column: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, _HLL_LG_CONFIG_K))
