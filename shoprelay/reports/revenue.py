"""Revenue reports by teacher and by programme."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprelay.codes import COMPLETED_STATUS, ORDER_TYPE, PAID_STATUSES
from shoprelay.config import DEFAULT_RUN, Run
from shoprelay.operators.joins import lookup_join
from shoprelay.operators.taxonomy import facet_labels, get_lowest_id_teacher
from shoprelay.plans.order_items import get_order_lines
from shoprelay.plans.products import get_teacher_and_tag_links
from shoprelay.plans.refunds import REFUND_ATTRIBUTES, aggregate_net_lines
from shoprelay.schemas import TOTAL
from shoprelay.sources.shop import Source, open_shop

ROLLUP_LEVELS = ("year", "trimester", "category")


def teacher_revenue(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Aggregate seats sold, revenue and refunds by teacher and order year."""
    shop = open_shop(spark, source)
    is_paid = (F.col("post_type") == ORDER_TYPE) & F.col("post_status").isin(
        *PAID_STATUSES
    )
    lines = get_order_lines(shop, "named_product", *REFUND_ATTRIBUTES).select(
        "order_item_id",
        F.col("named_product").alias("object_id"),
        F.when(is_paid, F.year("post_date")).alias("order_year"),
        *REFUND_ATTRIBUTES,
    )
    # Pre-aggregate to one row per product and year so that best-sellers do not skew the join.
    product_totals = (
        aggregate_net_lines(lines)
        .dropna(subset=["object_id", "order_year"])
        .groupBy("object_id", "order_year")
        .agg(
            F.count("*").alias("n_lines"),
            F.sum("quantity").alias("seats"),
            F.sum("total").alias("gross"),
            F.sum("refund_total").alias("refunded"),
        )
    )
    metric_columns = ("seats", "gross", "refunded")
    return (
        product_totals.join(
            get_lowest_id_teacher(get_teacher_and_tag_links(shop, run.site)),
            "object_id",
        )
        .groupBy("teacher_id", "order_year")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            *[
                F.zeroifnull(F.sum(name)).cast(TOTAL).alias(name)
                for name in metric_columns
            ],
        )
        .join(shop.terms.toDF("teacher_id", "teacher_name"), "teacher_id")
        .select("teacher_id", "order_year", "teacher_name", "n_lines", *metric_columns)
        .withColumn("net", (F.col("gross") - F.col("refunded")).cast(TOTAL))
    )


def facet_revenue_rollup(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Roll up completed sales by programme year, trimester and category, with subtotals."""
    shop = open_shop(spark, source)
    is_completed = (F.col("post_type") == ORDER_TYPE) & (
        F.col("post_status") == COMPLETED_STATUS
    )
    lines = get_order_lines(shop, "named_product", "quantity", "total", "is_refund")
    sales = lines.filter(is_completed & ~F.col("is_refund"))
    facets = facet_labels(
        shop.links, {level: run.site.facets[level] for level in ROLLUP_LEVELS}
    )
    return (
        lookup_join(
            sales.withColumnRenamed("named_product", "object_id"), facets, "object_id"
        )
        .fillna("(none)", ROLLUP_LEVELS)
        .rollup(*ROLLUP_LEVELS)
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("order_id").alias("n_orders"),
            F.zeroifnull(F.sum("quantity")).alias("quantity"),
            F.zeroifnull(F.sum("total")).alias("sales_value"),
        )
        .fillna("(all)", ROLLUP_LEVELS)
    )
