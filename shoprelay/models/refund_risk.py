"""Predict the probability that a new order is refunded."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprelay.codes import REFUND_TYPE
from shoprelay.models.classifier import score, train_classifier
from shoprelay.operators.joins import flag_matches
from shoprelay.plans.orders import get_all_orders, with_payment
from shoprelay.sources.shop import Shop, Source
from shoprelay.storage.folders import make_unique_name
from shoprelay.workspace import StateDir, Workspace

FEATURES = ["created_via", "payment_method", "is_guest", "total_digits", "quarter"]


def learn_refund_risk(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    cutoff: datetime.date = datetime.date(2025, 1, 1),
) -> DataFrame:
    """Train a refund classifier on orders before `cutoff` and score the orders on or after it."""
    workspace = Workspace(spark, source, state_dir)
    orders = build_order_examples(workspace.shop)
    is_train = F.col("post_date").cast("date") < cutoff
    model_dir = (workspace.root / "models" / make_unique_name("refund_risk")).path
    train_classifier(orders.filter(is_train), FEATURES, "refunded", model_dir)
    scored = score(orders.filter(~is_train), model_dir)
    return scored.select("order_number", "refunded", "probability")


def build_order_examples(shop: Shop) -> DataFrame:
    """Return each order with its `refunded` label and the `FEATURES` known when it was placed."""
    refunds = shop.posts.filter(F.col("post_type") == REFUND_TYPE).selectExpr(
        "post_parent AS id"
    )
    orders = with_payment(
        get_all_orders(shop),
        shop,
        "created_via",
        "payment_method",
        "user_id",
        "order_total",
    )
    return flag_matches(orders, refunds, "id", "refunded").select(
        F.col("id").alias("order_number"),
        "post_date",
        "refunded",
        "created_via",
        "payment_method",
        (F.col("user_id") == 0).alias("is_guest"),
        F.floor(F.log10(F.abs("order_total") + 1)).alias("total_digits"),
        F.quarter("post_date").alias("quarter"),
    )
