"""Predict the probability that a membership is renewed."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprelay.models.classifier import score, train_classifier
from shoprelay.operators.joins import lookup_join
from shoprelay.operators.sequence import with_group_sequence
from shoprelay.plans.members import memberships
from shoprelay.sources.shop import Shop, Source
from shoprelay.storage.folders import Scratch, make_unique_name
from shoprelay.workspace import StateDir, Workspace

FEATURES = [
    "plan_id",
    "has_renewed",
    "has_renewed_twice",
    "is_long_standing",
    "quarter",
]
RENEWAL_PERIOD = "INTERVAL 400 DAYS"


def learn_membership_renewal(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    cutoff: datetime.date = datetime.date(2024, 1, 1),
    score_before: datetime.date = datetime.date(2024, 11, 1),
) -> DataFrame:
    """Train a renewal classifier on memberships before `cutoff` and score later ones up to `score_before`."""
    workspace = Workspace(spark, source, state_dir)
    examples = build_membership_examples(workspace.shop)
    start_date = F.col("starts_at").cast("date")
    model_dir = (
        workspace.root / "models" / make_unique_name("membership_renewal")
    ).path
    train_classifier(
        examples.filter(start_date < cutoff), FEATURES, "renewed", model_dir
    )
    scoring_df = examples.filter((start_date >= cutoff) & (start_date < score_before))
    return score(scoring_df, model_dir).select(
        "membership_id", "renewed", "probability"
    )


def build_membership_examples(shop: Shop) -> DataFrame:
    """Return each membership with its `renewed` label and the `FEATURES` known when it started.

    A membership counts as renewed if the same user started another one strictly later, within
    `RENEWAL_PERIOD`.
    """
    scratch = Scratch(shop.spark)
    join_keys = ["user_id", "starts_at"]
    valid_df = memberships(shop).filter("user_id != 0 AND starts_at IS NOT NULL")
    valid_df = scratch.table(valid_df.select("membership_id", "plan_id", *join_keys))
    starts = with_group_sequence(
        valid_df.select(*join_keys).distinct(), "user_id", ["starts_at"], [], scratch
    )
    renewed_expr = f"coalesce(next.starts_at - starts_at <= {RENEWAL_PERIOD}, false)"
    examples = lookup_join(valid_df, starts, *join_keys).selectExpr(
        "membership_id",
        "starts_at",
        f"{renewed_expr} AS renewed",
        "plan_id",
        "seq > 1 AS has_renewed",
        "seq > 2 AS has_renewed_twice",
        "seq > 4 AS is_long_standing",
        "quarter(starts_at) AS quarter",
    )
    return scratch.table(examples)
