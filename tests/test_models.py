"""Test holdout AUC against a baseline of the mean outcome per value of the strongest feature."""

import datetime

import pandas as pd
import pytest

from shoprelay.models.refund_risk import learn_refund_risk
from shoprelay.models.renewal import learn_membership_renewal
from tests.helpers import SPECS, collect_as_dict, run_duckdb_query

MODELS = {
    "refund": (learn_refund_risk, "refund_outcomes", "order_number", "refunded", 0.01),
    "renewal": (
        learn_membership_renewal,
        "renewal_outcomes",
        "membership_id",
        "renewed",
        0.03,
    ),
}


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@pytest.mark.parametrize("model", MODELS)
def test_holdout_auc_meets_baseline(spark, data_dir, model):
    job, spec, key_col, label_col, tolerance = MODELS[model]
    ground_truth = run_duckdb_query(
        data_dir / "sf0.1", SPECS.statement(spec)
    ).to_pandas()
    train, holdout = (
        ground_truth[ground_truth.purpose == split].set_index(key_col)
        for split in ("learn", "score")
    )
    predictions = pd.DataFrame(
        job(spark, data_dir / "sf0.1").toArrow().to_pydict()
    ).set_index(key_col)
    assert predictions[label_col].to_dict() == holdout[label_col].to_dict()

    baseline_scores = holdout.strongest.map(
        train.groupby("strongest")[label_col].mean()
    )
    baseline_auc = area_under_roc(
        baseline_scores.fillna(train[label_col].mean()), holdout[label_col]
    )
    assert baseline_auc > 0.6
    assert (
        area_under_roc(predictions.probability, predictions[label_col])
        >= baseline_auc - tolerance
    )


@pytest.mark.parametrize("model", MODELS)
def test_edge_case_rows_are_labelled_and_scored(spark, awkward, model):
    job, spec, key_col, label_col, _ = MODELS[model]
    ground_truth = run_duckdb_query(awkward, SPECS.statement(spec)).to_pylist()
    predictions = job(spark, awkward).collect()
    expected = {
        row[key_col]: row[label_col]
        for row in ground_truth
        if row["purpose"] == "score"
    }
    assert {row[key_col]: row[label_col] for row in predictions} == expected != {}
    assert all(0 < row.probability < 1 for row in predictions)


def test_scores_without_training_data_or_label_leakage(spark, shop):
    for order_id in (1, 2):
        shop.order(order_id, post_date=datetime.datetime(2025, 1, 1))
    shop.post(3, "shop_order_refund", post_parent=1)
    scores = collect_as_dict(
        learn_refund_risk(spark, shop.write()), "refunded", "probability"
    )
    assert scores == {True: pytest.approx(0.5), False: pytest.approx(0.5)}
