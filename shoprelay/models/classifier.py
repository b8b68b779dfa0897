"""Logistic regression on categorical features, trained with a single scan of the examples."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprelay.storage.folders import Scratch

_NUM_HASH_FEATURES = 2**15
_STANDARD_ERRORS = 2.0


def train_classifier(
    examples: DataFrame, features: list[str], label_col: str, model_dir: str
) -> None:
    """Fit a classifier for the boolean `label_col` and save it to a new directory.

    Identical examples are aggregated into weighted rows, so the solver iterates over distinct value
    combinations rather than raw rows. The L1 penalty decreases as the sample grows: a feature value
    gets a nonzero coefficient only if its effect exceeds about `_STANDARD_ERRORS` standard errors,
    so uninformative features add no noise.
    """
    spark = examples.sparkSession
    # One example per class with null features keeps the fit defined when the data has only one class.
    priors = spark.range(2).selectExpr("DOUBLE(id) AS label", "1 AS count")
    counts = examples.groupBy(
        *features, F.col(label_col).cast("double").alias("label")
    ).count()
    with Scratch(spark) as scratch:
        train_df = counts.unionByName(priors, allowMissingColumns=True)
        train_df = scratch.table(train_df.hint("rebalance"))
        n_examples, n_positives = train_df.agg(
            F.sum("count"), F.expr("sum(label * count)")
        ).first()
        base_rate = n_positives / n_examples
        hasher = FeatureHasher(
            inputCols=features,
            categoricalCols=features,
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
        )
        regression = LogisticRegression(
            weightCol="count",
            probabilityCol="probabilities",
            elasticNetParam=1.0,
            regParam=_STANDARD_ERRORS
            * math.sqrt(base_rate * (1 - base_rate) / n_examples),
            tol=1e-4,
        )
        Pipeline(stages=[hasher, regression]).fit(train_df).save(model_dir)


def score(df: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's predicted `probability`. Null and unseen feature values have no effect."""
    scored = PipelineModel.load(model_dir).transform(df)
    return scored.select(
        *df.columns, vector_to_array("probabilities")[1].alias("probability")
    )
