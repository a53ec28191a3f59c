"""Logistic regression on categorical features, trained once and persisted for scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.text import or_empty
from tallyweave.sources.commits import CommitLog
from tallyweave.workspace import materialize

_NUM_FEATURES = 2**14


def bucketize(value: Column, boundaries: Sequence[float]) -> Column:
    """Return the number of ascending ``boundaries`` that ``value`` exceeds, preserving nulls."""
    return sum((value > boundary).cast("int") for boundary in boundaries)


def evidence(features: Mapping[str, Column]) -> Column:
    """Encode categorical features as an array of ``name=value`` terms.

    A missing value is its own category, and unseen values are safe at scoring time.
    """
    terms = (
        F.concat(F.lit(f"{name}="), or_empty(value)) for name, value in features.items()
    )
    return F.array(*terms).alias("evidence")


def train_classifier(train_df: DataFrame, path: str, reg_param: float = 0.001) -> None:
    """Train a model to predict the 0/1 ``label`` from ``evidence`` and publish it under ``path``.

    Identical examples are aggregated into one weighted row, so the optimizer scans few rows. One
    featureless example per label is added, so an empty training set gives a probability of 0.5.
    """
    spark = train_df.sparkSession
    prior = spark.range(2, numPartitions=1).select(
        F.array().cast("array<string>").alias("evidence"), F.col("id").alias("label")
    )
    weighted = (
        train_df.select(*prior.columns).union(prior).groupBy(*prior.columns).count()
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=reg_param, maxIter=50, tol=1e-4
    )
    model = estimator.fit(_with_features(materialize(weighted, "examples")))

    commit_log = CommitLog(spark, path)
    model_dir = f"model-{commit_log.next_version()}"
    model.save(f"{path}/{model_dir}")
    commit_log.commit({"model": model_dir})


def with_probability(df: DataFrame, path: str, output_col: str) -> DataFrame:
    """Replace ``evidence`` with the probability of label 1 from the latest model at ``path``."""
    latest_commit = CommitLog(df.sparkSession, path).latest
    if not latest_commit:
        raise FileNotFoundError(f"{path} has no trained model")
    model = LogisticRegressionModel.load(f"{path}/{latest_commit['model']}")
    probability = vector_to_array(F.col("probability"))[1].alias(output_col)
    return (
        model.transform(_with_features(df))
        .select(*df.columns, probability)
        .drop("evidence")
    )


def _with_features(df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=_NUM_FEATURES, inputCol="evidence", outputCol="features"
    )
    return hashing_tf.transform(df)
