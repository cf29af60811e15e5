"""Predict whether a transaction will fail from its first step."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    min_by,
    struct,
    when,
)

from loadprism.functions.outcomes import failed
from loadprism.functions.text import normalize_endpoint
from loadprism.operators.relations import filter_with_start_time
from loadprism.operators.request_reports import API_PREFIX
from loadprism.run import Run, single_run
from loadprism.sources.scratch import (
    broadcast_if_small,
    prepare_lookup_table,
    materialize,
)

_CATEGORIES = ["script_id", "label"]
_NUM_HASHED_FEATURES = 2**14


def _log_duration() -> Column:
    """Return the natural log of the duration, or null if the duration is not positive."""
    return log("time_active")


def _get_first_steps(run: Run, cutoff: datetime) -> DataFrame:
    first_step = min_by(struct("step_id", "label", "time_active"), "step_id").alias(
        "first"
    )
    is_training = (col("start_time") < cutoff).alias("trains")
    return (
        filter_with_start_time(run.tx)
        .join(run.steps.groupBy("tx_id").agg(first_step), "tx_id")
        .select("tx_id", "script_id", "first.*", failed().alias("failed"), is_training)
    )


def _with_slowness(df: DataFrame, key: str) -> DataFrame:
    """Add ``slowness``: the log duration minus its training-set mean for the same ``key``."""
    baselines = (
        df.filter("trains").groupBy(key).agg(avg(_log_duration()).alias("usual"))
    )
    joined = df.join(prepare_lookup_table(baselines, "usual-durations"), key, "left")
    return joined.withColumn("slowness", _log_duration() - col("usual"))


def _build_request_features(
    run: Run, first_steps: DataFrame, api_prefix: str
) -> DataFrame:
    """Build slowness and error features from the requests of each transaction's first step.

    API calls get separate features because they reveal back-end degradation.
    """
    first_step_keys = broadcast_if_small(first_steps).select(
        "tx_id", "step_id", "trains"
    )
    requests = run.requests.join(first_step_keys, ["tx_id", "step_id"]).select(
        "tx_id",
        "trains",
        normalize_endpoint("path").alias("endpoint"),
        "time_active",
        "status_code",
    )
    status = col("status_code")
    is_api = col("endpoint").startswith(api_prefix)
    error_flags = {
        "no_answer": status.isNull(),
        "refused": status.between(400, 499),
        "server_error": status >= 500,
    }
    flags = {
        **error_flags,
        **{f"api_{name}": is_api & is_error for name, is_error in error_flags.items()},
    }
    return (
        _with_slowness(materialize(requests, "first-requests"), "endpoint")
        .groupBy("tx_id")
        .agg(
            avg("slowness").alias("request_slowness"),
            avg(when(is_api, col("slowness"))).alias("api_slowness"),
            *(bool_or(flag).cast("double").alias(name) for name, flag in flags.items()),
        )
    )


def _build_examples(run: Run, cutoff: datetime, api_prefix: str) -> DataFrame:
    first_steps = materialize(_get_first_steps(run, cutoff), "first-steps")
    request_features = _build_request_features(run, first_steps, api_prefix)
    numeric_columns = [
        "slowness",
        "excess_slowness",
        *request_features.drop("tx_id").columns,
    ]
    examples = (
        _with_slowness(first_steps, "label")
        .withColumn("excess_slowness", greatest("slowness", lit(0.0)))
        .join(request_features, "tx_id", "left")
        .select("tx_id", "failed", "trains", *_CATEGORIES, *numeric_columns)
    )
    # Feature hashing needs no vocabulary, ignores nulls and gives unseen values no weight.
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=[*_CATEGORIES, *numeric_columns],
        categoricalCols=_CATEGORIES,
        outputCol="features",
    )
    return hasher.transform(materialize(examples, "failure-examples"))


@single_run
def tx_failure_model(
    run: Run, cutoff: datetime, api_prefix: str = API_PREFIX
) -> DataFrame:
    """Train a logistic regression on the transactions that start before ``cutoff`` and score all later ones.

    Features come only from a transaction's script, its first step and that step's requests. Returns each
    later transaction with its actual outcome (``failed``) and predicted failure probability (``fail_chance``).
    """
    examples = _build_examples(run, cutoff, api_prefix)
    train_df = examples.filter("trains").withColumn(
        "target", col("failed").cast("double")
    )
    test_df = examples.filter(~col("trains"))
    n_train, n_failed = train_df.agg(count("*"), count_if("failed")).first()
    if n_failed in (0, n_train):
        # Without both classes in the training set, fall back to the Laplace-smoothed base rate.
        return test_df.select(
            "tx_id", "failed", lit((n_failed + 1) / (n_train + 2)).alias("fail_chance")
        )
    # This L2 penalty is equivalent to a standard normal prior on each weight, so it weakens as the training set grows.
    estimator = LogisticRegression(
        labelCol="target",
        regParam=1 / n_train,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    predictions = estimator.fit(train_df).transform(test_df)
    return predictions.select(
        "tx_id", "failed", vector_to_array("probability")[1].alias("fail_chance")
    )
