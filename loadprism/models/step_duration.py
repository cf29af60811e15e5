"""Predict a step's duration from its requests, to help detect unexplained slowness."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    percentile_approx,
    struct,
)

from loadprism.functions.moments import coalesce_zero
from loadprism.operators.relations import filter_with_start_time, successful_steps
from loadprism.run import Run, single_run
from loadprism.sources.scratch import broadcast_if_small, materialize

#: Candidate values for the fraction of a step's other request time that adds to its slowest request.
_SERIAL_SHARES = [0.0, 0.1, 0.25, 0.5, 1.0]
_MIN_TRAINING_STEPS = 5


def _build_examples(run: Run, cutoff: datetime) -> DataFrame:
    request_stats = (
        run.requests.filter(col("time_active") > 0)
        .groupBy("tx_id", "step_id")
        .agg(
            F.max("time_active").alias("slowest_ms"),
            F.sum("time_active").alias("request_ms"),
        )
    )
    steps = filter_with_start_time(successful_steps(run)).filter(col("time_active") > 0)
    return steps.join(request_stats, ["tx_id", "step_id"], "left").select(
        "tx_id",
        "step_id",
        "time_active",
        (col("start_time") < cutoff).alias("trains"),
        struct("label", col("slowest_ms").isNull().alias("is_idle")).alias("kind"),
        coalesce_zero("slowest_ms").alias("slowest_ms"),
        coalesce_zero(col("request_ms") - col("slowest_ms")).alias("other_ms"),
    )


def _estimate_network_ms(serial_share: Column | float) -> Column:
    return col("slowest_ms") + col("other_ms") * serial_share


def _fit_serial_share() -> Column:
    """Return an aggregate of the serial share that minimizes the residuals' interquartile range, and their median."""
    candidate_fits = []
    for share in _SERIAL_SHARES:
        quartiles = percentile_approx(
            col("time_active") - _estimate_network_ms(share), [0.25, 0.5, 0.75], 200
        )
        iqr = (quartiles[2] - quartiles[0]).alias("spread")
        candidate_fits.append(
            struct(
                iqr, lit(share).alias("serial_share"), quartiles[1].alias("overhead_ms")
            )
        )
    return least(*candidate_fits)


@single_run
def step_duration_model(run: Run, cutoff: datetime) -> DataFrame:
    """Train on the successful steps that start before ``cutoff`` and predict the duration of all later ones.

    Duration is modelled as the slowest request, plus a share of the other requests, plus browser
    overhead. The share and overhead are fitted per label using quantiles, which are robust to timeouts.
    Rare and unseen labels fall back to the global fit.
    """
    examples = materialize(_build_examples(run, cutoff), "duration-examples")
    train_df = examples.filter("trains")
    fits_by_kind = train_df.groupBy("kind").agg(
        count("*").alias("n"), _fit_serial_share().alias("fit")
    )
    fits_by_kind = materialize(
        fits_by_kind.filter(col("n") >= _MIN_TRAINING_STEPS), "duration-fits"
    )
    fit_with_fallback = coalesce("fit", train_df.agg(_fit_serial_share()).scalar())
    predicted_ms = _estimate_network_ms(col("fit.serial_share")) + coalesce_zero(
        "fit.overhead_ms"
    )
    return (
        examples.filter(~col("trains"))
        .join(broadcast_if_small(fits_by_kind), "kind", "left")
        .withColumn("fit", fit_with_fallback)
        .select(
            "tx_id",
            "step_id",
            "time_active",
            greatest(predicted_ms, lit(0.0)).alias("predicted_ms"),
        )
    )
