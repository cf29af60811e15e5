"""Fit a fast and a slow mode to each label's durations, such as those caused by cache hits and misses."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, floor, greatest, log, log1p

from loadprism.operators.percentiles import build_histogram
from loadprism.operators.relations import filter_labelled, successful_steps
from loadprism.run import Run, single_run
from loadprism.sources.scratch import prepare_lookup_table, materialize

_PARAMETERS = ["fast_mean", "fast_sd", "slow_mean", "slow_sd", "slow_weight"]
_SCHEMA = ", ".join(["label string", *(f"{name} double" for name in _PARAMETERS)])

#: Bins per unit of log duration. The logarithm of a 64-bit duration never exceeds 44, so a label has at
#: most 22,000 bins, each far narrower than the narrowest mode.
_BINS_PER_UNIT = 500


def _make_em_fitter(
    min_sd: float, tolerance: float
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Return a function that runs expectation-maximisation (EM) on one label's bins, starting from a split at its mean."""

    def fit_mixture(bins: pd.DataFrame) -> pd.DataFrame:
        bins = bins.sort_values("mean")
        n, mean, mean_square = (
            bins[name].to_numpy(float) for name in ("n", "mean", "mean_square")
        )
        is_slow = bins["is_slow"].to_numpy()
        responsibilities = (
            np.array([~is_slow, is_slow], float)
            if len(set(is_slow)) == 2
            else np.full((2, len(n)), 0.5)
        )
        prev_params = np.inf
        while True:
            mass = np.maximum(responsibilities * n / n.sum(), 1e-300)
            weight = mass.sum(axis=1)
            mu = mass @ mean / weight
            sd = np.sqrt(np.maximum(mass @ mean_square / weight - mu**2, min_sd**2))
            params = np.array([mu, sd, weight])
            if np.abs(params - prev_params).max() < tolerance:
                break
            prev_params = params
            squared_distance = mean_square - 2 * np.outer(mu, mean) + mu[:, None] ** 2
            log_density = np.log(weight / sd)[:, None] - squared_distance / (
                2 * sd[:, None] ** 2
            )
            responsibilities = np.exp(log_density - np.logaddexp(*log_density))
        fast, slow = np.argsort(mu)
        slow_weight = np.clip(weight[slow], 1e-15, 1 - 1e-15)
        return pd.DataFrame(
            [
                (
                    bins["label"].iloc[0],
                    mu[fast],
                    sd[fast],
                    mu[slow],
                    sd[slow],
                    slow_weight,
                )
            ]
        )

    return fit_mixture


def _log_density(x: Column) -> Column:
    def weighted_log_pdf(mode: str, weight: Column) -> Column:
        sd = col(f"{mode}_sd")
        return (
            log(weight / (sd * math.sqrt(math.tau)))
            - ((x - col(f"{mode}_mean")) / sd) ** 2 / 2
        )

    fast = weighted_log_pdf("fast", 1 - col("slow_weight"))
    slow = weighted_log_pdf("slow", col("slow_weight"))
    return greatest(fast, slow) + log1p(exp(-F.abs(fast - slow)))


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * col("n")) / F.sum("n")


@single_run
def latency_modes(
    run: Run, min_steps: int = 30, min_sd: float = 0.05, tolerance: float = 5e-4
) -> DataFrame:
    """Fit a two-component Gaussian mixture to the log durations of each label's successful steps.

    Each label is fitted in a single task, on a bounded number of bins, until every parameter changes by less
    than ``tolerance``. ``log_likelihood``, the mean log density, is then computed over the exact durations.
    """
    steps = filter_labelled(successful_steps(run)).where(col("time_active") > 0)
    histogram = materialize(build_histogram(steps, ["label"]), "histogram")
    log_ms = log("time_active")
    label_stats = histogram.groupBy("label").agg(
        F.sum("n").alias("n_steps"), _weighted_mean(log_ms).alias("label_mean")
    )
    bins = (
        histogram.join(
            prepare_lookup_table(
                label_stats.where(col("n_steps") >= min_steps), "labels"
            ),
            "label",
        )
        .groupBy(
            "label",
            (log_ms > col("label_mean")).alias("is_slow"),
            floor(log_ms * _BINS_PER_UNIT).alias("cell"),
        )
        .agg(
            F.sum("n").alias("n"),
            _weighted_mean(log_ms).alias("mean"),
            _weighted_mean(log_ms * log_ms).alias("mean_square"),
        )
    )
    modes = bins.groupBy("label").applyInPandas(
        _make_em_fitter(min_sd, tolerance), _SCHEMA
    )
    return (
        histogram.join(prepare_lookup_table(modes, "modes"), "label")
        .groupBy("label", *_PARAMETERS)
        .agg(
            F.sum("n").alias("n"),
            _weighted_mean(_log_density(log_ms)).alias("log_likelihood"),
        )
        .select("label", "n", *_PARAMETERS, "log_likelihood")
    )
