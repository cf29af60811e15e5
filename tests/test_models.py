"""Test fitted models for accuracy on held-out rows and recovery of known effects in synthetic data."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from loadprism import read_run
from loadprism.models.capacity import capacity_forecast
from loadprism.models.incidents import incident_root_causes
from loadprism.models.latency_modes import latency_modes
from loadprism.models.path_profiles import path_profile_clusters
from loadprism.models.step_duration import step_duration_model
from loadprism.models.tx_failure import tx_failure_model
from loadprism.queries.estimates import TRAINING_END
from tests.builders import (
    time_at,
    make_edge_case_rows,
    make_run,
    collect_rows,
    make_run_from_durations,
)
from tests.comparison import open_duckdb


@pytest.fixture(scope="module")
def planted_run(spark):
    """Build a synthetic run with known effects.

    Transactions usually fail after a server error, and a step's duration is that of its slowest request plus a
    fixed overhead per label.
    """
    rng = random.Random(14)
    overheads = {"Home": 200, "Report": 4000, None: 900}
    tx, steps, requests = [], [], []
    for tx_id in range(1500):
        start = time_at(seconds=30 * tx_id)
        label = rng.choice(list(overheads))
        has_error = rng.random() < 0.15
        durations = [rng.randrange(1, 5000) for _ in range(rng.randrange(4))]
        statuses = [503 if has_error else 200, 200, None]
        tx.append(
            (
                tx_id,
                rng.choice([1, 2, None]),
                int(rng.random() > (0.9 if has_error else 0.03)),
                None,
                start,
            )
        )
        steps.append(
            (
                tx_id,
                1,
                1,
                label,
                max(durations, default=0) + overheads[label],
                None,
                start,
            )
        )
        requests += [
            (tx_id, 1, "/app/api/x", None, ms, None, status)
            for ms, status in zip(durations, statuses)
        ]
    return make_run(
        spark,
        tx=tx,
        steps=steps,
        requests=[*requests, (1400, 1, None, None, -1), (None, None)],
    )


def test_duration_model_recovers_known_overheads(planted_run):
    predictions = step_duration_model(planted_run, TRAINING_END).collect()
    held_out_successes = planted_run.tx.where(
        (col("success") == 1) & (col("start_time") >= TRAINING_END)
    )
    assert (
        sorted(row.tx_id for row in predictions)
        == sorted(row.tx_id for row in held_out_successes.collect())
        != []
    )
    assert all(row.predicted_ms == row.time_active for row in predictions)


@pytest.mark.parametrize("is_planted", [True, False])
def test_failure_model_auc_and_calibration_on_held_out_tx(
    spark, large_data_dir, planted_run, is_planted
):
    run = planted_run if is_planted else read_run(spark, large_data_dir)
    scored_pdf = tx_failure_model(run, TRAINING_END).toArrow().to_pandas()
    n_failed = scored_pdf.failed.sum()
    mann_whitney_u = (
        scored_pdf.fail_chance.rank()[scored_pdf.failed].sum()
        - n_failed * (n_failed + 1) / 2
    )
    assert mann_whitney_u / n_failed / (len(scored_pdf) - n_failed) >= 0.70
    assert scored_pdf.fail_chance.mean() == pytest.approx(
        scored_pdf.failed.mean(), abs=0.05
    )


def test_duration_model_beats_label_median_baseline_on_held_out_steps(
    spark, large_data_dir
):
    predictions = step_duration_model(
        read_run(spark, large_data_dir), TRAINING_END
    ).toArrow()
    with open_duckdb(large_data_dir) as connection:
        connection.register("predicted", predictions)
        ((n_missing, model_mae, baseline_mae),) = connection.sql(f"""
            WITH steps AS (SELECT s.* FROM tx_steps s JOIN tx USING (tx_id) WHERE success = 1 AND time_active > 0),
            training AS (SELECT * FROM steps WHERE start_time < '{TRAINING_END}'),
            medians AS (SELECT label, median(time_active) AS usual FROM training GROUP BY label)
            SELECT count(*) - count(predicted_ms), avg(abs(s.time_active - predicted_ms)),
                   avg(abs(s.time_active - coalesce(usual, (SELECT median(time_active) FROM training))))
            FROM steps s LEFT JOIN predicted USING (tx_id, step_id) LEFT JOIN medians USING (label)
            WHERE start_time >= '{TRAINING_END}'""").fetchall()
    assert n_missing == 0
    assert model_mae <= 0.4 * baseline_mae


@pytest.mark.parametrize(
    ("model", "table", "outcome", "prediction"),
    [
        (tx_failure_model, "tx", "success", "fail_chance"),
        (step_duration_model, "step", "time_active", "predicted_ms"),
    ],
)
def test_predictions_handle_edge_cases_without_target_leakage(
    spark, model, table, outcome, prediction
):
    run = make_run(spark, *make_edge_case_rows(seed=3).values())
    cutoff = time_at(minutes=30)
    altered_outcome = col(outcome) * when(col("start_time") >= cutoff, 3).otherwise(1)
    altered_run = run.transformed(
        lambda name, df: (
            df.withColumn(outcome, altered_outcome) if name == table else df
        )
    )

    before, after = (
        sorted(row[prediction] for row in model(r, cutoff).collect())
        for r in (run, altered_run)
    )

    assert before and all(math.isfinite(value) and value >= 0 for value in before)
    assert after == pytest.approx(before)
    untrained_rows = model(run, time_at(minutes=-1)).collect()
    assert len(untrained_rows) > len(before) and all(
        row[prediction] >= 0 for row in untrained_rows
    )


def test_path_clusters_are_compact_and_converged(spark, data_dir):
    paths_pdf = path_profile_clusters(read_run(spark, data_dir)).toArrow().to_pandas()
    points = paths_pdf[["log_ms", "log_bytes"]].to_numpy()
    assert set(paths_pdf.cluster_no) == set(range(5))
    centroids = np.array(
        [
            points[paths_pdf.cluster_no == cluster_no].mean(axis=0)
            for cluster_no in range(5)
        ]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), paths_pdf.cluster_no]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.99
    assert (
        assigned_sq_distances.sum()
        <= 0.25 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_path_clusters_recover_known_profiles_ordered_by_latency(spark):
    rng = random.Random(15)
    profiles = [(5, 100), (40, 10**7), (300, 10), (3000, 10**5), (60_000, 10**10)]
    requests = [
        (
            1,
            1,
            f"/{cluster_no}/{i}",
            "u",
            int(ms * rng.uniform(1, 1.5)),
            int(size * rng.uniform(1, 1.5)),
        )
        for cluster_no, (ms, size) in enumerate(profiles)
        for i in range(40)
    ]
    paths = path_profile_clusters(
        make_run(spark, requests=[*requests, (1, 1, None, "u", 5, 5)])
    ).collect()
    assert len(paths) == 200 and all(
        row.path.startswith(f"/{row.cluster_no}/") for row in paths
    )


def test_each_distinct_profile_gets_own_cluster_when_fewer_than_k(spark):
    profiles = {
        "/a": (1, 1),
        "/b": (1, 1),
        "/c": (50, 0),
        "/d": (0, 0),
        "/negative": (-1, 5),
        "/unsized": (5, None),
    }
    run = make_run(
        spark,
        requests=[(1, 1, path, "u", *profile) for path, profile in profiles.items()],
    )
    clusters_df = path_profile_clusters(run).select("path", "cluster_no")
    assert dict(collect_rows(clusters_df)) == {"/a": 1, "/b": 1, "/c": 2, "/d": 0}
    assert path_profile_clusters(make_run(spark)).isEmpty()


def weighted_densities(
    x: np.ndarray, modes: list[tuple[float, float, float]]
) -> np.ndarray:
    return np.array(
        [
            w * np.exp(-(((x - mean) / sd) ** 2) / 2) / (sd * math.sqrt(math.tau))
            for w, mean, sd in modes
        ]
    )


def reference_m_step(
    x: np.ndarray, responsibilities
) -> list[tuple[float, float, float]]:
    modes = []
    for weights in filter(np.any, responsibilities):
        mean = np.average(x, weights=weights)
        modes.append(
            (
                weights.mean(),
                mean,
                max(math.sqrt(np.average((x - mean) ** 2, weights=weights)), 0.05),
            )
        )
    return modes


def test_latency_modes_converge_and_recover_known_slow_mode(spark):
    rng = random.Random(10)
    series = {
        "cached": [
            int(rng.lognormvariate(*((8, 0.2) if rng.random() < 0.3 else (6, 0.3))))
            for _ in range(5000)
        ],
        "single": [int(rng.lognormvariate(7, 0.4)) for _ in range(800)],
        "constant": [2000] * 30,
        "nearly constant": [2000] * 30 + [2001] * 10,
        "outlier": [100] * 500 + [10**9],
        "three": [10] * 20 + [100] * 20 + [1000] * 20,
    }
    run = make_run_from_durations(
        spark, series | {"too few": [5] * 29 + [0, -1, None], None: [5] * 40}
    )
    fits = {row.label: row for row in latency_modes(run).collect()}

    assert {label: fit.n for label, fit in fits.items()} == {
        label: len(values) for label, values in series.items()
    }
    assert fits["cached"][2:7] == pytest.approx((6, 0.3, 8, 0.2, 0.3), abs=0.03)
    for label, fit in fits.items():
        x = np.log(series[label])
        modes = [
            (1 - fit.slow_weight, fit.fast_mean, fit.fast_sd),
            (fit.slow_weight, fit.slow_mean, fit.slow_sd),
        ]
        density = weighted_densities(x, modes)
        baseline_density = weighted_densities(
            x, reference_m_step(x, [x <= x.mean(), x > x.mean()])
        )
        assert (
            0 < fit.slow_weight < 1
            and fit.fast_mean <= fit.slow_mean
            and min(fit.fast_sd, fit.slow_sd) >= 0.05
        )
        assert fit.log_likelihood == pytest.approx(np.log(density.sum(axis=0)).mean())
        assert fit.log_likelihood >= np.log(baseline_density.sum(axis=0)).mean() - 0.001
        assert np.array(
            reference_m_step(x, density / density.sum(axis=0))
        ) == pytest.approx(np.array(modes), abs=0.002)


def test_capacity_is_extrapolated_from_load_ramp_despite_outage(spark):
    """Search latency doubles at a load of 300 and Pay's failure rate reaches 20% at 250; the ramp ends at 200."""
    rng = random.Random(11)
    tx, steps = [], []
    for minute in range(300):
        load = 20 + 3 * (minute // 5 + 1)
        for label in rng.choices(["Search", "Pay", "Home"], k=load):
            slowdown = 2 ** ((load / 300) ** 2) if label == "Search" else 1
            failure_prob = (
                0.7
                if 100 <= minute < 110
                else 0.2 * load / 250 if label == "Pay" else 0
            )
            tx.append((len(tx), 1, int(rng.random() >= failure_prob)))
            duration = int(1000 * slowdown * rng.lognormvariate(0, 0.1))
            steps.append(
                (len(tx) - 1, 1, 1, label, duration, 0, time_at(minutes=minute))
            )
    steps += [
        (-1, 1, 1, "Orphan", None, 0, time_at(minutes=1)),
        (0, 0, 1, None, -5, 0, None),
        (-2, 1, 1, "Undated"),
    ]

    forecast_df = capacity_forecast(
        make_run(spark, tx=tx, steps=steps), max_failure_rate=0.2
    )
    home, orphan, pay, search, undated = forecast_df.orderBy("label").collect()

    assert (search.limited_by, search.capacity) == (
        "latency",
        pytest.approx(300, rel=0.03),
    )
    assert (search.idle_ms, search.headroom) == pytest.approx((1000, 1.5), rel=0.03)
    assert (pay.limited_by, pay.capacity) == ("failures", pytest.approx(250, rel=0.15))
    assert (home.limited_by, home.capacity, home.peak_load) == (None, None, 200)
    assert (home.status, pay.status) == ("no_rise", "limited")
    for row, n_steps in ((orphan, 1), (undated, 0)):
        assert (row.n_steps, row.status) == (n_steps, "too_few_steps") and set(
            row[3:-1]
        ) == {None}


def test_injected_incidents_are_detected_with_root_causes(spark):
    rng = random.Random(12)
    tx = []
    steps = []
    requests = [
        (None, None, None, None, None, None, None, time_at(minutes=1)),
        (1, 1, "/undated"),
    ]
    for tx_id in range(7200):
        minute = tx_id // 60
        script_id = rng.choice([1, 2, 3])
        label = rng.choice(["Home", "Pay", None])
        tx.append((tx_id, script_id, 1))
        steps.append((tx_id, 1, 1, label))
        for host in ("api.test", "cdn.test"):
            path = rng.choice([f"/item/{tx_id}", "/list"])
            is_slow = 30 <= minute < 45 and host == "api.test" and path != "/list"
            is_failing = 80 <= minute < 90 and script_id == 2 and label == "Pay"
            status = 503 if rng.random() < (0.6 if is_failing else 0.005) else 200
            duration = int(rng.lognormvariate(7.5 if is_slow else 5, 0.4))
            requests.append(
                (
                    tx_id,
                    1,
                    path,
                    f"https://{host}{path}",
                    duration,
                    0,
                    status,
                    time_at(minutes=minute),
                )
            )

    run = make_run(
        spark, scripts=[(2, "checkout")], tx=tx, steps=steps, requests=requests
    )
    error, latency = (
        incident_root_causes(run)
        .where("rank_no = 1")
        .orderBy("kind")
        .toArrow()
        .to_pylist()
    )

    assert (latency["incident_start"], latency["incident_end"]) == (
        time_at(minutes=30),
        time_at(minutes=45),
    )
    assert (latency["cause"], latency["host"], latency["endpoint"]) == (
        "host+endpoint",
        "api.test",
        "/item/{id}",
    )
    assert (error["incident_start"], error["incident_end"]) == (
        time_at(minutes=80),
        time_at(minutes=90),
    )
    assert (error["cause"], error["script_name"], error["label"]) == (
        "script_id+label",
        "checkout",
        "Pay",
    )
    assert min(error["explained_share"], latency["explained_share"]) > 0.9


def test_root_causes_with_equal_counts_are_both_reported(spark):
    requests = [
        (
            tx_id,
            1,
            path,
            f"https://api.test{path}",
            100,
            0,
            503 if is_error else 200,
            time_at(minutes=tx_id // 10),
        )
        for tx_id in range(600)
        for path in ("/a", "/b", "/c")
        for is_error in [200 <= tx_id < 300 and path != "/c"]
    ]
    causes = incident_root_causes(make_run(spark, requests=requests)).orderBy("rank_no")
    assert collect_rows(causes.select("cause", "endpoint")) == [
        ("site", None),
        ("endpoint", "/a"),
        ("endpoint", "/b"),
    ]
