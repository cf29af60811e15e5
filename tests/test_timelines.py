"""Tests for the timeline operators, using hand-computed expected rows."""

from __future__ import annotations

from loadprism.operators import timelines
from tests.builders import time_at, make_run
from tests.comparison import assert_rows


def make_step(
    label: str | None, duration: int | None, minute: float, tx_id: int = 1
) -> tuple:
    return tx_id, 1, 1, label, duration, 0, time_at(minutes=minute)


def make_request(start_ms: int, duration: int | None, size: int | None = None) -> tuple:
    return None, None, "/", "u", duration, size, 200, time_at(milliseconds=start_ms)


def test_load_timeline_buckets_each_table_by_its_own_start_minute(spark):
    tx = [
        (1, 1, 1, None, time_at(seconds=59)),
        (2, 1, None, None, time_at()),
        (3, 1, 2, None, time_at(minutes=3)),
        (4, 1, 0),
    ]
    steps = [
        make_step("A", 100, 0),
        make_step("A", 201, 0.5),
        make_step("A", None, 0.5),
        make_step("A", None, 1),
    ]
    run = make_run(
        spark,
        tx=tx,
        steps=steps,
        requests=[make_request(60_000, 1, 7)] * 2 + [make_request(180_000, 1)],
    )
    assert_rows(
        timelines.load_timeline(run),
        (time_at(minutes=0), 2, 1, 3, 0, 0, 150.5, 2),
        (time_at(minutes=1), 0, 0, 1, 2, 14, None, 2),
        (time_at(minutes=3), 1, 1, 0, 1, 0, None, 3),
    )


def test_back_to_back_requests_are_not_concurrent(spark):
    requests = [
        make_request(0, 100),
        make_request(100, 100),
        make_request(200, 150_000),
        make_request(300, 0),
        make_request(400, -5),
    ]
    requests += [make_request(120_000, 10)] * 2 + [make_request(130_000, 10)] * 2
    assert_rows(
        timelines.concurrency_timeline(make_run(spark, requests=requests)),
        (time_at(minutes=0), 3, 1, time_at()),
        (time_at(minutes=2), 4, 3, time_at(minutes=2)),
    )


def test_request_with_out_of_range_duration_stays_in_flight(spark):
    run = make_run(
        spark,
        requests=[
            make_request(0, 10**16),
            make_request(5, 2**63 - 1),
            make_request(60_000, 1),
        ],
    )
    assert_rows(
        timelines.concurrency_timeline(run),
        (time_at(minutes=0), 2, 2, time_at(milliseconds=5)),
        (time_at(minutes=1), 1, 3, time_at(minutes=1)),
    )


def test_load_counts_all_steps_and_latency_uses_only_successful_tx(spark):
    high_load_steps = [make_step("A", 100 * i, 0) for i in range(1, 5)] + [
        make_step("A", 9000, 0, tx_id=2)
    ] * 16
    low_load_steps = [
        make_step("A", 50, 1),
        make_step(None, -10, 1),
        *[make_step("A", 70, 2)] * 3,
    ]
    assert_rows(
        timelines.latency_under_load(
            make_run(
                spark, tx=[(1, 1, 1), (2, 1, 0)], steps=high_load_steps + low_load_steps
            )
        ),
        ("A", 10, 4, 250.0, 200, 400),
        ("A", 1, 1, 50.0, 50, 50),
        (None, 1, 1, -10.0, -10, -10),
        ("A", 2, 3, 70.0, 70, 70),
    )


def test_each_step_falls_in_three_rolling_windows(spark):
    steps = [make_step("A", 100 * i, 5) for i in range(1, 8)] + [
        make_step("A", None, 10),
        make_step(None, 1, 10),
    ]
    assert_rows(
        timelines.rolling_step_percentiles(make_run(spark, steps=steps)),
        ("A", time_at(minutes=-20), 7, 0.7, 0.0, 0.0),
        ("A", time_at(minutes=-10), 8, 0.0, 0.0, 0.0),
        ("A", time_at(minutes=0), 8, 0.0, 0.0, 0.0),
        ("A", time_at(minutes=10), 1, 0.0, 0.0, 0.0),
    )


def test_failure_episode_starts_at_exactly_twice_baseline_rate_and_ends_at_empty_window(
    spark,
):
    """The baseline failure rate is 5/20. Failed/total transactions per window: 1/2, 2/2, 0/0, 1/1, 1/3 and 0/12."""
    outcomes_by_window = {0: [0, 1], 5: [None, 0], 15: [2], 20: [0, 1, 1], 25: [1] * 12}
    tx = [
        (0, 9, success, None, time_at(minutes=minute + 1))
        for minute, outcomes in outcomes_by_window.items()
        for success in outcomes
    ]
    assert_rows(
        timelines.failure_episodes(
            make_run(spark, tx=[*tx, (0, None, 0, None, time_at()), (0, 9, 0)])
        ),
        (9, time_at(minutes=0), time_at(minutes=10), 4, 3),
        (9, time_at(minutes=15), time_at(minutes=20), 1, 1),
    )


def test_selects_best_change_point_and_breaks_ties_by_earliest_time(spark):
    durations_by_label = {"Jump": [100, 100, 400], "Bump": [100, 300, 100]}
    steps = [
        make_step(label, ms, minute)
        for label, series in durations_by_label.items()
        for minute, ms in enumerate(series)
    ] * 10
    steps += [make_step("Few", 100, 0)] * 10 + [make_step("Few", 900, 1)] * 9
    assert_rows(
        timelines.latency_change_points(make_run(spark, tx=[(1, 1, 1)], steps=steps)),
        ("Jump", time_at(minutes=2), 20, 10, 100.0, 400.0),
        ("Bump", time_at(minutes=1), 10, 20, 100.0, 200.0),
    )
