"""Test the percentile definitions and the running aggregates they are built on."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadprism.operators.percentiles import (
    nearest_rank_percentile,
    build_ranked_histogram,
    strict_percentile,
)
from loadprism.operators.running import with_running_aggregate
from tests.builders import make_table, collect_rows, make_run_from_durations

KNOWN_SERIES = {
    "hundred": ([*range(1, 101)], (87, 92, 97)),
    "six": ([*range(1, 7)], (0, 0, 0)),
    "seven": ([*range(1, 8)], (7, 0, 0)),
    "eleven": ([*range(1, 12)], (11, 11, 0)),
    "exact boundary": ([*range(1, 21)], (19, 20, 0)),
    "twenty-one": ([*range(1, 22)], (19, 20, 21)),
    "constant": ([5] * 50, (0, 0, 0)),
    "tied body": ([1] * 90 + [2] * 5 + [3] * 5, (2, 3, 0)),
    "one outlier": ([1] * 99 + [9000], (9000, 9000, 9000)),
    "untimed rows count": ([*range(1, 91)] + [None] * 10, (87, 0, 0)),
    "all untimed": ([None] * 30, (0, 0, 0)),
}


def aggregate(spark, series, *agg_exprs) -> dict:
    histogram_df = build_ranked_histogram(
        make_run_from_durations(spark, series).steps, ["label"]
    )
    return {
        row[0]: row[1:]
        for row in collect_rows(histogram_df.groupBy("label").agg(*agg_exprs))
    }


def test_strict_percentile_on_known_series(spark):
    series = {name: values for name, (values, _) in KNOWN_SERIES.items()}
    actual = aggregate(spark, series, *map(strict_percentile, (85, 90, 95)))
    assert actual == {name: expected for name, (_, expected) in KNOWN_SERIES.items()}


DURATIONS = (
    st.none()
    | st.integers(-5, 5)
    | st.integers(-20_000, 20_000)
    | st.integers(-(2**63), 2**63 - 1)
)


@settings(max_examples=8)
@given(
    st.lists(st.lists(DURATIONS, min_size=1, max_size=60), min_size=20, max_size=20),
    st.integers(0, 100),
)
def test_strict_and_nearest_rank_percentiles_match_definitions(spark, groups, percent):
    series = {str(i): values for i, values in enumerate(groups)}
    actual = aggregate(
        spark, series, strict_percentile(percent), nearest_rank_percentile(percent)
    )
    for name, values in series.items():
        non_null = [value for value in values if value is not None]
        strict = [
            v
            for v in non_null
            if 100 * sum(other < v for other in non_null) > percent * len(values)
        ]
        nearest = [
            v
            for v in non_null
            if 100 * sum(other <= v for other in non_null) >= percent * len(values)
        ]
        assert actual[name] == (min(strict, default=0), min(nearest, default=None))


def test_out_of_range_percent_raises():
    with pytest.raises(ValueError, match="between 0 and 100"):
        strict_percentile(101)


@pytest.mark.parametrize(
    ("band_bits", "combine"),
    [((), sum), ((3,), sum), ((2, 3), sum), ((2, 3), max), ((4,), min)],
)
def test_running_aggregates_are_independent_of_band_bits(spark, band_bits, combine):
    rng = random.Random(3)
    groups = {
        key: [*sorted(rng.sample(range(-200, 200), 60)), None]
        for key in ("a", "b", None)
    }
    values = {
        (key, position): rng.randrange(-9, 99)
        for key, positions in groups.items()
        for position in positions
    }
    df = make_table(
        spark,
        "key string, place bigint, value bigint",
        [(*row_key, v) for row_key, v in values.items()],
    )

    result = collect_rows(
        with_running_aggregate(
            df, ["key"], "place", "value", band_bits, combine.__name__
        )
    )

    assert len(result) == len(values)
    for key, position, _, running_agg, group_agg in result:
        ordered_values = [values[key, other] for other in groups[key]]
        preceding = ordered_values[: groups[key].index(position)]
        assert (running_agg, group_agg) == (
            combine(preceding) if preceding else None,
            combine(ordered_values),
        )
