"""Test the iterative algorithms against single-machine reference implementations."""

from __future__ import annotations

import itertools
import random
import statistics
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from loadprism.models.journey_chain import journey_success_chance
from loadprism.operators.clipping import clipped_step_summary
from loadprism.operators.components import connected_components
from loadprism.operators.error_families import error_families
from tests.builders import (
    make_run,
    make_table,
    collect_rows,
    make_run_from_durations,
    sorted_rows,
)


def reference_sigma_clip(values: list[int]) -> tuple:
    sample = values
    for n_passes in itertools.count():
        mean = Fraction(sum(sample), len(sample))
        variance = sum((value - mean) ** 2 for value in sample) / len(sample)
        inliers = [value for value in sample if (value - mean) ** 2 <= 9 * variance]
        if inliers == sample:
            return (
                len(values),
                len(sample),
                n_passes,
                min(sample),
                max(sample),
                float(mean),
                statistics.pstdev(sample),
            )
        sample = inliers


@pytest.mark.parametrize("end_bins", [999, 3, 1])
def test_sigma_clipping_matches_reference(spark, end_bins):
    rng = random.Random(7)
    series = {
        "peeled": [*range(20)] * 2 + [-(10**4), 10**3, 10**6, 10**8],
        None: [int(rng.gauss(500, 40)) for _ in range(150)] + [30_000],
        "on the limit": [0] * 9 + [10],
        "past the limit": [0] * 10 + [10],
        "constant": [4] * 30,
        "garbage": [*range(900, 1000), 10**18, 2**63 - 1, -(2**63)],
        "all huge": [2**62 + offset for offset in (*range(12), 10**6)],
    }
    run = make_run_from_durations(spark, series | {"untimed": [None]})
    actual = collect_rows(clipped_step_summary(run, end_bins=end_bins))
    assert len(actual) == len(series)
    expected = {
        label: pytest.approx(reference_sigma_clip(values))
        for label, values in series.items()
    }
    assert {row[0]: row[1:] for row in actual} == expected


def test_connected_components_on_long_shuffled_chains(spark):
    nodes = random.Random(8).sample(range(-500, 500), 200)
    chains = [nodes[:150], nodes[150:]]
    edges = [edge for chain in chains for edge in itertools.pairwise(chain)]
    components_df = connected_components(
        make_table(spark, "a bigint, b bigint", edges + edges[:5])
    )
    assert sorted_rows(components_df) == sorted_rows(
        (node, min(chain)) for chain in chains for node in chain
    )


def test_error_families_match_brute_force_pairwise_comparison(spark):
    rng = random.Random(9)
    messages = [
        " ".join(rng.choices("abcdef", k=rng.randrange(1, 6))) for _ in range(120)
    ]
    messages += [
        "",
        "  ",
        "\ntrace",
        "a  b",
        "a b\ntrace",
        "a\tb",
        "x x y",
        "y x x",
        "X y z",
        "x y z",
        None,
        None,
    ]
    tx = [(100 + i, 1, 0, message) for i, message in enumerate(messages)]

    def are_similar(first: str, second: str) -> bool:
        a, b = (
            [word for word in text.split("\n")[0].split(" ") if word]
            for text in (first, second)
        )
        return (
            a == b or len(a) == len(b) >= 3 and sum(x != y for x, y in zip(a, b)) == 1
        )

    counts = Counter(message for message in messages if message is not None)
    families = []
    for message in counts:
        matches = [
            family
            for family in families
            if any(are_similar(message, other) for other in family)
        ]
        families = [family for family in families if family not in matches] + [
            {message}.union(*matches)
        ]

    assert sorted_rows(error_families(make_run(spark, tx=tx))) == sorted_rows(
        (
            message,
            counts[message],
            100 + min(map(messages.index, family)),
            len(family),
            sum(map(counts.get, family)),
        )
        for family in families
        for message in family
    )


def assert_markov_chain_solved(spark, journeys: list[tuple[list, int | None]]) -> dict:
    tx = [(tx_id, 1, success) for tx_id, (_, success) in enumerate(journeys)]
    steps = [
        (tx_id, i, 1, label)
        for tx_id, (path, _) in enumerate(journeys)
        for i, label in enumerate(path)
    ]
    run = make_run(spark, tx=tx, steps=[*steps, (-1, 1, 1, "Orphan")])

    state_ids = {
        label: i for i, label in enumerate({step[3] for step in steps} - {None})
    }
    transitions = np.zeros((len(state_ids), len(state_ids)))
    absorptions = np.zeros((len(state_ids), 2))
    for path, success in journeys:
        visited = [state_ids[label] for label in path if label]
        for transition in itertools.pairwise(visited):
            transitions[transition] += 1
        absorptions[visited[-1], 0 if success == 1 else 1] += 1
    n_steps = transitions.sum(axis=1) + absorptions.sum(axis=1)
    solution = np.linalg.solve(
        np.diag(n_steps) - transitions, np.column_stack([absorptions[:, 0], n_steps])
    )

    actual = {row[0]: row[1:] for row in collect_rows(journey_success_chance(run))}
    assert actual == {
        label: pytest.approx((n, *x), rel=1e-10)
        for label, n, x in zip(state_ids, n_steps, solution)
    }
    return actual


def test_success_chance_matches_markov_chain_solution(spark):
    journeys = [(["Home", "List", "List", None, "Home", "Pay"], 1)] * 900 + [
        (["Home", "List"], 0)
    ] * 100
    journeys += [
        (["Home", "Item 1", "Item 2", "List", "Pay"], 1),
        (["List", "Trap", "Pit", "Trap", "Trap"], None),
    ]
    actual = assert_markov_chain_solved(spark, journeys)
    assert actual["Trap"][1] == actual["Pit"][1] == 0.0


def test_success_chance_handles_long_polling_loop_with_many_labels(spark):
    journeys = [
        (["Home", f"Item {i}", f"Item {i // 2}", "Home"], i % 2) for i in range(600)
    ]
    actual = assert_markov_chain_solved(
        spark, [*journeys, (["Home", *["Ask", "Wait"] * 50_000, "Home"], 1)]
    )
    assert actual["Ask"][2] > 100_000


def test_success_chance_handles_odd_length_cycle_and_random_transitions(spark):
    rng = random.Random(10)
    journeys = [
        ([f"Page {rng.randrange(60)}" for _ in range(8)], i % 2) for i in range(40)
    ]
    assert_markov_chain_solved(
        spark, [*journeys, (["Page 1", *["Ask", "Wait", "Check"] * 300], 1)]
    )
