"""Tests for the dashboard tables, checking route histogram bins against exact rational arithmetic."""

from fractions import Fraction
from itertools import product

import pyarrow.parquet as pq
import pytest
from roadrisk.plans import routes
from tests.brute_force import get_reference_network
from tests.support import assert_same_rows, rows, runs_job, run_statement


def make_danger_binner(scores):
    """Return a function that bins a route by its total danger and edge count.

    The function returns the bin index, the number of cells in that bin, and the
    number of cells that score below the route's mean danger.
    """
    scores = [Fraction(f"{score:.6f}") for score in scores]
    if not scores:
        return lambda total_danger, num_edges: (None, 0, 0)
    margin = Fraction(len(set(scores)) == 1, 2)
    low = min(scores) - margin
    high = max(scores) + margin

    def get_bin_index(x):
        return (
            -1
            if x < low
            else 35 if x > high else min((x - low) * 35 // (high - low), 34)
        )

    bins = list(map(get_bin_index, scores))

    def bin_route(total_danger, num_edges):
        mean = Fraction(total_danger, max(num_edges, 1) * 10**9)
        return (
            get_bin_index(mean),
            bins.count(get_bin_index(mean)),
            sum(score < mean for score in scores),
        )

    return bin_route


def expected_route_bins(data_dir):
    network = get_reference_network(data_dir)
    bin_route = make_danger_binner(
        run_statement(data_dir, "detect_hotspots")["cell_danger_score"].to_pylist()
    )
    for (trip_id, *endpoints), objective in product(
        network.trips, ("shortest", "safe")
    ):
        nodes, (_, mean, num_edges, _) = network.route(
            objective, *endpoints
        ), network.figures(objective, *endpoints)
        yield trip_id, objective, bool(nodes), mean, *bin_route(
            network.totals(nodes)[1], num_edges
        )


@runs_job(routes.route_danger_bins)
def test_route_danger_bins_match_reference(run, data_dir):
    expected = [(*row[:2], *row[3:]) for row in expected_route_bins(data_dir) if row[2]]
    assert_same_rows(run.result, expected)
