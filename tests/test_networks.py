"""Test road graph construction and connected components against brute-force traversals."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from roadrisk.operators.graph.components import connected_components
from roadrisk.plans import routes
from tests.brute_force import find_reachable, groups
from tests.support import assert_same_rows, rows


def strongly_connected_components(nodes, edges):
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    labels = {}
    for u, v in edges:
        successors[u].append(v)
        predecessors[v].append(u)
    for node in sorted(nodes):
        if node not in labels:
            component = find_reachable(node, successors.__getitem__) & find_reachable(
                node, predecessors.__getitem__
            )
            labels.update(
                {member: (member, node, len(component)) for member in component}
            )
    return labels.values()


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_span_multiple_batches(spark, shuffled):
    ids = (
        random.Random(1).sample(range(-(10**12), 10**12), 3000)
        if shuffled
        else range(3000)
    )
    chain_edges = [(ids[i], ids[i + 1]) for i in range(1999) if i != 700]
    edges = chain_edges + [(ids[2500], ids[i]) for i in range(2000, 3000)]
    edges_df = spark.createDataFrame(edges, "a long, b long")
    result_df = connected_components(edges_df, links_per_batch=200)
    assert_same_rows(
        result_df,
        [
            (node, min(component))
            for component in groups(ids, edges)
            for node in component
        ],
    )
