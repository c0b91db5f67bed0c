"""Pages with similar traffic and groups of linked pages, against plain versions. All rows are made up."""

import random
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest

from pulsegraph.operators.communities import communities

VIEWS = "page_title string, ts timestamp, views int"
H0 = datetime(2024, 1, 10)


def modularity(links, group):
    degrees = defaultdict(int)
    for a, b in links:
        degrees[group[a]] += 1
        degrees[group[b]] += 1
    return sum(group[a] == group[b] for a, b in links) / len(links) - sum(d * d for d in degrees.values()) / (2 * len(links)) ** 2


def plain_merging(links):
    """Single pages, of which the two groups whose merger raises the modularity most merge until none does."""
    group, best = {v: v for link in links for v in link}, 0
    while best is not None:
        now = modularity(links, group)
        options = {(group[a], group[b]) for a, b in links if group[a] != group[b]}
        tried = [(modularity(links, {v: a if g == b else g for v, g in group.items()}), a, b) for a, b in options]
        best = max((t for t in tried if t[0] > now + 1e-12), default=None)
        if best:
            group = {v: best[1] if g == best[2] else g for v, g in group.items()}
    return modularity(links, group)


def found_groups(spark, edges):
    groups, value = communities(spark.createDataFrame(edges, "src bigint, dst bigint"))
    return {r.id: r.group for r in groups.collect()}, value


def test_two_triangles(spark):
    edges = [(0, 1), (1, 2), (2, 0), (2, 3), (3, 4), (4, 5), (5, 3)]
    noise = [(1, 0), (0, 1), (4, 4), (9, 9)]
    assert found_groups(spark, edges + noise) == ({0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 3}, pytest.approx(5 / 14))
    assert found_groups(spark, [(9, 9)]) == ({}, 0.0)


def test_planted_groups_are_found_and_connected(spark):
    rng = random.Random(1)
    links = {(a, b) for a in range(48) for b in range(a + 1, 48) if rng.random() < (0.6 if a // 12 == b // 12 else 0.03)}
    group, value = found_groups(spark, sorted(links))
    assert value == pytest.approx(modularity(links, group)) and value >= 0.95 * plain_merging(links)
    assert group == {v: v // 12 * 12 for v in range(48)}
    for g in set(group.values()):
        reached, ahead = {g}, {g}
        while ahead:
            ahead = {y for link in links for x, y in (link, link[::-1]) if x in ahead and group[y] == g} - reached
            reached |= ahead
        assert reached == {v for v in group if group[v] == g}
