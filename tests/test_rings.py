"""Rings and components against a plain search."""

from __future__ import annotations

import random

import pytest

from riskframe.operators.components import connected_components
from riskframe.operators.rings import ring_members
from riskframe.plans import rings
from tests.compare import duck, same_rows


def plain_components(edges):
    label = {node: node for edge in edges for node in edge}

    def top(node):
        while label[node] != node:
            node = label[node]
        return node

    for a, b in edges:
        a, b = sorted((top(a), top(b)))
        label[b] = a
    return {node: top(node) for node in label}


@pytest.mark.parametrize("shape", ["chain", "star", "mixed"])
def test_components_equal_a_plain_search(spark, shape):
    random.seed(7)
    names = random.sample(range(10_000), 700)
    edges = {
        "chain": list(zip(names, names[1:])),
        "star": [(names[0], name) for name in names[1:]],
        "mixed": [tuple(random.choices(names, k=2)) for _ in range(350)] + [(5, 5)],
    }[shape]
    table = spark.createDataFrame(edges + edges[:9] + [(None, 1)], "a long, b long")
    assert dict(connected_components(table).collect()) == plain_components(edges)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_busy_addresses_link_nobody(spark):
    rows = [(user, None, 1.0) for user in range(4)] + [(4, "d", 2.0), (5, "d", None), (5, "e", 3.0), (6, "D", 3.0), (7, "f", 9.0)]
    members = ring_members(spark.createDataFrame(rows, "user_id long, device_id string, ip_address double"), max_ip_users=3)
    assert dict(members.collect()) == {4: 4, 5: 4, 6: 4}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_rings_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found, expected = rings.fraud_rings(spark, data_dir).toPandas(), duck(data_dir).execute(rings.FRAUD_RINGS_SQL).fetch_df()
    assert len(found) and same_rows(found, expected) is None
    assert rings.ring_members(spark, data_dir).count() == found["users"].sum()
