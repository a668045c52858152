"""Tests for graph algorithms against brute-force reference results."""

import random
from collections import Counter

import pytest

from kerbside.operators import graph
from kerbside.queries import sql
from kerbside.queries.analytics import stop_importance
from tests.support import (
    assert_rows,
    configured,
    create_df,
    collect_rows,
    collect_sql_rows,
)


def test_connected_components_of_long_chain_and_star_graphs(spark):
    rng = random.Random(1)
    nodes = [f"n{number}" for number in rng.sample(range(10**6), 1500)]
    chain = nodes[:1000]
    star = nodes[1000:1497]
    pair = nodes[1497:1499]
    singleton = nodes[1499:]
    edges = [*zip(chain, chain[1:], strict=False), *((star[0], node) for node in star)]
    edges += [tuple(pair), tuple(pair), (*singleton, *singleton)]
    rng.shuffle(edges)
    # Use tiny Arrow batches so no task sees enough edges to resolve the components locally.
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        actual = collect_rows(
            graph.connected_components(create_df(spark, "a string, b string", edges))
        )
    components = {}
    for node, component_id in actual:
        components.setdefault(component_id, []).append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, pair, singleton])
    )


def reference_page_rank(links: list[tuple], steps: int) -> list[tuple]:
    weight_in, weight_out = Counter(), Counter()
    for source, target, weight in links:
        weight_out[source] += weight
        weight_in[target] += weight
    nodes = {*weight_in, *weight_out}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(steps):
        dangling_mass = sum(scores[node] for node in nodes if not weight_out[node])
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target, weight in links:
            contributions[target] += scores[source] * weight / weight_out[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return [(node, weight_in[node], weight_out[node], scores[node]) for node in nodes]


@pytest.mark.parametrize(
    "links",
    [
        [("a", "b", 1), ("b", "c", 1)],
        [
            ("a", "b", 3),
            ("a", "c", 1),
            ("b", "a", 1),
            ("source", "a", 2),
            ("c", "end", 5),
        ],
    ],
    ids=["walks die out", "cycle with a dead end"],
)
def test_page_rank_matches_power_iteration(spark, links):
    links_df = create_df(spark, "source string, target string, weight long", links)
    assert_rows(graph.page_rank(links_df, steps=7), reference_page_rank(links, 7))


def test_stop_importance_matches_power_iteration(spark, folder):
    segments_sql = sql.load_statement("fact_route_segments")
    links = collect_sql_rows(
        f"SELECT from_stop_id, to_stop_id, count(*) FROM ({segments_sql}) GROUP BY ALL",
        folder,
    )
    assert_rows(stop_importance(spark, folder), reference_page_rank(links, 20))
