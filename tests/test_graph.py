"""Test connected components and hop counts against BFS on graphs that span multiple tasks."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest

from tests.compare import collect_by_key
from tests.samples import create_df
from watchmill.operators import graph
from watchmill.operators.graph import connected_components, find_nearest_sources


def _generate_edges() -> list[tuple[str, str]]:
    rng = Random(3)
    chain_edges = [(f"c{n}", f"c{n + 1}") for n in range(70)]
    hub_edges = [("hub", f"spoke{n}") for n in range(150)] + [("spoke7", "c70")]
    random_edges = [
        (f"t{rng.randrange(120)}", f"t{rng.randrange(120)}") for _ in range(90)
    ]
    degenerate_edges = [("loop", "loop"), ("", "é"), ("é", ""), ("é", "")]
    edges = chain_edges + hub_edges + random_edges + degenerate_edges
    rng.shuffle(edges)
    return edges


EDGES = _generate_edges()


def breadth_first_search(sources: list[str]) -> dict[str, tuple[int, str]]:
    visited = {source: (0, source) for source in sources}
    directed_edges = EDGES + [(b, a) for a, b in EDGES]
    while frontier := [
        (visited[a], b) for a, b in directed_edges if a in visited and b not in visited
    ]:
        for (hops, source), node in sorted(frontier):
            visited.setdefault(node, (hops + 1, source))
    return visited


@pytest.fixture(scope="module")
def small_batches(spark):
    """Return a Spark session with a small Arrow batch size."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    return session


@pytest.mark.parametrize("edges_per_task", [20, 10_000])
def test_connected_components_match_bfs(small_batches, edges_per_task):
    components_df = connected_components(
        create_df(small_batches, "a string, b string", EDGES), edges_per_task
    )
    members = defaultdict(set)
    for node, component in collect_by_key(components_df, "node", "component").items():
        members[component].add(node)
    assert set().union(*members.values()) == {node for edge in EDGES for node in edge}
    assert members == {
        component: set(breadth_first_search([component])) for component in members
    }


@pytest.mark.parametrize("edges_per_task", [50, 10_000])
def test_finds_nearest_source_and_breaks_ties_by_smallest_id(
    small_batches, edges_per_task
):
    sources = ["c0", "c66", "t1", "t2", "alone"]
    edges_df = create_df(small_batches, "a string, b string", EDGES)
    sources_df = create_df(small_batches, "node string", zip([*sources, "c0"]))
    nearest_df = find_nearest_sources(edges_df, sources_df, edges_per_task)
    assert collect_by_key(nearest_df, "node", "hops", "source") == breadth_first_search(
        sources
    )


def test_long_chain_iterations_scale_with_blocks_not_hops(spark, monkeypatch):
    original_search_block = graph._search_block
    calls = []
    monkeypatch.setattr(
        graph, "_search_block", lambda: calls.append(1) or original_search_block()
    )
    edges_df = create_df(
        spark, "a string, b string", [(f"{n}", f"{n + 1}") for n in range(10_000)]
    )
    nearest_df = find_nearest_sources(
        edges_df, create_df(spark, "node string", [("0",)]), edges_per_task=5000
    )
    assert collect_by_key(nearest_df, "node", "hops") == {
        f"{n}": n for n in range(10_001)
    }
    assert len(calls) < 30
