"""Test that in-task and join-based path searches return the same paths and avoid unnecessary data movement."""

from random import Random

import numpy as np
import pytest

from tailback.operators import graphs
from tailback.plans import streets
from tailback.session import materialize_measured, session_settings
from tests import test_operators
from tests.awkward_data import make_df
from tests.compare import assert_matches_sql, assert_same_rows

LINKS_SCHEMA = "graph string, source long, target long, cost long"


def test_detours_do_not_materialize_partial_paths(spark, awkward_dir, monkeypatch):
    materialize_calls = []
    monkeypatch.setattr(
        graphs,
        "materialize_measured",
        lambda *args: materialize_calls.append(1) or materialize_measured(*args),
    )
    assert_matches_sql(
        streets.closure_detours(spark, awkward_dir),
        streets.CLOSURE_DETOURS_SQL,
        awkward_dir,
    )
    assert not materialize_calls


@pytest.mark.parametrize("max_links", ["30", "1000"])
def test_paths_to_goals_minimize_cost_and_break_ties_by_lowest_origin(
    spark, monkeypatch, max_links
):
    rng = Random(0)
    links = []
    origins = []
    expected = []
    for name, size in {"small": 12, "large": 24}.items():
        costs = np.where(np.eye(size), 0, np.inf)
        for source, target in sorted(
            {tuple(rng.sample(range(size), 2)) for _ in range(2 * size)}
        ):
            costs[source, target] = rng.randint(1, 3)
            links.append((name, source, target, int(costs[source, target])))
        for via in range(size):
            costs = np.minimum(costs, costs[:, [via]] + costs[[via]])
        for search_id in range(60):
            goal, start_nodes = rng.randrange(size), rng.sample(
                range(size), 1 + search_id % 3
            )
            origins += [(name, search_id, goal, start) for start in start_nodes]
            cost, origin = min((costs[start, goal], start) for start in start_nodes)
            if cost < np.inf:
                expected.append((name, search_id, goal, goal, int(cost), origin))

    monkeypatch.setattr(graphs, "_GOALS_PER_LOT", 7)
    links = make_df(spark, LINKS_SCHEMA, links)
    origins = make_df(spark, "graph string, no long, goal long, node long", origins)
    with session_settings(spark, {graphs.MAX_TASK_LINKS_SETTING: max_links}):
        assert_same_rows(
            graphs.find_shortest_paths(
                links, origins, ["graph"], ["no", "goal"], "goal"
            ),
            expected,
        )


def test_long_paths_are_found_in_graphs_too_large_for_a_task(spark, monkeypatch):
    with session_settings(spark, {graphs.MAX_TASK_LINKS_SETTING: "0"}):
        test_operators.test_short_searches_survive_next_to_one_around_a_long_cycle(
            spark
        )
        test_operators.test_long_chains_a_hub_and_a_cycle_take_few_passes_and_match_dijkstra(
            spark, monkeypatch
        )


def test_join_based_search_iterations_do_not_broadcast(spark, capsys, monkeypatch):
    def explain_and_materialize(df, metric):
        df.explain()
        return materialize_measured(df, metric)

    monkeypatch.setattr(graphs, "materialize_measured", explain_and_materialize)
    links_df = make_df(spark, LINKS_SCHEMA, [("g", 0, 1), ("g", 1, 2)]).drop("cost")
    with session_settings(spark, {graphs.MAX_TASK_LINKS_SETTING: "1"}):
        result = graphs.find_nearest_origins(
            links_df,
            make_df(spark, "graph string, node long", [("g", 0)]),
            ["graph"],
            [],
        )
    assert_same_rows(result.select("node", "hops"), [(0, 0), (1, 1), (2, 2)])
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans
