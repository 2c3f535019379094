"""Test the generic operators against brute-force reference implementations."""

from collections import Counter, defaultdict
from datetime import timedelta
from heapq import heappop, heappush
from itertools import accumulate, combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tailback.functions.columns import fingerprint, floor_div
from tailback.operators import graphs, quantiles, scans, sets, temporal
from tests.awkward_data import at, make_df
from tests.compare import assert_same_rows, collect_rows

FIVE_MINUTES = timedelta(minutes=5)
BEFORE_1970 = -55 * 366 * 1440
TIMESTAMPED_SCHEMA = "key string, time timestamp, member long, value double"


def generate_timestamped_rows(seed, num_rows):
    rng = Random(seed)
    return [
        (
            rng.choice(["hot", "hot", "hot", "cold", None]),
            at(
                rng.randrange(-200, 200, 5) + BEFORE_1970 * (rng.random() < 0.2),
                rng.choice([0, 0, 1, -1]),
            ),
            rng.randrange(6),
            rng.choice([1e200, *[float(rng.randrange(50))] * 40]),
        )
        for _ in range(num_rows)
    ]


def test_scans_propagate_across_buckets_and_gaps(spark):
    rng = Random(0)
    series = {
        key: sorted(rng.sample(range(-300, 300), size))
        for key, size in [("a", 200), (None, 9), ("one", 1)]
    }
    values = {position: rng.choice([None, 1, 2, -3]) for position in range(-300, 300)}
    rows = [
        (key, position, values[position])
        for key, positions in series.items()
        for position in positions
    ]
    df = make_df(spark, "key string, position long, value long", rows)
    bucket = floor_div("position", 7)

    previous_values = [
        value
        for positions in series.values()
        for value in [None, *map(values.get, positions[:-1])]
    ]
    result = scans.with_previous(df, ["key"], ["position"], bucket, "value", "previous")
    assert_same_rows(
        result, [(*row, value) for row, value in zip(rows, previous_values)]
    )

    sums = [
        (running_sum, sum(positions))
        for positions in series.values()
        for running_sum in accumulate(positions)
    ]
    result = scans.with_running_sum(df, ["key"], ["position"], bucket, "position")
    assert_same_rows(result, [(*row, *row_sums) for row, row_sums in zip(rows, sums)])


def test_quantiles_are_exact(spark):
    rng = Random(0)
    samples = {
        "single": [3.0],
        "ties": [float(rng.randrange(4)) for _ in range(100)],
        None: [rng.choice([-1, 1]) * rng.lognormvariate(0, 9) for _ in range(501)]
        + [0.0, -0.0],
    }
    rows = [
        (key, value) for key, values in samples.items() for value in [*values, None]
    ]
    percentiles = [5, 50, 85, 100]
    methods = {"linear": quantiles.interpolated, "inverted_cdf": quantiles.nearest_rank}
    result = (
        quantiles.rank_values(
            make_df(spark, "key string, value double", rows), ["key"], "value"
        )
        .groupBy("key")
        .agg(
            *(
                quantile_fn("value", percentile)
                for quantile_fn in methods.values()
                for percentile in percentiles
            )
        )
    )
    expected = [
        (
            key,
            *(
                float(np.percentile(values, p, method=method))
                for method in methods
                for p in percentiles
            ),
        )
        for key, values in samples.items()
    ]
    assert_same_rows(result, expected)


def test_with_latest_event(spark):
    probes = generate_timestamped_rows(1, 200)
    events = generate_timestamped_rows(2, 200)

    def get_latest_value(key, time):
        key_events = [
            (time - event_time, value)
            for event_key, event_time, _, value in events
            if event_key == key
        ]
        recent_events = [
            (age, value)
            for age, value in key_events
            if timedelta(0) <= age <= FIVE_MINUTES
        ]
        return min(recent_events)[1] if recent_events else None

    time = col("time")
    result = temporal.with_latest_event(
        make_df(spark, TIMESTAMPED_SCHEMA, probes),
        make_df(spark, TIMESTAMPED_SCHEMA, events),
        ["key"],
        time,
        time,
        FIVE_MINUTES,
        col("value"),
        "latest",
    )
    assert_same_rows(
        result, [(*probe, get_latest_value(*probe[:2])) for probe in probes]
    )


def test_with_sums_around(spark):
    probes = generate_timestamped_rows(3, 200)
    events = generate_timestamped_rows(4, 400)
    window_size = 3 * FIVE_MINUTES

    def aggregate_window(key, start):
        window_values = [
            value
            for event_key, event_time, _, value in events
            if event_key == key and start <= event_time < start + window_size
        ]
        return len(window_values), float(sum(window_values))

    time = col("time")
    result = temporal.with_sums_around(
        make_df(spark, TIMESTAMPED_SCHEMA, probes),
        make_df(spark, TIMESTAMPED_SCHEMA, events),
        ["key"],
        time,
        time,
        window_size,
        col("value"),
    )
    assert_same_rows(
        result,
        [
            (
                *row,
                *aggregate_window(row[0], row[1] - window_size),
                *aggregate_window(*row[:2]),
            )
            for row in probes
        ],
    )


def test_with_nearby_members(spark):
    probes = generate_timestamped_rows(5, 300)
    events = generate_timestamped_rows(6, 600)

    def aggregate_nearby_events(key, time):
        nearby_events = [
            (member, value)
            for event_key, event_time, member, value in events
            if event_key == key and abs(event_time - time) <= FIVE_MINUTES
        ]
        return len({member for member, _ in nearby_events}), min(
            (value for _, value in nearby_events), default=None
        )

    result = temporal.with_nearby_members(
        make_df(spark, TIMESTAMPED_SCHEMA, probes),
        make_df(spark, TIMESTAMPED_SCHEMA, events),
        ["key"],
        "time",
        FIVE_MINUTES,
        "member",
        "value",
    )
    assert_same_rows(
        result, [(*probe, *aggregate_nearby_events(*probe[:2])) for probe in probes]
    )


@pytest.mark.parametrize("small_groups", [False, True])
def test_with_run_start(spark, small_groups):
    intervals = [
        (key, time, time + FIVE_MINUTES * (size // 2))
        for key, time, size, _ in generate_timestamped_rows(7, 90)
    ]
    intervals.sort(key=lambda interval: interval[1])
    expected, runs = [], {}
    for key, start, end in intervals:
        run_start, run_end = runs.get(key, (start, end))
        runs[key] = (
            (run_start, max(run_end, end))
            if start <= run_end + FIVE_MINUTES
            else (start, end)
        )
        expected.append((key, start, end, runs[key][0]))
    df = make_df(spark, "key string, start timestamp, end timestamp", intervals)
    assert_same_rows(
        temporal.with_run_start(
            df, ["key"], "start", "end", FIVE_MINUTES, small_groups
        ),
        expected,
    )


def test_connected_components_of_long_chain_hub_and_cycle(spark):
    chain = range(1500)
    hub = range(2000, 2400)
    cycle = range(3000, 3003)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, hub[0]) for leaf in hub),
        (3000, 3001),
        (3001, 3002),
        (3002, 3000),
    ] * 2
    nodes_df = make_df(
        spark, "node long", [(node,) for node in [*chain, *hub, *cycle, 9000]]
    )
    nodes_by_component = defaultdict(list)
    for node, component in sorted(
        collect_rows(
            graphs.with_component(
                nodes_df, make_df(spark, "source long, target long", edges)
            )
        )
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        list(chain),
        list(hub),
        list(cycle),
        [9000],
    ]


def test_short_searches_survive_next_to_one_around_a_long_cycle(spark):
    links = [("g", node, (node + 1) % 19) for node in range(19)] + [
        ("g", 100, 102),
        ("g", 101, 102),
        ("h", 0, 50),
    ]
    origins = [
        ("g", "long", 0),
        ("g", "short", 101),
        ("g", "short", 100),
        ("unlinked", "long", 0),
    ]
    result = graphs.find_nearest_origins(
        make_df(spark, "graph string, source long, target long", links),
        make_df(spark, "graph string, search string, node long", origins),
        ["graph"],
        ["search"],
    )
    expected = [("long", node, 0, node) for node in range(19)] + [("long", 0, 0, 0)]
    expected += [("short", 100, 100, 0), ("short", 101, 101, 0), ("short", 102, 100, 1)]
    assert_same_rows(result.select("search", "node", "origin", "hops"), expected)


def test_long_chains_a_hub_and_a_cycle_take_few_passes_and_match_dijkstra(
    spark, monkeypatch
):
    rng = Random(0)
    chain = [(node, node + 1) for node in range(2000)]
    topologies = {
        "chain with spurs": chain + [(-node, node) for node in range(1, 2000, 3)],
        "two-way road": chain + [link[::-1] for link in chain],
        "hub": [(node, 5) for node in range(500)]
        + [(5, node) for node in range(400, 900)],
        "cycle": [(node, (node + 1) % 700) for node in range(700)],
        "tangle": sorted(
            {(rng.randrange(300), rng.randrange(300)) for _ in range(700)}
        ),
    }
    links = [
        (name, *link, rng.randint(1, 3))
        for name, pairs in topologies.items()
        for link in pairs
    ]
    adjacency, expected = defaultdict(list), {}
    for name, source, target, cost in links:
        adjacency[name, source].append((target, cost))
    queue = sorted(
        (0, origin, name, origin) for name in topologies for origin in (0, 7)
    )
    origins_df = make_df(
        spark, "graph string, node long", [entry[2:] for entry in queue]
    )
    while queue:
        path_cost, origin, name, node = heappop(queue)
        if (name, node) not in expected:
            expected[name, node] = (name, node, path_cost, origin)
            for target, cost in adjacency[name, node]:
                heappush(queue, (path_cost + cost, origin, name, target))

    materialize_calls = []
    original_materialize = graphs.materialize_measured
    monkeypatch.setattr(
        graphs,
        "materialize_measured",
        lambda *args: materialize_calls.append(1) or original_materialize(*args),
    )
    links_df = make_df(
        spark, "graph string, source long, target long, cost long", links
    )
    assert_same_rows(
        graphs.find_shortest_paths(links_df, origins_df, ["graph"], []),
        expected.values(),
    )
    assert len(materialize_calls) < 30


def test_fingerprints_distinguish_null_positions_and_column_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
        ("", ""),
    ]
    fingerprints = collect_rows(
        make_df(spark, "x string, y string", rows * 2).select(fingerprint("x", "y"))
    )
    assert len(set(fingerprints)) == len(rows) and {
        len(value) for (value,) in fingerprints
    } == {16}


def generate_set_memberships(seed):
    rng = Random(seed)
    pairs = {
        (f"o{owner}", f"i{(3 * owner + rng.randrange(12)) % 120}")
        for owner in range(40)
        for _ in range(9)
    }
    return (
        pairs
        | {(f"twin{number}", "theirs") for number in range(5)}
        | {(f"o{owner}", "hot") for owner in range(30)}
    )


@pytest.mark.parametrize("block_size", [3, 512])
def test_count_overlaps(spark, block_size):
    pairs = sorted(generate_set_memberships(0))
    overlap_counts = Counter(
        (a, b)
        for (a, item_a), (b, item_b) in combinations(pairs, 2)
        if item_a == item_b
    )
    result = sets.count_overlaps(
        make_df(spark, "owner string, item string", pairs), block_size
    )
    assert_same_rows(
        result, [(*owners, count) for owners, count in overlap_counts.items()]
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_find_minimal_set_cover(spark, seed):
    pairs = generate_set_memberships(seed)
    selected_owners = [
        owner
        for (owner,) in collect_rows(
            sets.find_minimal_set_cover(
                make_df(spark, "owner string, item string", list(pairs))
            )
        )
    ]
    coverage_counts = Counter(item for owner, item in pairs if owner in selected_owners)
    assert coverage_counts.keys() == {item for _, item in pairs}
    assert sorted(selected_owners) == sorted(
        {
            owner
            for owner, item in pairs
            if owner in selected_owners and coverage_counts[item] == 1
        }
    )
