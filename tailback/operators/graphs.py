"""Graph algorithms as joins and aggregations over edge tables with the columns ``source`` and ``target``.

Adjacency lists are never collected, and every iteration is checkpointed to shared storage, so a high-degree
node costs no more than its edges and a lost executor recomputes at most one iteration. Only shortest-path
searches load a whole graph into a task, and only if its edge count is within a limit.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count, islice

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    arrays_overlap,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    flatten,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tailback.functions.columns import all_not_null, total
from tailback.operators import dijkstra
from tailback.operators.groups import (
    broadcast_if_small,
    lookup_join,
    union_by_name,
    merge_counts,
    top_per_group,
    with_group_aggregates,
)
from tailback.session import (
    materialize,
    materialize_measured,
    materialize_partitioned,
    spill_to_table,
)

# Prune converged searches at this interval, so they are not reprocessed while a few long chains finish.
_PASSES_PER_SWEEP = 6
# Graphs with more edges than this setting use the join-based search. A task needs about 600 bytes per edge.
MAX_TASK_LINKS_SETTING = "spark.tailback.maxLinksPerTask"
_MAX_TASK_LINKS = 500_000
# A search without a goal may return a row per node, so far fewer of those are batched per copy of the graph.
_SEARCHES_PER_LOT = 8
_GOALS_PER_LOT = 4_000

# Pickle the search module by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(dijkstra)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node with an edge to another node.

    Each component is labelled with one of its nodes. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): each iteration merges every node into the neighbour with the smallest hash. The graph
    shrinks geometrically, so even a long chain takes a logarithmic number of iterations.
    """
    source, target = col("source"), col("target")
    mappings = []
    symmetric_edges = array(
        struct(source, target), struct(target.alias("source"), source.alias("target"))
    )
    for seed in count():
        edges = spill_to_table(
            edges.filter(source != target).select(inline(symmetric_edges)).distinct(),
            "edges",
        )
        if edges.isEmpty():
            break
        hashed_nodes = [
            struct(xxhash64(lit(seed), node).alias("lot"), node.alias("node"))
            for node in (source, target)
        ]
        labels = edges.groupBy(source.alias("node")).agg(
            F.min(least(*hashed_nodes))["node"].alias("component")
        )
        mappings.append(labels)
        edges = _relabel(
            _relabel(edges.filter(source < target), "source", labels), "target", labels
        )
    if not mappings:
        return edges.select(source.alias("node"), target.alias("component"))
    return reduce(
        lambda acc, mapping: _relabel(mapping, "component", acc), reversed(mappings)
    )


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` to rows with a ``node``. A node without edges is its own component."""
    return _relabel(
        nodes.withColumn("component", col("node")),
        "component",
        connected_components(edges),
    )


def components_in_array(edges: Column) -> Column:
    """Find the connected components of a small graph stored as an array of ``edges``, each an array of nodes.

    Returns an array of nodes per component. Runs in time quadratic in the number of edges.
    """

    def add_edge(components: Column, edge: Column) -> Column:
        connected_nodes = flatten(
            F.filter(components, lambda nodes: arrays_overlap(nodes, edge))
        )
        disjoint_components = F.filter(
            components, lambda nodes: ~arrays_overlap(nodes, edge)
        )
        return concat(disjoint_components, array(array_union(edge, connected_nodes)))

    return aggregate(edges, F.slice(edges, 1, 0), add_edge)


def find_nearest_origins(
    edges: DataFrame,
    origins: DataFrame,
    graph_keys: Sequence[str],
    search_keys: Sequence[str],
) -> DataFrame:
    """Run ``find_shortest_paths`` with unit edge costs and return the cost as ``hops``."""
    edges = edges.distinct().withColumn("cost", lit(1).cast("long"))
    return (
        find_shortest_paths(edges, origins, graph_keys, search_keys)
        .withColumn("hops", col("cost").cast("int"))
        .drop("cost")
    )


def find_shortest_paths(
    edges: DataFrame,
    origins: DataFrame,
    graph_keys: Sequence[str],
    search_keys: Sequence[str],
    goal_col: str | None = None,
) -> DataFrame:
    """Find multi-source shortest paths from ``origins`` (rows with a ``node``).

    Edges must be distinct and have a positive ``cost``. ``graph_keys`` identify a graph, and ``search_keys``
    identify a search within it. Returns every reachable ``node`` with its minimum ``cost`` and the smallest
    ``origin`` at that cost. If ``goal_col`` names a search key holding a goal node, only that node is returned,
    and paths that cost more than the best path to it are pruned.

    Each graph's searches are hashed into batches, and each batch runs in a task with a copy of the edges, so only
    edges and results are shuffled. Graphs that are too large for one task fall back to a join-based search.
    """
    max_edges = int(
        edges.sparkSession.conf.get(MAX_TASK_LINKS_SETTING, str(_MAX_TASK_LINKS))
    )
    edges = spill_to_table(
        edges.filter(
            all_not_null(*graph_keys, "cost") & (col("source") != col("target"))
        ),
        "links",
    )
    origins = origins.filter(all_not_null("node", goal_col or "node")).select(
        *graph_keys, *search_keys, "node"
    )
    origins = spill_to_table(origins.distinct(), "origins")
    combined = union_by_name(
        origins, edges.select(*graph_keys, "source", "target", "cost")
    )
    search_counts = (
        origins.select(*graph_keys, *search_keys)
        .distinct()
        .groupBy(*graph_keys)
        .agg(F.count("*").alias("n_searches"))
    )
    sizes = merge_counts(
        graph_keys,
        search_counts,
        edges.groupBy(*graph_keys).agg(F.count("*").alias("n_links")),
    )
    sizes = spill_to_table(sizes.filter(col("n_searches") > 0), "graph-sizes")
    task_results = _search_in_tasks(
        lookup_join(combined, sizes.filter(col("n_links") <= max_edges), graph_keys),
        graph_keys,
        search_keys,
        goal_col,
    )
    large_graphs = sizes.filter(col("n_links") > max_edges).select(*graph_keys)
    if large_graphs.isEmpty():
        return task_results
    edges, origins = (
        lookup_join(df, large_graphs, graph_keys, "left_semi")
        for df in (edges, origins)
    )
    return union_by_name(
        task_results,
        _search_by_joins(edges, origins, graph_keys, search_keys, goal_col),
    )


def _search_in_tasks(
    df: DataFrame,
    graph_keys: Sequence[str],
    search_keys: Sequence[str],
    goal_col: str | None,
) -> DataFrame:
    """Run batched Dijkstra searches on a union of edges and origins, each row with its graph's ``n_searches``."""
    n_batches = ceil(
        col("n_searches") / (_GOALS_PER_LOT if goal_col else _SEARCHES_PER_LOT)
    )
    search_batch = array(pmod(xxhash64(*graph_keys, *search_keys), n_batches))
    all_batches = sequence(lit(0), n_batches - 1)
    schema = df.select(
        *graph_keys, *search_keys, "node", "cost", col("node").alias("origin")
    ).schema
    return (
        df.withColumn(
            "lot",
            explode(when(all_not_null("node"), search_batch).otherwise(all_batches)),
        )
        .drop("n_searches", "n_links")
        .groupBy(*graph_keys, "lot")
        .applyInArrow(
            lambda batch: dijkstra.search_graph(
                batch, graph_keys, search_keys, goal_col
            ),
            schema.toNullable(),
        )
    )


def _search_by_joins(
    edges: DataFrame,
    origins: DataFrame,
    graph_keys: Sequence[str],
    search_keys: Sequence[str],
    goal_col: str | None,
) -> DataFrame:
    """Find shortest paths with iterative joins, for graphs of any size.

    Each iteration extends the paths that the previous one improved. Graphs that need more than a few iterations
    get shortcut edges by pointer jumping. These double in length each time, so a chain takes a logarithmic number
    of iterations. Every shortcut represents a real path, so the results are unchanged.
    """
    keys = [*graph_keys, *search_keys]
    node = col("node")
    active_edges = spill_to_table(edges, "links")
    initial_cols = [
        lit(0).cast(edges.schema["cost"].dataType).alias("cost"),
        node.alias("origin"),
    ]
    best_paths = materialize(
        origins.select(*keys, node, *initial_cols, lit(True).alias("improved"))
    )
    candidate_cols = [
        col("target").alias("node"),
        (col("so_far") + col("cost")).alias("cost"),
        "origin",
        "improved",
    ]
    converged, shortcuts = [], iter(())
    for iteration in count(1):
        frontier = best_paths.filter("improved").withColumnsRenamed(
            {"node": "source", "cost": "so_far"}
        )
        if goal_col:
            goal_costs = best_paths.filter(node == col(goal_col)).select(
                *keys, col("cost").alias("limit")
            )
            frontier = lookup_join(
                frontier, goal_costs.hint("merge"), keys, "left"
            ).filter("limit IS NULL OR so_far < limit")
        # Use a sort-merge join: a broadcast would send one side through the driver on every iteration.
        candidates = frontier.join(
            active_edges.hint("merge"), [*graph_keys, "source"]
        ).select(*keys, *candidate_cols)
        best_paths, n_improved = materialize_measured(
            union_by_name(best_paths.withColumn("improved", lit(False)), candidates)
            .groupBy("node", *keys)
            .agg(F.min(struct("cost", "origin", "improved")).alias("best"))
            .select(*keys, "node", "best.*"),
            count_if("improved"),
        )
        if not n_improved:
            return (
                union_by_name(best_paths, *converged)
                .filter(node == col(goal_col or "node"))
                .drop("improved")
            )
        if iteration % _PASSES_PER_SWEEP == 0:
            active_searches = best_paths.filter("improved").select(keys).distinct()
            converged.append(
                materialize(
                    lookup_join(best_paths, active_searches, keys, "left_anti").hint(
                        "rebalance"
                    )
                )
            )
            best_paths = materialize(
                lookup_join(best_paths, active_searches, keys, "left_semi").hint(
                    "rebalance"
                )
            )
            active_edges = lookup_join(
                active_edges,
                active_searches.select(*graph_keys).distinct(),
                graph_keys,
                "left_semi",
            )
            active_edges = spill_to_table(active_edges.hint("rebalance"), "links")
        if iteration == _PASSES_PER_SWEEP:
            shortcuts = _generate_shortcuts(active_edges, graph_keys)
        active_edges = union_by_name(active_edges, *islice(shortcuts, 1))


def _generate_shortcuts(
    edges: DataFrame, graph_keys: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield shortcut edges for paths of 2, 4, 8 or more edges. At most one path of each length ends in any edge.

    Each edge picks a predecessor (``before``) other than its own reverse. A path is doubled by prepending
    the path that ends in the predecessor of its first edge.
    """
    source, target = col("source"), col("target")
    # Prefer predecessors that have incoming edges, since a path cannot be extended past one that has none.
    target_nodes = edges.select(
        *graph_keys, target.alias("source"), lit(0).alias("rank")
    ).distinct()
    predecessors = lookup_join(
        edges.drop("cost"), target_nodes, [*graph_keys, "source"], "left"
    )
    predecessors = top_per_group(
        predecessors, [*graph_keys, "target"], [asc_nulls_last("rank"), "source"], 2
    )
    choices = [
        F.min(when(col("rank_no") == rank, source)).alias(f"choice{rank}")
        for rank in (1, 2)
    ]
    predecessors = (
        predecessors.groupBy(*graph_keys, "target")
        .agg(*choices)
        .withColumnRenamed("target", "source")
    )
    prev_node = (
        when(col("choice1") != target, col("choice1"))
        .otherwise(col("choice2"))
        .alias("before")
    )
    paths = lookup_join(edges, predecessors, [*graph_keys, "source"], "left").select(
        *edges.columns, prev_node, source.alias("last")
    )
    for _ in range(edges.count().bit_length()):
        prefix = struct("source", "before", "cost").alias("front")
        prefixes = paths.select(
            *graph_keys, col("last").alias("before"), target.alias("source"), prefix
        )
        doubled = lookup_join(
            paths.filter(all_not_null("before")),
            prefixes,
            [*graph_keys, "before", "source"],
        )
        cost = (col("front.cost") + col("cost")).alias("cost")
        paths = spill_to_table(
            doubled.select(
                *graph_keys, "front.source", "front.before", "last", target, cost
            ),
            "paths",
        )
        if paths.isEmpty():
            return
        yield paths.select(edges.columns)


def page_rank(
    edges: DataFrame, iterations: int, damping: float, edges_per_task: int = 250_000
) -> DataFrame:
    """Return ``node`` and ``score`` after exactly ``iterations`` steps of PageRank over edges with a ``weight``.

    Dangling nodes (those without outgoing edges) distribute their score over all nodes, so scores always sum to 1.

    The edges are partitioned once, so an iteration shuffles only scores and their partial sums. The outgoing edges
    of a high-degree node are salted into buckets of about ``edges_per_task``, and its score is replicated to each.
    """
    n_salts = ceil(F.count("*") / edges_per_task).alias("n_lots")
    transitions = materialize(
        with_group_aggregates(
            edges, ["source"], F.sum("weight").alias("outflow"), n_salts
        ).select(
            col("source").alias("node"),
            "n_lots",
            pmod(xxhash64("target"), col("n_lots")).alias("lot"),
            "target",
            (col("weight") / col("outflow")).alias("share"),
        )
    )
    max_salts = F.max("n_lots").alias("n_lots")
    total_inflow = total("inflow").alias("inflow")
    endpoints = union_by_name(
        transitions.select("node", "n_lots"),
        transitions.select(col("target").alias("node")),
    )
    nodes = materialize(endpoints.groupBy("node").agg(max_salts))
    n_nodes = max(nodes.count(), 1)
    n_tasks = transitions.count() // edges_per_task + 1
    transitions = materialize_partitioned(
        transitions.drop("n_lots"), ["node", "lot"], n_tasks
    )

    zero_inflows = nodes.withColumn("inflow", lit(0.0))
    scores = nodes.withColumn("score", lit(1.0 / n_nodes))
    all_salts = explode(sequence(lit(0), col("n_lots") - 1)).alias("lot")
    inflow_cols = [
        col("target").alias("node"),
        (col("score") * col("share") * damping).alias("inflow"),
    ]
    for _ in range(iterations):
        salted_scores = broadcast_if_small(
            scores.select("node", all_salts, "score"), n_nodes + n_tasks
        )
        contribs = union_by_name(
            transitions.join(salted_scores, ["node", "lot"]).select(inflow_cols),
            zero_inflows,
        )
        inflows, propagated_mass = materialize_measured(
            contribs.groupBy("node").agg(total_inflow, max_salts), total_inflow
        )
        # Redistribute the score lost to damping and dangling nodes evenly across all nodes.
        scores = inflows.select(
            "node",
            "n_lots",
            (col("inflow") + (1.0 - propagated_mass) / n_nodes).alias("score"),
        )
    return scores.drop("n_lots")


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    mapping = labels.select(col("node").alias(column), col("component").alias("_label"))
    return (
        lookup_join(df, mapping, [column], "left")
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )
