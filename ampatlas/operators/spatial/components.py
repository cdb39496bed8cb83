"""Connected components of k-nearest-neighbour graphs, computed for multiple values of k at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ampatlas.operators.graphs import LINKS_PER_TASK, connected_components
from ampatlas.operators.joins import lookup_join
from ampatlas.storage.scratch import stage, stage_observed

# Most components have merged by this k, leaving few edges to process for larger values.
_CORE_NEIGHBOURS = 3


def _find_nested_components(
    graph: DataFrame, k_values: Sequence[int], links_per_task: int
) -> tuple[DataFrame, DataFrame]:
    """Find connected components for each ``k``, using the fact that they only merge as ``k`` grows.

    The components at the smallest ``k`` are called cores. Returns each ``position``'s ``core``, and each core's
    ``component`` for every ``k``. For larger ``k``, only the few edges between different cores are processed.
    """
    k_min, k_max = min(k_values), max(k_values)
    core_neighbours = f"array_append(slice(neighbours.position, 1, {k_min}), position)"
    edges = graph.selectExpr(
        f"{k_min} AS graph", "position AS tail", f"explode({core_neighbours}) AS head"
    )
    node_count = graph.count()
    membership = connected_components(edges, node_count * (k_min + 1), links_per_task)
    membership = membership.selectExpr("node AS position", "component AS core")

    extra_neighbours = f"posexplode(slice(neighbours.position, {k_min + 1}, {k_max - k_min})) AS (place, other)"
    outgoing_edges = graph.join(membership, "position").selectExpr(
        "position", "core", extra_neighbours
    )
    targets = membership.toDF("other", "other_core")
    k_array = f"array({', '.join(map(str, k_values))})"
    inter_core_edges, metrics = stage_observed(
        lookup_join(
            outgoing_edges,
            targets,
            ["other"],
            ["position"],
            lookup_bytes=24 * node_count,
        )
        .filter("core != other_core")
        .groupBy(
            expr("least(core, other_core) AS tail"),
            expr("greatest(core, other_core) AS head"),
        )
        .agg(expr(f"min(place) + {k_min + 1} AS first_k"))
        .selectExpr(
            f"explode(filter({k_array}, k -> k >= first_k)) AS graph", "tail", "head"
        )
    )
    merged = connected_components(
        inter_core_edges, metrics["rows"], links_per_task
    ).toDF("k", "core", "component")
    cores = membership.filter("position = core").selectExpr(
        f"explode({k_array}) AS k", "core"
    )
    cores = cores.join(merged, ["k", "core"], "left").selectExpr(
        "k", "core", "coalesce(component, core) AS component"
    )
    return membership, cores


def count_components(
    graph: DataFrame, k_values: Sequence[int], links_per_task: int = LINKS_PER_TASK
) -> dict[int, int]:
    """Count the connected components of a ``nearest_neighbours`` graph for each ``k``."""
    _, cores = _find_nested_components(graph, k_values, links_per_task)
    return dict.fromkeys(k_values, 0) | dict(
        cores.filter("core = component").groupBy("k").count().collect()
    )


def label_components(
    graph: DataFrame,
    key: str,
    k_values: Sequence[int],
    links_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Return one row per ``k`` and node with its ``component``, labelled by the component's minimum ``key``.

    ``component_size`` is the component's node count, ``components`` is the number of components at that ``k``,
    and ``is_island`` flags isolated nodes.
    """
    membership, cores = _find_nested_components(graph, k_values, links_per_task)
    nodes = stage(
        graph.selectExpr(key, "position", "size(neighbours) = 0 AS is_island").join(
            membership, "position"
        )
    )
    core_stats = nodes.groupBy("core").agg(
        expr(f"min({key}) AS name"), expr("count(*) AS size")
    )
    cores = stage(cores.join(core_stats, "core"))
    counts = dict(cores.filter("core = component").groupBy("k").count().collect())
    component_stats = cores.groupBy("k", "component").agg(
        expr("min(name) AS least"), expr("sum(size) AS component_size")
    )
    labels = lookup_join(cores, component_stats, ["k", "component"], ["core"])
    labels = stage(
        labels.selectExpr("core", "k", "least AS component", "component_size")
    )
    count_expr = f"CASE k {' '.join(f'WHEN {k} THEN {counts.get(k, 0)}L' for k in k_values)} END AS components"
    labelled = lookup_join(nodes, labels, ["core"], ["position"])
    return labelled.selectExpr(
        "k", key, "component", "component_size", count_expr, "is_island"
    )


def find_min_connected_k(
    graph: DataFrame, k_max: int, links_per_task: int = LINKS_PER_TASK
) -> tuple[int | None, int | None]:
    """Return the smallest ``k`` that connects the graph, and the component count at ``k - 1``.

    If the graph is still disconnected at ``k_max``, return ``None`` and the component count at ``k_max``.
    """
    initial_k = min(_CORE_NEIGHBOURS, k_max)
    counts = count_components(graph, range(initial_k, k_max + 1), links_per_task)
    if counts[initial_k] == 1 and initial_k > 1:
        counts |= count_components(graph, range(1, initial_k), links_per_task)
    k = min((k for k, count in counts.items() if count == 1), default=None)
    return k, counts[k_max] if k is None else counts.get(k - 1)
