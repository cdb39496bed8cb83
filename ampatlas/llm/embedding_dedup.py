"""Near-duplicate embedding detection, with candidates from spherical-cap filters verified by exact cosine similarity.

1. Each vector is list-decoded to the filters it passes. Identical vectors are deduplicated into one *node* with a
   count.
2. Nodes are joined on their filters using ids only. Most share no filter and need no further processing.
3. Near duplicates share many filters and would be compared once per filter. To avoid this, each node is assigned to
   the *cell* of its largest filter bucket, and two cells are compared once if any filter contains nodes from both.
4. Cells are split into *tiles* of bounded size. Each tile pair is compared with one matrix product, which gives each
   node a link count and one representative partner. Individual links are never materialized.

In an oversized cell, all nodes within half the threshold angle of the centroid are linked to each other. Links in this
*core* are counted without pairwise comparison, so a huge group of near duplicates costs no more than the same number
of unrelated vectors.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from ampatlas.functions.numbers import double, stable_sum
from ampatlas.llm import blocks
from ampatlas.llm.product_code import ProductCode, estimate_num_codes, l2_normalize
from ampatlas.operators.graphs import connected_components, find_component_roots
from ampatlas.operators.joins import lookup_join, estimate_row_bytes
from ampatlas.operators.ranking import top_n_per_group
from ampatlas.operators.summaries import aggregate
from ampatlas.storage.scratch import stage, stage_observed

MIN_COSINE = 0.95
MISS_RATE = 0.002
TILE_VECTORS = 1024

# With this many directions per vector in each code, most unrelated vectors share no filter at all.
_DIRECTIONS_PER_VECTOR = 256
_NUMBERS_PER_BLOCK = 2**15

_IS_VALID_EMBEDDING = (
    "forall(embedding, v -> abs(v) < double('inf')) AND exists(embedding, v -> v != 0)"
)
_DIGEST = "struct(xxhash64(vector) AS high, xxhash64(size(vector), vector) AS low)"
_CELL = "struct(home, dimensions, core) AS cell"
_LINK_COUNTS_SCHEMA = "node bigint, links bigint, partner bigint"


def _l2_normalize(vector: str) -> str:
    norm = f"aggregate({vector}, 0D, (length, v) -> hypot(length, v))"
    return f"zip_with({vector}, array_repeat({norm}, size({vector})), (v, length) -> try_divide(v, length))"


def _to_scaled_matrix(values: np.ndarray, num_rows: int) -> np.ndarray:
    """Reshape flat values into a float64 matrix. Scaling each row by a power of two prevents overflow and is exact."""
    vectors = values.reshape(num_rows, -1).astype(float)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])


class _FilterDecoder:
    """Decodes a block of vectors to their filter ids. Each task lazily samples and caches codes per dimension."""

    def __init__(self, num_directions: float, num_codes: int):
        self._directions = num_directions
        self._count = num_codes
        self._codes: dict[int, list[ProductCode]] = {}

    def __call__(self, vectors: pa.Array) -> list[pa.Array]:
        dims = vectors.value_lengths().fill_null(0).to_numpy()
        matches = [np.empty((2, 0), np.int64)]
        for dim in np.unique(dims[dims > 0]).tolist():
            if dim not in self._codes:
                self._codes[dim] = [
                    ProductCode.draw(dim, self._directions, n)
                    for n in range(self._count)
                ]
            rows = np.flatnonzero(dims == dim)
            unit_vectors = l2_normalize(
                _to_scaled_matrix(vectors.take(rows).flatten().to_numpy(), len(rows))
            )
            for code_index, code in enumerate(self._codes[dim]):
                row_ids, filters = code.decode(unit_vectors)
                matches.append(
                    np.stack([rows[row_ids], filters * self._count + code_index])
                )
        row_ids, filters = np.concatenate(matches, axis=1)
        return [
            blocks.to_list_array(
                filters[np.argsort(row_ids, stable=True)],
                np.bincount(row_ids, minlength=len(vectors)),
            )
        ]


def _shared_filters(nodes: DataFrame) -> DataFrame:
    """Return the (``node``, ``filter``) pairs of filters with multiple nodes, with the bucket size as ``crowd``."""
    node_filters = nodes.selectExpr("node", "explode(filters) AS filter")
    bucket_sizes = aggregate(node_filters, ["filter"], crowd="count(*)").filter(
        "crowd > 1"
    )
    return stage(
        lookup_join(
            node_filters, bucket_sizes, ["filter"], ["node"], lookup_bytes=math.inf
        )
    )


def _with_core_flag(
    members: DataFrame, min_cosine: float, tile_vectors: int
) -> DataFrame:
    """Add ``core``, true for nodes of an oversized ``home`` bucket within half the threshold angle of its centroid."""
    bucket_keys = ["home", "dimensions"]
    is_oversized = f"crowd > {tile_vectors}"
    coordinates = members.filter(is_oversized).selectExpr(
        *bucket_keys, f"posexplode({_l2_normalize('vector')}) AS (axis, value)"
    )
    axis_sums = aggregate(
        coordinates, [*bucket_keys, "axis"], total=f"double({stable_sum('value')})"
    )
    centroids = aggregate(
        axis_sums, bucket_keys, centre="sort_array(collect_list((axis, total))).total"
    )
    centroids, metrics = stage_observed(
        centroids.withColumn("centre", expr(_l2_normalize("centre"))),
        numbers="sum(dimensions + 8)",
    )
    cosine = f"aggregate(zip_with({_l2_normalize('vector')}, centre, (v, c) -> v * c), 0D, (total, v) -> total + v)"
    # The margin exceeds any rounding error, so any two nodes in a core would also pass the exact cosine check.
    core_expr = f"({cosine} >= {double(math.sqrt((1 + min_cosine) / 2) + 1e-9)}) IS TRUE AS core"
    joined = lookup_join(
        members.filter(is_oversized),
        centroids,
        bucket_keys,
        ["node"],
        lookup_bytes=8 * metrics["numbers"],
    )
    small_bucket_members = members.filter(f"NOT {is_oversized}").selectExpr(
        "*", "false AS core"
    )
    return stage(joined.selectExpr(*members.columns, core_expr)).union(
        small_bucket_members
    )


def _tile_pairs(shared_filters: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the distinct tile pairs to compare. ``guest`` is the shuffled side, so it comes from the smaller cell."""
    filter_cells = (
        shared_filters.join(assignments.hint("merge"), "node")
        .selectExpr("filter", "(nodes, cell, tiles) AS host")
        .distinct()
    )
    candidates = filter_cells.join(
        filter_cells.withColumnRenamed("host", "guest").hint("merge"), "filter"
    )
    cell_pairs = (
        candidates.filter("guest < host OR (guest = host AND NOT host.cell.core)")
        .select("host", "guest")
        .distinct()
    )
    return (
        cell_pairs.selectExpr("*", "explode(sequence(0L, host.tiles - 1)) AS host_tile")
        .selectExpr(
            "*",
            "explode(sequence(0L, if(guest = host, host_tile, guest.tiles - 1))) AS guest_tile",
        )
        .selectExpr(
            *(
                f"({side}.cell, {side}_tile AS tile) AS {side}"
                for side in ("host", "guest")
            )
        )
    )


def _unpack_tiles(
    column: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the node ids, copy counts and vectors of each tile."""
    nodes, copies, vectors = column.flatten().flatten()
    values = vectors.flatten().to_numpy()
    vector_offsets = blocks.sizes_to_offsets(vectors.value_lengths().to_numpy())
    nodes = nodes.to_numpy()
    copies = copies.to_numpy()
    tile_offsets = blocks.sizes_to_offsets(column.value_lengths().to_numpy())
    for start, end in zip(tile_offsets[:-1], tile_offsets[1:], strict=True):
        yield nodes[start:end], copies[start:end], _to_scaled_matrix(
            values[vector_offsets[start] : vector_offsets[end]], end - start
        )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        link_counts = [np.empty((3, 0), np.int64)]
        for (left_nodes, left_copies, left), (right_nodes, right_copies, right) in zip(
            *map(_unpack_tiles, batch.columns)
        ):
            if left.shape[1] != right.shape[1]:
                continue
            norm_products = np.outer(
                np.sqrt(np.vecdot(left, left)), np.sqrt(np.vecdot(right, right))
            )
            adjacency = left @ right.T / norm_products >= min_cosine
            if right_nodes[0] in left_nodes:
                adjacency &= left_nodes[:, None] < right_nodes
            if adjacency.any():
                nodes, (src, dst) = np.concatenate(
                    [left_nodes, right_nodes]
                ), np.nonzero(adjacency)
                links = np.concatenate(
                    [adjacency @ right_copies, left_copies @ adjacency]
                )
                roots = nodes[
                    find_component_roots(src, len(left_nodes) + dst, len(nodes))
                ]
                link_counts.append(np.stack([nodes, links, roots])[:, links > 0])
        yield pa.record_batch(
            list(np.concatenate(link_counts, axis=1)), ["node", "links", "partner"]
        )


def _count_links(
    nodes: DataFrame, vectors: DataFrame, min_cosine: float, tile_vectors: int
) -> DataFrame:
    """Return partial ``links`` counts per node, each with a ``partner`` in the same connected component."""
    shared_filters = _shared_filters(nodes)
    largest_buckets = aggregate(
        shared_filters, ["node"], best="max((crowd, filter AS home))"
    ).select("node", "best.*")
    candidates = largest_buckets.join(nodes.drop("filters").hint("merge"), "node")
    members = top_n_per_group(vectors, ["digest"], ["digest"]).join(
        candidates.hint("merge"), "digest"
    )
    members = members.selectExpr(
        "node", "copies", "crowd", "home", "size(vector) AS dimensions", "vector"
    )
    members, metrics = stage_observed(
        members, crowded=f"count_if(crowd > {tile_vectors})"
    )
    if metrics["crowded"]:
        members = _with_core_flag(members, min_cosine, tile_vectors).selectExpr(
            "*", _CELL
        )
    else:
        members = members.selectExpr("*", "false AS core").selectExpr("*", _CELL)

    size_exprs = {
        "nodes": "count(*)",
        "tiles": f"ceil(count(*) / {tile_vectors})",
        "all_copies": "sum(copies)",
    }
    cells = aggregate(members, ["cell"], **size_exprs, first_node="min(node)")
    assignments = lookup_join(
        members.select("node", "copies", "cell"),
        cells,
        ["cell"],
        ["node"],
        lookup_bytes=math.inf,
    )
    assignments = stage(
        assignments.selectExpr("*", "pmod(xxhash64(node), tiles) AS tile")
    )
    keyed_vectors = assignments.join(
        members.select("node", "vector").hint("merge"), "node"
    ).selectExpr("*", "(cell, tile) AS key")
    tiles = stage(
        aggregate(
            keyed_vectors, ["key"], content="collect_list((node, copies, vector))"
        )
    )

    joined = pairs = stage(_tile_pairs(shared_filters, assignments))
    for side, other_side in (("guest", "host"), ("host", "guest")):
        joined = lookup_join(
            joined,
            tiles.toDF(side, f"{side}s"),
            [side],
            [other_side],
            "inner",
            math.inf,
            pairs,
        )
    link_counts = joined.select("hosts", "guests").mapInArrow(
        partial(_compare_tiles, min_cosine=min_cosine), _LINK_COUNTS_SCHEMA
    )
    return link_counts.union(
        assignments.filter("cell.core").selectExpr(
            "node", "all_copies - copies", "first_node"
        )
    )


def _duplicate_groups(nodes: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each ``digest`` that has near or exact duplicates."""
    link_counts, metrics = stage_observed(
        aggregate(link_counts, ["node", "partner"], links="sum(links)")
    )
    components = connected_components(
        link_counts.selectExpr("0 AS graph", "node AS tail", "partner AS head"),
        metrics["rows"],
    )
    linked_nodes = aggregate(link_counts, ["node"], links="sum(links)").join(
        components.hint("merge"), "node"
    )
    grouped = nodes.join(linked_nodes.hint("merge"), "node", "left").selectExpr(
        "digest",
        "first_id",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(component, node) AS component",
    )
    grouped = stage(grouped.filter("n_links > 0"))
    component_ids = aggregate(grouped, ["component"], component_id="min(first_id)")
    joined = lookup_join(
        grouped, component_ids, ["component"], ["digest"], lookup_bytes=math.inf
    )
    return joined.select("digest", "n_links", "component_id")


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    miss_rate: float = MISS_RATE,
    tile_vectors: int = TILE_VECTORS,
) -> DataFrame:
    """Return one row per input (``vec_id``, ``embedding``) row, identifying its near-duplicate group.

    Two vectors are linked only if their double-precision cosine similarity is at least ``min_cosine``. A pair exactly
    at the threshold is missed with probability about ``miss_rate``, and closer pairs far less often. The number of
    filters scales with the table so that this holds at any size. ``tile_vectors`` affects only the execution plan.

    ``n_links`` counts the other directly linked rows, ``component_id`` is the minimum id in the connected component,
    and ``kept`` is true for the row with that id. Vectors that are null, empty or all zero, or that contain a null or
    non-finite value, are never linked, nor are vectors of different dimensions. Repeated rows count as duplicates. A
    row with a null id is kept only if it has no links. Other columns are ignored, and empty input gives empty output.
    """
    if not (0 < min_cosine <= 1 and 0 < miss_rate < 1):
        raise ValueError("min_cosine must lie in (0, 1] and miss_rate in (0, 1)")
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"if({_IS_VALID_EMBEDDING}, embedding, NULL) AS vector",
    )
    vectors = vectors.selectExpr("*", f"{_DIGEST} AS digest")
    num_directions = _DIRECTIONS_PER_VECTOR * max(embeddings.count(), 1)
    decoder = _FilterDecoder(
        num_directions, estimate_num_codes(num_directions, min_cosine, miss_rate)
    )
    filters = blocks.map_blocks_to_columns(
        decoder, "filters array<bigint>", col("vector"), block_bytes=_NUMBERS_PER_BLOCK
    )
    # Materialize the rows so that the generated node ids stay stable across task retries.
    rows = stage(
        vectors.withColumns(filters)
        .drop("vector")
        .withColumn("node", monotonically_increasing_id())
    )

    valid_rows = rows.filter("size(filters) > 0")
    duplicates = aggregate(
        valid_rows,
        ["digest"],
        first_node="min(node)",
        copies="count(*)",
        first_id="min(vec_id)",
    )
    duplicates, metrics = stage_observed(duplicates.filter("copies > 1"))
    nodes = lookup_join(
        valid_rows,
        duplicates,
        ["digest"],
        ["node"],
        "left",
        2 * metrics["rows"] * estimate_row_bytes(duplicates),
    )
    nodes = nodes.filter("copies IS NULL OR node = first_node").selectExpr(
        "node",
        "digest",
        "filters",
        "coalesce(copies, 1) AS copies",
        "coalesce(first_id, vec_id) AS first_id",
    )
    link_counts = _count_links(
        nodes, vectors.select("digest", "vector"), min_cosine, tile_vectors
    )
    groups = stage(_duplicate_groups(nodes, link_counts))
    return lookup_join(rows, groups, ["digest"], ["node"], "left", math.inf).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "n_links IS NULL OR (vec_id = component_id) IS TRUE AS kept",
    )
