"""Brute-force reference implementations of the geometry and statistics functions."""

import cmath
import math

import numpy as np


def project(longitude: float, latitude: float) -> tuple[float, float]:
    """Project to EPSG:3763 by numerically integrating the meridian arc, continued to complex latitudes."""
    flattening = 1 / 298.257222101
    e = math.sqrt(flattening * (2 - flattening))

    def isometric_latitude(phi):
        return cmath.asinh(cmath.tan(phi)) - e * cmath.atanh(e * cmath.sin(phi))

    def meridian_arc(phi):
        nodes, weights = np.polynomial.legendre.leggauss(60)
        curvature_radius = (
            6378137 * (1 - e**2) / (1 - (e * np.sin(phi * (nodes + 1) / 2)) ** 2) ** 1.5
        )
        return phi / 2 * (weights @ curvature_radius)

    target = isometric_latitude(math.radians(latitude)) + 1j * math.radians(
        longitude + 8.133108333333334
    )
    phi = cmath.atan(cmath.sinh(target))
    for _ in range(30):
        phi -= (
            (isometric_latitude(phi) - target)
            * cmath.cos(phi)
            * (1 - (e * cmath.sin(phi)) ** 2)
            / (1 - e**2)
        )
    point = meridian_arc(phi) - meridian_arc(math.radians(39.66825833333333))
    return point.imag, point.real


def vertices(path) -> list[tuple[float, float]]:
    return [
        (v["x"], v["y"])
        for v in path or []
        if v and v["x"] is not None and v["y"] is not None
    ]


def segments(lines) -> np.ndarray:
    pairs = [
        (*a, *b) for line in map(vertices, lines or []) for a, b in zip(line, line[1:])
    ]
    return np.array(pairs, dtype=float).reshape(-1, 4)


def edges(polygons) -> np.ndarray:
    rings = [vertices(ring) for polygon in polygons or [] for ring in polygon or []]
    return np.array(
        [(*a, *b) for ring in rings for a, b in zip(ring, ring[1:] + ring[:1])], float
    ).reshape(-1, 4)


def distance(x: float, y: float, line_segments: np.ndarray) -> float:
    start = line_segments[:, :2] - (x, y)
    direction = line_segments[:, 2:] - line_segments[:, :2]
    fraction = np.clip(
        -(start * direction).sum(axis=1)
        / np.maximum((direction**2).sum(axis=1), 1e-300),
        0,
        1,
    )
    min_distance = float(
        np.hypot(*(start + fraction[:, None] * direction).T).min(initial=math.inf)
    )
    return 0.0 if min_distance < 1e-10 else min_distance


def is_inside_polygon(x: float, y: float, ring_edges: np.ndarray) -> bool:
    x1, y1, x2, y2 = ring_edges[(ring_edges[:, 1] > y) != (ring_edges[:, 3] > y)].T
    return (
        bool((x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)).sum() % 2)
        and distance(x, y, ring_edges) > 0
    )


def has_crossing_segments(line_segments: np.ndarray) -> bool:
    """Return whether any two segments cross at a point interior to both."""
    (x, y), (dx, dy) = (
        line_segments[:, :2].T[:, :, None],
        (line_segments[:, 2:] - line_segments[:, :2]).T[:, :, None],
    )
    sides = [
        dx * (end_y - y) - dy * (end_x - x)
        for end_x, end_y in (line_segments[:, :2].T, line_segments[:, 2:].T)
    ]
    straddles = sides[0] * sides[1] < 0
    return bool((straddles & straddles.T).any())


def neighbours(points: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each point's k nearest neighbours, excluding itself. Ties go to the lower index."""
    distances = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))
    np.fill_diagonal(distances, np.inf)
    return np.argsort(distances, axis=1, kind="stable")[:, : min(k, len(points) - 1)]


def connected_components(nodes, graph_edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in graph_edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}


def graph_components(knn: np.ndarray) -> dict:
    return connected_components(
        range(len(knn)), [(a, b) for a, row in enumerate(knn.tolist()) for b in row]
    )


def morans_i(values: np.ndarray, knn: np.ndarray) -> float:
    z = values - values.mean()
    return float(z @ z[knn].mean(axis=1) / (z @ z))


def global_permutation_test(
    values: np.ndarray, knn: np.ndarray, n_permutations: int = 5000
) -> tuple[float, float]:
    """Return the p-value and z-score of global Moran's I from a permutation test."""
    rng = np.random.default_rng(0)
    observed = morans_i(values, knn)
    simulated = np.array(
        [morans_i(rng.permutation(values), knn) for _ in range(n_permutations)]
    )
    upper_tail = (simulated >= observed - 1e-12).mean()
    return (
        min(upper_tail, 1 - upper_tail),
        (observed - simulated.mean()) / simulated.std(),
    )


def local_p_values(
    values: np.ndarray, knn: np.ndarray, n_permutations: int = 20_000
) -> np.ndarray:
    z, (n, k) = values - values.mean(), knn.shape
    samples = (
        np.random.default_rng(0).random((n_permutations, n - 1)).argsort(axis=1)[:, :k]
    )
    upper_tail = np.array(
        [
            (
                z[i] * (np.delete(z, i)[samples].sum(axis=1) - z[knn[i]].sum()) >= -1e-9
            ).mean()
            for i in range(n)
        ]
    )
    return np.minimum(upper_tail, 1 - upper_tail)


def sampling_error(p):
    """Return the Monte Carlo error tolerance for a p-value estimated from 999 permutations."""
    return 5 * np.sqrt(p * (1 - p) / 999) + 0.005


def within_ss(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == label] for label in set(labels))
    return float(
        sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
    )


def nearest_centroid(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in sorted(set(labels))]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)


def best_kmeans_cost(points: np.ndarray, k: int, n_runs: int = 10) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_runs):
        labels = (
            ((points[:, None] - rng.choice(points, k, replace=False)) ** 2)
            .sum(axis=2)
            .argmin(axis=1)
        )
        for _ in range(50):
            labels = nearest_centroid(points, labels)
        costs.append(within_ss(points, labels))
    return min(costs)
