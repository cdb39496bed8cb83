"""Test coverage gaps along lines against hand-calculated values and brute-force sampling."""

import numpy as np
import pytest

from ampatlas.operators.spatial import reach
from ampatlas.plans.coverage import road_charging_gaps
from ampatlas.schemas import LINES
from tests.helpers import make_df, path


def collect_gaps(spark, geoms: list, points: list, reach_m: float) -> list[tuple]:
    segments_df = reach.measure_segments(
        make_df(spark, f"id int, geom {LINES}", list(enumerate(geoms))), "id"
    )
    return sorted(
        map(
            tuple,
            reach.find_coverage_gaps(
                segments_df, "id", make_df(spark, "x double, y double", points), reach_m
            ).collect(),
        )
    )


def test_gaps_span_vertices_and_stop_at_line_ends(spark):
    bent_line = [
        *path(0, 0, 100, 0, 100, 0),
        None,
        {"x": None, "y": 1.0},
        *path(100, 100),
    ]
    geoms = [
        [bent_line, path(0, 500, 30, 500)],
        [path(48, 0, 52, 0)],
        [path(7, 7), path(9, 9, 9, 9), None],
        [],
        None,
    ]
    points = [
        (50.0, 3.0),
        (50.0, 3.0),
        (58.0, -3.0),
        (20.0, 5.0),
        (100.0, 100.0),
        (None, 0.0),
        (float("nan"), 0.0),
    ]
    assert collect_gaps(spark, geoms, points, 5) == [
        (0, 0, 0, 46),
        (0, 0, 62, 195),
        (0, 1, 0, 30),
    ]
    assert collect_gaps(spark, geoms, [], 5) == [
        (0, 0, 0, 200),
        (0, 1, 0, 30),
        (1, 0, 0, 4),
    ]


def test_position_is_in_gap_iff_no_point_is_within_reach(shuffling):
    rng = np.random.default_rng(3)
    points = np.vstack([rng.uniform(-2000, 2000, (40, 2)), rng.normal(0, 80, (400, 2))])
    lines = [
        rng.uniform(-1500, 1500, 2) + rng.normal(0, step, (12, 2)).cumsum(0)
        for step in [30, 200, 900] * 8
    ]
    gaps = collect_gaps(
        shuffling, [[path(*line.ravel())] for line in lines], points.tolist(), 300
    )
    assert len(gaps) > len(lines)
    for line_id, line in enumerate(lines):
        vertex_offsets = np.append(
            0, np.linalg.norm(np.diff(line, axis=0), axis=1).cumsum()
        )
        gap_bounds = np.array([gap[2:] for gap in gaps if gap[0] == line_id]).ravel()
        offsets = np.concatenate(
            [
                np.linspace(0, vertex_offsets[-1], 2000),
                gap_bounds - 1e-4,
                gap_bounds + 1e-4,
            ]
        )
        offsets = offsets[(offsets > 1e-6) & (offsets < vertex_offsets[-1] - 1e-6)]
        samples = np.column_stack(
            [np.interp(offsets, vertex_offsets, axis) for axis in line.T]
        )
        nearest_distances = np.linalg.norm(samples[:, None] - points, axis=2).min(
            axis=1
        )
        assert (np.diff(gap_bounds) > 0).all()
        assert (
            (np.searchsorted(gap_bounds, offsets) % 2 == 1) == (nearest_distances > 300)
        ).all()


def test_reach_must_be_positive(spark, small_dir):
    with pytest.raises(ValueError, match="fast_reach_m"):
        road_charging_gaps(spark, small_dir, fast_reach_m=0)
