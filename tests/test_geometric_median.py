"""Test geometric medians against a brute-force search."""

import numpy as np
import pytest

from marketlens.operators.geometric_median import compute_geometric_medians
from marketlens.star.queries import zip_geometric_medians
from tests.tables import make_df


def brute_force_min_distance(points: np.ndarray) -> float:
    """Approximate the minimum total distance to the points by coarse-to-fine grid search.

    Evaluate every input point first, then successively finer grids around the best candidate.
    """
    steps = np.linspace(-1, 1, 21)
    grid = (steps[:, None] + 1j * steps).ravel()
    candidates = points
    radius = np.abs(points - points.mean()).max()
    for _ in range(45):
        total_distances = np.abs(candidates[:, None] - points).sum(axis=1)
        candidates = candidates[total_distances.argmin()] + grid * radius
        radius = radius * 0.6
    return total_distances.min()


def assert_medians(medians_df, groups: dict[str, np.ndarray]):
    rows = medians_df.collect()
    assert sorted(row[0] for row in rows) == sorted(groups)
    for name, count, x, y, total_distance in rows:
        points = groups[name]
        assert count == len(points)
        assert total_distance == pytest.approx(
            np.abs(points - complex(x, y)).sum(), abs=1e-9
        )
        assert (
            total_distance <= brute_force_min_distance(points) * 1.001 + 1e-6 * count
        ), name


def test_medians_of_edge_case_point_sets_are_within_tolerance(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = np.random.default_rng(3)

    def sample_gaussian(count: int, stddev: float) -> np.ndarray:
        return (rng.normal(size=count) + 1j * rng.normal(size=count)) * stddev

    groups = {
        "single": np.array([3 + 4j]),
        "pair": np.array([0, 1 + 1j]),
        "identical": np.full(9, -23.1 - 46.7j),
        "majority at one point": np.append(np.full(6, 1j), sample_gaussian(5, 3)),
        "on a line": np.arange(11) ** 3 * (0.01 + 0.02j),
        "two distant towns": np.append(
            sample_gaussian(50, 0.01), 30 + sample_gaussian(51, 0.01)
        ),
        "stray points": np.append(
            sample_gaussian(1500, 0.001), [80 + 170j, -60 + 100j]
        ),
    }
    rows = [
        (name, point.real, point.imag)
        for name, points in groups.items()
        for point in points
    ]
    points_df = make_df(spark, "name string, x double, y double", rows)
    assert_medians(compute_geometric_medians(points_df, "name", "x", "y"), groups)
