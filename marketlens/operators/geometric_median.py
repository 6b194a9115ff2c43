"""Distributed geometric median per group of points, with a guaranteed error bound.

A group may be far too large for one task, so its points are never collected. Each pass instead
aggregates them into the cells of a polar grid around the group's current centre. Cells widen with
distance, which bounds their number per group. The weighted median of the cells becomes the next
centre, and because distance is convex, their minimum total distance is a lower bound on that of
the points. A group converges once its actual total distance is within the tolerance of that bound,
typically after two passes.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.joins import BROADCAST_ROW_LIMIT, join_summary
from marketlens.operators.rows import union_all
from marketlens.storage.scratch import materialize

# Pickle the solver by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Allowed excess over the minimum total distance: a relative tolerance plus an absolute one per point.
TOLERANCE = 9e-4
RESOLUTION = 1e-7

# A cell's angular width in radians, and its radial depth as a fraction of its distance. Aggregating
# a cell's points reduces their distance to the centre by at most CELL_SIZE ** 2 / 8, a third of
# the tolerance.
CELL_SIZE = 0.05
SOLVER_TOLERANCE = 2e-4

MAX_PASSES = 25
MAX_STEPS = 5000


def compute_geometric_medians(
    points_df: DataFrame, group_col: str, x_col: str, y_col: str
) -> DataFrame:
    """Return each group's number of ``points``, geometric median and ``total_distance`` to it.

    The geometric median minimizes the sum of Euclidean distances to the points. The group key and
    both coordinates must be non-null and finite.
    """
    points_df = materialize(
        points_df.select(group_col, x_col, y_col).toDF("group", "x", "y")
    )
    centres_df = materialize(
        points_df.groupBy("group").agg(
            F.avg("x").alias("centre_x"), F.avg("y").alias("centre_y")
        )
    )
    schema = (
        f"group {points_df.schema['group'].dataType.simpleString()}, points bigint, centre_x double, "
        "centre_y double, total_distance double, is_final boolean, next_x double, next_y double"
    )
    converged_dfs = []
    num_unconverged = centres_df.count()
    for _ in range(MAX_PASSES):
        if num_unconverged <= BROADCAST_ROW_LIMIT:
            centres_df = F.broadcast(centres_df)
        cells_df = _aggregate_polar_cells(join_summary(points_df, centres_df, "group"))
        estimates_df = materialize(
            cells_df.repartition("group")
            .sortWithinPartitions("group")
            .mapInPandas(_update_medians, schema)
        )
        converged_dfs.append(
            estimates_df.where("is_final").drop("is_final", "next_x", "next_y")
        )
        unconverged_df = estimates_df.where(~F.col("is_final")).select(
            "group", "next_x", "next_y"
        )
        centres_df = unconverged_df.toDF(*centres_df.columns)
        if (num_unconverged := centres_df.count()) == 0:
            return union_all(converged_dfs).toDF(
                group_col, "points", x_col, y_col, "total_distance"
            )
    raise ArithmeticError(
        f"{num_unconverged} medians did not settle in {MAX_PASSES} passes."
    )


def _aggregate_polar_cells(points_df: DataFrame) -> DataFrame:
    dx = F.col("x") - F.col("centre_x")
    dy = F.col("y") - F.col("centre_y")
    ring = F.floor(F.log(F.greatest("distance", F.lit(RESOLUTION))) / CELL_SIZE)
    sector = F.floor(F.atan2(dy, dx) / CELL_SIZE)
    return (
        points_df.withColumn("distance", F.sqrt(dx * dx + dy * dy))
        .groupBy(
            "group", "centre_x", "centre_y", ring.alias("ring"), sector.alias("sector")
        )
        .agg(
            F.count("*").alias("points"),
            F.avg(dx).alias("east"),
            F.avg(dy).alias("north"),
            F.sum("distance").alias("total_distance"),
        )
        .drop("ring", "sector")
    )


def _update_medians(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Check each group for convergence and compute its next centre. Cells must be sorted by group."""
    for cells_pdf in _align_batches_to_groups(batches):
        groups_pdf = cells_pdf.groupby("group", sort=False, as_index=False).agg(
            {
                "points": "sum",
                "centre_x": "first",
                "centre_y": "first",
                "total_distance": "sum",
            }
        )
        shift, lower_bound = _weiszfeld(
            pd.factorize(cells_pdf["group"])[0],
            cells_pdf["east"].to_numpy() + 1j * cells_pdf["north"].to_numpy(),
            cells_pdf["points"].to_numpy(dtype=float),
        )
        threshold = (
            lower_bound * (1 + TOLERANCE) + groups_pdf["points"] * RESOLUTION * 2
        )
        yield groups_pdf.assign(
            is_final=groups_pdf["total_distance"] <= threshold,
            next_x=groups_pdf["centre_x"] + shift.real,
            next_y=groups_pdf["centre_y"] + shift.imag,
        )


def _align_batches_to_groups(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Realign batch boundaries so that no group is split across batches."""
    buffer_pdf = None
    for batch in batches:
        cells_pdf = pd.concat([buffer_pdf, batch], ignore_index=True)
        is_last_group = cells_pdf["group"] == cells_pdf["group"].iloc[-1]
        buffer_pdf = cells_pdf[is_last_group]
        if not is_last_group.all():
            yield cells_pdf[~is_last_group]
    if buffer_pdf is not None:
        yield buffer_pdf


def _weiszfeld(
    group_ids: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's weighted geometric median and a lower bound on its total distance.

    Points are complex numbers. This is Weiszfeld's algorithm (1937), except that the nearest point
    is handled exactly, so convergence does not slow down at or near a data point.
    """
    num_groups = group_ids[-1] + 1
    median = np.zeros(num_groups, dtype=complex)
    lower_bound = np.zeros(num_groups)
    for _ in range(MAX_STEPS):
        active_groups, starts, group_idx = np.unique(
            group_ids, return_index=True, return_inverse=True
        )
        offset = points - median[group_ids]
        distance = np.maximum(np.abs(offset), 1e-30)
        nearest = np.lexsort((distance, group_ids))[starts]
        total_weight = np.add.reduceat(weights, starts)
        total_distance = np.add.reduceat(weights * distance, starts)

        # Weak duality: dual vectors that sum to zero, each with norm at most its point's weight,
        # give a lower bound on the minimum total distance. The nearest point cancels as much of
        # the sum as its weight allows, and the residual is distributed over all points.
        idw_weights = weights / distance
        idw_weights[nearest] = 0
        dual = idw_weights * offset
        resultant = np.add.reduceat(dual, starts)
        dual[nearest] = (
            -resultant
            * weights[nearest]
            / np.maximum(np.abs(resultant), weights[nearest])
        )
        residual = (resultant + dual[nearest]) / total_weight
        dual_terms = ((dual - weights * residual[group_idx]).conj() * offset).real
        dual_bound = np.add.reduceat(dual_terms, starts) / (1 + np.abs(residual))
        lower_bound[active_groups] = np.maximum(lower_bound[active_groups], dual_bound)

        threshold = (
            lower_bound[active_groups] * (1 + SOLVER_TOLERANCE)
            + total_weight * RESOLUTION / 2
        )
        is_unconverged = total_distance > threshold
        if not is_unconverged.any():
            break
        idw_sum = np.maximum(np.add.reduceat(idw_weights, starts), 1e-30)
        from_nearest = resultant / idw_sum - offset[nearest]
        shrinkage = weights[nearest] / idw_sum
        step = offset[nearest] + from_nearest * (
            1 - shrinkage / np.maximum(np.abs(from_nearest), shrinkage)
        )
        median[active_groups[is_unconverged]] += step[is_unconverged]
        group_ids, points, weights = (
            values[is_unconverged[group_idx]] for values in (group_ids, points, weights)
        )
    return median, lower_bound
