"""Deterministic k-means whose result is independent of partitioning.

MLlib's initial centroids depend on how the rows are partitioned, and it may return fewer clusters
than requested. Neither is acceptable for zones that other tables reference by cluster number.

Multiple runs share each pass over the data, both for initialisation and for centroid updates.
A pass shuffles only one point, or ``k`` partial sums, per run and task.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import avg, col, desc, expr, min_by, stddev_pop

from yieldframe.functions.expressions import (
    sql_array,
    with_columns,
    exact,
    to_aliased_columns,
    quoted,
)
from yieldframe.functions.linalg import (
    batch_udf,
    safe_divide,
    to_struct_array,
    to_vectors,
)
from yieldframe.operators.checks import drop_null_rows
from yieldframe.storage import materialize

MAX_PASSES = 500
# Points within this squared distance of each other are treated as identical.
_SAME_POINT_TOLERANCE = 1e-18


class _KMeansRun(NamedTuple):
    """State of one run: points are assigned to the nearest of ``centres``, and ``means`` are those clusters' means.

    ``order`` lists the clusters by their minimum key. It is empty while ``means`` holds initial or reseeded values.
    """

    centres: np.ndarray
    means: np.ndarray
    order: Sequence[int] = ()


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.stack(
        [np.vecdot(diffs, diffs) for diffs in (points - centre for centre in centres)],
        axis=1,
    )


def _centred_points(
    rows: DataFrame, key: str, columns: Sequence[str], standardize: bool
) -> DataFrame:
    """Return each row's ``key`` and its mean-centred, optionally standardized feature vector ``point``."""
    values_df = rows.selectExpr(
        f"posexplode({sql_array(map(quoted, columns))}) AS (i, x)"
    )
    stats = sorted(values_df.groupBy("i").agg(avg("x"), stddev_pop("x")).collect()) or [
        (0, 0, 0)
    ] * len(columns)
    _, mean, stddev = np.array(stats, dtype=float).T
    scale = (
        safe_divide(1.0, stddev, stddev > 1e-12 * np.abs(mean))
        if standardize
        else np.ones(len(columns))
    )
    point_sql = sql_array(
        f"({quoted(name)} - {exact(m)}) * {exact(s)}"
        for name, m, s in zip(columns, mean, scale)
    )
    return rows.select(*to_aliased_columns(key=quoted(key), point=point_sql))


def _assign_clusters(points_df: DataFrame, runs: Sequence[_KMeansRun]) -> DataFrame:
    """Return one row per point and run (``attempt``), with its current cluster (``own``) and ``nearest`` mean.

    ``own_cost`` and ``cost`` are the squared distances to the means of those two clusters.
    """

    def assign_batch(points):
        matrix = to_vectors(points)
        assigned = np.stack(
            [_squared_distances(matrix, run.centres).argmin(axis=1) for run in runs],
            axis=1,
        )
        costs = np.stack(
            [_squared_distances(matrix, run.means) for run in runs], axis=1
        )
        assigned_cost = np.take_along_axis(costs, assigned[:, :, None], axis=2)
        return to_struct_array(
            own=assigned,
            own_cost=assigned_cost,
            nearest=costs.argmin(axis=2),
            cost=costs.min(axis=2),
        )

    return_schema = "own ARRAY<LONG>, own_cost ARRAY<DOUBLE>, nearest ARRAY<LONG>, cost ARRAY<DOUBLE>"
    assigned_df = with_columns(
        points_df, near=batch_udf(assign_batch, return_schema)("point")
    )
    fields = (
        f"near.{name}[attempt] AS {name}" for name in ("own_cost", "nearest", "cost")
    )
    return assigned_df.selectExpr(
        "*", "posexplode(near.own) AS (attempt, own)"
    ).selectExpr("* EXCEPT (near)", *fields)


def _init_kmeans_plus_plus(
    points_df: DataFrame, k: int, n_runs: int, seed: int
) -> list[_KMeansRun]:
    """Choose initial centroids with k-means++ (Arthur and Vassilvitskii, 2007).

    Each centroid is sampled from all points, weighted by squared distance to the nearest centroid so far.
    The sample is the point with the smallest exponential variate. Variates come from a hash of the key,
    so the result is reproducible.
    """
    runs = []
    centroids_by_run = [[] for _ in range(n_runs)]
    costs_df = points_df.selectExpr(
        "*", f"explode(sequence(0, {n_runs - 1:d})) AS attempt", "1D AS cost"
    )
    for step in range(k):
        variate_sql = f"-ln((pmod(xxhash64(key, attempt, {step}, {seed:d}), 1L << 52) + 0.5D) / (1L << 52)) / cost"
        candidates = costs_df.filter(col("cost") > _SAME_POINT_TOLERANCE).groupBy(
            "attempt"
        )
        samples = candidates.agg(min_by("point", expr(variate_sql))).collect()
        if len(samples) < n_runs:
            break
        for run_idx, point in samples:
            centroids_by_run[run_idx].append(point)
        runs = [_KMeansRun(centres, centres) for centres in np.array(centroids_by_run)]
        costs_df = _assign_clusters(points_df, runs)
    return runs


def _lloyd_step(
    points_df: DataFrame, run: _KMeansRun, clusters: Sequence[Row]
) -> _KMeansRun:
    """Run one iteration of Lloyd's algorithm, reseeding empty clusters at the points farthest from any mean."""
    means = [row.mean for row in clusters]
    if n_empty := len(run.means) - len(clusters):
        farthest = (
            _assign_clusters(points_df, [run])
            .orderBy(desc("cost"), "key")
            .take(n_empty)
        )
        return _KMeansRun(run.means, np.array(means + [row.point for row in farthest]))
    order = [row.nearest for row in sorted(clusters, key=lambda row: row.least_key)]
    return _KMeansRun(run.means, np.array(means), order)


def _best_converged_run(
    points_df: DataFrame, runs: list[_KMeansRun], tolerance: float
) -> _KMeansRun:
    agg_exprs = to_aliased_columns(
        size="count(*)",
        moved="count_if(own != nearest)",
        cost="sum(own_cost)",
        least_key="min(key)",
        mean=sql_array(f"avg(point[{i}])" for i in range(runs[0].means.shape[1])),
    )
    converged_by_cost: dict[np.float32, _KMeansRun] = {}
    for _ in range(MAX_PASSES):
        stats, active_runs = (
            sorted(
                _assign_clusters(points_df, runs)
                .groupBy("attempt", "nearest")
                .agg(*agg_exprs)
                .collect()
            ),
            [],
        )
        for run_idx, run in enumerate(runs):
            clusters = [row for row in stats if row.attempt == run_idx]
            n_points, n_reassigned, cost = (
                sum(row[name] for row in clusters) for name in ("size", "moved", "cost")
            )
            if run.order and n_reassigned <= tolerance * n_points:
                # Round to float32 so that summation order does not break ties between equally good runs.
                converged_by_cost.setdefault(np.float32(cost), run)
            else:
                active_runs.append(_lloyd_step(points_df, run, clusters))
        if not (runs := active_runs):
            return converged_by_cost[min(converged_by_cost)]
    raise ArithmeticError(f"The clusters did not settle in {MAX_PASSES} passes")


def k_means(
    rows: DataFrame,
    key: str,
    columns: Sequence[str],
    k: int,
    standardize: bool = False,
    tolerance: float = 0.01,
    n_runs: int = 12,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``cluster`` and ``distance`` to the cluster mean, using the best of ``n_runs`` runs.

    Rows with nulls are dropped. There are ``k`` non-empty clusters, or one per distinct point if there are fewer,
    numbered from 1 by their minimum ``key``. With ``standardize``, columns are scaled by their population standard
    deviation. A run converges once the fraction of rows that would change cluster is at most ``tolerance``.
    """
    points_df = _centred_points(
        materialize(drop_null_rows(rows.select(key, *columns))),
        key,
        columns,
        standardize,
    )
    runs = _init_kmeans_plus_plus(points_df, k, n_runs, seed)
    if not runs:
        return points_df.select(
            *to_aliased_columns(**{key: "key"}, cluster="0", distance="0D")
        )
    best_run = _best_converged_run(points_df, runs, tolerance)
    cluster_id_sql = f"int(array_position({sql_array(f'{cluster}L' for cluster in best_run.order)}, own))"
    return _assign_clusters(points_df, [best_run]).select(
        *to_aliased_columns(
            **{key: "key"}, cluster=cluster_id_sql, distance="sqrt(own_cost)"
        )
    )
