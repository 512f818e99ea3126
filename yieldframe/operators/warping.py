"""Nearest-neighbour search over earlier curves using dynamic time warping (DTW), which tolerates time shifts.

Most pairs are pruned before DTW is computed. The distances to a few seed candidates give an upper bound, and a pair
is dropped if its LB_Keogh lower bound (Keogh and Ratanamahatana, 2005) exceeds it, so the result is exact.

Each group is split into blocks in year order. A task compares one block with itself or an earlier block and keeps
only the top k matches per curve, so a whole group is never held in memory and its full set of pairs is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from yieldframe.functions.expressions import (
    with_columns,
    sql_column_list,
    to_aliased_columns,
    quoted,
)
from yieldframe.functions.linalg import register_pickle_by_value, to_vectors
from yieldframe.operators.joins import salted_join
from yieldframe.storage import materialize

# Distances that are equal when rounded to this many decimals are treated as ties.
DECIMALS = 9
_MATCHES_SCHEMA = "id BIGINT, year INT, match_id BIGINT, match_year INT, distance DOUBLE, rounded DOUBLE"


def dtw_distances(left: np.ndarray, right: np.ndarray, band: int) -> np.ndarray:
    """Compute row-wise DTW distances (root of the minimum sum of squares) in a Sakoe-Chiba band of radius ``band``."""
    left, right, length = (
        np.ascontiguousarray(left.T),
        np.ascontiguousarray(right.T),
        left.shape[1],
    )
    prev_row = {-1: 0.0}
    for i in range(length):
        row = {}
        for j in range(max(i - band, 0), min(i + band + 1, length)):
            min_prev_cost = np.minimum(
                np.minimum(prev_row.get(j - 1, np.inf), prev_row.get(j, np.inf)),
                row.get(j - 1, np.inf),
            )
            row[j] = min_prev_cost + (left[i] - right[j]) ** 2
        prev_row = row
    return np.sqrt(prev_row[length - 1])


def envelope_lower_bounds(
    queries: np.ndarray, candidates: np.ndarray, band: int
) -> np.ndarray:
    """Compute the LB_Keogh lower bound on DTW distance for all pairs. With a band of 0 it is the Euclidean distance.

    The bound holds because every candidate point aligns with a query point within the band, and endpoints
    always align with each other.
    """
    windows = sliding_window_view(
        np.pad(queries, ((0, 0), (band, band)), "edge"), 2 * band + 1, axis=1
    )
    lower_envelope = windows.min(axis=2)
    upper_envelope = windows.max(axis=2)
    lower_envelope[:, [0, -1]] = upper_envelope[:, [0, -1]] = queries[:, [0, -1]]
    time_steps = zip(
        candidates.T, lower_envelope.T[:, :, None], upper_envelope.T[:, :, None]
    )
    return np.sqrt(
        sum(
            (values - np.clip(values, low, high)) ** 2
            for values, low, high in time_steps
        )
    )


def select_candidate_pairs(
    queries: np.ndarray,
    candidates: np.ndarray,
    allowed_mask: np.ndarray,
    k: int,
    band: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the allowed pairs that could be among each query's ``k`` nearest, including ties."""
    upper_bounds = np.full(len(queries), np.inf)
    prunable_idx = np.flatnonzero(allowed_mask.sum(axis=1) > k)
    if prunable_idx.size:
        euclidean = np.where(
            allowed_mask[prunable_idx],
            envelope_lower_bounds(queries[prunable_idx], candidates, 0),
            np.inf,
        )
        seed_idx = np.argpartition(euclidean, k - 1, axis=1)[:, :k]
        distances = dtw_distances(
            queries[prunable_idx.repeat(k)], candidates[seed_idx.ravel()], band
        )
        upper_bounds[prunable_idx] = (
            distances.reshape(-1, k).max(axis=1) * (1 + 1e-12) + 2 * 10.0**-DECIMALS
        )
    return np.nonzero(
        allowed_mask
        & (envelope_lower_bounds(queries, candidates, band) <= upper_bounds[:, None])
    )


def _nearest_in_tile(
    queries: pa.StructArray, candidates: pa.StructArray, k: int, band: int
) -> pa.RecordBatch:
    (ids, years, curves), (match_ids, match_years, match_curves) = (
        (
            block.field("id").to_numpy(),
            block.field("year").to_numpy(),
            to_vectors(block.field("curve")),
        )
        for block in (queries, candidates)
    )
    query_idx, match_idx = select_candidate_pairs(
        curves, match_curves, match_years < years[:, None], k, band
    )
    distances = dtw_distances(curves[query_idx], match_curves[match_idx], band)
    rounded = distances.round(DECIMALS)
    order = np.lexsort(
        (match_ids[match_idx], match_years[match_idx], rounded, query_idx)
    )
    top_k_idx = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    columns = {
        "id": ids[query_idx],
        "year": years[query_idx],
        "match_id": match_ids[match_idx],
        "match_year": match_years[match_idx],
    }
    return pa.record_batch(columns | {"distance": distances, "rounded": rounded}).take(
        top_k_idx
    )


def _build_tiles(curves_df: DataFrame, block_size: int) -> DataFrame:
    """Pair each block of a ``group`` (``queries``) with itself and every earlier block (``candidates``)."""
    counts_df = curves_df.groupBy("group", "year").agg(
        *to_aliased_columns(n="count(*)")
    )
    offsets_df = counts_df.selectExpr(
        "*",
        "sum(n) OVER (PARTITION BY group ORDER BY year) - n AS n_earlier",
        f"(sum(n) OVER (PARTITION BY group) - 1) DIV {block_size:d} AS last_block",
    )
    assigned_df = salted_join(
        curves_df, offsets_df, ["group", "year"], spread_by="id", how="inner"
    )
    assigned_df = with_columns(
        assigned_df, block=f"(n_earlier + pmod(xxhash64(id), n)) DIV {block_size:d}"
    )
    blocks_df = assigned_df.groupBy("group", "block", "last_block").agg(
        *to_aliased_columns(rows="collect_list(struct(id, year, curve))")
    )
    queries_df = blocks_df.selectExpr(
        "group",
        "block AS later",
        "explode(sequence(0, block)) AS earlier",
        "rows AS queries",
    )
    candidates_df = blocks_df.selectExpr(
        "group",
        "explode(sequence(block, last_block)) AS later",
        "block AS earlier",
        "rows AS candidates",
    )
    return queries_df.join(
        candidates_df.hint("merge"), ["group", "later", "earlier"]
    ).select("queries", "candidates")


def nearest_earlier_curves(
    curves_df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    k: int = 3,
    band: int = 2,
    block_size: int = 512,
) -> DataFrame:
    """For each row, find up to ``k`` rows from earlier years in its group with the nearest ``curve``.

    ``curves_df`` must have one row per integer ``id_col`` and ``year``, with equal-length curves and no gaps. Nulls in
    ``group_cols`` are grouped like any other value. The result has ``id_col``, ``year``, a 1-based ``position``,
    ``match_<id_col>``, ``match_year`` and ``distance``. Ties are broken by earlier year, then by smaller ID.
    ``block_size`` bounds memory use per task and does not affect the results.
    """
    if k < 1 or band < 0:
        raise ValueError("k must be positive, and the band not negative")

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, candidates in zip(*batch.columns):
                yield _nearest_in_tile(queries.values, candidates.values, k, band)

    register_pickle_by_value()
    columns = (
        f"struct({sql_column_list(group_cols)}) AS group",
        f"bigint({quoted(id_col)}) AS id",
        "int(year) AS year",
        "curve",
    )
    matches_df = _build_tiles(
        materialize(curves_df.selectExpr(*columns)), block_size
    ).mapInArrow(search_tiles, _MATCHES_SCHEMA)
    return matches_df.selectExpr(
        f"id AS {quoted(id_col)}",
        "year",
        "row_number() OVER (PARTITION BY id, year ORDER BY rounded, match_year, match_id) AS position",
        f"match_id AS {quoted(f'match_{id_col}')}",
        "match_year",
        "distance",
    ).filter(f"position <= {k:d}")
