"""Principal component analysis (PCA)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from yieldframe.functions.expressions import with_columns, exact, quoted
from yieldframe.operators.checks import drop_null_rows
from yieldframe.operators.moments import group_moments
from yieldframe.storage import materialize


def with_pca_scores(
    df: DataFrame, columns: Sequence[str], n_components: int
) -> DataFrame:
    """Add ``score_1``, ``score_2``, etc.: each row's projections onto the top ``n_components`` principal components.

    Rows with nulls in ``columns`` are dropped, and columns are centred but not scaled. For deterministic signs,
    each component's largest absolute loading (the first, if tied) is made positive. The result is empty with
    ``n_components`` rows or fewer. Only one covariance matrix is collected to the driver.
    """
    complete_df = materialize(drop_null_rows(df, columns))
    score_cols = [f"score_{i}" for i in range(1, n_components + 1)]
    moments = group_moments(complete_df, [], columns).first()
    if moments is None or moments.n_obs <= n_components:
        return with_columns(complete_df.limit(0), **dict.fromkeys(score_cols, "0D"))

    _, eigenvectors = np.linalg.eigh(
        np.reshape(moments.covariance, (len(columns), len(columns)))
    )
    score_exprs = {}
    for name, component in zip(score_cols, eigenvectors.T[::-1]):
        loadings = component * np.sign(component[np.abs(component).round(12).argmax()])
        score_exprs[name] = " + ".join(
            f"({quoted(column)} - {exact(mean)}) * {exact(loading)}"
            for column, mean, loading in zip(columns, moments.mean, loadings)
        )
    return with_columns(complete_df, **score_exprs)
