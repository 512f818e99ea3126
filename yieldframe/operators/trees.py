"""Gradient-boosted regression trees, which capture thresholds and interactions without explicit model terms.

MLlib trains the trees from histograms aggregated across tasks, so training scales to any number of rows. This
module adds missing-value imputation, deterministic training, and versioned model persistence.
Scoring uses the trees translated to SQL, because assembling a feature vector costs far more than tree traversal.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from yieldframe.functions.expressions import (
    with_columns,
    exact,
    to_aliased_columns,
    quoted,
)
from yieldframe.session import wide_rows
from yieldframe.storage import (
    SUCCESS_MARKER,
    is_write_complete,
    list_names,
    materialize,
    write_marker,
)

_ROWS_PER_TASK = 200_000
# Larger models would take too long to plan and compile as SQL, so MLlib scores them.
_MAX_SQL_NODES = 2_000
_VECTOR, _FILLED = "_features", "_filled_"
# Matches a split or a leaf in MLlib's tree debug string, which prints numbers at full precision.
_NODE_PATTERN = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<threshold>\S+)\)|Predict: (?P<leaf>\S+)"
)


@dataclass(frozen=True)
class Boosting:
    """Boosting hyperparameters: number of trees, maximum depth, learning rate and minimum rows per leaf.

    Each level of each tree takes one pass over the data. A few shallow trees also suit weather data: locations are
    correlated within a year, so there are far fewer independent seasons than rows.
    """

    n_trees: int = 15
    depth: int = 3
    step: float = 0.15
    min_leaf_rows: int = 20


def _quantise_sql(value: str) -> str:
    """Build SQL that quantises a finite number, so that upstream summation order cannot change a split."""
    return f"CASE WHEN abs(double({value})) < 1e300 THEN rint(double({value}) * 65536) / 65536 END"


def _subtree_sql(
    nodes: Iterator[re.Match], columns: Sequence[str], weight: float
) -> str:
    """Build SQL for the weighted prediction of the next subtree. ``nodes`` must be in pre-order."""
    node = next(nodes)
    if node["leaf"]:
        return exact(weight * float(node["leaf"]))
    left = _subtree_sql(nodes, columns, weight)
    right = _subtree_sql(nodes, columns, weight)
    return f"if({quoted(columns[int(node['feature'])])} <= {exact(float(node['threshold']))}, {left}, {right})"


def _balanced_sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced binary tree, so that hundreds of terms do not nest deeply."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree ensemble, together with the means used to impute missing features."""

    pipeline: PipelineModel

    @classmethod
    def train(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        features: Sequence[str],
        target: str,
        params: Boosting = Boosting(),
    ) -> TreeModel | None:
        """Train on all rows with a finite target, or return None if there are none. ``keys`` must be a unique key.

        MLlib picks split thresholds from a sample that depends on partitioning. Rows are therefore partitioned
        and sorted by key only, so the same input gives the same trees on any number of cores.
        """
        quantised_exprs = {
            name: _quantise_sql(quoted(name)) for name in (*features, target)
        }
        mean_exprs = (
            f"coalesce({_quantise_sql(f'avg({quoted(name)})')}, 0D)"
            for name in features
        )
        with wide_rows(df.sparkSession):
            train_df = materialize(
                df.select(*keys, *to_aliased_columns(**quantised_exprs)).filter(
                    f"{quoted(target)} IS NOT NULL"
                )
            )
            n_rows, *feature_means = train_df.selectExpr(
                "count(*)", *mean_exprs
            ).first()
        if not n_rows:
            return None
        impute_exprs = (
            f"coalesce({_quantise_sql(quoted(name))}, {exact(mean)}) AS {quoted(_FILLED + name)}"
            for name, mean in zip(features, feature_means)
        )
        imputer = SQLTransformer(
            statement=f"SELECT *, {', '.join(impute_exprs)} FROM __THIS__"
        )
        assembler = VectorAssembler(
            inputCols=[_FILLED + name for name in features], outputCol=_VECTOR
        )
        regressor = GBTRegressor(
            featuresCol=_VECTOR,
            labelCol=target,
            predictionCol="predicted",
            maxIter=params.n_trees,
            maxDepth=params.depth,
            stepSize=params.step,
            minInstancesPerNode=params.min_leaf_rows,
            seed=0,
        )
        partitioned_df = train_df.repartition(
            n_rows // _ROWS_PER_TASK + 1, *keys
        ).sortWithinPartitions(*keys)
        # MLlib scans its input three times before the first tree, so materialize the feature vectors.
        with wide_rows(df.sparkSession):
            vectors_df = materialize(
                assembler.transform(imputer.transform(partitioned_df)).select(
                    _VECTOR, quoted(target)
                )
            )
        return cls(PipelineModel([imputer, assembler, regressor.fit(vectors_df)]))

    def save(self, spark: SparkSession, folder: str) -> TreeModel:
        """Save the model as the next version in ``folder`` and return the saved copy. Earlier versions are kept."""
        path = f"{folder}/{int(max(_list_versions(spark, folder), default=0)) + 1:06d}"
        self.pipeline.save(path)
        write_marker(spark, f"{path}/{SUCCESS_MARKER}")
        return TreeModel(PipelineModel.load(path))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TreeModel:
        """Load the latest version that :meth:`save` finished writing."""
        complete_versions = [
            name
            for name in _list_versions(spark, folder)
            if is_write_complete(spark, f"{folder}/{name}")
        ]
        if not complete_versions:
            raise FileNotFoundError(f"No finished model in {folder}")
        return cls(PipelineModel.load(f"{folder}/{complete_versions[-1]}"))

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column without a shuffle. It is never null, even when features are missing.

        Unless the model has thousands of nodes, only the features used in a split are read.
        """
        imputer, assembler, gbt_model = self.pipeline.stages
        imputed_df = imputer.transform(df.drop("predicted"))
        feature_cols = assembler.getInputCols()
        if gbt_model.totalNumNodes > _MAX_SQL_NODES:
            return gbt_model.transform(assembler.transform(imputed_df)).drop(
                _VECTOR, *feature_cols
            )
        weighted_trees = zip(gbt_model.trees, gbt_model.treeWeights)
        tree_exprs = [
            _subtree_sql(
                _NODE_PATTERN.finditer(tree.toDebugString), feature_cols, weight
            )
            for tree, weight in weighted_trees
        ]
        return with_columns(imputed_df, predicted=_balanced_sum_sql(tree_exprs)).drop(
            *feature_cols
        )

    def importance(self) -> Mapping[str, float]:
        """Return each feature's share of the total split gain. All values are 0 if the model has no splits."""
        _, assembler, gbt_model = self.pipeline.stages
        feature_names = (
            name.removeprefix(_FILLED) for name in assembler.getInputCols()
        )
        return dict(zip(feature_names, gbt_model.featureImportances.toArray().tolist()))


def _list_versions(spark: SparkSession, folder: str) -> list[str]:
    return [name for name in list_names(spark, folder) if name.isdigit()]
