"""A quality classifier trained with co-training (Blum and Mitchell, COLT 1998).

Two logistic regressions use different feature views of a document. The *content* view covers its words,
character classes and repetition. The *metadata* view covers its source, size and layout. In each round,
each view's high-confidence predictions on unlabelled documents become pseudo-labels for the other view.
Held-out true labels are used to calibrate each view and then to weight the two, so a weak view
contributes few pseudo-labels and has little effect on the combined score.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    greatest,
    lit,
    octet_length,
    replace,
    struct,
)

from yieldframe.functions.linalg import to_struct_array
from yieldframe.llm.arrays import (
    is_run_start,
    make_binary_array,
    byte_view,
    normalized_histograms,
    lengths_to_parent_indices,
    sigmoid,
)
from yieldframe.llm.frames import (
    stratified_sample,
    chunked_udf,
    stored,
    sanitize_text,
    with_struct_fields,
)
from yieldframe.llm.text import (
    N_CHAR_CLASSES,
    SPACE,
    code_points,
    char_class_table,
    hash_normalised_words,
)
from yieldframe.storage import materialize

VIEWS = ("content", "metadata")
_WORD_BINS, _FIELD_BINS, _SIZE_BINS = 192, 64, 16
_VIEW_DIMENSIONS = {
    "content": N_CHAR_CLASSES**2 + _WORD_BINS + 3,
    "metadata": _FIELD_BINS + 4 * _SIZE_BINS,
}
_RIDGE_PENALTY = 0.1
_PSEUDO_LABEL_WEIGHT = 0.2
# One in every N labelled documents is held out for calibration.
_HOLD_OUT_EVERY = 4


def _content(
    texts: pa.Array, char_class_lookup: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the content features and word count of each text."""
    codepoints, offsets = code_points(texts)
    char_classes = char_class_lookup.take(codepoints)
    text_indices = lengths_to_parent_indices(np.diff(offsets))
    words = hash_normalised_words(texts)
    prev_classes = np.where(
        is_run_start(text_indices), np.uint8(SPACE), np.roll(char_classes, 1)
    )
    trigrams = words.windows(3)
    repeat_counts = [
        words.tally(~is_run_start(words.values, words.owners())),
        words.tally(words.repeats()[1]),
        trigrams.tally(trigrams.repeats()[1]),
    ]
    feature_groups = [
        normalized_histograms(
            text_indices,
            prev_classes * N_CHAR_CLASSES + char_classes,
            len(texts),
            N_CHAR_CLASSES**2,
        ),
        normalized_histograms(
            words.owners(),
            words.values.view(np.int64) % _WORD_BINS,
            len(texts),
            _WORD_BINS,
        ),
        np.sqrt(repeat_counts / np.maximum(words.counts, 1)).T,
    ]
    return np.hstack(feature_groups), words.counts


def _build_metadata_features(field_hashes: pa.Array, sizes: pa.Array) -> np.ndarray:
    """Build the metadata features from each document's lists of field hashes and sizes."""
    n_docs = len(field_hashes)
    hashes = field_hashes.flatten().to_numpy()
    field_features = normalized_histograms(
        lengths_to_parent_indices(field_hashes.value_lengths().to_numpy()),
        hashes % _FIELD_BINS,
        n_docs,
        _FIELD_BINS,
    )
    # Soft binning: interpolate each size between the two nearest powers of two.
    log_sizes = np.minimum(np.log2(1 + sizes.flatten().to_numpy()), _SIZE_BINS - 1)
    size_features = np.maximum(
        1 - np.abs(log_sizes[:, None] - np.arange(_SIZE_BINS)), 0
    )
    return np.hstack([field_features, size_features.reshape(n_docs, -1)])


def _serialize_view(features: np.ndarray) -> pa.Array:
    return make_binary_array(
        features.astype(np.float16), np.arange(len(features) + 1) * features.shape[1]
    )


def _deserialize_view(column: pa.Array, view: str) -> np.ndarray:
    return (
        byte_view(column)[0]
        .view(np.float16)
        .reshape(-1, _VIEW_DIMENSIONS[view])
        .astype(np.float64)
    )


def build_document_views(
    docs: DataFrame, metadata_cols: Sequence[str] = ("source", "lang")
) -> DataFrame:
    """Return ``doc_id, n_words`` and both feature views per row, persisted so training never rereads the texts."""
    char_class_lookup = char_class_table()
    text = sanitize_text("text")

    def extract_features(
        texts: pa.Array, field_hashes: pa.Array, sizes: pa.Array
    ) -> pa.Array:
        content, n_words = _content(texts, char_class_lookup)
        return to_struct_array(
            n_words=n_words,
            content=_serialize_view(content),
            metadata=_serialize_view(_build_metadata_features(field_hashes, sizes)),
        )

    n_bytes = octet_length(text)
    n_lines, n_tokens = (
        n_bytes - octet_length(replace(text, lit(separator))) + 1 for separator in "\n "
    )
    sizes = array(n_bytes, n_lines, n_bytes / n_lines, F.pow(n_bytes / n_tokens, 3))
    field_hashes = array(*(F.hash(lit(name), name) for name in metadata_cols)).cast(
        "array<int>"
    )
    views = chunked_udf(
        extract_features,
        "n_words long, content binary, metadata binary",
        text,
        field_hashes,
        sizes,
    )
    return stored(
        docs.select("doc_id", views.alias("views")).select("doc_id", "views.*"),
        "quality-views",
    )


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model, whose log odds are linear in the features."""

    slopes: np.ndarray
    intercept: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return np.einsum("df,f->d", features, self.slopes) + self.intercept

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray | float,
        prior: float = 0,
    ) -> LogisticModel:
        """Fit using Newton's method with step halving.

        The ridge penalty shrinks the slopes towards ``prior``; with no training rows, they equal ``prior``.
        """
        design = np.column_stack([features, np.ones(len(features))])
        beta = prior_mean = np.append(np.full(features.shape[1], prior), 0.0)

        def loss(coefficients: np.ndarray) -> float:
            logits = design @ coefficients
            penalty = _RIDGE_PENALTY / 2 * np.sum((coefficients - prior_mean) ** 2)
            return (
                np.sum(weights * (np.logaddexp(0, logits) - targets * logits)) + penalty
            )

        for _ in range(100):
            probs = sigmoid(design @ beta)
            gradient = design.T @ (weights * (probs - targets)) + _RIDGE_PENALTY * (
                beta - prior_mean
            )
            weighted_design = design * np.sqrt(weights * probs * (1 - probs))[:, None]
            step = np.linalg.solve(
                weighted_design.T @ weighted_design
                + _RIDGE_PENALTY * np.eye(len(beta)),
                gradient,
            )
            if step @ gradient < 1e-6:
                return cls(beta[:-1], beta[-1])
            beta = min((beta - step / 2**halvings for halvings in range(8)), key=loss)
        raise ArithmeticError("The logistic regression did not converge")

    @classmethod
    def calibrate(cls, log_odds: np.ndarray, labels: np.ndarray) -> LogisticModel:
        """Fit Platt scaling to one or more columns of log odds. With no labels, the model averages the columns."""
        n_positive = labels.sum()
        n_negative = len(labels) - labels.sum()
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        return cls.fit(log_odds, targets, 1.0, prior=1 / log_odds.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """The calibrated per-view models, the model that combines them, and each view's pseudo-label count."""

    views: dict[str, LogisticModel]
    combination: LogisticModel
    n_pseudo_labels: dict[str, int]

    def scores(self) -> Column:
        """Return a ``content_score, metadata_score, quality_score`` struct for rows of ``build_document_views``."""

        def score_batch(*columns: pa.Array) -> pa.Array:
            logits = {
                view: self.views[view].log_odds(_deserialize_view(column, view))
                for view, column in zip(VIEWS, columns)
            }
            logits["quality"] = self.combination.log_odds(
                np.column_stack(list(logits.values()))
            )
            return to_struct_array(
                **{f"{name}_score": sigmoid(values) for name, values in logits.items()}
            )

        return_schema = ", ".join(
            f"{name}_score double" for name in (*VIEWS, "quality")
        )
        return chunked_udf(score_batch, return_schema, *map(col, VIEWS))


def _fit_views(labelled: pa.Table, pseudo_labelled: pa.Table | None) -> QualityModel:
    """Fit each view on the true labels and the other view's pseudo-labels, then calibrate and combine them."""
    labels = labelled["label"].to_numpy()
    held_out = labelled["draw"].to_numpy() % _HOLD_OUT_EVERY == 0
    view_models = {}
    held_out_logits = []
    n_pseudo_labels = {}
    for view in VIEWS:
        features = _deserialize_view(labelled[view].combine_chunks(), view)
        train_features = features[~held_out]
        targets = labels[~held_out]
        if pseudo_labelled is not None:
            pseudo_rows = pseudo_labelled.filter(pc.field("pupil") == view)
            train_features = np.vstack(
                [
                    train_features,
                    _deserialize_view(pseudo_rows["features"].combine_chunks(), view),
                ]
            )
            targets = np.append(targets, pseudo_rows["label"].to_numpy())
        is_pseudo_label = np.arange(len(targets)) >= np.sum(~held_out)
        raw_model = LogisticModel.fit(
            train_features,
            targets,
            np.where(is_pseudo_label, _PSEUDO_LABEL_WEIGHT, 1.0),
        )
        calibrator = LogisticModel.calibrate(
            raw_model.log_odds(features[held_out])[:, None], labels[held_out]
        )
        view_models[view] = LogisticModel(
            raw_model.slopes * calibrator.slopes[0],
            raw_model.intercept * calibrator.slopes[0] + calibrator.intercept,
        )
        held_out_logits.append(view_models[view].log_odds(features[held_out]))
        n_pseudo_labels[view] = int(is_pseudo_label.sum())
    return QualityModel(
        view_models,
        LogisticModel.calibrate(np.column_stack(held_out_logits), labels[held_out]),
        n_pseudo_labels,
    )


def _sample_pseudo_labels(
    unlabelled: DataFrame, model: QualityModel, confidence: float, sample_size: int
) -> pa.Table:
    """Score all unlabelled rows and, per view and label, sample ``sample_size`` confident predictions of the other view."""
    unpivot_sql = "stack(2, 'content', content, metadata_score, 'metadata', metadata, content_score)"
    candidates = with_struct_fields(unlabelled, model.scores()).selectExpr(
        "doc_id", f"{unpivot_sql} AS (pupil, features, score)"
    )
    confident = candidates.filter(greatest("score", 1 - col("score")) >= confidence)
    confident = confident.selectExpr(
        "*", "CAST(score > 0.5 AS INT) AS label", "concat(pupil, label) AS lesson"
    )
    sampled = stratified_sample(
        confident, "lesson", sample_size, "doc_id", "features"
    ).toArrow()
    return sampled.sort_by([("lesson", "ascending"), ("draw", "ascending")])


def co_train(
    views: DataFrame,
    labels: DataFrame,
    max_labelled: int = 12_000,
    n_rounds: int = 3,
    per_round: int = 500,
    confidence: float = 0.95,
) -> QualityModel:
    """Train on the output of ``build_document_views`` and ``labels`` (``doc_id``, and ``quality`` as 0 or 1).

    At most ``max_labelled`` labelled documents are used. Round r adds at most r times ``per_round``
    pseudo-labels per view and label, resampled from all unlabelled documents to which the other view
    assigns a calibrated probability of at least ``confidence``. Documents with a null label or
    conflicting labels are treated as unlabelled.
    """
    labels_by_doc = (
        labels.select("doc_id", col("quality").cast("int"))
        .filter("quality IN (0, 1)")
        .groupBy("doc_id")
    )
    consistent_labels = labels_by_doc.agg(
        F.min("quality").alias("label"), F.max("quality").alias("most")
    ).filter("label = most")
    consistent_labels = materialize(
        consistent_labels.join(views, "doc_id", "left_semi").drop("most")
    )
    sample = stratified_sample(
        consistent_labels.withColumn("all", lit(True)), "all", max_labelled, "doc_id"
    )
    labelled = (
        views.join(broadcast(sample), "doc_id")
        .groupBy("draw", "label")
        .agg(F.min(struct(*VIEWS)).alias("row"))
    )
    labelled = labelled.select("draw", "label", "row.*").toArrow().sort_by("draw")
    unlabelled = stored(
        views.join(
            consistent_labels.hint("shuffle_hash"), "doc_id", "left_anti"
        ).filter("n_words > 0"),
        "quality-pool",
    )

    model = _fit_views(labelled, None)
    for round_number in range(1, n_rounds + 1):
        model = _fit_views(
            labelled,
            _sample_pseudo_labels(
                unlabelled, model, confidence, round_number * per_round
            ),
        )
    return model


def score_quality(
    views: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the three scores from 0 to 1, and ``kept`` for each row of ``build_document_views``.

    Null texts are treated as empty; texts without words are scored but never kept. A null in a metadata
    column is treated as an ordinary value. Duplicate rows and null ids each produce an output row. A model
    trained without labels scores every row 0.5, and ``min_score`` is inclusive. Features are computed on the
    full text without truncation, and empty input returns an empty DataFrame.
    """
    is_kept = (col("quality_score") >= min_score) & (col("n_words") > 0)
    return (
        with_struct_fields(views, model.scores())
        .withColumn("kept", is_kept)
        .drop("n_words", *VIEWS)
    )
