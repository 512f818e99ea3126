"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-versus-one voting among linear support vector machines (SVMs) over hashed character n-grams.
A classifier that only separates two closely related languages can focus its weights on their differences.

Margins between known languages cannot detect an unknown one. The model therefore also stores the n-grams seen
in each language's training examples, and treats a text as an unknown language if too few of its n-grams match.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from yieldframe.functions.linalg import to_struct_array
from yieldframe.llm.arrays import (
    is_run_start,
    byte_view,
    make_list_array,
    lengths_to_parent_indices,
    sigmoid,
)
from yieldframe.llm.frames import (
    stratified_sample,
    chunked_udf,
    temp_column_name,
    sanitize_text,
    with_struct_fields,
)
from yieldframe.operators.joins import broadcast_if_small
from yieldframe.storage import materialize

UNDETERMINED = "und"
# Language families by ISO 639-1 code. Unlisted languages are clustered by n-gram similarity.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}
_FEATURE_BITS = 13
N_FEATURES = 1 << _FEATURE_BITS
_NGRAM_BYTES = (2, 4)
# The longest n-grams are recorded in a bitset of 2 ** _SEEN_NGRAM_BITS bits.
_SEEN_NGRAM_BITS = 19
_SLICE_BYTES = 1 << 20
# Each training text is augmented with excerpts of these word counts to improve accuracy on short texts.
_EXCERPT_WORDS = (2, 6, 20)
_TRAINING_CHUNK_ROWS = 64
_SVM_COST, _SVM_TOLERANCE = 0.3, 0.1
# Log odds per unit of margin: a margin of 1 maps to a confidence of 0.95.
_MARGIN_SCALE = 3.0
_LETTER_PATTERN = r"\p{L}"
_CLASSIFIER_ASSIGNMENT_TYPE = pa.struct(
    {"machine": pa.int32(), "lang": pa.string(), "side": pa.int8(), "n": pa.int32()}
)
_PROFILE_SCHEMA = (
    "lang string, centre array<float>, seen array<byte>, usual_share double"
)


def _iter_ngram_hashes(
    texts: pa.Array, widths: Sequence[int], n_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and byte n-gram hashes for the lowercased words of ``texts``, one slice at a time."""
    lowercased, offsets = byte_view(
        pc.utf8_lower(pc.binary_join_element_wise("", texts.cast(pa.string()), "", " "))
    )
    data = np.zeros(0, np.uint8)
    text_ids = np.zeros(0, np.int32)
    for start in range(0, len(lowercased), _SLICE_BYTES):
        # Carry over the end of the previous slice to capture n-grams that span the boundary.
        chunk = lowercased[start : start + _SLICE_BYTES]
        n_carried = len(data[-3:])
        data = np.append(
            data[-3:],
            np.where(
                (chunk >= 0x80) | (chunk - ord("a") < 26), chunk, np.uint8(ord(" "))
            ),
        )
        text_ids = np.append(
            text_ids[-3:],
            lengths_to_parent_indices(
                np.diff(offsets.clip(start, start + len(chunk)))
            ).astype(np.int32),
        )
        keep_mask = (data != ord(" ")) | is_run_start(data, text_ids)
        data = data[keep_mask]
        text_ids = text_ids[keep_mask]
        windows = np.ndarray(
            len(data), "<u4", np.append(data, np.zeros(4, np.uint8)), strides=(1,)
        ).copy()
        for width in widths:
            new_starts = slice(
                max(n_carried - width + 1, 0), max(len(data) - width + 1, 0)
            )
            same_text = text_ids[new_starts] == text_ids[new_starts.start + width - 1 :]
            ngrams = windows[new_starts][same_text] & np.uint32((1 << 8 * width) - 1)
            yield text_ids[new_starts][same_text], (
                ngrams * np.uint32(0x9E3779B1) >> np.uint32(32 - n_bits)
            ).view(np.int32)


def _features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text containing the square roots of its relative n-gram frequencies."""
    counts = np.zeros((len(texts), N_FEATURES), np.float32)
    for text_ids, bins in _iter_ngram_hashes(texts, _NGRAM_BYTES, _FEATURE_BITS):
        if len(text_ids):
            rows = counts[text_ids[0] : text_ids[-1] + 1]
            rows += np.bincount(
                (text_ids - text_ids[0]) * N_FEATURES + bins, minlength=rows.size
            ).reshape(rows.shape)
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts, out=counts)


def _training_vectors(texts: pa.Array) -> pa.Array:
    """Return sparse features and distinct n-gram hashes (``grams``) for each full text and each of its excerpts."""
    samples = []
    for text, words in zip(
        texts, pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    ):
        starts = [
            zlib.crc32(text.as_buffer(), n) % max(len(words) - n + 1, 1)
            for n in _EXCERPT_WORDS
        ]
        excerpts = (
            words.values[start : start + n].to_pylist()
            for start, n in zip(starts, _EXCERPT_WORDS)
        )
        samples += [text.as_py(), *map(" ".join, excerpts)]
    samples = pa.array(samples, pa.string())
    seen = np.zeros(0, np.int64)
    for sample_ids, ngrams in _iter_ngram_hashes(
        samples, _NGRAM_BYTES[-1:], _SEEN_NGRAM_BITS
    ):
        seen = np.sort(np.append(seen, sample_ids.astype(np.int64) << 32 | ngrams))
        seen = seen[is_run_start(seen)]
    features = _features(samples)
    rows, bins = np.nonzero(features)
    lengths = np.bincount(rows, minlength=len(samples))
    vectors = to_struct_array(
        bins=make_list_array(lengths, bins.astype(np.int16)),
        values=make_list_array(lengths, features[rows, bins]),
        grams=make_list_array(
            np.bincount(seen >> 32, minlength=len(samples)), seen.astype(np.int32)
        ),
    )
    return make_list_array(np.full(len(texts), len(_EXCERPT_WORDS) + 1), vectors)


def _build_language_profile(examples: pa.Table) -> pa.Table:
    """Compute a language's feature centroid, n-gram bitset and expected n-gram coverage of a new text.

    Coverage is a leave-one-out estimate, so it is low for a language with few examples.
    """
    examples = examples.sort_by("draw")
    bins, values, ngrams = (
        pc.list_flatten(examples[name]).to_numpy()
        for name in ("bins", "values", "grams")
    )
    centroid = np.bincount(bins, values, N_FEATURES)
    doc_freq = np.bincount(ngrams, minlength=1 << _SEEN_NGRAM_BITS)
    return pa.table(
        {
            "lang": examples["lang"][:1],
            "centre": make_list_array(
                [N_FEATURES], (centroid / np.linalg.norm(centroid)).astype("f4")
            ),
            "seen": make_list_array(
                [len(doc_freq) // 8],
                np.packbits(doc_freq > 0, bitorder="little").view(np.int8),
            ),
            "usual_share": [doc_freq[doc_freq > 1].sum() / max(len(ngrams), 1)],
        }
    )


def _cluster_languages(languages: list[str], centroids: np.ndarray) -> list[list[str]]:
    """Greedily cluster unlisted languages by repeatedly taking the one with the closest remaining neighbours.

    That language and its neighbours form a family. The family size is the cube root of the number of
    languages, which roughly minimises the number of classifiers.
    """
    family_size, remaining, families = (
        int(np.cbrt(len(languages))),
        np.arange(len(languages)),
        [],
    )
    similarity = centroids @ centroids.T
    np.fill_diagonal(similarity, 2)
    while len(remaining):
        submatrix = similarity[np.ix_(remaining, remaining)]
        nearest = np.argsort(-submatrix, axis=1, kind="stable")[:, :family_size]
        cluster = nearest[
            np.take_along_axis(submatrix, nearest, axis=1).sum(axis=1).argmax()
        ]
        families.append(sorted(languages[i] for i in remaining[cluster]))
        remaining = np.delete(remaining, cluster)
    return families


def _fit_svm(examples: pa.Table) -> pa.Table:
    """Fit a linear SVM by minimising the hinge loss with dual coordinate descent (Hsieh et al., ICML 2008)."""
    examples = examples.sort_by(
        [(name, "ascending") for name in ("lang", "draw", "view")]
    ).combine_chunks()
    bins = examples["bins"].chunk(0)
    values = examples["values"].chunk(0)
    labels = examples["side"].to_numpy()
    lengths = bins.value_lengths().to_numpy()
    bins = np.split(bins.flatten().to_numpy(), lengths.cumsum()[:-1])
    values = np.split(
        values.flatten().to_numpy() * np.repeat(labels, lengths), lengths.cumsum()[:-1]
    )
    weights = np.zeros(N_FEATURES)
    duals = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    max_step = np.inf
    while max_step >= _SVM_TOLERANCE:
        max_step = 0.0
        for row in rng.permutation(np.flatnonzero(lengths)).tolist():
            step = min(
                max(1 - float(weights.take(bins[row]) @ values[row]), -duals[row]),
                _SVM_COST - duals[row],
            )
            if step:
                duals[row] += step
                weights[bins[row]] += step * values[row]
                max_step = max(max_step, abs(step))
    return pa.table(
        {
            "machine": examples["machine"][:1],
            "weights": make_list_array([N_FEATURES], weights.astype("f4")),
        }
    )


def _one_vs_one_vote(
    margins: np.ndarray, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Given one margin per class pair, return the class with the most votes and the confidence of its minimum margin.

    Ties are broken by the largest minimum margin, then by the lowest class index.
    """
    votes = np.zeros((n_classes, len(margins)))
    min_margins = np.full((n_classes, len(margins)), np.inf)
    for (first, second), margin in zip(combinations(range(n_classes), 2), margins.T):
        for class_idx, class_margin in ((first, margin), (second, -margin)):
            votes[class_idx] += class_margin > 0
            min_margins[class_idx] = np.minimum(min_margins[class_idx], class_margin)
    confidence = sigmoid(_MARGIN_SCALE * min_margins)
    predictions = (votes + confidence / 2).argmax(axis=0)
    return predictions, confidence[predictions, np.arange(len(margins))]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: its languages grouped by family, and one row of weights per classifier in ``contests``.

    ``seen`` and ``usual_shares`` have one row per language, sorted by name; see ``familiarity``.
    """

    families: list[list[str]]
    weights: np.ndarray
    seen: np.ndarray
    usual_shares: np.ndarray

    @staticmethod
    def contests(families: list[list[str]]) -> list[tuple[list[str], list[str]]]:
        """Return the two classes of each classifier: family pairs first, then language pairs within each family."""
        language_pairs = [
            ([first], [second])
            for family in families
            for first, second in combinations(family, 2)
        ]
        return [*combinations(families, 2), *language_pairs]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return ``lang_pred`` and ``score`` for each text."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            features = _features(texts)
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            sizes = np.array([len(self.families), *map(len, self.families)])
            family_weights, *language_weights = np.split(
                self.weights, (sizes * (sizes - 1) // 2).cumsum()[:-1]
            )
            family_preds, family_scores = _one_vs_one_vote(
                np.einsum("tf,mf->tm", features, family_weights), len(self.families)
            )
            for family_idx, (family, weights) in enumerate(
                zip(self.families, language_weights)
            ):
                rows = np.flatnonzero(has_letter & (family_preds == family_idx))
                lang_preds, lang_scores = _one_vs_one_vote(
                    np.einsum("tf,mf->tm", features[rows], weights), len(family)
                )
                languages[rows], scores[rows] = (
                    np.array(family, object)[lang_preds],
                    family_scores[rows] * lang_scores,
                )
        return to_struct_array(lang_pred=pa.array(languages, pa.string()), score=scores)

    def familiarity(self, texts: pa.Array, languages: pa.Array) -> np.ndarray:
        """Return each text's n-gram coverage relative to the expected coverage for its language, capped at 1.

        Coverage is the fraction of the text's n-grams seen in that language's training examples.
        """
        known_languages = pa.array(
            sorted(language for family in self.families for language in family)
        )
        lang_indices = pc.index_in(languages, known_languages).fill_null(0).to_numpy()
        n_known, n_total = np.zeros((2, len(texts)))
        for text_ids, ngrams in _iter_ngram_hashes(
            texts, _NGRAM_BYTES[-1:], _SEEN_NGRAM_BITS
        ):
            n_known += np.bincount(
                text_ids,
                self.seen[lang_indices[text_ids], ngrams >> 3] >> (ngrams & 7) & 1,
                len(texts),
            )
            n_total += np.bincount(text_ids, minlength=len(texts))
        n_expected = n_total * self.usual_shares[lang_indices]
        return np.divide(
            n_known, n_expected, out=np.ones(len(texts)), where=n_known < n_expected
        )


def _to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(-1, width)


def fit_language_model(
    labelled_df: DataFrame,
    per_language: int = 1000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, sampling at most ``per_language`` documents per language.

    Rows with a null or ``und`` label or with no letters are ignored, and duplicate rows count once.
    Each classifier is fitted in its own task, on at most about twice ``per_language`` documents.
    Any number of languages is supported; 300 languages need about 2,000 classifiers of 32 KB each.
    """
    valid_df = labelled_df.select(
        "doc_id", col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    valid_df = valid_df.filter(
        (col("lang") != UNDETERMINED) & col("text").rlike(_LETTER_PATTERN)
    )
    sample_df = stratified_sample(valid_df, "lang", per_language, "doc_id", "text")
    return_type = (
        "array<struct<bins: array<short>, values: array<float>, grams: array<int>>>"
    )
    vectors = chunked_udf(
        _training_vectors, return_type, col("text"), max_rows=_TRAINING_CHUNK_ROWS
    )
    examples = sample_df.withColumn("vectors", vectors).selectExpr(
        "lang", "draw", "posexplode(vectors) AS (view, vector)"
    )
    examples = materialize(examples.select("lang", "draw", "view", "vector.*"))

    by_language = examples.filter("view = 0").groupBy("lang")
    profiles = (
        by_language.applyInArrow(_build_language_profile, _PROFILE_SCHEMA)
        .toArrow()
        .sort_by("lang")
    )
    languages = profiles["lang"].to_pylist()
    family_by_language = {
        language: name for name, members in families.items() for language in members
    }
    unlisted_profiles = profiles.filter(
        pa.array(
            [language not in family_by_language for language in languages], pa.bool_()
        )
    )
    listed_families = (
        [language for language in languages if family_by_language.get(language) == name]
        for name in families
    )
    clustered_families = _cluster_languages(
        unlisted_profiles["lang"].to_pylist(),
        _to_matrix(unlisted_profiles["centre"], N_FEATURES),
    )
    model_families = sorted([*filter(None, listed_families), *clustered_families])
    assignments = [
        (classifier_id, language, label, -(-per_language // len(class_languages)))
        for classifier_id, class_pair in enumerate(
            LanguageModel.contests(model_families)
        )
        for label, class_languages in zip((1, -1), class_pair)
        for language in class_languages
    ]
    # Pass an Arrow table: a plain list would make Spark start a second pool of Python workers on every executor.
    assignments_df = labelled_df.sparkSession.createDataFrame(
        pa.Table.from_struct_array(pa.array(assignments, _CLASSIFIER_ASSIGNMENT_TYPE))
    )
    training_df = (
        examples.drop("grams")
        .join(broadcast_if_small(assignments_df, len(assignments)), "lang")
        .filter("draw <= n")
    )
    weights_df = training_df.groupBy("machine").applyInArrow(
        _fit_svm, "machine int, weights array<float>"
    )
    weights = _to_matrix(weights_df.toArrow().sort_by("machine")["weights"], N_FEATURES)
    seen = _to_matrix(profiles["seen"], 1 << _SEEN_NGRAM_BITS - 3)
    return LanguageModel(
        model_families, weights, seen, profiles["usual_share"].to_numpy()
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), computed from the full ``text`` alone and without a shuffle.

    A text that is null or has no letters gets ``und`` and 0, as do all texts if the model has no languages.
    Duplicate rows are scored individually, and existing columns with these names are replaced. Tied votes
    are broken by the largest minimum margin, then by name. Very long texts are processed one megabyte at
    a time, and empty input gives empty output.
    """
    return with_struct_fields(
        docs,
        chunked_udf(
            model.predict, "lang_pred string, score double", sanitize_text("text")
        ),
    )


def filter_identified_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    min_familiarity: float = 0.6,
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that are in a language the model was trained on.

    A row needs a score of at least ``min_score`` (a text with zero margin in both stages scores 0.25) and a
    ``LanguageModel.familiarity`` of at least ``min_familiarity``. An unknown language closely related to a
    known one can still pass. A model with no languages rejects only texts with no letters.
    """
    if not model.families:
        return docs.filter(sanitize_text("text").rlike(_LETTER_PATTERN))

    def identify(texts: pa.Array) -> pa.Array:
        languages, scores = model.predict(texts).flatten()
        is_confident = (scores.to_numpy() >= min_score) & (
            model.familiarity(texts, languages) >= min_familiarity
        )
        return pc.and_(pc.not_equal(languages, UNDETERMINED), is_confident)

    flag_col = temp_column_name()
    return (
        docs.withColumn(
            flag_col, chunked_udf(identify, "boolean", sanitize_text("text"))
        )
        .filter(flag_col)
        .drop(flag_col)
    )
