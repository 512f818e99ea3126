"""Test the language and quality classifiers against reference implementations and on held-out documents."""

import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import SYLLABLES, column, create_documents_df, prose
from tests.support.tables import assert_tables_equal, collect_sorted_rows, to_pandas
from yieldframe.llm import language_id, queries
from yieldframe.llm.co_training import (
    VIEWS,
    co_train,
    build_document_views,
    score_quality,
)
from yieldframe.llm.frames import stratified_sample
from yieldframe.llm.language_id import (
    fit_language_model,
    filter_identified_languages,
    with_language,
)

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def four_languages(spark):
    langs = list(SYLLABLES) * 40
    texts = [prose(seed, 40, lang) for seed, lang in enumerate(langs)]
    return create_documents_df(
        spark, [*texts, prose(0), "123", prose(1)], [*langs, None, "xx", "und"]
    )


def test_stratified_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS id", "if(id IN (1, 2), 'rare', 'usual') AS kind"
    )
    first_df, second_df = (
        stratified_sample(df.repartition(n), "kind", 50, "id") for n in (1, 7)
    )
    assert_tables_equal(first_df, second_df)
    assert collect_sorted_rows(
        first_df.select("kind", "id").distinct().groupBy("kind").count()
    ) == [("rare", 2), ("usual", 50)]


def test_classifies_by_family_then_by_language(spark, four_languages):
    model = fit_language_model(four_languages, per_language=30)
    assert model.families == [["de", "en"], ["es", "fr"]] and len(model.weights) == 3
    np.testing.assert_array_equal(
        model.weights, fit_language_model(four_languages.repartition(5), 30).weights
    )
    mostly_french = f"{prose(1, 300, 'en')} {prose(2, 5000, 'fr').upper()}"
    short_texts = [prose(999, 8, lang) for lang in SYLLABLES]
    docs = create_documents_df(
        spark, [*short_texts, mostly_french, None, "", "12 !?", "日本語の文"]
    )
    predictions_df = with_language(docs, model)
    assert column(predictions_df, "lang_pred")[:8] == [
        *SYLLABLES,
        "fr",
        "und",
        "und",
        "und",
    ]
    assert column(predictions_df, "score")[5:8] == [0, 0, 0]
    assert_tables_equal(
        filter_identified_languages(docs, model), docs.where("doc_id < 5")
    )


@pytest.mark.parametrize(
    "families", [{}, {"all": list(SYLLABLES)}], ids=["four families", "one family"]
)
def test_one_vs_one_voting_with_more_than_two_classes(spark, four_languages, families):
    model = fit_language_model(four_languages, families=families)
    docs = create_documents_df(spark, [prose(999, 20, lang) for lang in SYLLABLES])
    assert len(model.weights) == 6 and column(
        with_language(docs, model), "lang_pred"
    ) == list(SYLLABLES)


@pytest.mark.parametrize(("lang", "predicted"), [("en", "en"), (None, "und")])
def test_training_with_single_language_or_no_labels(spark, lang, predicted):
    docs = create_documents_df(spark, [prose(1), "123"], [lang] * 2)
    model = fit_language_model(docs)
    assert column(with_language(docs, model), "lang_pred") == [predicted, "und"]
    assert column(filter_identified_languages(docs, model), "text") == [prose(1)]


def test_language_accuracy_on_held_out_documents(sample):
    labelled_df = sample.spark.read.parquet(f"{sample.folder}/documents.parquet")
    results = to_pandas(
        queries.language_predictions(sample.spark, sample.folder).join(
            labelled_df, "doc_id"
        )
    )
    assert list(results.held_out) == [
        zlib.crc32(str(i).encode()) % 4 == 2 for i in results.doc_id
    ]
    assert (results.lang == results.lang_pred)[
        results.held_out
    ].mean() > 0.98 and results.score.between(0, 1).all()


def plain_features(text):
    data = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text} ".lower().encode())
    counts = np.zeros(language_id.N_FEATURES)
    for ngram in (
        data[i : i + width] for width in (2, 4) for i in range(len(data) - width + 1)
    ):
        counts[int.from_bytes(ngram, "little") * 0x9E3779B1 % 2**32 >> 19] += 1
    return np.sqrt(counts / max(counts.sum(), 1))


@pytest.mark.parametrize("slice_bytes", [1, 5, 1 << 20])
def test_predictions_match_reference_for_any_slice_size(monkeypatch, slice_bytes):
    monkeypatch.setattr(language_id, "_SLICE_BYTES", slice_bytes)
    families = [["de", "en"], ["es", "fr"]]
    weights = np.random.default_rng(0).normal(size=(3, language_id.N_FEATURES))
    texts = [
        "a",
        "Ab ,,,  1 c",
        "語言",
        *(prose(seed, 5, lang) for seed, lang in enumerate(list(SYLLABLES) * 3)),
    ]
    predictions = (
        language_id.LanguageModel(families, weights, None, None)
        .predict(pa.array(texts))
        .to_pylist()
    )
    for text, prediction in zip(texts, predictions):
        margins = weights @ plain_features(text)
        family = int(margins[0] < 0)
        score = np.prod(1 / (1 + np.exp(-3 * np.abs(margins[[0, 1 + family]]))))
        assert tuple(prediction.values()) == (
            families[family][int(margins[1 + family] < 0)],
            pytest.approx(score),
        )


def test_ties_resolve_to_first_language():
    model = language_id.LanguageModel(
        [["de", "en"], ["es"]], np.zeros((2, language_id.N_FEATURES)), None, None
    )
    assert model.predict(pa.array(["any text"])).to_pylist() == [
        {"lang_pred": "de", "score": 0.25}
    ]


def test_svm_hinge_loss_matches_reference_gradient_descent(monkeypatch):
    monkeypatch.setattr(language_id, "_SVM_TOLERANCE", 1e-5)
    texts = [prose(seed, 2, ("en", "de")[seed % 2]) for seed in range(80)]
    labels = np.tile([1, -1], 40)
    vectors = language_id._training_vectors(pa.array(texts)).flatten()[::4]
    key_columns = {
        "machine": [0] * 80,
        "lang": ["x"] * 80,
        "draw": range(80),
        "view": [0] * 80,
        "side": labels,
    }
    fitted = language_id._fit_svm(
        pa.table(
            key_columns | {name: vectors.field(name) for name in ("bins", "values")}
        )
    )
    signed_features, duals = np.array(list(map(plain_features, texts))) * labels[
        :, None
    ], np.zeros(80)
    kernel = signed_features @ signed_features.T
    for _ in range(3000):
        duals = np.clip(duals + (1 - kernel @ duals) / 80, 0, 0.3)
    actual_loss, expected_loss = (
        w @ w / 2 + 0.3 * np.maximum(1 - signed_features @ w, 0).sum()
        for w in (fitted["weights"][0].values.to_numpy(), duals @ signed_features)
    )
    assert actual_loss == pytest.approx(expected_loss, rel=1e-4)


def test_feature_extraction_memory_is_bounded_for_long_text():
    text = pa.array([prose(1, 1000) * 3000])
    tracemalloc.start()
    features = language_id._features(text)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert text.nbytes > 20_000_000 and peak_bytes < 100 << 20
    assert features[0] @ plain_features(prose(1, 1000)) > 0.999


def test_scales_to_300_languages_with_few_svms(spark):
    def generate_sentence(lang_index, seed):
        return " ".join(
            chr(0x4E00 + 8 * lang_index + i) * 2
            for i in np.random.default_rng(seed).integers(8, size=12)
        )

    langs = [f"x{i:03d}" for i in range(300)]
    model = fit_language_model(
        create_documents_df(spark, [generate_sentence(i, i) for i in range(300)], langs)
    )
    assert len(model.weights) < 2000
    assert (
        model.predict(pa.array([generate_sentence(n, n) for n in range(0, 300, 10)]))
        .field(0)
        .to_pylist()
        == langs[::10]
    )


def test_filter_drops_unseen_languages_and_keeps_clean_documents(sample):
    unseen_language_texts = [
        "De rivier is vannacht buiten haar oevers getreden en de boeren hebben hun vee naar de heuvels gebracht.",
        "Joki nousi yöllä yli äyräidensä, ja viljelijät siirsivät karjansa kukkuloille ennen aamua.",
        "O rio transbordou durante a noite e os agricultores levaram o gado para as colinas antes do amanhecer.",
        "Rzeka wystąpiła w nocy z brzegów, a rolnicy przenieśli bydło na wzgórza jeszcze przed świtem.",
        "Il fiume è straripato durante la notte e gli agricoltori hanno portato il bestiame sulle colline.",
    ]
    docs, labels = (
        sample.spark.read.parquet(f"{sample.folder}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = fit_language_model(docs.where("doc_id % 2 = 0"))
    clean_df = docs.join(labels.where("quality = 1"), "doc_id")
    assert (
        filter_identified_languages(
            create_documents_df(sample.spark, unseen_language_texts), model
        ).collect()
        == []
    )
    assert (
        filter_identified_languages(clean_df, model).count() == clean_df.count() > 100
    )


def test_quality_scores_match_reference_co_training(spark):
    """Each round uses every confident document here, so the reference does not need to reproduce the sampling."""

    def fit_logistic(x, y, weights=1.0, prior=0.0):
        x = np.column_stack([x, np.ones(len(x))])
        beta = prior_mean = np.append(np.full(x.shape[1] - 1, prior), 0)
        for _ in range(40):
            p = 1 / (1 + np.exp(-x @ beta))
            hessian = x.T * (weights * p * (1 - p)) @ x + 0.1 * np.eye(len(beta))
            beta = (
                beta
                - np.linalg.solve(
                    hessian, x.T @ (weights * (p - y)) + 0.1 * (beta - prior_mean)
                )
                / 2
            )
        return lambda rows: rows @ beta[:-1] + beta[-1]

    def calibrate(logits):
        n_positive = y_true[is_held_out].sum()
        n_negative = (1 - y_true[is_held_out]).sum()
        targets = np.where(
            y_true[is_held_out],
            (n_positive + 1) / (n_positive + 2),
            1 / (n_negative + 2),
        )
        return fit_logistic(logits[is_held_out], targets, prior=1 / logits.shape[1])(
            logits
        )

    y_true = np.arange(120) % 2
    is_labelled = np.arange(120) < 60
    texts = [
        prose(i, 40) if is_good else prose(i, 9) * 3 for i, is_good in enumerate(y_true)
    ]
    views = build_document_views(create_documents_df(spark, texts))
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], LABELS_SCHEMA)
    sample_keys = column(
        stratified_sample(labels.selectExpr("*", "true AS all"), "all", 60, "doc_id"),
        "draw",
    )
    is_held_out = np.append(np.array(sample_keys) % 4 == 0, np.zeros(60, bool))
    features = [
        np.array([np.frombuffer(v, "f2") for v in column(views, view)], float)
        for view in VIEWS
    ]
    logits = [np.zeros(120)] * 2
    for _ in range(2):
        weights = [
            np.where(is_labelled, ~is_held_out, 0.2 * (np.abs(teacher) >= np.log(4)))
            for teacher in logits[::-1]
        ]
        targets = [
            np.where(is_labelled, y_true, teacher > 0) for teacher in logits[::-1]
        ]
        logits = [
            calibrate(fit_logistic(*view)(view[0])[:, None])
            for view in zip(features, targets, weights)
        ]
    model = co_train(views, labels, n_rounds=1, confidence=0.8)
    assert min(model.n_pseudo_labels.values()) > 0
    expected = 1 / (1 + np.exp(-calibrate(np.column_stack(logits))))
    np.testing.assert_allclose(
        column(score_quality(views, model), "quality_score"), expected, atol=2e-3
    )


def test_content_view_learns_unlabelled_spam_from_metadata_pseudo_labels(spark):
    """Labelled spam is symbol-heavy, while unlabelled spam from the same source is uppercase."""
    doc_types = [
        (prose, "library"),
        (lambda seed: prose(seed).replace(" ", "## "), "mill"),
    ]
    doc_types.append((lambda seed: prose(seed).upper(), "mill"))
    rows = [(i, doc_types[i % 3][0](i), "en", doc_types[i % 3][1]) for i in range(900)]
    rows = [
        (i, text.replace(" ", "th ") if i % 3 != 1 else text, *rest)
        for i, text, *rest in rows
    ]
    views = build_document_views(
        spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string"
        )
    )
    labels = spark.createDataFrame(
        [(i, 1 - i % 3) for i in range(600) if i % 3 < 2], LABELS_SCHEMA
    )
    baseline, co_trained = (
        co_train(views, labels, n_rounds=n_rounds) for n_rounds in (0, 2)
    )
    score_before, score_after = (
        np.mean(column(score_quality(views, model), "content_score")[2::3])
        for model in (baseline, co_trained)
    )
    assert min(co_trained.n_pseudo_labels.values()) > 0
    assert score_after < 0.2 < 0.4 < score_before


def test_ignores_null_and_conflicting_labels(spark):
    views = build_document_views(create_documents_df(spark, [prose(1), prose(2), None]))
    labels = spark.createDataFrame(
        [(0, 1), (0, 0), (1, None), (None, 1), (99, 1)], LABELS_SCHEMA
    )
    scored_df = score_quality(views, co_train(views, labels, n_rounds=1))
    assert collect_sorted_rows(scored_df.select("quality_score", "kept")) == [
        (0.5, False),
        (0.5, True),
        (0.5, True),
    ]


def test_quality_scores_are_accurate_and_calibrated_on_held_out_labels(sample):
    docs, labels = (
        sample.spark.read.parquet(f"{sample.folder}/{name}.parquet")
        for name in ("documents", "labels")
    )
    views = build_document_views(docs)
    model = co_train(views, labels.where("doc_id % 3 > 0"))
    results = to_pandas(
        score_quality(views, model).join(labels.where("doc_id % 3 = 0"), "doc_id")
    )
    assert (results.kept == results.quality).mean() > 0.97
    assert ((results.quality_score - results.quality) ** 2).mean() < 0.02
