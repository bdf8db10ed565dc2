import math
import random
import re
import string
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from beatbook.llm import jobs, language, quality, text_features
from beatbook.llm.ppm import ContextTree, extract_ngrams
from beatbook.workspace import create_local_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    count_rows_by,
    make_documents_df,
    junk,
    generate_prose,
    with_conflicting_columns,
)


def reference_code_length(training_texts, text, order):
    def to_ngrams(line):
        padded = b"\xff" * order + line
        return [
            (padded[offset : offset + order], byte) for offset, byte in enumerate(line)
        ]

    training_ngrams = [ngram for line in training_texts for ngram in to_ngrams(line)]
    bits = 0.0
    for context, byte in to_ngrams(text):
        excluded = set()
        for backoff in range(order + 1):
            counts = Counter(
                next_byte
                for prefix, next_byte in training_ngrams
                if prefix[backoff:] == context[backoff:]
            )
            total = sum(
                count
                for next_byte, count in counts.items()
                if next_byte not in excluded
            ) + len(counts)
            if byte in counts:
                bits -= math.log2(counts[byte] / total)
                break
            bits -= math.log2(len(counts) / total) if counts else 0
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 2, 4, 6])
def test_code_lengths_match_reference(order):
    training_texts = [b"abracadabra", b"", b"a", generate_prose(0, 20, "cc").encode()]
    texts = [
        b"abracadabra",
        b"",
        b"z",
        b"cadabrab",
        "日本".encode(),
        generate_prose(1, 10, "cc").encode(),
        b"",
    ]
    tree = ContextTree(
        *np.unique(
            extract_ngrams(pa.array(training_texts), order)[0], return_counts=True
        ),
        order,
    )
    lengths = language.LanguageModel(order, {"only": tree}).code_lengths(
        pa.array(texts)
    )
    assert lengths[:, 0] == pytest.approx(
        [reference_code_length(training_texts, text, order) for text in texts]
    )


def test_windowing_preserves_code_lengths_and_bounds_memory(monkeypatch):
    tree = ContextTree(
        *np.unique(
            extract_ngrams(pa.array([generate_prose(0, 200).encode()]), 4)[0],
            return_counts=True,
        ),
        4,
    )
    model = language.LanguageModel(4, {"only": tree})
    texts = pa.array([b"ab", generate_prose(1, 99).encode(), b"", b"kaki" * 9])
    expected = model.code_lengths(texts)
    large_input = pa.array([generate_prose(1, 999).encode() * 8000])
    tracemalloc.start()
    model.code_lengths(large_input)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2**26 and large_input.nbytes > 45_000_000
    monkeypatch.setattr(language, "WINDOW_BYTES", 3)
    assert model.code_lengths(texts) == pytest.approx(expected)


def test_language_training_deduplicates_texts(spark):
    rows = [(0, generate_prose(0), "aa"), (1, generate_prose(1), "aa")]
    baseline_model, model_with_duplicates = (
        language.train_language_model(
            make_documents_df(spark, rows + rows[:1] * copies)
        )
        for copies in (0, 500)
    )
    assert baseline_model.code_lengths(
        pa.array([b"kakitama"])
    ) == model_with_duplicates.code_lengths(pa.array([b"kakitama"]))


def test_language_detection_handles_edge_cases(spark):
    labelled_rows = [
        (id, generate_prose(id, 80, lang), lang)
        for id in range(20)
        for lang in SYLLABLES
    ]
    invalid_rows = [
        (None, None, "dd"),
        (1, "", "ee"),
        (2, "words", None),
        (3, "words", ""),
    ]
    training_df = with_conflicting_columns(
        make_documents_df(spark, labelled_rows + invalid_rows)
    )
    model = language.train_language_model(training_df, training_bytes=1)
    assert list(model.trees) == list(SYLLABLES)

    expected = {
        generate_prose(99, 30, lang): lang for lang in SYLLABLES
    } | dict.fromkeys([None, "", " \n", "12 + 3 🙂"], "und")
    # The prefix is in a different language, so a correct prediction requires scoring the full text.
    expected[generate_prose(1, 500, "aa") + generate_prose(1, 30_000, "bb")] = "bb"
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, text, "cc") for text in [*expected] * 2])
    )
    predictions = language.with_language(docs, model).collect()
    assert len(predictions) == 2 * len(expected) and all(
        row.lang_pred == expected[row.text] for row in predictions
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.99 < row.score <= 1
        for row in predictions
    )
    filtered_df = language.filter_by_language_score(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert count_rows_by(filtered_df, "text") == {
        (text,): 2 for text, lang in expected.items() if lang != "und"
    }


def test_rejects_texts_in_unseen_scripts(spark):
    labelled_rows = [
        (id, generate_prose(id, 80, lang), lang)
        for id in range(20)
        for lang in SYLLABLES
    ]
    model = language.train_language_model(make_documents_df(spark, labelled_rows))
    unknown_texts = [
        "日本語のテキストです。" * 20,
        "Это не один из выученных языков.",
        "Ω" * 100_000,
    ]
    known_texts = [
        generate_prose(99, 3, "aa"),
        generate_prose(99, 60, "bb"),
        f"{generate_prose(99, 60, 'cc')} 日本語 {generate_prose(98, 20, 'cc')}",
    ]
    docs = make_documents_df(spark, list(enumerate(unknown_texts + known_texts)))
    predictions = {
        row.text: row for row in language.with_language(docs, model).collect()
    }
    assert all(
        predictions[text].score < 0.01 and predictions[text].lang_pred in SYLLABLES
        for text in unknown_texts
    )
    assert count_rows_by(language.filter_by_language_score(docs, model), "text") == {
        (text,): 1 for text in known_texts
    }


def test_language_detection_handles_ties_empty_inputs_and_language_limit(spark):
    docs = make_documents_df(
        spark, [(1, "same text", "y"), (2, "same text", "x"), (3, "123", None)]
    )
    tied_model = language.train_language_model(docs)
    assert count_rows_by(
        language.with_language(docs, tied_model), "lang_pred", "score"
    ) == {("x", 0.5): 2, ("und", 0): 1}
    assert language.filter_by_language_score(docs, tied_model).isEmpty()
    empty_model = language.train_language_model(make_documents_df(spark, []))
    assert count_rows_by(
        language.with_language(docs, empty_model), "lang_pred", "score"
    ) == {("und", 0): 3}
    assert language.filter_by_language_score(docs, empty_model).count() == 2
    assert language.with_language(make_documents_df(spark, []), tied_model).isEmpty()
    with pytest.raises(ValueError, match="more than 1 "):
        language.train_language_model(docs, most_languages=1)


def test_language_job_matches_reference_trained_without_holdout(spark, tmp_path):
    # Arbitrary labels on similar texts keep the confidence scores well below 1.
    rows = [
        (id, "".join(random.Random(id).choices("abé ", k=9)) + "a", "xyz"[id % 3])
        for id in range(24)
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    holdout_ids = {id for id, _, _ in rows if zlib.crc32(str(id).encode()) % 4 == 2}
    training_texts = {
        label: [
            text.encode()
            for id, text, lang in rows
            if lang == label and id not in holdout_ids
        ]
        for label in "xyz"
    }
    predictions = sorted(jobs.language_predictions(spark, str(tmp_path)).collect())
    for (id, text, _), prediction in zip(rows, predictions, strict=True):
        likelihoods = {
            lang: 2 ** -reference_code_length(texts, text.encode(), 4)
            for lang, texts in training_texts.items()
        }
        best_lang = max(likelihoods, key=likelihoods.get)
        uniform_likelihood = 256 ** -len(text.encode())
        score = likelihoods[best_lang] / (
            sum(likelihoods.values()) + uniform_likelihood
        )
        assert prediction == (id, id in holdout_ids, best_lang, pytest.approx(score))


def test_language_holdout_accuracy(spark, medium_dir):
    predictions_df = jobs.language_predictions(spark, medium_dir).join(
        jobs.read(spark, medium_dir, "documents"), "doc_id"
    )
    holdout_fraction, accuracy = predictions_df.selectExpr(
        "avg(int(held_out))", "avg(IF(held_out, int(lang = lang_pred), NULL))"
    ).first()
    assert 0.2 < holdout_fraction < 0.3 and accuracy > 0.98


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id BIGINT, quality INT")
    )


def test_features_are_finite_for_edge_case_texts():
    extractor = text_features.TextFeatureExtractor(
        np.zeros(text_features.NUM_BUCKETS), 0
    )
    features = np.array(
        [extractor.features((text or "").encode()) for text in EDGE_CASE_TEXTS]
    )
    assert (
        features.shape == (len(EDGE_CASE_TEXTS), len(text_features.FEATURES))
        and np.isfinite(features).all()
    )


def test_ranker_recovers_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    features_a, features_b = rng.normal(size=(2, 4000, 3))
    a_wins = rng.random(4000) < 1 / (
        1 + np.exp((features_b - features_a) @ true_weights)
    )
    rows = [
        (a, b) if a_won else (b, a)
        for a, b, a_won in zip(features_a.tolist(), features_b.tolist(), a_wins)
    ]
    pairs_df = create_local_df(spark, rows, "winner ARRAY<DOUBLE>, loser ARRAY<DOUBLE>")
    assert quality.fit_weights(pairs_df, regularisation=0.0) == pytest.approx(
        true_weights, abs=0.15
    )


def test_quantile_cutoff_handles_extreme_values_and_ties(spark):
    scores_df = create_local_df(
        spark, [((min(id, 80) // 2 - 30.0) ** 9,) for id in range(100)], "merit DOUBLE"
    )
    for fraction, num_rejected in ((0.0, 0), (0.2, 20), (0.25, 24), (0.95, 80)):
        cutoff = quality.quantile_cutoff(scores_df, fraction)
        assert (
            cutoff.quantile == num_rejected / 100
            and scores_df.where(~cutoff.accepts(scores_df.merit)).count()
            == num_rejected
        )


def test_quality_filter_keeps_only_clean_documents_despite_edge_cases(spark):
    clean_rows = [(id, generate_prose(id, 20 + id)) for id in range(120)]
    low_quality_rows = list(enumerate([*map(junk, range(45)), *EDGE_CASE_TEXTS], 200))
    edge_case_rows = [
        (0, generate_prose(0, 20)),
        (-1, generate_prose(7, 30_000)),
        (None, junk(99)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, clean_rows + low_quality_rows + edge_case_rows)
    )
    label_rows = [
        (id, int(id < 200)) for id, _ in clean_rows + low_quality_rows if id % 2
    ]
    labels_df = make_labels_df(
        spark,
        [
            *label_rows,
            *label_rows,
            (None, 1),
            (2, None),
            (4, 0),
            (4, 1),
            (6, 7),
            (999, 0),
        ],
    )
    classifier = quality.train_quality_classifier(docs, labels_df, per_class=40)
    scores = classifier.scores(docs, accepted_from=0.3).collect()
    assert classifier.reject_share == 32 / 92
    assert len(scores) == docs.count() and all(0 <= row.score <= 1 for row in scores)
    assert all(
        row.predicted
        == (row.score >= 0.3)
        == (row.doc_id is not None and row.doc_id < 200)
        for row in scores
    )
    accepted_df = classifier.keep_accepted(docs)
    assert accepted_df.dtypes == docs.dtypes
    assert count_rows_by(accepted_df, "doc_id") == Counter(
        (row.doc_id,) for row in scores if row.predicted
    )


def test_learns_to_reject_random_letters_and_replacement_characters(spark):
    # Deliberately corrupt the prose while preserving its length, whitespace and punctuation.
    rng = random.Random(0)
    corruptions = [
        lambda _: rng.choice(string.ascii_lowercase),
        lambda match: rng.choice([match[0], match[0], "\ufffd"]),
    ]
    texts = [
        (
            generate_prose(id)
            if id < 200
            else re.sub("[a-z]", corruptions[id // 2 % 2], generate_prose(id))
        )
        for id in range(280)
    ]
    docs = make_documents_df(spark, enumerate(texts))
    labels_df = make_labels_df(spark, [(id, int(id < 200)) for id in range(0, 280, 2)])
    scores_df = quality.train_quality_classifier(docs, labels_df).scores(docs)
    assert count_rows_by(scores_df, "doc_id", "predicted") == {
        (id, int(id < 200)): 1 for id in range(280)
    }


@pytest.mark.parametrize(
    "rows, given", [([], []), ([(1, None), (2, "text")], [(2, 0)])]
)
def test_accepts_all_documents_when_a_label_class_is_missing(spark, rows, given):
    docs = make_documents_df(spark, rows)
    scores_df = quality.train_quality_classifier(
        docs, make_labels_df(spark, given)
    ).scores(docs)
    assert [row.predicted for row in scores_df.collect()] == [1] * len(rows)


def test_quality_job_matches_reference_pairwise_fit_and_exact_quantile(
    spark, medium_dir
):
    texts = dict(
        jobs.read(spark, medium_dir, "documents")
        .selectExpr("doc_id", "binary(text)")
        .collect()
    )
    label_rows = (
        jobs.read(spark, medium_dir, "labels").select("doc_id", "quality").collect()
    )
    labels = {id: label for id, label in label_rows if zlib.crc32(str(id).encode()) % 5}
    negatives, positives = (
        {texts[id] for id in labels if labels[id] == label} for label in (0, 1)
    )
    doc_frequencies = np.bincount(
        np.concatenate(list(map(text_features.buckets_of, positives))),
        minlength=text_features.NUM_BUCKETS,
    )
    extract_features = text_features.TextFeatureExtractor(
        doc_frequencies, len(positives)
    ).features
    positive_features = np.array([extract_features(text, True) for text in positives])
    negative_features = np.array(list(map(extract_features, negatives)))
    differences = (positive_features[:, None] - negative_features).reshape(
        -1, len(text_features.FEATURES)
    )
    penalty = quality.REGULARISATION * np.diag(np.square(differences).sum(axis=0))
    weights = np.zeros(len(text_features.FEATURES))
    for _ in range(15):
        misrank_prob = 1 / (1 + np.exp(differences @ weights))
        hessian = (
            differences.T * (misrank_prob * (1 - misrank_prob)) @ differences + penalty
        )
        weights += np.linalg.lstsq(
            hessian, misrank_prob @ differences - penalty @ weights
        )[0]

    predictions = jobs.quality_predictions(spark, medium_dir).toPandas()
    reference_scores = (
        np.array([extract_features(texts[id]) for id in predictions.doc_id]) @ weights
    )
    num_rejected = len(texts) * list(labels.values()).count(0) // len(labels)
    assert (
        np.corrcoef(
            reference_scores, np.log(predictions.score / (1 - predictions.score))
        )[0, 1]
        > 0.995
    )
    assert (
        predictions.predicted
        == (predictions.score >= np.sort(predictions.score)[num_rejected])
    ).all()
    assert (
        predictions.predicted
        == (reference_scores >= np.sort(reference_scores)[num_rejected])
    ).mean() > 0.99


def test_quality_holdout_accuracy(spark, medium_dir):
    predictions_df = jobs.quality_predictions(spark, medium_dir).join(
        jobs.read(spark, medium_dir, "labels"), "doc_id"
    )
    assert (
        predictions_df.where("held_out")
        .selectExpr("avg(int(predicted = quality))")
        .first()[0]
        > 0.93
    )
