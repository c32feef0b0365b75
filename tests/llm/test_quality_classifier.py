import shutil
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventweir.llm import queries, tables
from eventweir.llm.quality_classifier import (
    MIN_VARIANCE,
    fit_discriminant,
    quality_features,
    score_quality,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    add_conflicting_columns,
    make_corpus,
    collect_sorted,
    make_labels,
    prose,
    with_symbols,
)


def test_log_odds_match_reference_formula(spark):
    texts = [prose(i, 60 + 3 * i + 40 * (i % 2)) for i in range(90)]
    features_df = quality_features(make_corpus(spark, texts))
    model = fit_discriminant(
        features_df, make_labels(spark, [(i, i % 2) for i in range(81)]), 0.5
    )
    feature_matrix = np.array([row[1:] for row in sorted(features_df.collect())])

    def compute_log_density(class_samples: np.ndarray) -> np.ndarray:
        shrinkage_target = np.diag(
            np.maximum(feature_matrix[:81].var(axis=0), MIN_VARIANCE)
        )
        covariance = (np.cov(class_samples.T, bias=True) + shrinkage_target) / 2
        centred = feature_matrix - class_samples.mean(axis=0)
        distances = (centred * np.linalg.solve(covariance, centred.T).T).sum(axis=1)
        return (
            np.log(len(class_samples) + 1)
            - (distances + np.linalg.slogdet(covariance)[1]) / 2
        )

    actual = [
        row[1]
        for row in sorted(features_df.select("doc_id", model.log_odds()).collect())
    ]
    expected = compute_log_density(feature_matrix[1:81:2]) - compute_log_density(
        feature_matrix[0:81:2]
    )
    assert actual == pytest.approx(expected.tolist(), abs=1e-6)


def test_scores_edge_case_rows_when_trained_with_one_negative_example(spark):
    texts = [with_symbols(prose(0)), *map(prose, range(1, 30))]
    labels_df = make_labels(spark, [(i, int(i > 0)) for i in range(30)])
    model = fit_discriminant(quality_features(make_corpus(spark, texts)), labels_df)

    edge_cases = [
        *EDGE_CASE_TEXTS,
        prose(1, 200_000),
        "#" * 100_000,
        texts[0],
        texts[1],
        texts[1],
    ]
    ids = [None] * (len(edge_cases) - 3) + [0, 1, 1]
    scores_df = score_quality(
        quality_features(add_conflicting_columns(make_corpus(spark, edge_cases, ids))),
        model,
    )
    assert [0 <= row.score <= 1 for row in scores_df.collect()] == [True] * len(
        edge_cases
    )
    assert collect_sorted(scores_df.dropna().select("doc_id", "predicted")) == [
        (0, 0),
        (1, 1),
        (1, 1),
    ]


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 0)], 1 / 3)]
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, score
):
    features_df = quality_features(make_corpus(spark, [prose(0), None]))
    scores_df = score_quality(
        features_df, fit_discriminant(features_df, make_labels(spark, labels))
    )
    assert [row.score for row in scores_df.collect()] == pytest.approx([score, score])


def test_empty_corpus_has_no_scores(spark):
    features_df = quality_features(make_corpus(spark, []))
    assert score_quality(
        features_df, fit_discriminant(features_df, make_labels(spark, [(1, 1)]))
    ).isEmpty()


def test_held_out_labels_are_predicted_but_excluded_from_training(
    spark, corpus_dir, tmp_path
):
    scores = collect_by_id(queries.quality_scores(spark, corpus_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % i) % 5 == 0) for i, row in scores.items()
    )
    labels_df = tables.read_quality_labels(spark, corpus_dir)
    held_out_rows = [row for row in labels_df.collect() if scores[row.doc_id].held_out]
    assert (
        np.mean([scores[row.doc_id].predicted == row.label for row in held_out_rows])
        > 0.97
    )

    shutil.copy(f"{corpus_dir}/documents.parquet", tmp_path)
    flip_mask = F.col("doc_id").isin([row.doc_id for row in held_out_rows]).cast("int")
    flipped_df = labels_df.select(
        "doc_id", F.col("label").bitwiseXOR(flip_mask).alias("quality")
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    for doc_id, row in collect_by_id(
        queries.quality_scores(spark, str(tmp_path))
    ).items():
        assert row.score == pytest.approx(scores[doc_id].score, abs=1e-6)
