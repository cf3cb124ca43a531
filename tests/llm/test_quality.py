"""Test quality rules against a Python reference and evaluate both quality models on held-out labels."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from sheetpanel.llm import queries
from sheetpanel.llm.quality_classifier import (
    FEATURE_NAMES,
    fit_discriminant,
    score_quality,
)
from sheetpanel.llm.quality_rules import evaluate_quality, filter_by_quality
from sheetpanel.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, generate_text, split_words
from tests.samples import make_df, read_rows


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeats = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * repeats > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


def generate_junk_text(rng: Random) -> str:
    return rng.choice([" | ", "%%% ", "!! "]).join(
        generate_text(rng, 80).upper().split()
    )


def test_only_base_rules_apply_without_trusted_docs(spark, sample_dir):
    at_threshold = f"a b c d e a b c d e {generate_text(Random(1), 40)}"
    edge_cases = [
        at_threshold,
        at_threshold.rpartition(" ")[0],
        "x " * 6,
        "<a>\n\n \n<a>\n \n<a>\r\n<a>",
        "0 1 2 3 4 5 6 7 8 9",
    ]
    samples = [
        (row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(edge_cases), *samples]
    expected = [
        (doc_id, *(metrics := reference_quality_metrics(text)), not metrics[-1], 0.0)
        for doc_id, text in rows
    ]
    assert_same_rows(evaluate_quality(corpus(spark, rows), corpus(spark, [])), expected)


def test_filter_drops_junk_and_keeps_heavily_duplicated_untrusted_good_text(spark):
    rng = Random(2)
    good_texts = [generate_text(rng, 80) for _ in range(200)] + [
        generate_text(rng, 80)
    ] * 150
    docs = corpus(
        spark,
        list(enumerate(good_texts + [generate_junk_text(rng) for _ in range(40)])),
    )
    filtered_df = filter_by_quality(docs, docs.where("doc_id < 60"))
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), enumerate(good_texts))


def test_rules_agree_with_held_out_labels(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    trusted_docs = docs.join(labels.where("quality = 1 AND doc_id % 2 = 0"), "doc_id")
    held_out = (
        evaluate_quality(docs, trusted_docs)
        .join(labels, "doc_id")
        .where("doc_id % 2 = 1")
        .toPandas()
    )
    assert held_out.kept[(held_out.quality == 1) & ~held_out.base_failed].all()
    assert held_out.kept[held_out.quality == 0].mean() < 0.1


def test_classifier_held_out_accuracy(spark, large_sample_dir):
    scores = queries.quality_scores(spark, large_sample_dir)
    held_out = (
        scores.where("held_out")
        .join(read_table(spark, large_sample_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.97


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark):
    rng = np.random.default_rng(3)
    num_features = len(FEATURE_NAMES)
    class_samples = [
        rng.normal(0.1, 1.2, (150, num_features)),
        rng.normal(0, 1, (300, num_features)),
    ]
    rows = [
        (point.tolist(), label)
        for label, points in enumerate(class_samples)
        for point in points
    ]
    train_df = make_df(spark, "statistics array<double>, quality int", rows)
    class_covariances = [np.cov(points.T, bias=True) for points in class_samples]
    densities = []
    for points, covariance in zip(class_samples, class_covariances):
        covariance = (
            0.8 * covariance
            + 0.2 * (class_covariances[0] + 2 * class_covariances[1]) / 3
        )
        covariance = 0.7 * covariance + 0.3 * np.diag(np.diag(covariance))
        centered = np.vstack(class_samples) - points.mean(axis=0)
        squared_distances = (centered @ np.linalg.inv(covariance) * centered).sum(
            axis=1
        )
        densities.append(
            (len(points) + 1)
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    scores = train_df.select(
        fit_discriminant(train_df, pooling=0.2, shrinkage=0.3).score(col("statistics"))
    )
    assert np.ravel(collect_rows(scores)) == pytest.approx(
        densities[1] / sum(densities), abs=1e-4
    )


@pytest.mark.parametrize(
    ("marks", "constant"), [([], 0.5), ([1, 1, None], 0.75), ([0, 1, 1, 0, 7], None)]
)
def test_edge_case_rows_and_sparse_labels_yield_valid_probabilities(
    spark, marks, constant
):
    labels = make_df(
        spark,
        "doc_id bigint, quality int",
        [(-1 - index, label) for index, label in enumerate(marks)] * 2,
    )
    scores = collect_rows(score_quality(corpus(spark, EDGE_CASE_ROWS), labels))
    assert Counter(row[0] for row in scores) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(
        0 <= score <= 1 and score == pytest.approx(constant or score)
        for _, score in scores
    )


def test_empty_corpus_returns_no_rows(spark):
    empty_df = corpus(spark, [])
    assert evaluate_quality(empty_df, empty_df).collect() == []
    assert (
        score_quality(
            empty_df, make_df(spark, "doc_id bigint, quality int", [(1, 1)])
        ).collect()
        == []
    )
