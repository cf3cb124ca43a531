"""Test MinHash estimates against exact Jaccard similarity, and near-duplicate clusters against brute force."""

from random import Random

import numpy as np
from pyspark.sql.functions import col

from sheetpanel.llm.minhash import MinHash, near_duplicate_classes
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    reference_components,
    corpus,
    generate_near_duplicates,
    generate_text,
    perturb_words,
    build_shingle_sets,
    shingles,
)
from tests.samples import make_df


def estimate_similarities(spark, pairs: list[tuple]) -> np.ndarray:
    minhash = MinHash()
    pairs_df = make_df(spark, "one string, other string", pairs)
    signatures_df = pairs_df.select(
        *(minhash.signature(col(name)).alias(name) for name in pairs_df.columns)
    )
    return np.ravel(
        collect_rows(
            signatures_df.select(
                minhash.likeness(signatures_df.one, signatures_df.other)
            )
        )
    )


def test_jaccard_estimate_is_unbiased(spark):
    rng = Random(1)
    pairs = [
        (text := generate_text(rng, 600), perturb_words(rng, text, num_edits))
        for num_edits in range(200)
    ]
    shingle_sets = [(shingles(left, 5), shingles(right, 5)) for left, right in pairs]
    errors = estimate_similarities(spark, pairs) - [
        len(left & right) / len(left | right) for left, right in shingle_sets
    ]
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.05


def test_similarity_uses_full_text_and_treats_blank_texts_as_identical(spark):
    pairs = [
        (None, ""),
        ("", " \n"),
        ("A b", "a\tB"),
        ("", "word"),
        ("a b", "b a"),
        (LONG_TEXT, LONG_TEXT[:100_000]),
    ]
    *short_text_scores, long_text_score = estimate_similarities(spark, pairs)
    assert short_text_scores == [1, 1, 1, 0, 0] and 0.15 < long_text_score < 0.4


def test_clusters_match_brute_force(spark):
    rows = generate_near_duplicates(2) + EDGE_CASE_ROWS
    assert_same_rows(
        near_duplicate_classes(corpus(spark, rows)),
        reference_components(build_shingle_sets(rows, 5), "0.8").items(),
    )


def test_empty_corpus_returns_no_rows(spark):
    assert near_duplicate_classes(corpus(spark, [])).collect() == []
