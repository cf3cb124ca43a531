"""Test the Jaccard similarity join against brute-force pairwise comparison."""

from random import Random

import pytest

from sheetpanel.llm import ngram_join, queries
from sheetpanel.llm.ngram_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
)
from tests.compare import assert_same_rows, run_statement
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    reference_similar_pairs,
    reference_components,
    corpus,
    generate_near_duplicates,
    generate_text,
    perturb_words,
    build_shingle_sets,
)


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (5, "0.8"), (2, "0.1")])
def test_components_match_brute_force(spark, width, threshold):
    rows = generate_near_duplicates(width) + EDGE_CASE_ROWS
    shingle_sets = build_shingle_sets(rows, width)
    expected = [
        (doc_id, len(shingle_sets[doc_id]), root)
        for doc_id, root in reference_components(shingle_sets, threshold).items()
    ]
    assert_same_rows(
        jaccard_components(corpus(spark, rows), width, float(threshold)).drop("n_rows"),
        expected,
    )


def test_sample_corpus_matches_sql_without_broadcast(
    spark, sample_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr("sheetpanel.llm.corpus.MAX_BROADCAST_MASKS", -1)
    expected = run_statement(queries.duckdb_sql("near_duplicate_groups"), sample_dir)
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)


def test_finds_all_pairs_of_distinct_sets_at_or_above_threshold(spark):
    letters = "a b c d e f g h i j k l"
    rows = [
        *generate_near_duplicates(7),
        (-1, letters),
        (-2, letters[:-2]),
        (-3, letters[:-4]),
    ]
    shingle_sets = build_shingle_sets(rows, 3)
    min_id_by_set = {
        shingle_set: doc_id
        for doc_id, shingle_set in sorted(shingle_sets.items(), reverse=True)
    }
    expected_pairs = reference_similar_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in min_id_by_set.items()}, "0.9"
    )
    assert expected_pairs[-1, -2] == 0.9 and (-2, -3) not in expected_pairs
    pairs_df, members_df = jaccard_pairs(corpus(spark, rows), 3, 0.9)
    assert_same_rows(
        pairs_df, [(*pair, similarity) for pair, similarity in expected_pairs.items()]
    )
    assert_same_rows(
        members_df,
        [
            (doc_id, min_id_by_set[shingle_set] if shingle_set else doc_id)
            for doc_id, shingle_set in shingle_sets.items()
        ],
    )


def test_large_cluster_verifies_few_candidate_pairs_per_document(spark, monkeypatch):
    pair_counts = []
    original_verify_pairs = ngram_join.verify_pairs

    def count_and_verify_pairs(pairs, sets, threshold):
        pair_counts.append(pairs.distinct().count())
        return original_verify_pairs(pairs, sets, threshold)

    monkeypatch.setattr(ngram_join, "verify_pairs", count_and_verify_pairs)
    rng = Random(3)
    words = generate_text(rng, 200).split()
    variants = (
        [f"new{i}" if rng.random() < 0.01 else word for word in words]
        for i in range(1500)
    )
    jaccard_components(corpus(spark, list(enumerate(map(" ".join, variants)))), 3, 0.9)
    assert sum(pair_counts) < 10 * 1500


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(Random(4), 200)
    docs_df = corpus(
        spark,
        [
            (3, text),
            (2, perturb_words(Random(5), text, 2)),
            (4, text.replace("a", "A")),
            *EDGE_CASE_ROWS,
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id"),
        zip([2, -1, -2, -3, -5, -6, -7, -8, -9, None, None, 2**62]),
    )


def test_handles_empty_corpus_and_rejects_invalid_threshold(spark):
    assert jaccard_components(corpus(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(corpus(spark, []), threshold=0)
