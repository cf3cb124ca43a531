"""Test source mixing against a reference budget allocation, and verify the guarantees of systematic sampling."""

import math
from collections import Counter
from random import Random

import pytest

from sheetpanel.llm.mixing import apply_mix, cyclic_weights, named_weights, plan_mix
from sheetpanel.llm.queries import MIX_CONFIG
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, generate_text, split_words

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def reference_allocation(source_sizes: Counter) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        budget_per_weight = (1.5 * source_sizes.total() - sum(capped.values())) / sum(
            weights.values()
        )
        newly_capped = {
            source: 2 * source_sizes[source]
            for source in weights
            if budget_per_weight * weights[source] > 2 * source_sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: budget_per_weight * weight for source, weight in weights.items()
            }
        capped, weights = capped | newly_capped, {
            source: weights[source] for source in weights if source not in newly_capped
        }


def test_sampled_sizes_approximate_targets_regardless_of_partitioning(
    spark, set_for_test
):
    rng = Random(1)
    sources = rng.choices(
        ["B", "a", "é", "\uff21", "\U0001d400", None], [1, 12, 3, 5, 4, 5], k=3000
    )
    rows = [
        (doc_id, generate_text(rng, rng.randrange(30)), source)
        for doc_id, source in enumerate(sources)
    ]
    rows.append((-1, None, "without words"))
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    targets = reference_allocation(source_sizes)
    sampled_sizes = Counter()

    plan = plan_mix(corpus(spark, rows, DOCS_SCHEMA), **MIX_CONFIG).collect()
    assert_same_rows(
        [row[:2] for row in plan], [(row[0], len(split_words(row[1]))) for row in rows]
    )
    for row in plan:
        epochs = targets[row.source] / max(source_sizes[row.source], 1)
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            math.floor(epochs) <= row.copies <= math.ceil(epochs)
            and row.taken == row.copies * row.size
        )
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) < 30 for source, target in targets.items()
    )

    set_for_test("spark.sql.shuffle.partitions", "17")
    set_for_test("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_same_rows(
        plan_mix(corpus(spark, rows[::-1], DOCS_SCHEMA), **MIX_CONFIG), plan
    )


def test_sampling_probability_is_independent_of_document_length(spark):
    rows = [
        (2 * source + is_long, "word " * (1 + 9 * is_long), str(source))
        for source in range(1000)
        for is_long in (0, 1)
    ]
    plan_df = plan_mix(
        corpus(spark, rows, DOCS_SCHEMA), cyclic_weights([1]), budget=0.3, max_epochs=1
    )
    assert [
        rate for _, rate in collect_rows(plan_df.groupBy("size").avg("copies"))
    ] == pytest.approx([0.3, 0.3], abs=0.05)


def test_upsamples_edge_case_rows_and_preserves_columns(spark):
    rows = [(*row, None) for row in EDGE_CASE_ROWS]
    docs_df = corpus(spark, [*rows, (1, "not wanted", "unnamed")], DOCS_SCHEMA)
    mixed_df = apply_mix(
        docs_df, plan_mix(docs_df, named_weights({None: 1}), budget=9, max_epochs=3)
    )
    assert mixed_df.columns == docs_df.columns
    assert_same_rows(mixed_df.select("doc_id", "text", "source"), rows * 3)


def test_empty_corpus_returns_no_rows(spark):
    empty_df = corpus(spark, [], DOCS_SCHEMA)
    assert apply_mix(empty_df, plan_mix(empty_df, **MIX_CONFIG)).collect() == []
