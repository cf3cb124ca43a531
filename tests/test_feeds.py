"""Test region feed jobs that have no reference SQL against brute-force implementations."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pytest

from sheetpanel.analysis.sketches import estimate_coverage
from sheetpanel.operators.spelling import generate_candidate_pairs
from sheetpanel.plans.labels import unmatched_regions
from sheetpanel.plans.series import approx_count_quantiles, approx_feed_coverage
from tests.compare import assert_same_rows, collect_rows
from tests.samples import (
    make_df,
    make_message,
    read_rows,
    read_region_series,
    write_tables,
)


def edit_distance(source: str, target: str) -> int:
    source, target = (
        text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
        for text in (source, target)
    )
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (source_char != target_char),
                )
            )
    return costs[-1]


def assert_matches_brute_force(spark, data_dir):
    years_by_region = defaultdict(set)
    for row in read_rows(data_dir, "region_counts"):
        if row["reg_nm"] is not None:
            years_by_region[row["publisher_id"], row["reg_nm"]].add(row["year"])
    current_regions = [
        region for region in years_by_region if "2020" in years_by_region[region]
    ]
    expected = []
    for (publisher_id, name), years in years_by_region.items():
        if "2020" not in years:
            candidates = [
                (edit_distance(name, other), other)
                for other_publisher_id, other in current_regions
                if other_publisher_id == publisher_id
            ]
            distance, best_match = min(
                (pair for pair in candidates if pair[0] <= 2), default=(None, None)
            )
            expected.append(
                (publisher_id, name, min(years), max(years), best_match, distance)
            )
    assert_same_rows(unmatched_regions(spark, data_dir), expected)


def test_spelling_suggestions_match_brute_force(spark, data_dir):
    assert_matches_brute_force(spark, data_dir)


def test_spelling_suggestions_for_varying_name_lengths(spark, tmp_path):
    # Synthetic names with deliberate typos.
    rng = Random(9)
    alphabet = "abAéÉ \U0001d400\U0001d401"
    records = []
    for publisher_id, length in enumerate(
        [0, 1, 2, 3, 5, 20, 46, 47, 48, 49, 50, 51, 130] * 2
    ):
        name = rng.choices(alphabet, k=length)
        records.append((publisher_id, "".join(name), "2020"))
        for variant_index in range(25):
            misspelt = list(name)
            for _ in range(rng.randint(1, 3)):
                position = rng.randint(0, len(misspelt))
                misspelt[position : position + rng.randint(0, 1)] = rng.choices(
                    alphabet, k=rng.choice([0, 1, 1])
                )
            records.append(
                (
                    publisher_id,
                    "".join(misspelt),
                    "2020" if variant_index < 2 else "2019",
                )
            )
    messages = [
        make_message(count_id, 1, publisher_id=publisher_id, reg_nm=name, year=year)
        for count_id, (publisher_id, name, year) in enumerate(records)
    ]
    assert_matches_brute_force(spark, write_tables(tmp_path, region_counts=messages))


def test_spelling_suggestions_with_repeated_characters(spark, tmp_path):
    rng = Random(10)
    names = [
        (publisher_id, "".join(rng.choices("aaab", k=rng.randrange(9))))
        for publisher_id in range(300)
        for _ in "123"
    ]
    messages = [
        make_message(
            count_id,
            1,
            publisher_id=publisher_id,
            reg_nm=name,
            year="2019" if count_id % 3 else "2020",
        )
        for count_id, (publisher_id, name) in enumerate(names)
    ]
    assert_matches_brute_force(spark, write_tables(tmp_path, region_counts=messages))


def test_candidate_pairs_scale_linearly_for_long_names_with_shared_prefix_and_suffix(
    spark,
):
    def count_candidates(num_names: int) -> int:
        rng = Random(11)
        stems = ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(num_names)]
        query_rows, reference_rows = (
            [
                (1, "district of " * 5 + stem + typo + " and around" * 3)
                for stem in stems
            ]
            for typo in ("x", "")
        )
        return generate_candidate_pairs(
            *(
                make_df(spark, "scope int, text string", rows)
                for rows in (query_rows, reference_rows)
            ),
            "scope"
        ).count()

    assert 1000 <= count_candidates(1000) < 2.4 * count_candidates(500) < 2.4 * 500 * 20


def test_approx_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for (publisher_id, _), series in read_region_series(data_dir).items():
        for (year, _), deaths in series.items():
            groups[publisher_id, str(year)].append(deaths)
    rows = collect_rows(approx_count_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(counts)) for key, counts in groups.items()
    )
    for publisher_id, year, group_size, *estimates in rows:
        counts = sorted(groups[publisher_id, year])
        for quantile, estimate in zip([0.05, 0.5, 0.95], estimates, strict=True):
            assert estimate in counts
            assert bisect_left(counts, estimate) <= (quantile + 0.002) * group_size + 1
            assert bisect_right(counts, estimate) >= (quantile - 0.002) * group_size - 1


def test_approx_coverage_is_within_tolerance_and_matches_stored_sketches(
    spark, data_dir, warehouse
):
    keys_by_year = defaultdict(list)
    for row in read_rows(data_dir, "region_counts"):
        for year in (row["year"], "all"):
            keys_by_year[year].append(
                (row["publisher_id"], row["reg_nm"], row["year"], row["week"])
            )
    rows = collect_rows(approx_feed_coverage(spark, data_dir, warehouse.root))
    assert sorted(row[:2] for row in rows) == sorted(
        (year, len(keys)) for year, keys in keys_by_year.items()
    )
    for year, _, distinct_regions, distinct_keys in rows:
        assert distinct_regions == pytest.approx(
            len({key[:2] for key in keys_by_year[year]}), rel=0.03
        )
        assert distinct_keys == pytest.approx(len(set(keys_by_year[year])), rel=0.03)
    assert_same_rows(estimate_coverage(warehouse.load("coverage_sketches")), rows)
