"""Tests for nearest-neighbour search and clustering of wave shapes, checked against brute-force distances."""

import numpy as np
import pytest

from sheetpanel.models.shapes import cluster_curves
from sheetpanel.operators import neighbours
from sheetpanel.operators.neighbours import find_nearest_neighbours
from sheetpanel.plans.waves import cluster_wave_shapes, similar_regions
from tests.compare import collect_rows
from tests.samples import make_df, read_region_series


def compute_expected_curves(data_dir) -> dict[tuple, np.ndarray]:
    curves = {}
    for region, series in read_region_series(data_dir).items():
        weekly_deaths = [series.get((2020, week)) for week in range(1, 23)]
        if None not in weekly_deaths and sum(weekly_deaths) > 0:
            curves[region] = np.array(weekly_deaths) / sum(weekly_deaths)
    return curves


def compute_recall(vectors: dict, rows: list[tuple]) -> float:
    """Validate (id, rank, neighbour id, distance) rows and return the fraction that are true nearest neighbours."""
    k = min(5, len(vectors) - 1)
    all_vectors = np.array(list(vectors.values()))
    assert sorted(row[:2] for row in rows) == sorted(
        (key, rank + 1) for key in vectors for rank in range(k)
    )
    hits, rows = 0, sorted(rows)
    for start in range(0, len(rows), k):
        (key, *_), _, neighbour_ids, distances = zip(*rows[start : start + k])
        assert len(set(neighbour_ids) - {key}) == k and list(distances) == sorted(
            distances
        )
        assert distances == pytest.approx(
            [
                np.linalg.norm(vectors[key] - vectors[neighbour_id])
                for neighbour_id in neighbour_ids
            ],
            rel=1e-9,
        )
        kth_distance = np.sort(np.linalg.norm(all_vectors - vectors[key], axis=1))[k]
        hits += sum(distance <= kth_distance * (1 + 1e-9) for distance in distances)
    return hits / len(rows)


def compute_search_recall(spark, vectors: np.ndarray) -> float:
    points_df = make_df(
        spark, "id int, vector array<double>", list(enumerate(vectors.tolist()))
    )
    return compute_recall(
        dict(enumerate(vectors)), collect_rows(find_nearest_neighbours(points_df, 5))
    )


def compute_region_recall(spark, data_dir) -> float:
    rows = collect_rows(similar_regions(spark, data_dir))
    return compute_recall(
        compute_expected_curves(data_dir),
        [(row[:2], row[2], row[3:5], row[5]) for row in rows],
    )


@pytest.fixture
def group_sizes(monkeypatch) -> list[int]:
    """Record the size of every group of vectors passed to `compare_within`."""
    sizes = []
    compare_within = neighbours.compare_within

    def compare_within_spy(members_df, k):
        sizes.extend(
            row["count"] for row in members_df.groupBy("group").count().collect()
        )
        return compare_within(members_df, k)

    monkeypatch.setattr(neighbours, "compare_within", compare_within_spy)
    return sizes


def test_similar_regions(spark, data_dir):
    assert compute_region_recall(spark, data_dir) == 1


def test_many_regions_are_compared_in_small_groups(
    spark, large_sample_dir, group_sizes
):
    assert compute_region_recall(spark, large_sample_dir) > 0.98
    assert max(group_sizes) < 200


def test_duplicate_vectors_keep_full_recall_and_small_groups(spark, group_sizes):
    vectors = np.random.default_rng(11).normal(size=(900, 4))
    vectors[:300], vectors[300:303] = vectors[0], vectors[300]
    assert compute_search_recall(spark, vectors) == 1
    assert max(group_sizes) < 200


def test_comparison_count_scales_near_linearly(spark, group_sizes):
    comparisons_per_vector = []
    for count in (600, 6000):
        assert (
            compute_search_recall(
                spark, np.random.default_rng(12).normal(size=(count, 22))
            )
            > 0.97
        )
        comparisons_per_vector.append(np.square(group_sizes).sum() / count)
        group_sizes.clear()
    assert comparisons_per_vector[1] < 1.7 * comparisons_per_vector[0]


@pytest.mark.parametrize(("count", "dimensions"), [(2, 3), (6, 3), (1500, 2)])
def test_recall_on_small_or_low_dimensional_inputs(spark, count, dimensions):
    assert (
        compute_search_recall(
            spark, np.random.default_rng(13).normal(size=(count, dimensions))
        )
        > 0.99
    )


@pytest.mark.parametrize("size", [0, 1])
def test_nearest_neighbours_exclude_self_matches(spark, size):
    assert (
        find_nearest_neighbours(
            make_df(spark, "id int, vector array<double>", [(1, [1.0])] * size), 5
        ).collect()
        == []
    )


def test_clustering_converges_and_reduces_variance(spark, large_sample_dir):
    curves_by_region = compute_expected_curves(large_sample_dir)
    rows = collect_rows(cluster_wave_shapes(spark, large_sample_dir))
    assert sorted(row[:2] for row in rows) == sorted(curves_by_region)
    curves = np.array([curves_by_region[row[:2]] for row in rows])
    labels = np.array([row[3] for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [curves[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(curves - centroids[labels], axis=1)
    assert [row[4] for row in rows] == pytest.approx(distances, rel=1e-9)
    assert (
        np.linalg.norm(curves[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).mean() > 0.98
    assert (distances**2).sum() < 0.65 * ((curves - curves.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("different", [1, 3, 4])
def test_few_distinct_curves_get_separate_clusters(spark, different):
    curves = [[0.5, 0.5]] * 200 + [[0.9, 0.1], [0.501, 0.499], [0.50001, 0.49999]][
        : different - 1
    ]
    rows = [(1, str(i), 10, curve) for i, curve in enumerate(curves)]
    clustered_df = cluster_curves(
        make_df(
            spark,
            "publisher_id bigint, reg_nm string, deaths bigint, curve array<double>",
            rows,
        )
    )
    assert len({row.cluster for row in clustered_df.collect()}) == different
