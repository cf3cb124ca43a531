"""Tests for warehouse tables and the shared directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from sheetpanel.operators.levels import get_declared_levels, with_levels
from sheetpanel.session import get_shared_dir
from sheetpanel.sources.folder import Folder
from sheetpanel.sources.warehouse import TableNotFoundError, Warehouse
from tests.compare import assert_same_rows
from tests.samples import make_df


@pytest.fixture
def counts(spark):
    return lambda *rows: make_df(spark, "year string, age string, deaths bigint", rows)


def test_publish_overwrites_table_and_preserves_schema(spark, warehouse, counts):
    warehouse.publish("deaths", counts(("2019", "old", 1), ("2020", "old", 2)), "year")
    warehouse.publish(
        "deaths",
        with_levels(counts(("2020", "young", None)), age=["young", "old"]),
        "year",
    )
    loaded_df = Warehouse(spark, warehouse.root).load("deaths")
    assert loaded_df.dtypes == [
        ("year", "string"),
        ("age", "string"),
        ("deaths", "bigint"),
    ]
    assert get_declared_levels(loaded_df, "age") == ["young", "old"]
    assert_same_rows(loaded_df, [("2020", "young", None)])
    assert all("/year=2020/" in path for path in loaded_df.inputFiles())


def test_empty_table_loads_and_missing_table_raises(warehouse, counts):
    assert warehouse.publish("nothing", counts(), "year").collect() == []
    with pytest.raises(TableNotFoundError, match="unheard_of"):
        warehouse.load("unheard_of")


def test_failed_write_preserves_previous_version(warehouse, counts):
    warehouse.publish("deaths", counts(("2019", "old", 1)), "year")
    failing_df = counts(("2019", "new", 1), ("2020", "new", 2)).filter(
        assert_true(col("deaths") == 1, "stop").isNull()
    )
    with pytest.raises(Exception, match="stop"):
        warehouse.publish("deaths", failing_df, "year")
    assert_same_rows(warehouse.load("deaths"), [("2019", "old", 1)])


def test_previous_version_stays_readable_after_publish(warehouse, counts):
    old_df = warehouse.publish("deaths", counts(("2019", "old", 1)), "year")
    new_df = warehouse.publish("deaths", counts(("2019", "new", 2)), "year")
    assert_same_rows(old_df, [("2019", "old", 1)])
    (stale_dir,) = warehouse.stale_folders("deaths")
    assert all(stale_dir in path for path in old_df.inputFiles())
    assert not any(stale_dir in path for path in new_df.inputFiles())


def test_replace_partitions_preserves_other_partitions(warehouse, counts):
    warehouse.replace_partitions(
        "deaths", counts(("2019", "a", 1), ("2020", "a", 2)), "year"
    )
    warehouse.replace_partitions("deaths", counts(("2020", "b", 3)), "year")
    assert_same_rows(warehouse.load("deaths"), [("2019", "a", 1), ("2020", "b", 3)])


def test_append_rejects_schema_mismatch(warehouse, counts):
    warehouse.append("deaths", counts(("2019", "a", 1)))
    with pytest.raises(ValueError, match="columns"):
        warehouse.append("deaths", counts(("2019", "a", 1)).drop("age"))


def test_upsert_replaces_all_rows_for_key_unless_existing_rows_rank_higher(
    warehouse, counts
):
    batches = [
        counts(("2019", "a", 1), ("2019", "b", 1), ("2020", "a", 5), (None, "a", 1)),
        counts(("2019", "c", 2), ("2020", "late", 4), (None, "b", 2)),
    ]
    for batch_df in [*batches, batches[1], batches[0]]:
        warehouse.upsert("deaths", batch_df, ["year"], ["deaths"])
    assert_same_rows(
        warehouse.load("deaths"), [("2019", "c", 2), ("2020", "a", 5), (None, "b", 2)]
    )


def test_recent_upserts_are_compacted_without_rewriting_older_data(
    warehouse, counts, monkeypatch
):
    monkeypatch.setattr("sheetpanel.sources.warehouse.MERGE_EVERY", 3)
    writes_by_version = []
    for deaths in range(12):
        batch_df = counts(("2019", "every time", deaths), ("2020", str(deaths), 0))
        warehouse.upsert("deaths", batch_df, ["year", "age"], partition_by="year")
        writes_by_version.append(warehouse.edition("deaths").writes())
    expected = [("2019", "every time", 11), *(("2020", str(i), 0) for i in range(12))]
    assert_same_rows(warehouse.load("deaths"), expected)
    assert [len(active_writes) for active_writes in writes_by_version] == [
        1,
        2,
        1,
        2,
        3,
        2,
        3,
        4,
        1,
        2,
        3,
        2,
    ]
    assert writes_by_version[11][0] == writes_by_version[8][0]


def test_version_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_default_root_is_unique_subdirectory_of_shared_dir(spark):
    first_root = Warehouse(spark).root
    second_root = Warehouse(spark).root
    assert first_root != second_root
    assert first_root.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_dir_has_no_local_fallback_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
