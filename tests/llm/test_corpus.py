"""Test that filtering documents by ID returns the same rows with and without a broadcast join."""

import pytest

from sheetpanel.llm.corpus import filter_by_ids, exclude_ids
from tests.compare import assert_same_rows
from tests.samples import make_df


@pytest.mark.parametrize(
    ("most_masks", "join"), [(100, "BroadcastHashJoin"), (3, "ShuffledHashJoin")]
)
def test_filter_and_exclude_match_listed_ids(
    spark, monkeypatch, capsys, set_for_test, most_masks, join
):
    monkeypatch.setattr("sheetpanel.llm.corpus.MAX_BROADCAST_MASKS", most_masks)
    set_for_test("spark.sql.autoBroadcastJoinThreshold", "-1")
    target_ids = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**63 - 1]
    rows = [
        (1, 2, doc_id) for doc_id in [None, *target_ids, *range(-130, 130), 2**63 - 2]
    ]
    docs_df = make_df(spark, "block int, mask int, doc_id bigint", rows)
    ids_df = make_df(
        spark, "wanted bigint", list(zip([None, *target_ids, *target_ids]))
    )
    filtered_df = filter_by_ids(docs_df, ids_df)
    filtered_df.explain()
    assert join in capsys.readouterr().out
    assert_same_rows(filtered_df, [row for row in rows if row[2] in target_ids])
    assert_same_rows(
        exclude_ids(docs_df, ids_df), [row for row in rows if row[2] not in target_ids]
    )
