"""Test line deduplication against brute-force pairwise comparison, using synthetic lines with deliberate typos."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sheetpanel.llm.edit_distance import (
    LineBlockingKeys,
    is_within,
    code_point_low_bytes,
    bigram_sketch,
    find_lines_with_earlier_match,
)
from sheetpanel.llm.line_dedup import dedup_lines, strip_duplicate_lines
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    corpus,
    generate_text,
    split_words,
)

ALPHABET = "ab é\u010a\U0001f600"


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


def add_typos(rng: Random, line: str, edits: int) -> str:
    for _ in range(edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos] + rng.choice(["", *ALPHABET]) + line[pos + rng.randint(0, 1) :]
        )
    return line


@settings(max_examples=1500, deadline=None, derandomize=True)
@given(
    st.text(ALPHABET, max_size=90),
    st.integers(0, 7),
    st.integers(0, 5),
    st.randoms(use_true_random=True),
)
def test_banded_edit_distance_is_exact_and_filters_have_no_false_negatives(
    line, num_typos, edits, rng
):
    variant = add_typos(rng, line, num_typos)
    is_close = edit_distance(line, variant) <= edits
    assert is_within(line.encode(), variant.encode(), edits) == is_close
    shorter, longer = sorted(
        (code_point_low_bytes(text.encode()) for text in (line, variant)), key=len
    )
    if is_close and len(shorter) > edits:
        blocking_keys = LineBlockingKeys(edits)
        assert set(blocking_keys.segments(shorter)[: edits + 1]) & set(
            blocking_keys.segments(longer)
        )
        assert set(blocking_keys.classes(shorter)) & set(blocking_keys.classes(longer))
        assert (
            (bigram_sketch(shorter) ^ bigram_sketch(longer)) % 2**64
        ).bit_count() <= 4 * edits


@pytest.mark.parametrize("edits", [0, 1, 3, 6])
@pytest.mark.parametrize("length", [9, 40])
def test_earlier_match_search_agrees_with_brute_force(edits, length):
    rng = Random(length)
    original = "".join(rng.choices(ALPHABET, k=length))
    lines = [
        add_typos(rng, original, rng.randint(edits // 2, edits + 3)) for _ in range(80)
    ]
    is_query = np.arange(80) % 7 > 0
    expected = {
        i
        for i, line in enumerate(lines)
        if is_query[i]
        and any(edit_distance(line, other) <= edits for other in lines[:i])
    }
    lines = [line.encode() for line in lines]
    sketches = np.array([bigram_sketch(code_point_low_bytes(line)) for line in lines])
    assert find_lines_with_earlier_match(lines, sketches, is_query, edits) == expected


@pytest.mark.parametrize(
    ("edits", "min_length", "crowd"), [(3, 32, 1000), (3, 32, 1), (1, 4, 5)]
)
def test_removes_only_lines_with_earlier_match(
    spark, monkeypatch, edits, min_length, crowd
):
    monkeypatch.setattr("sheetpanel.llm.line_dedup.CROWD", crowd)
    monkeypatch.setattr("sheetpanel.llm.line_dedup.PART_LINES", 6)
    rng = Random(edits)
    shared_prefix = generate_text(rng, 6)
    base_lines = [
        generate_text(rng, num_words) for num_words in (1, 2, 5, 5, 6, 7, 10, 11, 40)
    ] + ["", " ", "a" * 33]
    lines = [
        add_typos(rng, rng.choice(base_lines), rng.randrange(edits + 3))
        for _ in range(600)
    ]
    lines += [f"{shared_prefix} {generate_text(rng, 2)}" for _ in range(150)]
    rng.shuffle(lines)
    lines_by_doc = {doc_id: lines[doc_id::50] for doc_id in range(50)}
    seen, expected = set(), []
    for doc_id, doc_lines in lines_by_doc.items():
        retained_lines = []
        exact_duplicates = []
        near_duplicates = []
        for line_number, line in enumerate(doc_lines):
            candidates = (
                other for other in seen if min(len(line), len(other)) >= min_length
            )
            if line in seen:
                exact_duplicates.append(line_number)
            elif split_words(line) and any(
                is_within(line.encode(), other.encode(), edits) for other in candidates
            ):
                near_duplicates.append(line_number)
            else:
                retained_lines.append(line)
            seen.update([line] if split_words(line) else [])
        expected.append(
            (doc_id, "\n".join(retained_lines), exact_duplicates, near_duplicates)
        )
    assert sum(len(row[3]) for row in expected) > 100
    rows = [
        (doc_id, "\n".join(doc_lines)) for doc_id, doc_lines in lines_by_doc.items()
    ]
    assert_same_rows(dedup_lines(corpus(spark, rows), edits, min_length), expected)


def test_preserves_edge_cases_and_drops_only_documents_emptied_by_dedup(spark):
    expected_texts = {
        (1, f"new\n{LONG_TEXT[:1000]}?{LONG_TEXT[1000:-1]}"): "new",
        (2, "again\n" * 40_000): "again\n",
        (None, "One\nlast, for lack of an id"): "last, for lack of an id",
    }
    docs_df = corpus(spark, [*EDGE_CASE_ROWS, *expected_texts, (3, "One\n \nnew")])
    deduped_df = strip_duplicate_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        EDGE_CASE_ROWS + [(row[0], text) for row, text in expected_texts.items()],
    )


def test_handles_empty_corpus_and_rejects_invalid_limits(spark):
    assert dedup_lines(corpus(spark, [])).collect() == []
    with pytest.raises(ValueError, match="max_edits"):
        dedup_lines(corpus(spark, []), max_edits=5, min_length=5)
