"""Test PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from sheetpanel.llm import queries
from sheetpanel.llm.boosting import fit_forest
from sheetpanel.llm.pii import calibrate_threshold, find_pii, fit_span_model
from sheetpanel.llm.pii_examples import generate_synthetic_examples
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, corpus
from tests.samples import make_df, read_rows


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(digits(value)[::-1])
    )
    return 14 <= len(digits(value)) <= 19 and luhn_sum % 10 == 0


STRICT_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(digits(value)) <= 15,
    ),
}


def find_strict_spans(text: str | None) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, (pattern, _) in STRICT_PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return sorted(
        (
            (kind, *match.span())
            for kind, match in matches
            if STRICT_PII_PATTERNS[kind][1](match[0])
        ),
        key=lambda span: span[1],
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def test_certain_spans_match_reference_regexes(spark, model):
    rng = Random(1)
    fragments = [
        *"a_@.. -+(1",
        "\U0001f600",
        "\n",
        "٣",
        "256",
        "0025",
        "1.2.3.4",
        "b@c.d",
        "4111 1111 1111 1111",
        "+44 20 7946 0958",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=12))) for doc_id in range(3000)
    ] + EDGE_CASE_ROWS[:-1]
    certain_spans = F.filter("spans", lambda span: span.certain)
    result_df = find_pii(corpus(spark, rows), model).select(
        "doc_id", certain_spans.kind, certain_spans.start, certain_spans.end
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, *(list(zip(*find_strict_spans(text))) or [()] * 3))
            for doc_id, text in rows
        ],
    )


def test_model_redacts_pii_missed_by_strict_patterns_without_false_positives(
    spark, model
):
    redactions = {
        "\ufeff\U0001f600 jo@example.org, 10.0.0.1.": "\ufeff\U0001f600 <EMAIL>, <IP>.",
        "Ring +1 (555) 010-4477 today": "Ring <PHONE> today",
        "Our desk is on (212) 555-0187 until noon": "Our desk is on <PHONE> until noon",
        "Mobile: 07700900123": "Mobile: <PHONE>",
        "Try jo.bloggs [at] example [dot] com instead": "Try <EMAIL> instead",
        "paid with 4111 1111 1111 1111 12/27": "paid with <CARD> 12/27",
        "her SSN is 219-09-9999.": "her SSN is <NATIONAL_ID>.",
        "Pay DE89 3704 0044 0532 0130 00 now": "Pay <IBAN> now",
        "seen from 2001:db8:85a3::8a2e:370:7334 twice": "seen from <IP> twice",
        'token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" and': 'token = "<SECRET>" and',
        "user password=6b397b175219d4412c is": "user password=<SECRET> is",
        "to 1.2.3.4@example.org": "to <EMAIL>",
    }
    non_pii_texts = [
        "Fixed in commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b on 2021-03-04 at 12:30:45.",
        "Order number 4111111111111112 came to 1 250 000 euros, or 3.14159265 each.",
        "ISBN 978-3-16-148410-0, pages 101-117, of the years 1914-1918.",
        "The address 999.1.1.1 does not exist. Note: nothing looks at the dot matrix.",
    ]
    cases = redactions | dict(zip(non_pii_texts, non_pii_texts))
    result_df = find_pii(
        corpus(spark, [*enumerate(cases), (None, None)]), model
    ).select("doc_id", "redacted")
    assert_same_rows(result_df, [*enumerate(cases.values()), (None, "")])


def test_precision_and_recall_on_held_out_examples(spark, model):
    examples = generate_synthetic_examples(spark, per_recipe=60, seed=99).collect()
    results = find_pii(
        corpus(spark, [(doc_id, row.text) for doc_id, row in enumerate(examples)]),
        model,
    ).collect()
    true_spans = {
        (doc_id, span.kind, span.start, span.end)
        for doc_id, row in enumerate(examples)
        for span in row.spans
    }
    model_spans = {
        (row.doc_id, span.kind, span.start, span.end)
        for row in results
        for span in row.spans
        if not span.certain
    }
    detected_spans = {
        (row.doc_id, span.kind, span.start, span.end)
        for row in results
        for span in row.spans
    }
    assert len(true_spans & detected_spans) > 0.95 * len(true_spans) and len(
        true_spans & model_spans
    ) > 0.95 * len(model_spans)


def test_handles_long_repetitive_text_and_many_spans(spark, model):
    rows = [
        (1, "1 " * 100_000),
        (2, "a" * 300_000 + "@ 1"),
        (3, "a@" + "b." * 50_000),
        (4, "é jo@example.org " * 5000),
    ]
    result_df = find_pii(corpus(spark, rows), model).select(
        "doc_id", size("spans"), "redacted"
    )
    assert_same_rows(
        result_df,
        [
            (1, 0, rows[0][1]),
            (2, 0, rows[1][1]),
            (3, 1, "<EMAIL>."),
            (4, 5000, "é <EMAIL> " * 5000),
        ],
    )


def test_sample_corpus_spans_and_digests_match_reference(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    for doc_id, *counts, digest, serialized_spans in collect_rows(
        queries.personal_data(spark, sample_dir)
    ):
        text = texts.pop(doc_id)
        strict_spans = [":".join(map(str, span)) for span in find_strict_spans(text)]
        assert counts == [
            sum(span.startswith(kind) for span in strict_spans)
            for kind in STRICT_PII_PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(strict_spans).encode()).hexdigest()
        spans = serialized_spans.split(",") if serialized_spans else []
        assert [span for span in spans if span in strict_spans] == strict_spans
        for kind, start, end in (
            span.split(":") for span in spans if span not in strict_spans
        ):
            value = text[int(start) : int(end)]
            assert (
                is_card(value)
                if kind == "card"
                else kind == "secret" and re.match("(?i)[0-9a-f]{16}", value)
            )
    assert not texts


def test_spark_inference_matches_fitted_probabilities(spark):
    features = np.random.default_rng(2).integers(0, 90, (400, 3))
    labels = (features[:, 0] > 20) ^ (features[:, 1] > 40)
    forest, fitted_probs = fit_forest(
        features, labels, np.arange(400) < 300, rounds=20, depth=3
    )
    predictions_df = make_df(
        spark, "x array<double>", [(row,) for row in features.tolist()]
    ).select(forest.probability(col("x")))
    assert np.ravel(collect_rows(predictions_df)) == pytest.approx(fitted_probs)
    assert ((fitted_probs > 0.5) == labels)[300:].mean() > 0.95


def test_calibration_raises_threshold_to_meet_target_precision():
    scores = np.array([0.97, 0.82, 0.72, 0.62, 0.1])
    labels = np.array([True, False, True, True, False])
    assert (
        calibrate_threshold(scores, labels, 0.7),
        calibrate_threshold(scores, labels, 0.9),
    ) == (0.5, 0.85)


def test_empty_corpus_returns_no_rows(spark, model):
    assert find_pii(corpus(spark, []), model).collect() == []
