"""Test the corpus pipeline stage by stage on a synthetic corpus with a test case for each stage."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq
from pyspark.sql.functions import col, length

import corpus_pipeline
from sheetpanel.session import materialize_as_table
from tests.compare import collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, generate_text
from tests.samples import make_arrow_table

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write(directory, table_name: str, schema: str, rows: list[tuple]) -> None:
    pq.write_table(make_arrow_table(schema, rows), directory / f"{table_name}.parquet")


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = Random(1)
    clean_docs = {doc_id: generate_text(rng, 150) for doc_id in range(60)}
    footer = generate_text(rng, 12)
    unique_text = generate_text(rng, 100)
    cases = {
        100: " | ".join(generate_text(rng, 900).upper().split()),
        101: f"{generate_text(rng, 100)}\n{footer}",
        102: f"{unique_text}\n{footer}!",
        103: clean_docs[0],
        104: f"{clean_docs[1]} and a few words more",
    }
    rows = [
        (doc_id, text, None, rng.choice(["a", "b", None]), None)
        for doc_id, text in [*(clean_docs | cases).items(), *EDGE_CASE_ROWS]
    ]
    write(
        tmp_path,
        "labels",
        "doc_id bigint, quality int",
        [(doc_id, 1) for doc_id in range(30)] + [(100, 0), (31, None)],
    )

    results = [corpus(spark, rows + rows[5:6], DOCS_SCHEMA)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize_as_table(stage(spark, results[-1], str(tmp_path))))
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    _, quality_filtered, line_deduped, doc_deduped, mixed = (
        Counter(collect_rows(df.select("doc_id", "text"))) for df in results[:-1]
    )

    assert {doc_id for doc_id, _ in quality_filtered} == {
        *clean_docs,
        101,
        102,
        103,
        104,
        -7,
        -9,
    }
    assert set(quality_filtered - line_deduped) == {
        (102, cases[102]),
        (103, cases[103]),
    } and set(line_deduped - quality_filtered) == {(102, unique_text)}
    assert results[2].filter(~col("n_chars").eqNullSafe(length("text"))).isEmpty()
    assert set(line_deduped - doc_deduped) == {
        (104, cases[104]),
        (5, clean_docs[5]),
    } and set(doc_deduped.values()) == {1}
    assert set(mixed) <= set(doc_deduped) and max(mixed.values()) == 2
    packed_counts = Counter(
        doc_id
        for doc_id, in collect_rows(results[-1].filter("piece = 0").select("doc_id"))
    )
    assert packed_counts == {doc_id: copies for (doc_id, _), copies in mixed.items()}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write(tmp_path, "documents", DOCS_SCHEMA, [])
    write(tmp_path, "labels", "doc_id bigint, quality int", [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
