"""Corpus jobs with their production settings. Each takes a SparkSession and the input table directory."""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
    when,
)

from sheetpanel.llm.corpus import filter_by_ids, read_documents
from sheetpanel.llm.licenses import scan_licenses
from sheetpanel.llm.line_dedup import dedup_lines
from sheetpanel.llm.minhash import near_duplicate_classes
from sheetpanel.llm.mixing import cyclic_weights, plan_mix
from sheetpanel.llm.ngram_join import jaccard_components
from sheetpanel.llm.packing import pack_documents
from sheetpanel.llm.pii import find_pii, fit_span_model
from sheetpanel.llm.pii_examples import generate_synthetic_examples
from sheetpanel.llm.quality_classifier import score_quality
from sheetpanel.llm.quality_rules import evaluate_quality
from sheetpanel.llm.url_filters import (
    apply_url_rules,
    build_rule_table,
    build_host_block_rules,
)
from sheetpanel.sources.tables import read_table

SITE_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)
SITE_PRIORITY = 1

MIX_CONFIG = {"weights": cyclic_weights([3, 1, 2]), "budget": 1.5, "max_epochs": 2}

VOCABULARY_FILENAME = "byte_bpe_50k.json"
PACKING_CONFIG = {"capacity": 1024, "end_id": 2}

NUM_FOLDS = 5
MIN_QUALITY_SCORE = 0.3


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with colliding MinHash fingerprints and Jaccard similarity >= 0.8 on 5-word shingles."""
    return near_duplicate_classes(read_documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by Jaccard similarity >= 0.9 on 3-word shingles."""
    return jaccard_components(
        read_documents(spark, data_dir), width=3, threshold=0.9
    ).drop("n_rows")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules. If none matches, `rule` is null and the host blocklist applies."""
    rules = build_rule_table(
        spark,
        [*((*rule, SITE_PRIORITY) for rule in SITE_RULES), *build_host_block_rules()],
    )
    verdicts_df = apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    site_rule = when(col("priority") == SITE_PRIORITY, col("pattern")).alias("rule")
    return verdicts_df.select("page_id", "host", "path", site_rule, "verdict")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document chunk a position in a packed training sequence of at most 1,024 tokens."""
    return pack_documents(
        read_documents(spark, data_dir),
        get_vocabulary_path(tokenizer_dir),
        **PACKING_CONFIG,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out 20% of the labels from training."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    scores = score_quality(read_documents(spark, data_dir), labels)
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences that each document names or quotes, along with their most restrictive terms."""
    return scan_licenses(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document using count-based heuristics and its similarity to documents labelled high quality."""
    docs = read_documents(spark, data_dir)
    return evaluate_quality(docs, filter_trusted_documents(docs, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document after removing lines that duplicate an earlier line or are within edit distance 3 of one."""
    return dedup_lines(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix 1.5 times the size of the corpus."""
    return plan_mix(read_documents(spark, data_dir), **MIX_CONFIG).drop("text_hash")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as `kind:start:end`, with counts and a digest of the spans marked `certain`."""
    pii_df = find_pii(
        read_documents(spark, data_dir),
        fit_span_model(generate_synthetic_examples(spark)),
    )
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_certain_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    counts = map(count_certain_spans, ("email", "ip", "card", "phone"))
    digest = sha2(format_spans(certain_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id", *counts, digest, format_spans(col("spans")).alias("spans")
    )


def filter_trusted_documents(docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the documents marked as high quality in the `labels` table."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return filter_by_ids(
        docs.select("doc_id", "text"),
        labels.filter(col("quality") == 1).select("doc_id"),
    )


def get_vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """Return the production vocabulary path. `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILENAME
    )


def duckdb_sql(job: str) -> str:
    """Load the DuckDB reference query used to validate `near_duplicate_groups` or `url_verdicts` on small datasets."""
    return files(__package__).joinpath("sql", f"{job}.sql").read_text(encoding="utf-8")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0
