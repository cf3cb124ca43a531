"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns, regardless of name, and pass through
nulls in columns they do not use. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from sheetpanel.llm.corpus import read_documents
from sheetpanel.llm.line_dedup import strip_duplicate_lines
from sheetpanel.llm.mixing import apply_mix, plan_mix
from sheetpanel.llm.ngram_join import drop_near_duplicates
from sheetpanel.llm.packing import pack_documents
from sheetpanel.llm.quality_rules import filter_by_quality
from sheetpanel.llm.queries import (
    MIX_CONFIG,
    PACKING_CONFIG,
    filter_trusted_documents,
    get_vocabulary_path,
)
from sheetpanel.session import materialize_as_table, scratch_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or dissimilar to the trusted documents.

    Null and empty texts count as too short. Rows are evaluated independently, so duplicates and null IDs have no effect.
    """
    return filter_by_quality(docs, filter_trusted_documents(docs, sf_dir))


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate and near-duplicate lines, drop documents that lose all their lines, and update `n_chars`.

    Each line is kept in the document with the lowest ID, nulls last. Null texts, empty texts and duplicate rows are kept.
    """
    return strip_duplicate_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, similarity threshold 0.8).

    Among rows with the same ID, the longest text is kept. Rows with a null ID or no words are always kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights.

    Copies keep their ID. A null source sorts last, a null text counts as zero words, and duplicate rows
    are sampled together. Ties are broken by a hash of the ID.
    """
    return apply_mix(docs, plan_mix(docs, **MIX_CONFIG))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row, including duplicates, a position in a training sequence.

    Long texts are split into chunks. Null or empty texts yield only the end token. IDs may be null or duplicated.
    """
    return pack_documents(docs, get_vocabulary_path(), **PACKING_CONFIG)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_duplicate_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results as Parquet."""
    docs = read_documents(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as write_scratch_table:
        for _, stage in intermediate_stages:
            docs = write_scratch_table(stage(spark, docs, sf_dir))
        return materialize_as_table(final_stage(spark, docs, sf_dir))
