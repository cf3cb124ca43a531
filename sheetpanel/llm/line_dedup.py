"""Line-level deduplication: remove lines that are exact or near duplicates of an earlier line in the corpus.

See Li et al., "Pass-Join: A Partition-based Method for Similarity Joins" (2011). Each line is split into
`max_edits + 1` segments, so any near duplicate contains at least one of them unchanged. Segments are
indexed by segment number and line length, and each line probes the indexes compatible with its own
length. Candidate generation shuffles only hashes; line text is fetched afterwards for the candidates.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from sheetpanel.llm.corpus import filter_by_ids
from sheetpanel.llm.edit_distance import (
    LineBlockingKeys,
    is_within,
    code_point_low_bytes,
    bigram_sketch,
    find_lines_with_earlier_match,
)
from sheetpanel.llm.expressions import let, evaluate_once
from sheetpanel.llm.texts import WORD_PATTERN, apply_text_udf
from sheetpanel.operators.groups import null_safe_join, with_group_aggregates
from sheetpanel.session import Materializer, materialize_as_table, scratch_tables

MAX_EDITS = 3
MIN_LENGTH = 32

# These keys define the global line order. `version` distinguishes texts with a null or duplicate id.
_DOC_KEY = ["doc_id", "version"]
_LINE_KEY = [*_DOC_KEY, "line_no"]
_MAX_ID = (1 << 63) - 1

# Index cells with more lines than this are verified in tiles, so their pairs are never materialized as rows.
CROWD = 16

# Target lines per partition of an oversized cell. A long line counts once per `_POINTS_PER_LINE` code points.
PART_LINES = 1024
_POINTS_PER_LINE = 1024


def dedup_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each `text`, ordering by `doc_id` and line number.

    Lines are split on `\\n`. Two lines are near duplicates if both have at least `min_length` code points
    and their edit distance is at most `max_edits`; the earlier line may itself be removed. Lines with
    no words are kept.

    Returns one row per input row with `doc_id`, the deduplicated `text`, and the zero-based numbers of
    the removed lines in `repeated_lines` and `similar_lines`. Null text stays null, and text with every
    line removed becomes empty. Rows with the same id and text are treated as one document and get the
    same result. Different texts with the same id are ordered by hash, and null ids sort last. Empty
    input returns no rows.
    """
    rewritten = _rewrite_texts(docs.select("doc_id", "text"), max_edits, min_length)
    return rewritten.select("row.doc_id", "text", "repeated_lines", "similar_lines")


def strip_duplicate_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Deduplicate `text` as in `dedup_lines`, keeping all columns and dropping rows whose words were all removed."""
    rewritten = _rewrite_texts(docs, max_edits, min_length)
    retained_rows = rewritten.filter(
        col("text").rlike(WORD_PATTERN) | col("text").eqNullSafe(col("row.text"))
    )
    return retained_rows.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _rewrite_texts(docs: DataFrame, edits: int, min_length: int) -> DataFrame:
    """Return each original `row` as a struct, with its deduplicated `text` and removed line numbers."""
    if not 0 <= edits < min(min_length, 31):
        raise ValueError("max_edits must be from 0 to 30, and less than min_length.")
    key_cols = coalesce("doc_id", lit(_MAX_ID)).alias("doc_id"), F.hash("text").alias(
        "version"
    )
    removed_lines = _find_lines_to_remove(
        docs.select(*key_cols, "text"), edits, min_length
    )
    rows = docs.select(*key_cols, struct("*").alias("row")).join(
        removed_lines.hint("shuffle_hash"), _DOC_KEY, "left"
    )
    repeated, similar = (
        coalesce(name, array()).alias(f"{name}_lines")
        for name in ("repeated", "similar")
    )
    text = _drop_lines(col("row.text"), concat(repeated, similar))
    return rows.select("row", evaluate_once(text).alias("text"), repeated, similar)


def _find_lines_to_remove(docs: DataFrame, edits: int, min_length: int) -> DataFrame:
    """Return the sorted line numbers of exact (`repeated`) and near (`similar`) duplicates per affected document."""
    with scratch_tables(docs.sparkSession) as materialize:
        lines = materialize(_hash_lines(docs, edits, min_length))
        exact_duplicates = materialize(_find_exact_duplicate_lines(lines))
        candidates = materialize(
            _probe_indexes(
                lines.join(
                    exact_duplicates.hint("shuffle_hash"), _LINE_KEY, "left_anti"
                ),
                edits,
            )
        )
        near_duplicates = _find_near_duplicate_lines(
            candidates,
            materialize(_fetch_line_texts(docs, candidates, edits)),
            edits,
            materialize,
        )
        duplicates = exact_duplicates.withColumnRenamed(
            "line_no", "repeated"
        ).unionByName(
            near_duplicates.withColumnRenamed("line_no", "similar"),
            allowMissingColumns=True,
        )
        line_numbers = (
            sort_array(collect_set(name)).alias(name)
            for name in ("repeated", "similar")
        )
        return materialize_as_table(duplicates.groupBy(*_DOC_KEY).agg(*line_numbers))


def _hash_lines(docs: DataFrame, edits: int, min_length: int) -> DataFrame:
    """Return one row per non-blank line, with its `digest` and its segment and probe `keys`."""
    blocking_keys = LineBlockingKeys(edits)

    def hash_line(line_no: int, line: bytes) -> tuple:
        low_bytes = code_point_low_bytes(line)
        return (
            line_no,
            xxh3_128_digest(line),
            blocking_keys.segments(low_bytes) if len(low_bytes) >= min_length else [],
        )

    def hash_lines(text: bytes) -> list[tuple]:
        return [
            hash_line(line_no, line)
            for line_no, line in enumerate(text.split(b"\n"))
            if line.strip()
        ]

    lines = apply_text_udf(
        hash_lines,
        "array<struct<line_no int, digest binary, keys array<bigint>>>",
        col("text"),
    )
    return docs.select(*_DOC_KEY, inline(lines))


def _find_exact_duplicate_lines(lines: DataFrame) -> DataFrame:
    first_occurrences = lines.groupBy("digest").agg(
        F.min(struct(*_LINE_KEY)).alias("first"), count("*").alias("copies")
    )
    duplicates = null_safe_join(
        lines,
        first_occurrences.filter(col("copies") > 1).hint("shuffle_hash"),
        ["digest"],
    )
    return duplicates.filter(struct(*_LINE_KEY) != col("first")).select(*_LINE_KEY)


def _probe_indexes(lines: DataFrame, edits: int) -> DataFrame:
    """Return each line's blocking keys that are shared with another line and are a segment key of at least one."""
    entries = lines.select(*_LINE_KEY, posexplode("keys").alias("number", "key"))
    key_stats = entries.groupBy("key").agg(
        count("*").alias("holders"), F.max(col("number") <= edits).alias("indexed")
    )
    shared_keys = key_stats.filter(col("indexed") & (col("holders") > 1)).select(
        "key", "holders"
    )
    return null_safe_join(
        entries.drop("number"), shared_keys.hint("shuffle_hash"), ["key"]
    ).distinct()


def _fetch_line_texts(docs: DataFrame, candidates: DataFrame, edits: int) -> DataFrame:
    """Return the text of each candidate line as `line`, with its `length`, `sketch` and `classes`."""
    blocking_keys = LineBlockingKeys(edits)

    def extract_features(line: bytes) -> tuple:
        low_bytes = code_point_low_bytes(line)
        return (
            len(low_bytes),
            bigram_sketch(low_bytes),
            blocking_keys.classes(low_bytes),
        )

    docs = filter_by_ids(docs, candidates.select("doc_id"))
    lines = docs.select(
        *_DOC_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    candidate_lines = lines.join(
        candidates.select(*_LINE_KEY).distinct(), _LINE_KEY, "left_semi"
    ).dropDuplicates(_LINE_KEY)
    features = apply_text_udf(
        extract_features,
        "length int, sketch bigint, classes array<bigint>",
        col("line"),
    )
    return candidate_lines.withColumn("described", features).select(
        *_LINE_KEY, "line", "described.*"
    )


def _find_near_duplicate_lines(
    candidates: DataFrame, texts: DataFrame, edits: int, materialize: Materializer
) -> DataFrame:
    """Return the candidate lines that are within edit distance `edits` of an earlier line.

    Each line is first compared with the earliest line for each of its keys, which resolves a large
    cluster of variants with one pair per line. Unmatched lines are then compared with the other earlier
    lines that share a key. For that pass, each key's lines are split into cells by class key, which
    prunes pairs that only have a substring in common.
    """
    entries = candidates.join(texts.drop("line"), _LINE_KEY).withColumn(
        "own", struct(*_LINE_KEY, "length", "sketch")
    )
    entries = materialize(
        with_group_aggregates(entries, ["key"], earlier=F.min("own")).filter(
            "own != earlier"
        )
    )
    first_pass_matches = materialize(_verify_pairs(entries, texts, edits).distinct())

    flagged = entries.filter(col("holders") > 2).join(
        first_pass_matches.withColumn("settled", lit(True)), _LINE_KEY, "left"
    )
    cell_entries = flagged.select(
        "own",
        isnull("settled").alias("is_sought"),
        "key",
        explode("classes").alias("class"),
    )
    cell_entries = cell_entries.select(
        "own", "is_sought", xxhash64("key", "class").alias("cell")
    )
    num_partitions = ceil(
        F.sum(ceil(col("own.length") / _POINTS_PER_LINE)) / PART_LINES
    ).alias("parts")
    cell_stats = (
        cell_entries.groupBy("cell")
        .agg(count("*").alias("lines"), num_partitions)
        .filter(col("lines") > 1)
    )
    cell_entries = materialize(null_safe_join(cell_entries, cell_stats, ["cell"]))

    small_cells = cell_entries.filter(col("lines") <= CROWD)
    pairs = small_cells.filter("is_sought").join(
        small_cells.select("cell", col("own").alias("earlier")), "cell"
    )
    large_cell_matches = _verify_in_tiles(
        cell_entries.filter(col("lines") > CROWD), texts, edits
    )
    return first_pass_matches.union(_verify_pairs(pairs, texts, edits)).union(
        large_cell_matches
    )


def _verify_in_tiles(large_cells: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """Return the `is_sought` lines that are within edit distance `edits` of an earlier line in the same cell.

    Each cell is hash-partitioned, and every pair of its partitions is searched as one tile.
    """

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (
            pa.RecordBatch.from_struct_array(row.values)
            for batch in batches
            for row in batch["tile"]
        ):
            filters = tile["sketch"].to_numpy(), tile["is_sought"].to_numpy(
                zero_copy_only=False
            )
            if match_indices := find_lines_with_earlier_match(
                tile["line"].cast(pa.binary()).to_pylist(), *filters, edits
            ):
                yield tile.select(_LINE_KEY).take(list(match_indices))

    lines = large_cells.select("own.*", "is_sought", "cell", "parts").join(
        texts.select(*_LINE_KEY, "line"), _LINE_KEY
    )
    partition_id = pmod(xxhash64(*_LINE_KEY), "parts")
    replicated = lines.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
    tiles = replicated.groupBy(
        "cell", least(partition_id, "part"), greatest(partition_id, "part")
    )
    sorted_lines = sort_array(
        collect_list(struct(*_LINE_KEY, "sketch", "is_sought", "line"))
    ).alias("tile")
    return (
        tiles.agg(sorted_lines)
        .select("tile")
        .mapInArrow(search_tiles, texts.select(*_LINE_KEY).schema)
    )


def _verify_pairs(pairs: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """Verify candidate pairs and return the `own` lines within edit distance `edits` of their `earlier` line."""
    current, earlier = col("own"), col("earlier")
    passes_prefilter = (
        (F.abs(current["length"] - earlier["length"]) <= edits)
        & (bit_count(current["sketch"].bitwiseXOR(earlier["sketch"])) <= 4 * edits)
        & (earlier < current)
    )
    other_key = [f"other_{name}" for name in _LINE_KEY]
    pair_keys = pairs.filter(passes_prefilter).select(
        *(side[name] for side in (current, earlier) for name in _LINE_KEY)
    )
    texts = texts.select(*_LINE_KEY, "line")
    text_pairs = (
        pair_keys.toDF(*_LINE_KEY, *other_key)
        .distinct()
        .join(texts, _LINE_KEY)
        .join(texts.toDF(*other_key, "other_line"), other_key)
    )
    is_near_duplicate = apply_text_udf(
        partial(is_within, edits=edits), "boolean", col("line"), col("other_line")
    )
    return text_pairs.filter(is_near_duplicate).select(*_LINE_KEY)


def _drop_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_numbers = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_line_numbers, lambda line_no: lines[line_no]), "\n"
        )

    return when(
        size(line_numbers) > 0, let(split(text, "\n"), join_remaining_lines)
    ).otherwise(text)
