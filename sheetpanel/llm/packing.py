"""Pack documents into training sequences with the minimum bin slack heuristic.

See Gupta and Ho, "A New Heuristic Algorithm for the One-Dimensional Bin-Packing Problem" (1999), and
Fleszar and Hindi (2002) for seeding each bin with the longest piece. Pieces of equal length are
interchangeable, so bins for the whole corpus are planned from a histogram of piece lengths, which has
at most `capacity` rows regardless of corpus size. A join then assigns each piece to its slot.
"""

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_sort,
    call_function,
    col,
    collect_list,
    flatten,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from sheetpanel.llm.texts import limit_arrow_batch_size, utf8
from sheetpanel.llm.tokens import encode
from sheetpanel.operators.groups import broadcast_if_small
from sheetpanel.operators.ordering import with_row_number
from sheetpanel.session import materialize_as_table

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize documents, split those longer than `capacity` tokens, and bin-pack the pieces into sequences.

    Returns the columns of `tokenize_and_split` and `assign_pieces_to_sequences`. Null or empty text is
    encoded as just `end_id`. Every row is packed regardless of its id, so each copy produced by mixing
    gets its own slot. Empty input returns no rows.
    """
    return assign_pieces_to_sequences(
        materialize_as_table(
            tokenize_and_split(docs, tokenizer_file, capacity, end_id, with_ids)
        ),
        capacity,
    )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each text, append `end_id` and split into pieces. Only the first can be shorter than `capacity`.

    Returns one row per piece with `doc_id`, `piece` (zero-based), `start` (token offset), `length`,
    `ids_crc32` (checksum of the token ids as little-endian 32-bit integers) and, if `with_ids` is set,
    `ids`. The tokenizer file only needs to be readable on the driver.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    schema = StructType.fromDDL(
        _PIECE_SCHEMA + (", ids array<int>" if with_ids else "")
    )
    arrow_schema = to_arrow_schema(schema)

    def split_into_pieces(doc_id: int | None, token_ids: np.ndarray) -> Iterator[dict]:
        ids = np.append(token_ids, end_id).astype("<i4")
        end_offsets = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            values = (
                doc_id,
                piece_index,
                start,
                end - start,
                zlib.crc32(ids[start:end]),
                ids[start:end],
            )
            yield dict(zip(arrow_schema.names, values))

    def tokenize_batch(tokenizer: Tokenizer, batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded = zip(batch["doc_id"].to_pylist(), encode(tokenizer, batch["text"]))
        return pa.RecordBatch.from_pylist(
            [piece for doc in encoded for piece in split_into_pieces(*doc)],
            arrow_schema,
        )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        yield from (tokenize_batch(tokenizer, batch) for batch in batches)
        # Spark reuses Python workers, so release Arrow memory that an idle worker would otherwise retain.
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(docs.sparkSession)
    return docs.select("doc_id", utf8(col("text")).alias("text")).mapInArrow(
        tokenize_partition, schema
    )


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add a zero-based `sequence_id` and `offset` to materialized pieces, with no gaps within a sequence.

    Pieces of equal length are assigned to slots in id order, so the result is deterministic.
    """
    length_counts = dict(pieces.groupBy("length").count().collect())
    slots = broadcast_if_small(
        _build_slot_table(pieces.sparkSession, plan_bins(length_counts, capacity))
    )
    ranked = with_row_number(
        pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "rank"
    )
    slot_index = col("rank") - col("first_rank")
    join_condition = (
        (col("length") == col("place_length"))
        & (slot_index >= 0)
        & (slot_index < col("bins") * col("per_bin"))
    )
    # Assign round-robin so that adjacent ranks, such as copies of a document, are spread across bins.
    sequence_id = col("first_bin") + slot_index % col("bins")
    offset = col("first_offset") + call_function("div", slot_index, col("bins")) * col(
        "length"
    )
    return ranked.join(slots, join_condition).select(
        *pieces.columns, sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, plus per-piece `doc_ids` and `offsets` for attention masking."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    columns = {
        "ids": flatten("pieces.ids"),
        "doc_ids": col("pieces.doc_id"),
        "offsets": col("pieces.offset"),
    }
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .withColumns(columns)
        .drop("pieces")
    )


def plan_bins(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (piece counts by length) and their bin counts until all pieces are assigned.

    A pattern remains the best fit while enough of its pieces remain, so all its bins are allocated at once.
    """
    remaining = +Counter(length_counts)
    while remaining:
        longest = Counter([max(remaining)])
        pattern = longest + solve_subset_sum(
            remaining - longest, capacity - max(remaining)
        )
        num_bins = min(remaining[length] // count for length, count in pattern.items())
        remaining -= Counter(
            {length: count * num_bins for length, count in pattern.items()}
        )
        yield pattern, num_bins


def solve_subset_sum(length_counts: Mapping[int, int], max_total: int) -> Counter:
    """Return the piece counts by length with the largest total length up to `max_total`.

    Ties favor longer pieces, leaving short ones for later bins. `reachable_sums` is a bitset in which
    bit s is set if a subset of the pieces considered so far sums to s.
    """
    reachable_sums = 1
    mask = (2 << max_total) - 1
    history = []
    for length in sorted(length_counts, reverse=True):
        for _ in range(min(length_counts[length], max_total // length)):
            history.append((length, reachable_sums))
            reachable_sums |= (reachable_sums << length) & mask
        if reachable_sums >> max_total:
            break
    total = reachable_sums.bit_length() - 1
    selected = Counter()
    for length, previous_sums in reversed(history):
        if not previous_sums >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def _build_slot_table(
    spark: SparkSession, plan: Iterator[tuple[Counter, int]]
) -> DataFrame:
    """Build a lookup table from piece ranks to bins and offsets, with one row per packing pattern and length."""
    rows = []
    first_bin = 0
    assigned_counts = Counter()
    for pattern, num_bins in plan:
        offset = 0
        for length, per_bin in sorted(pattern.items(), reverse=True):
            rows.append(
                (
                    length,
                    assigned_counts[length] + 1,
                    per_bin,
                    first_bin,
                    num_bins,
                    offset,
                )
            )
            assigned_counts[length] += per_bin * num_bins
            offset += per_bin * length
        first_bin += num_bins
    column_names = [
        "place_length",
        "first_rank",
        "per_bin",
        "first_bin",
        "bins",
        "first_offset",
    ]
    return spark.createDataFrame(
        pa.table(
            list(np.array(rows, np.int64).reshape(-1, len(column_names)).T),
            column_names,
        )
    )
