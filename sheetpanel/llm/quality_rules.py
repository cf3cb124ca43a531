"""Quality filtering using count-based heuristics and a likelihood ratio against trusted texts.

The ratio is the importance weight from Xie et al., "Data Selection for Language Models via Importance
Resampling" (2023), normalised by length and thresholded instead of being used for resampling.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sheetpanel.llm.texts import (
    each,
    limit_arrow_batch_size,
    apply_text_udf,
    utf8,
    window_hashes,
    word_hashes,
)

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
SYMBOLS = b"#*$%&|<>"

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
BYTE_NGRAM_SIZE = 3

# Additive smoothing per bucket for both multinomials, on the scale of the trusted n-gram counts.
PSEUDO_COUNT = 5.0

# Drop a text if its typical n-gram is less than half as likely in the trusted texts as in the corpus.
MIN_LOG_RATIO = -math.log(2)

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_VERDICT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
    " base_failed boolean, kept boolean, log_ratio double"
)


def evaluate_quality(
    docs: DataFrame, trusted_docs: DataFrame, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Compute quality metrics and a keep flag for each row of `docs`. `trusted_docs` holds high-quality `text`.

    Returns `doc_id` and:

    - `n_words` and `word_chars`: the number of words and the total code points in them;
    - `n_symbols`: the number of characters that belong to `SYMBOLS`;
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: the number of words covered by 5-grams that occur more than once;
    - `base_failed`: true if there are fewer than 10 words or more than 20% are repeated;
    - `kept`: true if `base_failed` is false and `log_ratio` is at least `min_log_ratio`;
    - `log_ratio`: the mean of log(P(trusted) / P(corpus)) over the text's n-grams.

    Each row is evaluated separately regardless of id, so duplicate rows are preserved. Null and empty
    texts have all-zero metrics and fail. Without trusted texts, every log ratio is 0 and only the
    count-based rules apply. An empty corpus returns no rows.
    """
    return docs.select(
        "doc_id", _compute_verdict(docs, trusted_docs, min_log_ratio).alias("verdict")
    ).select("doc_id", "verdict.*")


def filter_by_quality(
    docs: DataFrame, trusted_docs: DataFrame, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, preserving all columns. No text is shuffled."""
    return docs.filter(_compute_verdict(docs, trusted_docs, min_log_ratio)["kept"])


def fit_log_ratios(docs: DataFrame, trusted_docs: DataFrame) -> np.ndarray:
    """Estimate log(P(trusted) / P(corpus)) for each hash bucket from all n-grams in both datasets."""
    corpus_counts = _count_buckets(docs)
    trusted_counts = _count_buckets(trusted_docs)
    expected_counts = corpus_counts * (
        trusted_counts.sum() / max(corpus_counts.sum(), 1)
    )
    return np.log((trusted_counts + PSEUDO_COUNT) / (expected_counts + PSEUDO_COUNT))


def ngram_buckets(text: bytes, hashed_words: np.ndarray) -> np.ndarray:
    """Return the hash bucket of each byte trigram in `text` and each word in `hashed_words`.

    Longer n-grams are mostly unique to one text, so they would penalise a high-quality text just for
    having many duplicates when none of them is in the trusted set.
    """
    ngram_hashes = np.concatenate(
        [window_hashes(np.frombuffer(text, np.uint8), BYTE_NGRAM_SIZE), hashed_words]
    )
    return (ngram_hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64)


def _count_buckets(docs: DataFrame) -> np.ndarray:
    """Count n-grams per hash bucket.

    Tasks pre-aggregate, so at most one row per task and bucket is shuffled and one row per bucket is collected.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in each(batch["text"]):
                np.add.at(counts, ngram_buckets(text, word_hashes(text.split())), 1)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": counts[nonempty_buckets]}
        )

    limit_arrow_batch_size(docs.sparkSession)
    partial_counts_df = docs.select(utf8(col("text")).alias("text")).mapInArrow(
        aggregate_partition, "bucket bigint, n bigint"
    )
    totals = partial_counts_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), BUCKETS)


def _compute_verdict(
    docs: DataFrame, trusted_docs: DataFrame, min_log_ratio: float
) -> Column:
    log_ratios = fit_log_ratios(docs, trusted_docs)

    def evaluate_text(text: bytes) -> tuple:
        words = text.split()
        hashed_words = word_hashes(words)
        word_chars = len(b"".join(words).translate(None, _CONTINUATION_BYTES))
        n_symbols = len(text) - len(text.translate(None, SYMBOLS))
        lines = [line for line in text.split(b"\n") if line.strip()]
        n_repeat_words = _count_repeated_words(hashed_words)
        base_failed = len(
            words
        ) < MIN_WORDS or 100 * n_repeat_words > MAX_REPEAT_PERCENT * len(words)
        ngram_log_ratios = log_ratios[ngram_buckets(text, hashed_words)]
        log_ratio = float(ngram_log_ratios.sum()) / max(len(ngram_log_ratios), 1)
        passes_filter = not base_failed and log_ratio >= min_log_ratio
        return (
            len(words),
            word_chars,
            n_symbols,
            len(lines) - len(set(lines)),
            n_repeat_words,
            base_failed,
            passes_filter,
            log_ratio,
        )

    return apply_text_udf(evaluate_text, _VERDICT_SCHEMA, col("text"))


def _count_repeated_words(hashed_words: np.ndarray) -> int:
    ngram_hashes = window_hashes(hashed_words, REPEAT_WINDOW)
    sorted_hashes = np.sort(ngram_hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    start_offsets = np.flatnonzero(np.isin(ngram_hashes, duplicate_hashes))
    return REPEAT_WINDOW + int(np.minimum(np.diff(start_offsets), REPEAT_WINDOW).sum())
