"""MinHash signatures and near-duplicate detection with locality-sensitive hashing (LSH).

See Broder, "On the Resemblance and Containment of Documents" (1997). Each permutation maps a
32-bit shingle hash x to a * x + b modulo 2**32, with a odd. The high-order bits of the result, which
determine the minimum, form a universal hash (Dietzfelbinger et al., 1997).
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, size, substring

from sheetpanel.llm.ngram_join import find_spanning_edges
from sheetpanel.llm.shingle_sets import (
    summarize_shingle_sets,
    threshold_to_fraction,
    fetch_shingle_sets,
    group_equal_sets,
    verify_pairs,
    with_components,
)
from sheetpanel.llm.texts import apply_text_udf, shingle_set
from sheetpanel.operators.groups import null_safe_join
from sheetpanel.session import materialize_as_table, scratch_tables

# Permute shingles in blocks of this size so the working set fits in the CPU cache for any text length.
_BLOCK_SIZE = 1024


@dataclass(frozen=True)
class MinHash:
    """Computes signatures of `bands * rows` hash values over `width`-word shingles.

    With the defaults, two texts with Jaccard similarity 0.8 share a band with probability 0.99993.
    """

    width: int = 5
    bands: int = 24
    rows: int = 5
    seed: int = 0

    def signature(self, text: Column) -> Column:
        """The signature of a whole text, as four bytes per number. All texts without words, and null, share one."""
        return apply_text_udf(
            lambda utf8: self.minima(shingle_set(utf8, self.width))
            .astype(">u4")
            .tobytes(),
            "binary",
            text,
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity as the fraction of positions at which two signatures match."""
        offsets = sequence(lit(1), lit(4 * self.bands * self.rows), lit(4))
        matches = F.filter(
            offsets,
            lambda offset: substring(left, offset, 4) == substring(right, offset, 4),
        )
        return size(matches) / (self.bands * self.rows)

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum shingle hash under each permutation."""
        multipliers, offsets = self._permutations
        hashes = (shingles >> 32).astype(np.uint32)
        min_hashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(hashes), _BLOCK_SIZE):
            permuted = hashes[start : start + _BLOCK_SIZE, None] * multipliers
            permuted += offsets
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return min_hashes

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return one 64-bit hash per signature band. Each band uses different multipliers."""
        return (
            (self.minima(shingles) * self._random_numbers)
            .reshape(self.bands, -1)
            .sum(axis=1)
            .view(np.int64)
        )

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        return self._random_numbers.astype(np.uint32), (
            self._random_numbers >> 32
        ).astype(np.uint32)

    @cached_property
    def _random_numbers(self) -> np.ndarray:
        return np.random.PCG64(self.seed).random_raw(self.bands * self.rows) | 1


def near_duplicate_classes(
    docs: DataFrame, minhash: MinHash = MinHash(), threshold: float = 0.8
) -> DataFrame:
    """Assign each `doc_id` a `class_id`: the smallest id in its connected component of verified near duplicates.

    Documents are bucketed by signature band. Each is verified against the first document in its bucket
    using the exact Jaccard similarity of their shingles. Buckets of three or more that remain
    disconnected fall back to an exact similarity join. This preserves connectivity within each bucket
    without capping its size or expanding it into all pairs.

    Null or blank text forms a singleton class. Rows with the same id are treated as one document, using
    the largest of their shingle sets. Rows with a null id are dropped. Empty input returns no rows.
    """
    min_similarity = threshold_to_fraction(threshold)
    with scratch_tables(docs.sparkSession) as materialize:
        doc_bands = materialize(
            summarize_shingle_sets(
                docs, minhash.width, minhash.band_keys, "bands array<bigint>"
            )
        )
        members = materialize(group_equal_sets(doc_bands))
        bucket_entries = materialize(_find_shared_buckets(doc_bands, members))
        shingle_sets = materialize(
            fetch_shingle_sets(docs, bucket_entries.select("set_id"), minhash.width)
        )
        candidate_pairs = bucket_entries.filter(col("set_id") != col("other_id"))
        edges = materialize(verify_pairs(candidate_pairs, shingle_sets, min_similarity))
        rejected_pairs = candidate_pairs.filter(col("holders") > 2).join(
            edges, ["set_id", "other_id"], "left_anti"
        )
        unresolved_entries = null_safe_join(
            bucket_entries,
            rejected_pairs.select("band").distinct(),
            ["band"],
            "left_semi",
        )
        fallback_sets = materialize(
            shingle_sets.join(
                unresolved_entries.select("set_id").distinct(), "set_id", "left_semi"
            )
        )
        components = with_components(
            members,
            edges.union(
                find_spanning_edges(fallback_sets, min_similarity, materialize)
            ),
        )
        return materialize_as_table(
            components.select("doc_id", col("component_id").alias("class_id"))
        )


def _find_shared_buckets(doc_bands: DataFrame, members: DataFrame) -> DataFrame:
    """Return each distinct set's shared buckets, with the bucket size (`holders`) and smallest set id (`other_id`)."""
    representatives = members.filter(
        (col("doc_id") == col("set_id")) & (col("size") > 0)
    )
    entries = doc_bands.join(representatives, ["doc_id", "size"]).select(
        "set_id", explode("bands").alias("band")
    )
    buckets = entries.groupBy("band").agg(
        F.min("set_id").alias("other_id"), count("*").alias("holders")
    )
    return null_safe_join(
        entries, buckets.filter(col("holders") > 1).hint("shuffle_hash"), ["band"]
    )
