"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import re
from fractions import Fraction
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.samples import make_df

_SYLLABLES = "ta ri mo ne lu ka so vi pe du ön él an is".split()

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = [
    "size",
    "copies",
    "row",
    "count",
    "version",
    "verdict",
    "kept",
    "score",
    "set_id",
    "digest",
    "host",
    "token",
    "spans",
    "length",
    "text_hash",
    "repeated",
    "rules",
    "col",
    "statistics",
    "quality",
    "pattern",
    "odd.name",
]


def generate_text(rng: Random, num_words: int) -> str:
    """Generate `num_words` space-separated words from random syllables."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def perturb_words(rng: Random, text: str, num_edits: int) -> str:
    """Apply up to `num_edits` random word substitutions, insertions or deletions to `text`."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


LONG_TEXT = generate_text(Random(1), 60_000)

# Nulls, blanks, a very long text, duplicate rows, and duplicate, negative or very large IDs.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\x0b\x0c\r"),
    (-4, "One"),
    (-5, "oNE"),
    (-6, "Émile\xa0Zola \U0001f600 a\x00b\x1cc\x85"),
    (-7, LONG_TEXT),
    *[(-8, "a row that is stored three times over")] * 3,
    (-9, "two texts"),
    (-9, "two different texts that have come under one id by mistake"),
    (None, "a text without an id"),
    (None, None),
    (2**62, "x" * 50_000),
]


def corpus(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that may collide with the operators' internal columns."""
    return (
        make_df(spark, schema, rows)
        .repartition(3)
        .select("*", *(lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES))
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int) -> frozenset:
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    )


def build_shingle_sets(rows: list[tuple], width: int) -> dict[int, frozenset]:
    """Return the largest shingle set for each non-null document ID."""
    shingle_sets = (
        (doc_id, shingles(text, width)) for doc_id, text in rows if doc_id is not None
    )
    return dict(sorted(shingle_sets, key=lambda pair: len(pair[1])))


def reference_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold: str
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each overlapping pair that meets `threshold`, keyed by (larger ID, smaller ID)."""
    similarities = {}
    for smaller_id, larger_id in combinations(sorted(shingle_sets), 2):
        intersection_size = len(shingle_sets[smaller_id] & shingle_sets[larger_id])
        union_size = (
            len(shingle_sets[smaller_id])
            + len(shingle_sets[larger_id])
            - intersection_size
        )
        if intersection_size and intersection_size >= Fraction(threshold) * union_size:
            similarities[larger_id, smaller_id] = intersection_size / union_size
    return similarities


def reference_components(
    shingle_sets: dict[int, frozenset], threshold: str
) -> dict[int, int]:
    """Map each document ID to the smallest ID in its connected component."""
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id in reference_similar_pairs(shingle_sets, threshold):
        if components[left_id] is not components[right_id]:
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(component) for doc_id, component in components.items()}


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate near-duplicate clusters with and without their original, a chain of small edits, and texts sharing a passage."""
    rng, texts = Random(seed), []
    for num_words, num_variants, num_copies in [
        (150, 90, 40),
        (80, 60, 0),
        (12, 30, 1),
        (400, 3, 2),
    ]:
        original = generate_text(rng, num_words)
        texts += [original] * num_copies + [
            perturb_words(rng, original, rng.randint(1, 6)) for _ in range(num_variants)
        ]
    texts.append(generate_text(rng, 120))
    for _ in range(25):
        texts.append(perturb_words(rng, texts[-1], 1))
    passage = generate_text(rng, 100)
    texts += [f"{generate_text(rng, rng.randrange(30))} {passage}" for _ in range(40)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(40)]
    return list(zip(rng.sample(range(10_000), len(texts)), texts))
