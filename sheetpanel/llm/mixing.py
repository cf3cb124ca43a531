"""Mix data sources to target weights by systematic sampling, using only native Spark expressions.

See Madow, "On the Theory of Systematic Sampling, II" (1949). Within a source, a running total of
expected copy counts assigns each document an interval. All intervals are shifted by the same random
offset, and a document is sampled once for every integer in its interval.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    floor,
    get,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from sheetpanel.llm.texts import WORD_PATTERN
from sheetpanel.operators.groups import null_safe_join
from sheetpanel.operators.ordering import with_running_total
from sheetpanel.session import materialize_as_table

Weights = Callable[[Column], Column]

# Expected copy counts are fixed-point values in units of 2**-24, so sums are exact in any order.
_UNIT_BITS = 24


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Return a weight function that looks up each source by name."""

    def get_weight(source: Column) -> Column:
        cases = (
            when(source.eqNullSafe(name), value) for name, value in weights.items()
        )
        return coalesce(*cases, lit(default))

    return get_weight


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Return a weight function that repeats `cycle` over the sources in code point order, nulls last."""

    def get_weight(source: Column) -> Column:
        source_index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return get(lit(list(cycle)), source_index % len(cycle))

    return get_weight


def plan_mix(
    docs: DataFrame, weights: Weights, budget: float, max_epochs: float, seed: int = 0
) -> DataFrame:
    """Compute how many copies of each document (`doc_id`, `source`, `text`) to include in the mix.

    A total of `budget` times the corpus word count is allocated to the sources by weight. Each source is
    capped at `max_epochs` times its own word count, and any excess is redistributed by weight.

    Returns `doc_id`, `size` (word count), `source_size`, `target` (the source's target word count),
    `taken` (`size` times `copies`), `source`, `copies` and `text_hash`. A document's `copies` is its
    source's epoch count, rounded down or up. Documents are sorted by size, so a source deviates from its
    target by less than its longest document. Ties are broken by a hash seeded with `seed`, so the
    result is deterministic.

    Null text has size 0, and a null source or id is treated as an ordinary value. A source with no words
    or zero weight gets no copies. Duplicate rows count as one document. Empty input returns no rows.
    """
    word_count = (
        zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("bigint").alias("size")
    )
    doc_sizes = materialize_as_table(
        docs.select(
            "doc_id", "source", _text_hash(docs).alias("text_hash"), word_count
        ).distinct()
    )
    targets = materialize_as_table(
        compute_source_targets(doc_sizes, weights, budget, max_epochs)
    )
    with_targets = null_safe_join(doc_sizes, targets, ["source"]).withColumn(
        "lot", xxhash64(lit(seed), "doc_id")
    )
    expected_copies = floor(
        zeroifnull(try_divide("target", "source_size")) * (1 << _UNIT_BITS)
    )
    intervals = with_running_total(
        with_targets,
        ["source"],
        ["size", "lot", "doc_id", "text_hash"],
        expected_copies,
        "end",
    )
    shifted_end = col("end") + pmod(xxhash64(lit(seed), "source"), lit(1 << _UNIT_BITS))
    copies = shiftright(shifted_end, _UNIT_BITS) - shiftright(
        shifted_end - expected_copies, _UNIT_BITS
    )
    plan = intervals.withColumns(
        {"copies": copies.cast("int"), "taken": copies * col("size")}
    )
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "text_hash",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `docs` by its copy count from `plan_mix`, preserving all columns."""
    plan = plan.filter(col("copies") > 0).select(
        "doc_id", "source", "text_hash", "copies"
    )
    join_conditions = [
        docs[name].eqNullSafe(plan[name]) for name in ("doc_id", "source")
    ]
    sampled_docs = docs.join(
        plan.hint("shuffle_hash"),
        [*join_conditions, _text_hash(docs) == plan["text_hash"]],
    )
    return sampled_docs.select(inline(array_repeat(struct(docs["*"]), plan["copies"])))


def compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, budget: float, max_epochs: float
) -> DataFrame:
    """Compute `source_size` and `target` for each `source` from rows with a `size` column.

    Uses water-filling: sources reach their caps in order of capacity per unit weight. Assuming that all
    preceding sources are capped gives a candidate level (words per unit weight) for the rest, and the
    maximum candidate is the true level. The unpartitioned windows process only one row per source.
    """
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", weights(col("source")).cast("double"))
    capacity = col("source_size") * float(max_epochs)
    global_window = Window.partitionBy()
    fill_window = Window.orderBy(
        try_divide(capacity, col("weight")).asc_nulls_last(), "source"
    )
    preceding_capacity = zeroifnull(
        F.sum(capacity).over(fill_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    preceding_weight = zeroifnull(
        F.sum("weight").over(fill_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    remaining_words = (
        F.sum("source_size").over(global_window) * float(budget) - preceding_capacity
    )
    level = when(
        col("weight") > 0,
        try_divide(
            remaining_words, F.sum("weight").over(global_window) - preceding_weight
        ),
    )
    target = least(
        capacity, zeroifnull(F.max("level").over(global_window)) * col("weight")
    )
    return sources.withColumn("level", level).select(
        "source", "source_size", target.alias("target")
    )


def _text_hash(docs: DataFrame) -> Column:
    """Hash the text to distinguish documents with a null or duplicate id."""
    return xxhash64(docs["text"])
