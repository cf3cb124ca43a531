"""Fuzzy matching of names within an edit distance of two, without a cross join.

If two names are at most two edits apart, the edits can be placed at the first and last positions where
they differ. Deleting those characters makes the names equal. Each is a branch position, as in a trie:
another name shares the prefix or suffix and then diverges. The number of branch positions per name is
roughly logarithmic in the number of names, regardless of its length or the substrings it shares.

A name's signatures are generated by deleting at most one branch position per direction. They act as
blocking keys: an equi-join on them finds every match, and only similar names share a signature.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    translate,
    when,
    xxhash64,
)

from sheetpanel.operators.groups import null_safe_join
from sheetpanel.session import materialize

MAX_EDIT_DISTANCE = 2


def fuzzy_match_names(
    names: DataFrame, reference_names: DataFrame, scope_col: str, name_col: str
) -> DataFrame:
    """Match each name to the closest reference name with the same `scope_col`, if any is within `MAX_EDIT_DISTANCE`.

    Returns `scope_col`, `name_col`, `suggestion` and `distance`. The distance is the Levenshtein distance,
    ignoring ASCII case. Ties resolve to the lexicographically smallest name.
    """
    lowercased = translate(name_col, ascii_uppercase, ascii_lowercase)
    names = names.select(scope_col, name_col, lowercased.alias("text"))
    targets = reference_names.groupBy(scope_col, lowercased.alias("target")).agg(
        F.min(name_col).alias("suggestion")
    )
    best_matches = (
        generate_candidate_pairs(
            names.select(scope_col, "text"),
            targets.select(scope_col, col("target").alias("text")),
            scope_col,
        )
        .withColumn("distance", levenshtein("text", "target", MAX_EDIT_DISTANCE))
        .filter(col("distance") >= 0)
        .join(targets, [scope_col, "target"])
        .groupBy(scope_col, "text")
        .agg(F.min(struct("distance", "suggestion")).alias("best"))
    )
    return names.join(best_matches, [scope_col, "text"]).select(
        scope_col, name_col, "best.suggestion", "best.distance"
    )


def generate_candidate_pairs(
    queries: DataFrame, targets: DataFrame, scope_col: str
) -> DataFrame:
    """Return one row of `scope_col`, `text` and `target` for each signature shared by a query and a target."""
    is_target = col("is_target")
    all_names = materialize(
        queries.withColumn("is_target", lit(False))
        .union(targets.withColumn("is_target", lit(True)))
        .groupBy(scope_col, "text")
        .agg(
            bool_or(~is_target).alias("is_sought"),
            bool_or(is_target).alias("is_target"),
        )
    )
    signatures = _with_signatures(
        materialize(_with_branch_positions(all_names, scope_col))
    )
    query_signatures = signatures.filter("is_sought").select(
        scope_col, "text", "signature"
    )
    target_signatures = signatures.filter(is_target).select(
        scope_col, col("text").alias("target"), "signature"
    )
    # Hint a sort-merge join: Spark underestimates the number of signatures per name and would broadcast them.
    return query_signatures.join(
        target_signatures.hint("merge"), [scope_col, "signature"]
    ).drop("signature")


def _with_branch_positions(names: DataFrame, scope_col: str) -> DataFrame:
    """Add the 1-based branch positions for shared prefixes (`from_start`) and suffixes (`from_end`).

    Each character is exploded into a row with a hash of its prefix or suffix (`stem`). The position past the
    end also gets a row, since a branch occurs where one name ends and another continues.
    """
    text = col("text")
    position = col("at")
    is_forward = col("is_forward")
    names = names.withColumn("text_hash", xxhash64(scope_col, text))
    stem = xxhash64(
        scope_col,
        is_forward,
        when(is_forward, left(text, position - 1)).otherwise(
            substr(text, position + 1)
        ),
    )
    in_bounds = position.between(1, length(text))
    char_code = when(in_bounds, F.ascii(substr(text, position, lit(1)))).otherwise(-1)
    char_rows = (
        names.withColumn("is_forward", explode(lit([True, False])))
        .withColumn(
            "at",
            explode(
                sequence(is_forward.cast("int"), length(text) + is_forward.cast("int"))
            ),
        )
        .select(
            "text_hash",
            position,
            is_forward,
            stem.alias("stem"),
            char_code.alias("letter"),
        )
    )
    stems = char_rows.groupBy("stem").agg(
        (F.min("letter") < F.max("letter")).alias("is_fork")
    )
    branches = null_safe_join(
        char_rows.filter(col("letter") >= 0),
        stems.filter("is_fork"),
        ["stem"],
        "left_semi",
    )
    branch_positions = branches.groupBy("text_hash").agg(
        collect_set(when(is_forward, position)).alias("from_start"),
        collect_set(when(~is_forward, position)).alias("from_end"),
    )
    return names.join(branch_positions, "text_hash", "left")


def _with_signatures(names: DataFrame) -> DataFrame:
    """Explode each name into its deletion signatures. Position 0 means no deletion.

    The character after a branch position may also be deleted, since repeated characters can mask its own branch.
    """

    def explode_positions(positions_col: str, *extra_positions: Column) -> Column:
        return explode(
            array_union(
                coalesce(positions_col, array()), array(lit(0), *extra_positions)
            )
        )

    def delete_char(text: Column, position: Column) -> Column:
        return concat(left(text, position - 1), substr(text, position + 1))

    first_pos = col("first")
    last_pos = col("last")
    return (
        names.withColumn("first", explode_positions("from_start"))
        .withColumn(
            "last",
            explode_positions(
                "from_end", when(first_pos > 0, first_pos + 1).otherwise(0)
            ),
        )
        .filter((last_pos == 0) | (last_pos > first_pos))
        .withColumn(
            "signature",
            xxhash64(delete_char(delete_char(col("text"), last_pos), first_pos)),
        )
    )
