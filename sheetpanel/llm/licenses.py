"""Rule-based license detection using only native Spark expressions, with no shuffle.

See German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License Identification of
Source Code Files" (2010). Each document is converted to a sequence of license sentence IDs, and
ordered rules map those sequences to licenses.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat,
    contains,
    get,
    lit,
    lower,
    regexp_replace,
    replace,
    rlike,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from sheetpanel.llm.expressions import let
from sheetpanel.llm.license_catalog import (
    LEGAL_KEYWORDS,
    SPELLING_REPLACEMENTS,
    RULES,
    SENTENCE_PATTERNS,
    TERMS,
    LicenseRule,
)

UNKNOWN = "unknown"

_COMMENT_PREFIX_PATTERN = r"(?m)^[ \t]*+(?:[#*;%>]++|//++|/\*++|--++|<!--)"
# Split sentences at terminal punctuation followed by whitespace (except in "v. 2"), at a line-ending colon,
# at a blank line, and around a one-line tag such as "License: MIT". Other line breaks are treated as wrapping.
_TAG_LINE_PATTERN = r"(?im)^[ \t]*+(?:spdx-license-identifier|licen[sc]e):.++"
_SENTENCE_END_PATTERN = r"(?<!\b[vV])[.!?]\s++|:[ \t\r]*+\n|\n[ \t\r]*+\n"


def scan_licenses(
    docs_df: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Detect license grants and rights reservations in the full text of each document.

    Returns `doc_id`, `licenses` (sorted SPDX IDs), `terms` (their most restrictive category in `TERMS`,
    or null) and `sentence_ids` (the IDs of the document's legal sentences, in order). A legal sentence
    that matches none of `patterns` gets the ID `unknown`, and no rule can match across it.

    Rows are processed independently of their ID and are not deduplicated. Null or empty text
    yields no licenses and no sentences. An empty corpus yields no rows.
    """
    sentences_df = docs_df.select(
        "doc_id", sentence_ids(col("text"), patterns).alias("sentence_ids")
    )
    matched_df = sentences_df.withColumn(
        "rules", match_rules(col("sentence_ids"), rules)
    )
    licenses = array_sort(array_distinct("rules.license")).alias("licenses")
    terms = get(lit(list(TERMS)), array_max("rules.strictness")).alias("terms")
    return matched_df.select("doc_id", licenses, terms, "sentence_ids")


def sentence_ids(
    text: Column, patterns: Mapping[str, str] = SENTENCE_PATTERNS
) -> Column:
    """Return the IDs of the sentences in `text` that contain any of the `LEGAL_KEYWORDS`."""

    def classify(sentence: Column) -> Column:
        matches = (
            when(sentence.rlike(pattern), sentence_id)
            for sentence_id, pattern in patterns.items()
        )
        return coalesce(*matches, lit(UNKNOWN))

    cleaned = regexp_replace(
        regexp_replace(text, _COMMENT_PREFIX_PATTERN, ""), _TAG_LINE_PATTERN, "\n$0\n"
    )
    sentences = transform(
        split(cleaned, _SENTENCE_END_PATTERN),
        lambda sentence: regexp_replace(sentence, r"\s++", " "),
    )
    ids = transform(
        F.filter(sentences, _has_legal_keyword),
        lambda sentence: let(normalize_sentence(sentence), classify),
    )
    return when(_has_legal_keyword(text), ids).otherwise(array())


def normalize_sentence(sentence: Column) -> Column:
    """Normalize a sentence to single-spaced lowercase words and numbers, using the catalog's canonical spellings."""
    expanded = replace(lower(sentence), lit("©"), lit(" copyright "))
    normalized = regexp_replace(expanded, r"[^\p{L}\p{N}]++", " ")
    for pattern, replacement in SPELLING_REPLACEMENTS.items():
        normalized = regexp_replace(normalized, pattern, replacement)
    return trim(normalized)


def match_rules(ids: Column, rules: Sequence[LicenseRule] = RULES) -> Column:
    """Return the rules that match a sequence of sentence IDs, as structs including `license` and `strictness`."""
    rule_array = array(*map(_rule_to_struct, rules))

    def apply_rule(state: Column, rule: Column) -> Column:
        remaining = regexp_replace(state["rest"], rule["pattern"], lit("<>"))
        next_state = struct(
            remaining.alias("rest"), array_append(state["found"], rule).alias("found")
        )
        is_match = contains(state["rest"], rule["needs"]) & rlike(
            state["rest"], rule["pattern"]
        )
        return when(is_match, next_state).otherwise(state)

    no_matches = F.slice(rule_array, 1, 0)
    initial_state = struct(
        concat(lit("<"), array_join(ids, "><"), lit(">")).alias("rest"),
        no_matches.alias("found"),
    )
    return when(
        size(ids) > 0, aggregate(rule_array, initial_state, apply_rule)["found"]
    ).otherwise(no_matches)


def _rule_to_struct(rule: LicenseRule) -> Column:
    """Build a struct with a regex over `<id><id>...` and a required ID (`needs`), checked first to avoid compiling it."""
    tags = [
        (f"<{token.removesuffix('?')}>", token.endswith("?"))
        for token in rule.sentences.split()
    ]
    fields = {
        "license": rule.license,
        "strictness": TERMS.index(rule.terms),
        "pattern": "".join(
            f"(?:{re.escape(tag)})" + "?" * is_optional for tag, is_optional in tags
        ),
        "needs": [tag for tag, is_optional in tags if not is_optional][-1],
    }
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def _has_legal_keyword(text: Column) -> Column:
    return let(
        lower(text),
        lambda lowercased: reduce(
            or_, (lowercased.contains(keyword) for keyword in LEGAL_KEYWORDS)
        ),
    )
