"""URL filtering with wildcard rules, each indexed by its rarest literal token.

Each URL is tokenized and joined to the rule index on token, and only the resulting candidate rules
have their regexes evaluated. The cost per URL is therefore nearly independent of the number of rules.

A rule's `pattern` is a host followed by a path, such as `example.net/en/` or `casino^*/`. It matches
that host and its subdomains when the rule's path is a prefix of the URL's. `*` matches any text within
the host or within the path, and `^` matches a token boundary: any position that is not inside a run of
ASCII letters and digits. Host matching is ASCII case-insensitive; path matching is case-sensitive.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    struct,
    substring_index,
    translate,
    when,
    zeroifnull,
)

from sheetpanel.operators.groups import broadcast_if_small

# Keywords that flag a host as gambling, pill selling, pornography, spam or tracking.
BLOCKED_HOST_KEYWORDS = (
    "casino",
    "bets",
    "betting",
    "poker",
    "pills",
    "viagra",
    "adult",
    "porn",
    "xxx",
    "spam",
    "ads",
    "adserver",
)

# Added to every URL as the join key for rules that have no complete literal token.
_CATCH_ALL_TOKEN = ""

_TOKEN_PATTERN = "[a-z0-9]+"
_TOKEN_BOUNDARY_PATTERN = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, int]]
) -> DataFrame:
    """Create a rules DataFrame from (verdict, pattern, priority) tuples."""
    return spark.createDataFrame(
        list(rules), "verdict string, pattern string, priority int"
    )


def build_host_block_rules(priority: int = 0) -> list[tuple[str, str, int]]:
    """Build rules that block hosts containing any of `BLOCKED_HOST_KEYWORDS` as a complete token."""
    return [("block", f"*^{keyword}^*", priority) for keyword in BLOCKED_HOST_KEYWORDS]


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each `page_id` and `url` with its `host`, `path`, matched `pattern` and `priority`, and `verdict`.

    `rules` has columns `verdict`, `pattern` and `priority`, and may be of any size. Matching rules are
    ranked by highest priority, then longest pattern, then `block` over `allow`, then last pattern in
    code point order. If no rule matches, pattern and priority are null and the verdict is `default`.

    A URL that is null or lacks `://` has an empty host and path. Rows are deduplicated by id and URL,
    with a null id treated as a regular value. Rules with a null pattern or verdict are ignored, and
    a null priority ranks lowest. Empty `pages` input produces an empty result.
    """
    urls = pages.select("page_id", "url").withColumns(split_url(col("url")))
    host_and_path = concat("host", "path")
    distinct_tokens = array_distinct(
        regexp_extract_all(_ascii_lower(host_and_path), lit(_TOKEN_PATTERN), 0)
    )
    url_tokens = urls.withColumn(
        "token", explode(array_append(distinct_tokens, _CATCH_ALL_TOKEN))
    )
    candidates = url_tokens.join(
        broadcast_if_small(index_rules(rules, url_tokens)), "token", "left"
    )
    rank = struct("priority", length("pattern").alias("length"), "verdict", "pattern")
    best_match = F.max(when(rlike(host_and_path, col("regex")), rank)).alias("best")
    evaluated_urls = candidates.groupBy(*urls.columns).agg(best_match)
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    return evaluated_urls.select(
        *urls.columns, "best.pattern", "best.priority", verdict
    )


def split_url(url: Column) -> dict[str, Column]:
    """Parse a URL into `host` and `path` columns.

    The host runs from the first `://` up to `/`, `?` or `#`, with A-Z lowercased. The path runs from
    the end of the host up to `?` or `#`.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return {"host": _ascii_lower(host), "path": path}


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Add each rule's `regex` and its join key `token`, the complete token least frequent in `url_tokens`."""
    rules = rules.select("verdict", "pattern", "priority").dropna(
        subset=["verdict", "pattern"]
    )
    host = _ascii_lower(substring_index("pattern", "/", 1))
    path = regexp_extract("pattern", "(?s)/.*", 0)
    # Text adjacent to a `*` may match only part of a URL token, and every path has an implicit trailing `*`.
    normalized = concat(host, lit("/"), _ascii_lower(path), lit("*"))
    complete_tokens = regexp_extract_all(
        normalized, lit(f"(?<![a-z0-9*]){_TOKEN_PATTERN}(?![a-z0-9*])"), 0
    )
    rule_tokens = rules.withColumn("token", explode_outer(complete_tokens)).fillna(
        {"token": _CATCH_ALL_TOKEN}
    )
    matched_tokens = url_tokens.join(
        broadcast_if_small(rule_tokens.select("token").distinct()), "token", "left_semi"
    )
    rule_token_counts = rule_tokens.join(
        matched_tokens.groupBy("token").count(), "token", "left"
    )
    rarest_token = min_by("token", struct(zeroifnull("count"), "token")).alias("token")
    regex_parts = (
        lit(r"(?s)\A(?:[^/]*\.)?"),
        _pattern_to_regex(host, "[^/]*"),
        lit(r"(?=/|\z)"),
        _pattern_to_regex(path, ".*"),
    )
    return (
        rule_token_counts.groupBy(*rules.columns)
        .agg(rarest_token)
        .withColumn("regex", concat(*regex_parts))
    )


def _pattern_to_regex(pattern: Column, wildcard: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    return replace(
        replace(escaped, lit("^"), lit(_TOKEN_BOUNDARY_PATTERN)),
        lit("*"),
        lit(wildcard),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
