"""Test URL filters against a brute-force reference. All URLs are synthetic."""

import re
from itertools import product

from sheetpanel.llm import queries
from sheetpanel.llm.__main__ import main
from sheetpanel.llm.url_filters import index_rules, apply_url_rules, build_rule_table
from tests.compare import assert_same_rows, run_statement
from tests.llm.corpora import corpus
from tests.samples import make_df

PAGES_SCHEMA = "page_id bigint, url string"

HOSTS = [
    "net",
    ".net",
    "Example.NET",
    "www.example.net",
    "badexample.net",
    "example.net:80",
    "a@example.com",
    "İ.org",
    "xorg",
    "",
]
PATHS = [
    "",
    "/",
    "/en",
    "/en/1",
    "/EN/",
    "/de/?q=/fr/",
    "?/de/",
    "#/",
    "/fr/\n#x",
    "/x/net/",
    "/r=http://example.net/en/",
]
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "https://a.net/" + "long/" * 20_000,
]


def reference_site_rule_match(url: str | None) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(pattern), pattern, verdict)
        for verdict, pattern in queries.SITE_RULES
        for domain, slash, path_prefix in [pattern.partition("/")]
        if f".{host}".endswith(f".{domain}") and path.startswith(slash + path_prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def test_longest_matching_site_rule_takes_precedence(spark):
    pages = [
        *enumerate(f"https://{host}{path}" for host, path in product(HOSTS, PATHS)),
        *((None, url) for url in EDGE_CASE_URLS),
    ]
    rules = build_rule_table(
        spark,
        [(*rule, 1) for rule in queries.SITE_RULES] * 2
        + [("block", None, 9), (None, "net/", 9)],
    )
    verdicts_df = apply_url_rules(corpus(spark, pages * 2, PAGES_SCHEMA), rules).drop(
        "priority"
    )
    assert_same_rows(
        verdicts_df, [(*page, *reference_site_rule_match(page[1])) for page in pages]
    )


def test_wildcards_boundaries_priorities_and_ties(spark):
    rules = [
        ("block", "*^casino^*", 0),
        ("block", "*track*", 0),
        ("block", "Shop.example/*.exe", 0),
        ("allow", "shop.example/*.exe", 0),
        ("allow", "casino.example/c++/(", 0),
        ("allow", "edu", 1),
    ]
    expected = {
        "m.casino-win.example": "block",
        "occasinonal.example/casino/": "unknown",
        "soundtracks.example/": "block",
        "a.example/track": "unknown",
        "cdn.shop.example/a/b.exe?x": "block",
        "shop.example/bxexe": "unknown",
        "casino.example/c++/(1)": "allow",
        "casino.edu/": "allow",
        "casino.education/": "block",
    }
    pages = corpus(spark, [(1, f"http://{url}") for url in expected], PAGES_SCHEMA)
    verdicts_df = apply_url_rules(
        pages, build_rule_table(spark, rules), default="unknown"
    ).select("url", "verdict")
    assert_same_rows(
        verdicts_df, [(f"http://{url}", verdict) for url, verdict in expected.items()]
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens = make_df(
        spark, "token string", [("example",)] * 5 + [("net",)] * 3 + [("en",)] * 2
    )
    expected_tokens = {
        "example.net/en/": "en",
        "example.net/en": "net",
        "unseen.example/": "unseen",
        "*ample*/e": "",
    }
    index = index_rules(
        build_rule_table(spark, [("block", pattern, 0) for pattern in expected_tokens]),
        tokens,
    )
    assert_same_rows(index.select("pattern", "token"), expected_tokens.items())


def test_cli_verdicts_match_sql_without_broadcast(
    spark, sample_dir, as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr("sheetpanel.llm.__main__.build_session", lambda: spark)
    output_path = str(tmp_path / "verdicts")
    main(["url_verdicts", "--data", sample_dir, "--output", output_path])
    assert_same_rows(
        spark.read.parquet(output_path),
        run_statement(queries.duckdb_sql("url_verdicts"), sample_dir),
    )


def test_handles_empty_pages_or_rules(spark):
    assert (
        apply_url_rules(
            corpus(spark, [], PAGES_SCHEMA),
            build_rule_table(spark, [("block", "*", 0)]),
        ).collect()
        == []
    )
    assert (
        apply_url_rules(
            corpus(spark, [(1, "a://b")], PAGES_SCHEMA), build_rule_table(spark, [])
        )
        .first()
        .verdict
        == "allow"
    )
