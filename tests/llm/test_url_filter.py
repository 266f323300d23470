"""Test trie-based and join-based URL classification against a brute-force reference."""

from __future__ import annotations

import random

import pytest

from tallystar.llm.__main__ import main
from tallystar.llm.queries import URL_RULES
from tallystar.llm.url_filter import MAX_TRIE_BYTES, classify_urls
from tests.compare import sort_rows, physical_plan, rows

PAGE_SCHEMA = "page_id long, url string, host string, rule string, best string"
RULE_SCHEMA = "verdict string, host string, path string"

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
EXPECTED_VERDICTS = {
    "https://WWW.Example.com/en/A?x=/#y": (
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        "allow",
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://awww.example.com/en/1": (
        "awww.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com?to=/en/": ("example.com", "", None, "allow"),
    "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
    "x?://É.NET/fr/\n/http://b.com/": (
        "É.net",
        "/fr/\n/http://b.com/",
        "net/fr/",
        "block",
    ),
    "http://net/es/"
    + "x/" * 50_000: ("net", "/es/" + "x/" * 50_000, "net/es/", "block"),
    "file:///es/": ("", "/es/", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}

parametrize_trie_and_join = pytest.mark.parametrize("trie_bytes", [MAX_TRIE_BYTES, -1])


@pytest.fixture
def pages(frame):
    return lambda page_rows: frame(
        PAGE_SCHEMA, [(page_id, url, "x", "x", "x") for page_id, url in page_rows]
    )


@parametrize_trie_and_join
def test_edge_case_urls_match_longest_rule(frame, pages, trie_bytes):
    page_rows = [*enumerate(EXPECTED_VERDICTS), (None, ""), (None, "")]
    classified_df = classify_urls(
        pages(page_rows), frame(RULE_SCHEMA, URL_RULES), max_trie_bytes=trie_bytes
    )
    assert rows(classified_df) == sort_rows(
        (page_id, *EXPECTED_VERDICTS[url]) for page_id, url in page_rows
    )
    assert ("Exchange" in physical_plan(classified_df)) == (trie_bytes < 0)


@parametrize_trie_and_join
def test_random_rules_with_ties_match_brute_force(frame, pages, trie_bytes):
    rng = random.Random(0)

    def generate_host_and_path(depth: int) -> tuple[str, str]:
        path = "".join(rng.choices("/ab", k=rng.randrange(2 * depth)))
        return ".".join(
            rng.choices(["a", "b", "ab"], k=rng.randint(1, depth))
        ), rng.choice(["", f"/{path}"])

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(60)
    ]
    url_parts = [generate_host_and_path(4) for _ in range(500)]

    def classify_brute_force(host: str, path: str) -> tuple:
        matches = [
            (len(rule_host + prefix), len(rule_host), verdict, rule_host + prefix)
            for verdict, rule_host, prefix in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
        ]
        return max(matches, default=(0, 0, "block", None))[2:]

    pages_df = pages(enumerate(f"http://{host}{path}" for host, path in url_parts))
    classified_df = classify_urls(
        pages_df, frame(RULE_SCHEMA, rules), "block", trie_bytes
    )
    assert rows(classified_df, "page_id", "verdict", "rule") == [
        (i, *classify_brute_force(*parts)) for i, parts in enumerate(url_parts)
    ]


@parametrize_trie_and_join
def test_handles_empty_inputs_and_edge_case_rules(frame, pages, trie_bytes):
    def collect_verdicts(page_rows: list, rules: list) -> list[tuple]:
        return rows(
            classify_urls(
                pages(page_rows), frame(RULE_SCHEMA, rules), max_trie_bytes=trie_bytes
            ),
            "rule",
            "verdict",
        )

    assert collect_verdicts([], URL_RULES) == []
    assert collect_verdicts([(1, "http://a.org")], []) == [(None, "allow")]
    deep_path = "/x" * 3000
    assert collect_verdicts(
        [(1, f"http://a.org{deep_path}y")], [("block", "org", deep_path)]
    ) == [(f"org{deep_path}", "block")]
    incomplete_rules = [
        ("block", "A.org", None),
        ("block", None, ""),
        ("block", "", ""),
    ]
    assert collect_verdicts([(1, "http://a.org"), (2, None)], incomplete_rules) == [
        (None, "allow"),
        ("a.org", "block"),
    ]
    with pytest.raises(ValueError, match="allow or block"):
        collect_verdicts([], [(None, "a.org", "/")])


def test_cli_writes_verdict_for_every_page(spark, sample_folder, tmp_path):
    main(["urls", sample_folder, str(tmp_path / "verdicts")])
    verdicts_df, pages_df = (
        spark.read.parquet(path)
        for path in (f"{tmp_path}/verdicts", f"{sample_folder}/pages.parquet")
    )
    assert rows(verdicts_df, "page_id") == rows(pages_df, "page_id")
