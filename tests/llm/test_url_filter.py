"""Tests that the sweep-based URL filter agrees with brute-force matching of URLs to rules."""

import random

from pyspark.sql.functions import lit

from pacehouse.llm.queries import URL_RULES, url_verdicts
from pacehouse.llm.url_filter import apply_url_rules
from tests.llm.samples import table
from tests.support.compare import assert_same_rows, run_specification, values
from tests.support.settings import settings

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 17,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def judged(spark, urls, rules=URL_RULES, **options):
    pages = table(spark, enumerate(urls), "page_id bigint, url string")
    return apply_url_rules(pages, rule_table(spark, rules), **options)


def rule_table(spark, rules):
    return table(spark, rules, "host string, path string, verdict string")


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://M.Example.NET/en/A?x=/": (
            "m.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/1#top": ("example.net", "/EN/1", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?to=http://a.net/": ("example.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "ftp://É.org/fr/\n1": ("É.org", "/fr/\n1", "org/fr/", "allow"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert {row.url: row[2:] for row in judged(spark, expected).collect()} == expected


def test_nested_rules_across_many_partitions(spark):
    rng = random.Random(1)

    def make_url_parts(max_labels: int, max_chars: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, max_labels))
        )
        return host, "/" + "".join(rng.choices("xé/", k=rng.randint(0, max_chars)))

    rules = [
        (*make_url_parts(3, 4), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    url_parts = [make_url_parts(4, 6) for _ in range(1500)] + [
        ("a.a", make_url_parts(1, 8)[1]) for _ in range(700)
    ]

    def find_longest_match(host: str, path: str) -> tuple:
        matches = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return max(matches)[2:] if matches else (None, "block")

    urls = [f"x://{host}{path}" for host, path in url_parts]
    with settings(spark, MANY_PARTITIONS_CONF):
        actual = values(
            judged(spark, urls, rules, default="block"), "page_id", "rule", "verdict"
        )
    assert actual == [
        (i, *find_longest_match(*parts)) for i, parts in enumerate(url_parts)
    ]


def test_handles_edge_case_rules_and_pages(spark):
    rules = [
        (None, "/", "block"),
        ("", "/", "block"),
        ("a", "/", None),
        ("B", None, "block"),
    ]
    rows = [
        (None, "x://a/"),
        (1, "x://b"),
        (1, "x://b"),
        (2, "x://c.b/" + "long/" * 50_000),
    ]
    pages = table(spark, rows, "page_id bigint, url string")
    pages = pages.withColumns(
        {name: lit(0) for name in ("host", "verdict", "key", "page")}
    )
    result = apply_url_rules(pages, rule_table(spark, rules))
    assert result.columns == [
        "page_id",
        "url",
        "key",
        "page",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    assert values(result, "page_id", "rule") == [
        (None, None),
        (1, "b"),
        (1, "b"),
        (2, "b"),
    ]


def test_empty_tables(spark):
    assert judged(spark, []).isEmpty()
    assert values(judged(spark, ["x://a.net/"], []), "rule", "verdict") == [
        (None, "allow")
    ]


def test_query_matches_sql_specification(spark, data_dir):
    source = data_dir / "sf0.01"
    assert_same_rows(
        url_verdicts(spark, source), run_specification(source, "url_verdicts")
    )
