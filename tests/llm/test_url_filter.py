import random
from collections import Counter

from lakeshift.llm.url_filter import apply_url_rules, create_rule_table
from tests.llm.building import (
    assert_clashing_columns_intact,
    collect_multiset,
    table,
    with_clashing_columns,
)

RULES_SCHEMA = "host string, path string, verdict string"


def reference_verdict(host: str, path: str, rules: list[tuple]) -> tuple:
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if (host == domain or host.endswith(f".{domain}"))
        and path.startswith(path_prefix)
    ]
    return (
        host,
        path,
        *(max(matching_rules)[:1:-1] if matching_rules else (None, "allow")),
    )


def test_matches_brute_force_when_prefixes_collide(either_spark):
    rng = random.Random(2)

    def random_host() -> str:
        return ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))

    def random_path() -> str:
        return "".join(rng.choices(["/", "/x", "/xy", "/é"], k=rng.randint(0, 3)))

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(200)
    ]
    url_parts = [(random_host(), random_path()) for _ in range(500)]
    pages = table(
        either_spark,
        [(f"http://{h.upper()}{p}?q=/x",) for h, p in url_parts],
        "url string",
    )
    result_df = apply_url_rules(
        pages, table(either_spark, rules, RULES_SCHEMA), prefix_bytes=1
    )
    assert collect_multiset(result_df.drop("url")) == Counter(
        reference_verdict(*parts, rules) for parts in url_parts
    )


def test_edge_case_urls_and_rules(spark):
    long_host = "a." * 20_000 + "net"
    expected = {
        None: ("", "", None),
        "": ("", "", None),
        "example.net/": ("", "", None),
        "http://example.net": ("example.net", "", None),
        "http://example.net:80/": ("example.net:80", "/", None),
        "http://planet/": ("planet", "/", None),
        "x://ÉX.NET/A?b://c#d": ("Éx.net", "/A", "net/"),
        "http://any.org#/x": ("any.org", "", "org"),
        f"http://{long_host}{'/b' * 20_000}": (long_host, "/b" * 20_000, "net/"),
    }
    rules = [("NET", "/", "block")] * 2 + [("org", None, "block"), (None, "/", "block")]
    rules += [("", "", "block"), ("example.net", "", None)]
    pages = table(
        spark, [(url, "mine") for url in expected] * 2, "url string, Rule string"
    )
    rows = apply_url_rules(
        with_clashing_columns(pages), table(spark, rules, RULES_SCHEMA)
    ).collect()
    actual = Counter((row.url, (row.host, row.path, row.rule)) for row in rows)
    assert actual == dict.fromkeys(expected.items(), 2)
    assert_clashing_columns_intact(rows)


def test_empty_rules_and_empty_pages(spark):
    pages = table(spark, [("http://a.net/",)], "url string")
    assert (
        apply_url_rules(pages, create_rule_table(spark, []), default="block")
        .first()
        .verdict
        == "block"
    )
    assert apply_url_rules(
        pages.limit(0), create_rule_table(spark, [("net", "/", "block")])
    ).isEmpty()
