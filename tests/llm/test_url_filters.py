"""Test token-indexed URL filtering against brute-force matching. All URLs are synthetic."""

import random
import re

from pyspark.sql.functions import lit

from cargomix.llm import queries, queries_sql
from cargomix.llm.url_filters import (
    ALLOW,
    BLOCK,
    index_rules,
    classify_urls,
    build_rule_table,
)
from cargomix.small_tables import create_small_df
from tests.tables import assert_tables_equal, run_sql, values


def pages(spark, urls):
    df = create_small_df(spark, enumerate(urls), "page_id long, url string")
    return df.withColumns(
        {name: lit(0) for name in ("address", "kind", "verdict", "token")}
    )


def test_longest_site_rule_takes_precedence_over_patterns(spark):
    cases = {
        "https://WWW.Example.ORG/en/17?x": (
            "www.example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        "https://example.org/EN/17": ("example.org", "/EN/17", "org/", ALLOW),
        "https://myexample.org/es/casino": (
            "myexample.org",
            "/es/casino",
            "org/",
            ALLOW,
        ),
        "https://example.org": ("example.org", "", None, ALLOW),
        "https://example.org:80/es/": ("example.org:80", "/es/", None, ALLOW),
        "x://É.net?to=http://a.com/de/": ("É.net", "", None, ALLOW),
        "http://a.net/b.com/de/#CASINO": ("a.net", "/b.com/de/", None, BLOCK),
        "http://a.net/casino-royale": ("a.net", "/casino-royale", None, ALLOW),
        "com/de/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
        f"http://{'a.' * 50_000}com/de/": (
            f"{'a.' * 50_000}com",
            "/de/",
            "com/de/",
            BLOCK,
        ),
    }
    patterns = {
        "^casino^": BLOCK,
        "royale|": ALLOW,
        "": BLOCK,
        None: BLOCK,
        "net": None,
    }
    rules_df = build_rule_table(spark, queries.SITE_RULES, patterns)
    classified_df = classify_urls(pages(spark, [*cases] * 2), rules_df.union(rules_df))
    actual = values(classified_df, "host", "path", "rule", "verdict", order=["page_id"])
    assert actual == [*cases.values()] * 2
    assert set(values(classified_df, "address", "kind", "token")) == {(0, 0, 0)}


def test_token_index_agrees_with_brute_force_matching(spark):
    rng = random.Random(1)

    def make_random_string(extra_parts: list[str], max_parts: int) -> str:
        return "".join(
            rng.choices(
                ["ab", "b", "Cd", "7", ".", "/", "-", *extra_parts],
                k=rng.randint(4, max_parts),
            )
        )

    def matches(pattern: str, address: str) -> bool:
        operator_regexes = {
            "*": ".*",
            "^": r"(?:\A|\Z|[^a-z0-9])",
            "|": r"\Z",
            "||": r"\A(?:[^/?#]*\.)?",
        }
        regex = "".join(
            operator_regexes.get(part, re.escape(part))
            for part in re.findall(r"\|\||.", pattern)
        )
        return bool(re.search(regex, address, re.IGNORECASE))

    patterns = {
        rng.choice(("", "||")) + make_random_string([*"*^^"], 7) + rng.choice(("", "|"))
        for _ in range(200)
    }
    addresses = [make_random_string(["?"], 14) for _ in range(400)]
    patterns = {
        pattern
        for pattern in patterns
        if sum(matches(pattern, url) for url in addresses) < 20
    }
    expected = [
        max(
            sorted(
                (pattern for pattern in patterns if matches(pattern, address)),
                reverse=True,
            ),
            key=len,
            default=None,
        )
        for address in addresses
    ]
    pages_df = pages(spark, [f"http://{address}" for address in addresses])
    classified_df = classify_urls(
        pages_df, build_rule_table(spark, {}, dict.fromkeys(patterns, BLOCK))
    )
    assert len(set(expected)) > 20
    assert values(classified_df, "pattern", order=["page_id"]) == expected


def test_indexes_rule_by_rarest_complete_token(spark):
    tokens_df = create_small_df(
        spark, zip(["example"] * 3 + ["org"] * 2 + ["en"]), "token string"
    )
    rules_df = build_rule_table(
        spark, {"example.org/en/1": BLOCK, "example.org": BLOCK}, {"ad*s": BLOCK}
    )
    assert values(index_rules(rules_df, tokens_df), "token", order=["rule"]) == [
        "",
        "org",
        "en",
    ]


def test_empty_tables(spark):
    empty_rules_df = build_rule_table(spark, {}, {})
    assert values(
        classify_urls(pages(spark, ["http://a.b/"]), empty_rules_df), "verdict"
    ) == [ALLOW]
    assert classify_urls(
        pages(spark, []), build_rule_table(spark, queries.SITE_RULES, {})
    ).isEmpty()


def test_url_verdicts_match_reference_sql(spark, data_dir):
    assert_tables_equal(
        queries.url_verdicts(spark, data_dir),
        run_sql(data_dir, queries_sql.URL_VERDICTS),
    )
