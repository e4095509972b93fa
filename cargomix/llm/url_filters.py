"""Allow or block URLs using rule lists that may be too large to evaluate one rule at a time.

Each rule is indexed by one literal token that every matching URL must contain, choosing the token
that is rarest in the input URLs. URLs are joined to candidate rules on their tokens, and only those
rules' regexes are evaluated. Rules without such a token are candidates for all URLs.

There are two kinds of rule:

- A ``site`` rule such as ``example.org/en/`` matches that host and its subdomains when the path
  starts with the rule's path. The longest match takes precedence, and block rules win ties.
- A ``pattern`` rule matches anywhere after ``://``, ignoring ASCII case. ``*`` matches any text,
  and ``^`` matches the start, the end or any non-alphanumeric character. A leading ``||`` anchors
  the pattern to the start of a host label, and a trailing ``|`` anchors it to the end. Patterns
  apply only when no site rule matches, and allow patterns override all block patterns.
"""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    explode_outer,
    length,
    lit,
    max_by,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
    translate,
    when,
)

from cargomix.functions.numbers import coalesce_zero
from cargomix.operators.lookups import join_lookup, unique_column_name
from cargomix.small_tables import create_small_df
from cargomix.workspace import materialize

ALLOW, BLOCK = "allow", "block"
SITE, PATTERN = "site", "pattern"

# A small starter blocklist for adult, gambling, pharmacy spam, advertising and tracking pages.
DEFAULT_BLOCK_PATTERNS = (
    "||adult^",
    "^porn^",
    "^xxx^",
    "^casino^",
    "^poker^",
    "^bets^",
    "^betting^",
    "^cheap^pills^",
    "^viagra^",
    "||spam^",
    "||ads^",
    "||adserver^",
    "||tracker^",
    "/banner/*.gif|",
)

_WILDCARD_TOKEN = ""
_TOKEN_PATTERN = "[a-z0-9]++"
_SUBDOMAIN_PREFIX_PATTERN = r"\A(?:[^/?#]*\.)?"


def build_rule_table(
    spark: SparkSession, sites: Mapping[str, str], patterns: Mapping[str, str]
) -> DataFrame:
    """Build the ``rules`` table for ``classify_urls`` from rule-to-verdict mappings.

    Large rule lists should be read as tables instead.
    """
    rules_by_kind = {SITE: sites, PATTERN: patterns}
    rows = [
        (kind, *rule)
        for kind, verdicts in rules_by_kind.items()
        for rule in verdicts.items()
    ]
    return create_small_df(spark, rows, "kind string, rule string, verdict string")


def classify_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``host``, ``path`` and ``verdict`` of each page's ``url``.

    The site ``rule`` or ``pattern`` that determined the verdict is also added. Existing columns
    with these names are overwritten. URLs that match no rule are allowed, so an empty rule table
    allows everything. A null URL, or one without ``://``, has an empty host and path. ``rules`` has
    ``kind``, ``rule`` and ``verdict`` columns; it is deduplicated, and rows with an empty rule or an
    unknown kind or verdict are ignored. Among rules of equal precedence, the last in code point
    order is reported. Duplicate pages are preserved.
    """
    address_col = unique_column_name(pages, "address")
    kind_col = unique_column_name(pages, "kind")
    host, remainder = _split_url(col("url"))
    parsed_pages = pages.drop("rule", "pattern", "verdict").withColumns(
        {
            address_col: concat(host, remainder),
            "host": host,
            "path": regexp_extract(remainder, "^[^?#]*", 0),
        }
    )
    addresses = materialize(
        parsed_pages.select(col(address_col).alias("address")).distinct(), "addresses"
    )
    tokens = array_union(
        _tokenize(col("address"), _TOKEN_PATTERN), array(lit(_WILDCARD_TOKEN))
    )
    url_tokens = addresses.select("address", explode(tokens).alias("token"))
    decisions = (
        join_lookup(url_tokens, index_rules(rules, url_tokens), ["token"])
        .filter(regexp_like("address", "regex"))
        .groupBy("address")
        .agg(
            max_by(struct("kind", "rule", "verdict"), _rule_precedence()).alias(
                "decision"
            )
        )
        .select("address", "decision.*")
    )
    # Materialize the decisions so Spark can split skewed join partitions when many pages share a URL.
    decisions = materialize(
        decisions.toDF(address_col, kind_col, "rule", "verdict"), "url-decisions"
    )
    output_cols = {
        "rule": when(col(kind_col) == SITE, col("rule")),
        "verdict": coalesce("verdict", lit(ALLOW)),
        "pattern": when(col(kind_col) == PATTERN, col("rule")),
    }
    return (
        parsed_pages.join(decisions, address_col, "left")
        .withColumns(output_cols)
        .drop(address_col, kind_col)
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each valid rule with its ``regex`` and its least frequent ``token`` in ``url_tokens``."""
    rule = col("rule")
    is_site = col("kind") == SITE
    is_valid = (
        (rule != "")
        & col("kind").isin(SITE, PATTERN)
        & col("verdict").isin(ALLOW, BLOCK)
    )
    # A token is indexable only if the rule delimits it on both sides: "/en/1" also matches "/en/17".
    anchored_rule = when(
        is_site, concat(lit("|"), regexp_replace(rule, "^[^/]+$", "$0|"))
    )
    whole_tokens = _tokenize(
        anchored_rule.otherwise(rule), f"(?<=[^a-z0-9*]){_TOKEN_PATTERN}(?=[^*])"
    )
    rule_tokens = (
        rules.select("kind", "rule", "verdict")
        .filter(is_valid)
        .withColumn("token", explode_outer(whole_tokens))
        .fillna({"token": _WILDCARD_TOKEN})
    )
    matched_tokens = join_lookup(
        url_tokens, rule_tokens.select("token").distinct(), ["token"], "left_semi"
    )
    token_rank = struct(coalesce_zero("count"), -length("token"), "token")
    return (
        rule_tokens.join(matched_tokens.groupBy("token").count(), "token", "left")
        .groupBy("kind", "rule", "verdict")
        .agg(min_by("token", token_rank).alias("token"))
        .withColumn(
            "regex", when(is_site, _site_regex(rule)).otherwise(_pattern_regex(rule))
        )
    )


def _rule_precedence() -> Column:
    is_site = col("kind") == SITE
    is_allow = col("verdict") == ALLOW
    return struct(is_site, ~is_site & is_allow, length("rule"), ~is_allow, "rule")


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _tokenize(text: Column, pattern: str) -> Column:
    return regexp_extract_all(_lower_ascii(text), lit(pattern), 0)


def _split_url(url: Column) -> tuple[Column, Column]:
    url, url_pattern = coalesce(url, lit("")), "(?s)://([^/?#]*)(.*)"
    return _lower_ascii(regexp_extract(url, url_pattern, 1)), regexp_extract(
        url, url_pattern, 2
    )


def _site_regex(rule: Column) -> Column:
    host, path = _split_url(concat(lit("://"), rule))
    host, path = (regexp_replace(part, r"\p{Punct}", r"\\$0") for part in (host, path))
    return concat(lit(_SUBDOMAIN_PREFIX_PATTERN), host, lit("(?![^/?#])"), path)


def _pattern_regex(rule: Column) -> Column:
    unanchored = regexp_replace(rule, r"^\|\||\|$", "")
    body = regexp_replace(unanchored, r"[\p{Punct}&&[^*^]]", r"\\$0")
    body = regexp_replace(
        regexp_replace(body, r"\*+", ".*"), r"\^", r"(?:\\A|\\z|[^a-z0-9])"
    )
    prefix = when(rule.startswith("||"), _SUBDOMAIN_PREFIX_PATTERN)
    suffix = when(rule.endswith("|"), r"\z")
    return concat_ws("", lit("(?is)"), prefix, body, suffix)
