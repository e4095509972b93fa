"""Brute-force DuckDB SQL reference implementations for queries in ``cargomix.llm.queries``."""

_SHINGLES_SQL = r"""list_distinct(list_transform(range(1, len(words) - 3),
    lambda place: array_to_string(words[place : place + 4], ' ')))"""
_WORDS_SQL = r"regexp_extract_all(lower(text), '[\pL\pN\pM]+') AS words"

BENCHMARK_LEAKS = f"""
WITH items AS (
    SELECT item_id, {_SHINGLES_SQL} AS shingles FROM (SELECT DISTINCT item_id, {_WORDS_SQL} FROM benchmark))
SELECT doc_id, item_id, count(*) / size AS containment
FROM (SELECT doc_id, unnest({_SHINGLES_SQL}) AS shingle FROM (SELECT doc_id, {_WORDS_SQL} FROM documents))
JOIN (SELECT item_id, len(shingles) AS size, unnest(shingles) AS shingle FROM items) USING (shingle)
GROUP BY doc_id, item_id, size HAVING containment >= 0.5"""

URL_VERDICTS = r"""
WITH sites(site, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'),
        ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
patterns AS (
    SELECT '||' || word || '^' AS pattern, '^([^/?#]*\.)?' || word || '([^a-z0-9]|$)' AS regex
    FROM unnest(['adult', 'spam', 'ads', 'adserver', 'tracker']) words(word)
    UNION ALL
    SELECT '^' || word || '^', '(^|[^a-z0-9])' || replace(word, '^', '[^a-z0-9]') || '([^a-z0-9]|$)'
    FROM unnest(['porn', 'xxx', 'casino', 'poker', 'bets', 'betting', 'cheap^pills', 'viagra'])
        words(word)
    UNION ALL
    SELECT '/banner/*.gif|', '/banner/.*\.gif$'),
parts AS (
    SELECT page_id, address,
        translate(regexp_extract(address, '^[^/?#]*'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(address, '^[^/?#]*([^?#]*)', 1) AS path
    FROM (
        SELECT page_id, regexp_extract(coalesce(url, ''), '(?s)://(.*)', 1) AS address
        FROM pages)),
ruled AS (
    SELECT page_id, host, path, arg_max(site || prefix, length(site || prefix)) AS rule,
        arg_max(verdict, length(site || prefix)) AS verdict,
        arg_max(pattern, (length(pattern), pattern)) AS pattern
    FROM parts
    LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    LEFT JOIN patterns ON regexp_matches(address, regex, 'is')
    GROUP BY ALL)
SELECT * REPLACE (coalesce(verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict,
    if(rule IS NULL, pattern, NULL) AS pattern)
FROM ruled"""
