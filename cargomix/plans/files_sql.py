"""DuckDB reference SQL for the queries in ``cargomix.plans.files``."""

from cargomix.columns import MARKET_COLUMNS, MEASURES
from cargomix.functions.delimited import NULL_SPELLINGS
from cargomix.plans.inputs_sql import ROUTE, MARKET_COLUMN_LIST, trends

_SPLIT_LINES = r"""
SELECT *, [
    if(field[1] = '"', replace(field[2:-3], '""', '"'), field[:-2])
    FOR field IN regexp_extract_all(line_text || chr(9), '("([^"]|"")*"|[^\t]*)\t')] AS fields
FROM market_lines"""

_HEADERS = f"""
SELECT file_id, fields AS names, len(list_intersect(fields, {list(MARKET_COLUMNS)})) AS known
FROM ({_SPLIT_LINES}) WHERE line_no = 1"""


def _field(name: str) -> str:
    field_expr = f"fields[list_position(names, '{name}')]"
    return f"if({field_expr} IN {NULL_SPELLINGS}, NULL, {field_expr}) AS {name}"


def _is_invalid_number(name: str) -> str:
    return rf"NOT regexp_full_match({name}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"


_DAY = r"""
CASE WHEN regexp_full_match(date, '\d{4}-\d\d(-\d\d( \d\d:\d\d:\d\d)?)?')
    THEN CAST(try_strptime(date, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m']) AS DATE) END"""

_DATA_LINES = f"""
WITH texts AS (
    SELECT file_id, line_text, known, len(fields) > len(names) AS has_surplus,
        {", ".join(map(_field, MARKET_COLUMNS))}
    FROM ({_SPLIT_LINES}) JOIN ({_HEADERS}) USING (file_id)
    WHERE line_no > 1 AND line_text <> '')
SELECT file_id, line_text,
    CASE WHEN known < 7 THEN 'missing_column' WHEN has_surplus THEN 'surplus_fields'
        WHEN date IS NOT NULL AND {_DAY} IS NULL THEN 'bad_date'
        WHEN {" OR ".join(map(_is_invalid_number, MEASURES))} THEN 'bad_number' END AS reason,
    product, {ROUTE}, {_DAY} AS date,
    {", ".join(f"TRY_CAST({name} AS DOUBLE) AS {name}" for name in MEASURES)}
FROM texts"""

READ_MARKET_FILES = (
    f"SELECT file_id, {MARKET_COLUMN_LIST} FROM ({_DATA_LINES}) WHERE reason IS NULL"
)

QUARANTINE_MARKET_LINES = f"""
SELECT file_id, line_text, reason FROM ({_DATA_LINES}) WHERE reason IS NOT NULL"""

VALIDATE_MARKET_FILES = f"""
WITH counts AS (
    SELECT file_id, CAST(7 - known AS INTEGER) AS missing_columns,
        CAST(len(names) - known AS INTEGER) AS extra_columns,
        count(line_text) AS data_lines, count(reason) AS malformed_lines,
        count(line_text) FILTER (reason IS NULL AND (product IS NULL OR origin_city IS NULL
            OR destination_city IS NULL OR date IS NULL)) AS incomplete_rows,
        min(date) FILTER (reason IS NULL) AS first_date,
        max(date) FILTER (reason IS NULL) AS last_date
    FROM ({_HEADERS}) LEFT JOIN ({_DATA_LINES}) USING (file_id) GROUP BY ALL)
SELECT *, CASE WHEN missing_columns > 0 THEN 'missing_column' WHEN data_lines = 0 THEN 'empty'
    WHEN malformed_lines > 0 THEN 'malformed' ELSE 'ok' END AS status
FROM counts"""

SHARE_TRENDS_FROM_FILES = f"""
SELECT * REPLACE (strftime(date, '%Y-%m') AS date) FROM ({trends(READ_MARKET_FILES)})"""
