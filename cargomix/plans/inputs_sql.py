"""DuckDB SQL for the tables that most queries build on. Each function wraps a source query."""

from cargomix.columns import FEATURE_PANEL_COLUMNS, MARKET_COLUMNS, MODEL_FEATURES

ROUTE = "origin_city, destination_city"
MARKET = f"{ROUTE}, date"
KEY = f"product, {MARKET}"
MARKET_COLUMN_LIST = ", ".join(MARKET_COLUMNS)
FEATURE_LIST = ", ".join(MODEL_FEATURES)

HISTORY = "SELECT * FROM shipments"
WITH_NEXT_DELIVERY = "SELECT * FROM shipments UNION ALL SELECT * FROM next_shipments"

IS_VALID = """product IS NOT NULL AND date IS NOT NULL
    AND length(origin_city) <= 3 AND length(destination_city) <= 3"""
MONTH = "CAST(date_trunc('month', date) AS DATE)"
CLEAN_ACTUAL_WEIGHT = (
    "if(isnan(benchmark_actual_weight), NULL, benchmark_actual_weight)"
)
CLEAN_CHARGEABLE_WEIGHT = (
    "if(isnan(benchmark_chargeable_weight), NULL, benchmark_chargeable_weight)"
)

NUMERIC_COLUMNS = [
    name for name in FEATURE_PANEL_COLUMNS[4:] if name != "product_trend"
]
LOG_SCALED_COLUMNS = (
    "benchmark_revenue total_revenue ma3_revenue lag1_revenue weighted_revenue".split()
)
PERCENT_COLUMNS = (
    """weight_share weight_share_ma3 share_revenue ma3_share_wt ma3_share_rev
    lag1_share market_concentration top3_concentration is_market_leader product_avg_share
    similar_routes_performance""".split()
)


def split_of(date_expr: str) -> str:
    return f"""CASE WHEN {date_expr} <= DATE '2024-11-30' THEN 'train'
        WHEN {date_expr} <= DATE '2024-12-31' THEN 'validation' ELSE 'test' END"""


def month_after(date_expr: str, months: int = 1) -> str:
    return f"CAST({date_expr} + INTERVAL {months} MONTH AS DATE)"


def cleaned(source: str = HISTORY) -> str:
    return f"""
    SELECT * REPLACE ({MONTH} AS date, {CLEAN_ACTUAL_WEIGHT} AS benchmark_actual_weight,
        {CLEAN_CHARGEABLE_WEIGHT} AS benchmark_chargeable_weight)
    FROM ({source}) WHERE {IS_VALID}"""


def rollup(source: str = HISTORY) -> str:
    """Build the monthly totals query, including revenue as a decimal in ``exact_revenue``."""
    return f"""
    SELECT {KEY},
        coalesce(sum(benchmark_actual_weight), 0) AS benchmark_actual_weight,
        coalesce(sum(benchmark_chargeable_weight), 0) AS benchmark_chargeable_weight,
        CAST(coalesce(sum(amount), 0) AS DOUBLE) AS benchmark_revenue,
        count(*) AS shipment_rows,
        coalesce(sum(amount), 0) AS exact_revenue
    FROM (SELECT *, CAST(benchmark_revenue AS DECIMAL(24, 6)) AS amount FROM ({cleaned(source)}))
    GROUP BY {KEY}"""


def shares(source: str = HISTORY, market_size: int = 25000) -> str:
    return f"""
    WITH sums AS ({rollup(source)}),
    markets AS (
        SELECT {MARKET}, sum(benchmark_actual_weight) AS total_weight,
            CAST(sum(exact_revenue) AS DOUBLE) AS total_revenue
        FROM sums GROUP BY {MARKET})
    SELECT sums.*, total_weight, total_revenue,
        benchmark_actual_weight / total_weight AS weight_share,
        if(total_revenue = 0, 0, benchmark_revenue / total_revenue) AS share_revenue
    FROM sums JOIN markets USING ({MARKET}) WHERE total_weight > {market_size}"""


def with_trends(
    panel: str, threshold: str = "2e-2", partition_by: str = f"product, {ROUTE}"
) -> str:
    return f"""
    WITH lagged AS (
        SELECT *, row_number() OVER series AS row_no,
            greatest(lag(weight_share, 3, 0) OVER series, 0) AS third,
            greatest(lag(weight_share, 2, 0) OVER series, 0) AS second,
            greatest(lag(weight_share, 1, 0) OVER series, 0) AS first
        FROM ({panel}) WINDOW series AS (PARTITION BY {partition_by} ORDER BY date)),
    counted AS (
        SELECT *, CAST(sign(third) + sign(second) + sign(first) AS BIGINT) AS active FROM lagged),
    averaged AS (
        SELECT *, (third + second + first) / nullif(active, 0) AS weight_share_ma3 FROM counted)
    SELECT * EXCLUDE (row_no, third, second, first, active),
        CASE WHEN active = 0 THEN if(weight_share > 0, 'new', 'not_present')
            WHEN weight_share = 0 THEN 'disappeared'
            WHEN abs(weight_share - weight_share_ma3) <= {threshold} THEN 'stable'
            WHEN weight_share > weight_share_ma3 THEN 'growth'
            ELSE 'decline' END AS product_trend,
        if(row_no > 2, active, NULL) AS active_count_ma3
    FROM averaged"""


def trends(source: str = HISTORY, market_size: int = 25000) -> str:
    return f"""
    SELECT {MARKET_COLUMN_LIST}, total_weight, weight_share, weight_share_ma3, product_trend,
        active_count_ma3
    FROM ({with_trends(shares(source, market_size))})"""


def features(source: str = HISTORY, market_size: int = 25000) -> str:
    return f"""
    WITH classified AS ({with_trends(shares(source, market_size))}),
    by_market AS (
        SELECT {MARKET}, sum(weight_share ** 2) AS market_concentration,
            list_sum(max(weight_share, 3)) AS top3_concentration,
            max(weight_share) AS top_share,
            sum(benchmark_actual_weight) AS route_total_volume,
            count(*) FILTER (weight_share > 1e-2) AS route_diversity
        FROM classified GROUP BY {MARKET}),
    by_route AS (
        SELECT {ROUTE}, (max(date) - min(date)) / 30 AS route_maturity
        FROM classified GROUP BY {ROUTE}),
    by_month AS (
        SELECT date, quantile_cont(total_weight, [0.25, 0.5, 0.75]) AS edges
        FROM classified GROUP BY date),
    local_features AS (
        SELECT * REPLACE (coalesce(weight_share_ma3, 0) AS weight_share_ma3,
                coalesce(active_count_ma3, 0) AS active_count_ma3),
            CAST(month(date) AS INTEGER) AS month,
            CAST(quarter(date) AS INTEGER) AS quarter,
            CAST(12 * (year(date) - min(year(date)) OVER ()) + month(date) AS INTEGER) AS t,
            avg(weight_share) OVER recent AS ma3_share_wt,
            avg(share_revenue) OVER recent AS ma3_share_rev,
            avg(benchmark_revenue) OVER recent AS ma3_revenue,
            lag(benchmark_actual_weight, 1, 0) OVER recent AS lag1_actual_wt,
            lag(benchmark_chargeable_weight, 1, 0) OVER recent AS lag1_chargeable_wt,
            lag(benchmark_revenue, 1, 0) OVER recent AS lag1_revenue,
            lag(weight_share, 1, 0) OVER recent AS lag1_share,
            weight_share * benchmark_revenue AS weighted_revenue,
            if(benchmark_actual_weight > 0, benchmark_revenue / benchmark_actual_weight, 0)
                AS revenue_per_kg,
            if(benchmark_chargeable_weight > 0, benchmark_revenue / benchmark_chargeable_weight, 0)
                AS revenue_per_chargeable_kg,
            if(benchmark_actual_weight > 0,
                benchmark_chargeable_weight / benchmark_actual_weight, 0) AS chargeability_ratio,
            CAST(dense_rank() OVER (PARTITION BY {MARKET} ORDER BY weight_share DESC) AS INTEGER)
                AS product_rank,
            CAST(weight_share = top_share AS INTEGER) AS is_market_leader,
            coalesce(total_weight / lag(total_weight, 6) OVER route - 1, 0) AS route_growth_trend,
            avg(weight_share) OVER (PARTITION BY product, date) AS product_avg_share,
            CASE WHEN total_weight <= edges[1] THEN 1 WHEN total_weight <= edges[2] THEN 2
                WHEN total_weight <= edges[3] THEN 3 ELSE 4 END AS route_size_quartile
        FROM classified JOIN by_market USING ({MARKET}) JOIN by_route USING ({ROUTE})
            JOIN by_month USING (date)
        WINDOW recent AS (PARTITION BY product, {ROUTE} ORDER BY date ROWS 2 PRECEDING),
            route AS (PARTITION BY {ROUTE} ORDER BY date, product))
    SELECT {", ".join(FEATURE_PANEL_COLUMNS[:-2])},
        avg(weight_share) OVER peers AS similar_routes_performance,
        weight_share - avg(weight_share) OVER peers AS share_vs_peers
    FROM local_features WINDOW peers AS (PARTITION BY product, date, route_size_quartile)"""


def latest(panel: str) -> str:
    return f"SELECT * FROM ({panel}) QUALIFY date = max(date) OVER ()"


def future(panel: str, target: str = "DATE '2025-02-01'") -> str:
    return f"""
    SELECT * EXCLUDE (target, first_year) REPLACE (
        target AS date,
        CAST(month(target) AS INTEGER) AS month,
        CAST(quarter(target) AS INTEGER) AS quarter,
        CAST(12 * (year(target) - first_year) + month(target) AS INTEGER) AS t)
    FROM (
        SELECT *, {target} AS target, min(year(date)) OVER () AS first_year FROM ({panel})
        QUALIFY date = max(date) OVER ())"""


def range_scaled(expr: str, fit_filter: str = "true") -> str:
    low, high = (
        f"{agg_func}({expr}) FILTER ({fit_filter}) OVER ()"
        for agg_func in ("min", "max")
    )
    return (
        f"100 * CAST({expr} - {low} AS DOUBLE) / if({high} = {low}, 1, {high} - {low})"
    )


def domain_scaled(fit_filter: str = "true") -> str:
    def scale_column(name: str) -> str:
        if name in PERCENT_COLUMNS:
            return f"100 * CAST({name} AS DOUBLE) AS {name}"
        expr = f"ln(1 + greatest({name}, 0))" if name in LOG_SCALED_COLUMNS else name
        return f"{range_scaled(expr, fit_filter)} AS {name}"

    return f"SELECT * REPLACE ({', '.join(map(scale_column, NUMERIC_COLUMNS))}) FROM ({features()})"


def with_next_month(panel: str) -> str:
    """Add next month's total, share and trend, keeping rows whose route has data that month."""
    return f"""
    WITH months AS ({panel}),
    route_months AS (SELECT DISTINCT {MARKET}, total_weight FROM months)
    SELECT this.*, route.date AS label_date, route.total_weight AS next_total,
        later.weight_share AS next_weight_share, later.product_trend AS next_trend
    FROM months this
    JOIN route_months route ON route.origin_city = this.origin_city
        AND route.destination_city = this.destination_city
        AND route.date = {month_after("this.date")}
    LEFT JOIN months later ON later.origin_city = this.origin_city
        AND later.destination_city = this.destination_city
        AND later.product = this.product AND later.date = route.date"""
