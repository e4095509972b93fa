"""DuckDB reference SQL for the only exact result in ``cargomix.plans.estimates``."""

from cargomix.plans.inputs_sql import ROUTE, cleaned

APPROX_HEAVY_ROUTES = f"""
SELECT product, {ROUTE}, CAST(sum(count(*)) OVER (PARTITION BY product) AS BIGINT) AS product_rows,
    count(*) AS estimated_rows
FROM ({cleaned()}) GROUP BY product, {ROUTE} QUALIFY 100 * estimated_rows >= product_rows"""
