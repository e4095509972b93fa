"""DuckDB reference queries for ``cargomix.plans.updates``, using a full recomputation."""

from cargomix.plans.inputs_sql import (
    KEY,
    MARKET_COLUMN_LIST,
    WITH_NEXT_DELIVERY,
    rollup,
    shares,
    trends,
)

MERGE_NEXT_DELIVERY = f"""
SELECT merged.* EXCLUDE (exact_revenue),
    CASE WHEN earlier.shipment_rows IS NULL THEN 'inserted'
        WHEN earlier.shipment_rows < merged.shipment_rows THEN 'updated'
        ELSE 'unchanged' END AS change
FROM ({rollup(WITH_NEXT_DELIVERY)}) merged LEFT JOIN ({rollup()}) earlier USING ({KEY})"""

REFRESH_SHARE_TRENDS = f"""
SELECT {KEY},
    CASE WHEN earlier.total_weight IS NULL THEN 'inserted'
        WHEN later.total_weight IS NULL THEN 'deleted' ELSE 'updated' END AS change,
    earlier.weight_share AS old_share, later.weight_share AS new_share,
    earlier.product_trend AS old_trend, later.product_trend AS new_trend
FROM ({trends()}) earlier FULL JOIN ({trends(WITH_NEXT_DELIVERY)}) later USING ({KEY})
WHERE earlier.benchmark_actual_weight IS DISTINCT FROM later.benchmark_actual_weight
    OR earlier.total_weight <> later.total_weight OR earlier.product_trend <> later.product_trend"""

_REPLACEMENTS = f"""
SELECT {MARKET_COLUMN_LIST} FROM shipment_revisions
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY revised_at DESC, revision_id DESC) = 1
    AND NOT is_cancelled"""

_REVISED = f"""
SELECT {MARKET_COLUMN_LIST} FROM shipments ANTI JOIN shipment_revisions USING (shipment_id)
UNION ALL ({_REPLACEMENTS})"""

APPLY_SHIPMENT_REVISIONS = f"""
SELECT {KEY}, revised.benchmark_actual_weight, revised.total_weight, revised.weight_share,
    coalesce(replacements.shipment_rows, 0) AS revised_rows, earlier.weight_share AS previous_share
FROM ({shares(_REVISED)}) revised
LEFT JOIN ({rollup(_REPLACEMENTS)}) replacements USING ({KEY})
LEFT JOIN ({shares()}) earlier USING ({KEY})"""
