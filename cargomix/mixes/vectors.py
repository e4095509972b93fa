"""Product mix of each route, aggregated over its full history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargomix.columns import ACTUAL_WEIGHT, SERIES_KEY
from cargomix.functions.numbers import safe_divide
from cargomix.functions.windows import route_window


def compute_route_mixes(panel: DataFrame) -> DataFrame:
    """Return one row per route and product with a non-zero ``share`` of total route weight."""
    return (
        panel.groupBy(*SERIES_KEY)
        .agg(F.sum(ACTUAL_WEIGHT).alias("weight"))
        .select(
            *SERIES_KEY,
            safe_divide("weight", F.sum("weight").over(route_window())).alias("share")
        )
        .filter("share != 0")
    )
