"""Prediction intervals using split conformal prediction (Lei et al., 2018)."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit

from cargomix.operators.distributions import nth_smallest
from cargomix.operators.training_tables import filter_by_split
from cargomix.workspace import materialize_with_metrics

COVERAGE = 0.9


def add_intervals(
    scored: DataFrame, label: str, coverage: float = COVERAGE
) -> DataFrame:
    """Add ``lower_share`` and ``upper_share`` around ``pred_share``, and their ``test_coverage``.

    The half-width is a quantile of the absolute validation errors, so the model must not have been
    fitted on the validation split. A new row is covered with probability ``coverage`` if it is
    exchangeable with the validation rows. The bounds are null if there are too few validation rows
    for that guarantee. Test rows are used only to measure empirical coverage.
    """
    if not 0 < coverage < 1:
        raise ValueError(f"coverage must lie between 0 and 1, not {coverage!r}")
    validation_count = count_if(col("split") == "validation")
    materialized, metrics = materialize_with_metrics(
        scored, "scored", rows=validation_count
    )
    actual = col(label)
    predicted = col("pred_share")
    errors = filter_by_split(materialized, "validation").select(
        F.abs(actual - predicted).alias("error")
    )
    quantile_rank = math.ceil(Fraction(str(coverage)) * (metrics["rows"] + 1))
    half_width = lit(nth_smallest(errors, "error", quantile_rank)).cast("double")

    bounds = {
        "lower_share": predicted - half_width,
        "upper_share": predicted + half_width,
    }
    is_covered = actual.between(*bounds.values())
    (test_coverage,) = (
        filter_by_split(materialized, "test").agg(avg(is_covered.cast("int"))).first()
    )
    return materialized.withColumns(
        {**bounds, "test_coverage": lit(test_coverage).cast("double")}
    )
