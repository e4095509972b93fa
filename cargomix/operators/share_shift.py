"""Shift-share decomposition of month-over-month changes in each product's network share."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array, col, inline, lit, struct, when

from cargomix.columns import ACTUAL_WEIGHT, WEIGHT_SHARE_COLUMNS
from cargomix.functions.months import month_number
from cargomix.functions.numbers import coalesce_zero, zero_below
from cargomix.functions.windows import route_value_at
from cargomix.operators.lookups import join_by_month
from cargomix.workspace import materialize


def decompose_shifts(panel: DataFrame) -> DataFrame:
    """Decompose each product's network share change between consecutive months into four effects.

    Returns both months' shares and the effects, which sum to the change. ``within_effect`` comes
    from share changes on routes present in both months, ``mix_effect`` from changes in those
    routes' weights, and ``entry_effect`` and ``exit_effect`` from routes entering or leaving the
    panel. All are linear in the shares, so each row contributes independently to two comparisons
    and no self-join is needed.
    """
    shares = materialize(panel.select(*WEIGHT_SHARE_COLUMNS), "shares")
    # An unpartitioned window is safe here because there is only one row per month.
    month_window = Window.orderBy(month_number())
    network_totals = shares.groupBy("date").agg(F.sum(ACTUAL_WEIGHT).alias("network"))
    adjacent_totals = array(
        *(
            F.max("network").over(month_window.rangeBetween(offset, offset))
            for offset in (-1, 0, 1)
        )
    )
    with_totals = join_by_month(
        shares, network_totals.select("date", adjacent_totals.alias("networks"))
    )

    def route_weight_at(month_offset: int) -> Column:
        return (
            route_value_at("total_weight", month_offset)
            / col("networks")[1 + month_offset]
        )

    def build_comparison(month_offset: int) -> Column:
        return struct(
            add_months("date", max(month_offset, 0)).alias("date"),
            lit(month_offset < 0).alias("is_later"),
            col("networks")[1 + month_offset].isNotNull().alias("has_other"),
            col(f"weight_{1 + month_offset}").alias("other"),
        )

    with_weights = with_totals.withColumns(
        {f"weight_{1 + offset}": route_weight_at(offset) for offset in (-1, 0, 1)}
    )
    comparisons = inline(array(build_comparison(-1), build_comparison(1)))
    contributions = with_weights.select(
        "product", "weight_share", "weight_1", comparisons
    ).filter("has_other")

    weight = col("weight_1")
    other_weight = col("other")
    is_later = col("is_later")
    sign = when(is_later, 1).otherwise(-1)
    factors = {
        "previous_share": when(~is_later, weight),
        "network_share": when(is_later, weight),
        "within_effect": sign * (weight + other_weight) / 2,
        "mix_effect": sign * (weight - other_weight) / 2,
        "entry_effect": when(is_later & other_weight.isNull(), weight),
        "exit_effect": when(~is_later & other_weight.isNull(), -weight),
    }
    agg_exprs = (
        zero_below(coalesce_zero(F.sum(factor * col("weight_share"))), 1e-12).alias(
            name
        )
        for name, factor in factors.items()
    )
    return contributions.groupBy("product", "date").agg(*agg_exprs)
