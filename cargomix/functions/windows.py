"""Window specifications for the monthly panel.

Every partition key includes the route, so any number of these windows can reuse one shuffle by
route. They are only applied after the roll-up, when a route has one row per product and month
regardless of its shipment count.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, lead, when

from cargomix.columns import MARKET_KEY, ROUTE_KEY, SERIES_KEY
from cargomix.functions.months import month_number


def whole(window: WindowSpec) -> WindowSpec:
    """Apply an unbounded frame to an ordered window, so totals and ranks take a single pass."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def route_window() -> WindowSpec:
    """Return a window partitioned by route."""
    return Window.partitionBy(*ROUTE_KEY)


def market_window() -> WindowSpec:
    """Return an unbounded window per route and month, ordered by product for deterministic sums."""
    return whole(Window.partitionBy(*MARKET_KEY).orderBy("product"))


def series_window() -> WindowSpec:
    """Return a window per route and product, ordered by date. Missing months are skipped."""
    return Window.partitionBy(*SERIES_KEY).orderBy("date")


def route_value_at(value: Column | str, offset: int) -> Column:
    """Return the route's ``value`` exactly ``offset`` calendar months away, or null if missing."""
    return F.max(value).over(
        route_window().orderBy(month_number()).rangeBetween(offset, offset)
    )


def next_month_value(value: Column | str) -> Column:
    """Return next calendar month's ``value`` for the same route and product, or null if missing."""
    window = series_window()
    has_next_month = lead("date").over(window) == add_months("date", 1)
    return when(has_next_month, lead(value).over(window))
