"""Map an order warehouse to a shipment feed, with part types as products and regions as cities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, greatest, lit

from cargomix.columns import ACTUAL_WEIGHT, CHARGEABLE_WEIGHT, REVENUE, ROUTE_KEY
from cargomix.functions.numbers import measure
from cargomix.sources.tables import read_table


def read_order_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shipment per order line with a matching part, supplier and customer.

    The route runs from the supplier's region to the customer's. Every table except ``nation`` grows
    with the business, so there are no join hints: adaptive query execution broadcasts a side only
    when it is small enough, and splits partitions skewed by a high-volume part or customer.
    """
    nations = read_table(spark, data_dir, "nation")

    def read_with_region(table_name: str, nation_key: str, city_col: str) -> DataFrame:
        regions = nations.select(
            col("n_nationkey").alias(nation_key),
            concat(lit("RG"), col("n_regionkey").cast("string")).alias(city_col),
        )
        return read_table(spark, data_dir, table_name).join(regions, nation_key)

    suppliers = read_with_region("supplier", "s_nationkey", "origin_city")
    customers = read_with_region("customer", "c_nationkey", "destination_city")
    orders = read_table(spark, data_dir, "orders").join(
        customers, expr("o_custkey = c_custkey")
    )
    return (
        read_table(spark, data_dir, "lineitem")
        .join(read_table(spark, data_dir, "part"), expr("l_partkey = p_partkey"))
        .join(suppliers, expr("l_suppkey = s_suppkey"))
        .join(orders, expr("l_orderkey = o_orderkey"))
        .select(
            col("p_type").alias("product"),
            *ROUTE_KEY,
            col("l_shipdate").cast("date").alias("date"),
            col("l_quantity").alias(ACTUAL_WEIGHT),
            greatest(measure("l_quantity"), measure("p_size")).alias(CHARGEABLE_WEIGHT),
            expr("l_extendedprice * (1 - l_discount)").alias(REVENUE),
        )
    )
