"""Helpers for creating and collecting DataFrames of a known, small size."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a small collection of Python rows.

    Converting through Arrow embeds the rows in the query plan, so the optimizer knows their
    size and no Python worker is started to read them.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_empty_like(df: DataFrame, **extra_column_types: str) -> DataFrame:
    """Return an empty DataFrame with the schema of ``df`` plus extra columns of the given types."""
    return df.limit(0).withColumns(
        {
            name: lit(None).cast(data_type)
            for name, data_type in extra_column_types.items()
        }
    )


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``df``, raising ``ValueError`` rather than truncating if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"{description} has more than the {max_rows} rows that are supported"
        )
    return rows
