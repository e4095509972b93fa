"""Model training tables and time-based train/validation/test splits."""

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    lit,
    md5,
    when,
)

from cargomix.columns import LABEL, MODEL_FEATURES, PANEL_KEY, ROUTE_KEY
from cargomix.functions.months import date_literal
from cargomix.functions.numbers import coalesce_zero
from cargomix.functions.windows import next_month_value, route_value_at

log = logging.getLogger(__name__)

NEXT_MONTH_LABEL = "next_share"

SAMPLE_ROWS = 2000
SAMPLE_SEED = 42


@dataclass(frozen=True)
class TimeSplit:
    """Inclusive end dates for the train and validation splits. Later dates form the test split."""

    train_end: dt.date = dt.date(2024, 11, 30)
    validation_end: dt.date = dt.date(2024, 12, 31)

    def __post_init__(self):
        if self.validation_end < self.train_end:
            raise ValueError("validation_end lies before train_end")

    def name_of(self, date_col: str = "date") -> Column:
        return (
            when(col(date_col) <= date_literal(self.train_end), "train")
            .when(col(date_col) <= date_literal(self.validation_end), "validation")
            .otherwise("test")
            .alias("split")
        )


def filter_by_split(df: DataFrame, *split_names: str) -> DataFrame:
    return df.filter(col("split").isin(*split_names))


def split_report(df: DataFrame) -> DataFrame:
    """Return the row count, route count and month range for each ``split`` in ``df``."""
    return df.groupBy("split").agg(
        count("*").alias("row_count"),
        count_distinct(*ROUTE_KEY).alias("routes"),
        F.min("date").alias("first_month"),
        F.max("date").alias("last_month"),
    )


def get_available_features(
    df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> tuple[str, ...]:
    """Return the ``features`` present in ``df``, in order, and warn about any that are missing."""
    missing = [name for name in features if name not in df.columns]
    if len(missing) == len(features):
        raise ValueError("the table has none of the model features")
    if missing:
        log.warning("going on without the missing features: %s", ", ".join(missing))
    return tuple(name for name in features if name not in missing)


def feature_values(features: Sequence[str]) -> list[Column]:
    """Cast the features to double for model input, replacing null and NaN with 0."""
    return [
        expr(f"coalesce(nanvl(double(`{name}`), 0), 0) AS `{name}`")
        for name in features
    ]


def build_model_input(
    scaled_features: DataFrame,
    split: TimeSplit = TimeSplit(),
    label_col: str = LABEL,
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Select the key, ``split``, label and feature columns from a scaled feature table."""
    feature_cols = feature_values(get_available_features(scaled_features, features))
    return scaled_features.select(*PANEL_KEY, split.name_of(), label_col, *feature_cols)


def with_next_month(panel: DataFrame, **values: Column) -> DataFrame:
    """Keep rows whose route is also present in the next month, and add that as ``label_date``.

    ``values`` are window expressions to add as columns. They are evaluated before filtering.
    """
    has_next_month = route_value_at(lit(True), 1)
    return (
        panel.repartition(*ROUTE_KEY)
        .withColumns({"route_goes_on": has_next_month, **values})
        .filter("route_goes_on")
        .withColumn("label_date", add_months("date", 1))
        .drop("route_goes_on")
    )


def build_next_month_input(
    model_input: DataFrame, split: TimeSplit = TimeSplit()
) -> DataFrame:
    """Relabel ``build_model_input`` output with next month's share, or 0 if the product is absent.

    The same-month share is the sum of two features, so using it as the label causes target
    leakage. Next month's share is a true forecast target. Rows are split by ``label_date``.
    """
    input_cols = [
        name for name in model_input.columns if name not in (*PANEL_KEY, "split")
    ]
    labelled = with_next_month(
        model_input, **{NEXT_MONTH_LABEL: coalesce_zero(next_month_value(LABEL))}
    )
    return labelled.select(
        *PANEL_KEY,
        "label_date",
        split.name_of("label_date"),
        NEXT_MONTH_LABEL,
        *input_cols,
    )


def deterministic_sample(
    panel: DataFrame, rows: int = SAMPLE_ROWS, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return a uniform sample without replacement that depends only on the keys and the seed.

    Selects the records with the smallest key hashes, so each task emits at most ``rows`` records.
    """
    sample_hash = md5(concat_ws("|", lit(str(seed)), *PANEL_KEY))
    return panel.orderBy(sample_hash, *PANEL_KEY).limit(rows)
