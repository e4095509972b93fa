"""Single-pass evaluation of multiple models per split, and model selection."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
)

from cargomix.functions.numbers import mean_absolute, root_mean_square
from cargomix.models.base import ShareModel
from cargomix.small_tables import create_small_df

# Lower bound on the label when it is used as the MAPE denominator.
MAPE_FLOOR = 1e-8
# Model selection uses the first non-empty split in this order.
MODEL_SELECTION_SPLITS = ("validation", "test", "train")


class Metrics(NamedTuple):
    model: str
    split: str
    samples: int
    rmse: float
    mae: float
    r2: float | None
    mape: float


def score_models(
    rows: DataFrame,
    models: Mapping[str, ShareModel],
    keep_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Return one row per input row and model, with ``keep_cols``, ``model`` and the prediction."""
    predictions = []
    for i, (name, model) in enumerate(models.items()):
        temp_col = f"_model_{i}"
        rows = model.score(rows, temp_col)
        predictions.append(
            struct(lit(name).alias("model"), col(temp_col).alias(output_col))
        )
    return rows.select(*keep_cols, inline(array(*predictions)))


def compute_error_metrics(
    scored: DataFrame, label: str, prediction: str = "prediction"
) -> DataFrame:
    """Compute the ``Metrics`` columns per ``model`` and ``split``.

    R squared is null for fewer than two rows. For a constant label it is 1 if the fit is perfect
    and 0 otherwise.
    """
    error = col(label) - col(prediction)
    mse = avg(error * error)
    r2 = (
        when(count("*") < 2, None)
        .when(F.min(label) == F.max(label), (mse == 0).cast("double"))
        .otherwise(1 - try_divide(mse, var_pop(label)))
    )
    return scored.groupBy("model", "split").agg(
        count("*").alias("samples"),
        root_mean_square(error).alias("rmse"),
        mean_absolute(error).alias("mae"),
        r2.alias("r2"),
        (100 * mean_absolute(error / greatest(label, lit(MAPE_FLOOR)))).alias("mape"),
    )


def evaluate(
    df: DataFrame, label: str, models: Mapping[str, ShareModel]
) -> list[Metrics]:
    """Return each model's metrics for every split present in ``df``."""
    scored = score_models(df, models, ["split", label], "prediction")
    return sorted(
        Metrics(*row) for row in compute_error_metrics(scored, label).collect()
    )


def select_best_model(
    metrics: Sequence[Metrics], candidates: Sequence[str]
) -> str | None:
    """Return the candidate with the lowest RMSE on the selection split, breaking ties by order."""
    ranked = sorted(
        (
            MODEL_SELECTION_SPLITS.index(row.split),
            row.rmse,
            candidates.index(row.model),
            row.model,
        )
        for row in metrics
        if row.model in candidates
    )
    return ranked[0][-1] if ranked else None


def build_metrics_table(
    spark: SparkSession, metrics: Sequence[Metrics], best_model: str | None
) -> DataFrame:
    return create_small_df(
        spark,
        [(*row, row.model == best_model) for row in metrics],
        "model string, split string, samples bigint, rmse double, mae double, r2 double, "
        "mape double, is_best boolean",
    )
