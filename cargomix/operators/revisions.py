"""Shipment corrections and cancellations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, desc, lit

from cargomix.columns import MARKET_COLUMNS, PANEL_KEY, WEIGHT_SHARE_COLUMNS
from cargomix.operators.cleaning import roll_up
from cargomix.operators.lookups import join_lookup
from cargomix.operators.ranking import top_n_per_group
from cargomix.operators.shares import MARKET_SIZE, add_weight_shares, build_share_panel


def apply_revisions(shipments: DataFrame, revisions: DataFrame) -> DataFrame:
    """Replace each revised shipment's rows with its latest revision, or delete them if cancelled.

    ``is_revised`` flags rows that came from a revision; columns missing from ``revisions`` are
    null in those rows. The operation is idempotent.
    """
    latest_first = [desc("revised_at"), desc("revision_id")]
    upserts = (
        top_n_per_group(revisions, ["shipment_id"], latest_first, 1, "age")
        .filter(~col("is_cancelled"))
        .select("shipment_id", *MARKET_COLUMNS, lit(True).alias("is_revised"))
    )
    if "is_revised" not in shipments.columns:
        shipments = shipments.withColumn("is_revised", lit(False))
    revised_ids = revisions.select("shipment_id").distinct()
    unchanged_shipments = join_lookup(
        shipments, revised_ids, ["shipment_id"], how="left_anti"
    )
    return unchanged_shipments.unionByName(upserts, allowMissingColumns=True)


def compute_restated_shares(
    original: DataFrame, revised: DataFrame, market_size: float = MARKET_SIZE
) -> DataFrame:
    """Recompute weight shares after ``apply_revisions`` and add each row's ``previous_share``."""
    rollup = roll_up(revised, count_if("is_revised").alias("revised_rows"))
    previous_shares = build_share_panel(original, market_size).select(
        *PANEL_KEY, col("weight_share").alias("previous_share")
    )
    return (
        add_weight_shares(rollup, market_size)
        .join(previous_shares, list(PANEL_KEY), "left")
        .select(*WEIGHT_SHARE_COLUMNS, "revised_rows", "previous_share")
    )
