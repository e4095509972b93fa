"""Apply incremental deliveries and revisions to stored tables.

A store skips deliveries it has already applied, identified by name. Without a ``store_path``,
each call therefore creates a new store under the cluster's shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from cargomix.jobs.deliveries import RollupStore, TrendStore
from cargomix.operators.revisions import apply_revisions, compute_restated_shares
from cargomix.plans import inputs
from cargomix.sources.folders import Folder
from cargomix.sources.outputs import write_parquet
from cargomix.sources.tables import read_table
from cargomix.workspace import create_unique_folder

_DELIVERIES = ("shipments", "next_shipments")


def merge_next_delivery(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Upsert the next delivery into the stored roll-up and return each row with its change type."""
    store = RollupStore(
        Folder(spark, store_path)
        if store_path
        else create_unique_folder(spark, "rollup")
    )
    for delivery in _DELIVERIES:
        store.merge(delivery, read_table(spark, data_dir, delivery))
    return store.with_changes(_DELIVERIES[-1])


def refresh_share_trends(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Apply the next delivery, including late rows, to stored trends and return the change log."""
    store = TrendStore(
        Folder(spark, store_path)
        if store_path
        else create_unique_folder(spark, "trends")
    )
    for delivery in _DELIVERIES:
        store.apply(delivery, read_table(spark, data_dir, delivery))
    return store.change_log(_DELIVERIES[-1])


def apply_shipment_revisions(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the revised shipment history and return the restated and previous weight shares."""
    output_path = output_path or inputs.default_output(
        spark, data_dir, "revised_shipments"
    )
    history = inputs.shipments(spark, data_dir)
    revised = apply_revisions(
        history, read_table(spark, data_dir, "shipment_revisions")
    )
    return compute_restated_shares(history, write_parquet(revised, output_path))
