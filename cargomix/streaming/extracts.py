"""Incrementally update weight shares as market extracts arrive in a landing folder."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.streaming import StreamingQuery

from cargomix.columns import (
    ACTUAL_WEIGHT,
    MARKET_KEY,
    PANEL_KEY,
    WEIGHT_SHARE_COLUMNS,
    build_schema_ddl,
)
from cargomix.operators.shares import MARKET_SIZE, add_weight_shares
from cargomix.small_tables import collect_at_most
from cargomix.sources.folders import Folder
from cargomix.sources.keyed_table import KeyedTable
from cargomix.sources.market_files import MarketFiles
from cargomix.streaming.runner import (
    append_batch,
    landing_reader,
    read_batches,
    start_stream,
    batch_update_name,
)

# Files beyond this limit are deferred to the next batch.
FILES_PER_BATCH = 10_000

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_PER_FILE_SCHEMA = f"{build_schema_ddl(*PANEL_KEY, ACTUAL_WEIGHT)}, file_id string"


class ExtractStream:
    """Ingests each extract once, quarantines malformed lines and recomputes the affected markets.

    The stream carries only the paths of new files, and each batch adds their data to running
    totals. Per-file contributions are also stored, so a share can be traced to its source files.
    ``file_id`` identifies files as in ``MarketFiles.read``.
    """

    def __init__(
        self,
        folder: Folder,
        market_size: float = MARKET_SIZE,
        file_id: Column | None = None,
    ):
        self.folder = folder
        self.market_size = market_size
        self._file_id = (col("file") if file_id is None else file_id).cast("string")
        self._seen = KeyedTable(folder / "files", "file_id string", ["file_id"])
        self._sums, self._shares = (
            KeyedTable(
                folder / name, f"{build_schema_ddl(*columns)}, files bigint", PANEL_KEY
            )
            for name, columns in (
                ("sums", (*PANEL_KEY, ACTUAL_WEIGHT)),
                ("shares", WEIGHT_SHARE_COLUMNS),
            )
        )

    def start(self, landing_path: str, every: str | None = None) -> StreamingQuery:
        reader = landing_reader(self.folder.spark).option(
            "maxFilesPerTrigger", FILES_PER_BATCH
        )
        paths_df = reader.load(landing_path, "binaryFile", _LISTING_SCHEMA).select(
            "path"
        )
        return start_stream(paths_df, self.folder / "checkpoint", self._on_batch, every)

    def read(self) -> DataFrame:
        """Return the weight shares, with each row's count of contributing extracts in ``files``."""
        return self._shares.read()

    def read_quarantine(self) -> DataFrame:
        return read_batches(
            self.folder / "quarantine",
            "file_id string, line_text string, reason string",
        )

    def _on_batch(self, paths_df: DataFrame, batch_no: int) -> None:
        update_name = batch_update_name(batch_no)
        path_rows = collect_at_most(paths_df, FILES_PER_BATCH, "a batch of files")
        # Shares are written last, so if they are committed, the batch is complete.
        if self._shares.has(update_name) or not path_rows:
            return
        # Escape special characters, since Spark treats paths as glob patterns.
        paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", row.path) for row in path_rows]
        files = MarketFiles.read(self.folder.spark, paths, self._file_id)
        file_totals, malformed_df = files.summed(per=("file_id",))
        append_batch(self.folder / "quarantine", malformed_df, batch_no)
        file_weights = file_totals.select(*PANEL_KEY, ACTUAL_WEIGHT, "file_id")
        self._add_up(
            append_batch(self.folder / "per_file", file_weights, batch_no), batch_no
        )

        months = self._sums.months(update_name)
        affected_markets = (
            self._sums.changed_by(update_name).select(*MARKET_KEY).distinct()
        )
        shares = add_weight_shares(
            self._sums.read(affected_markets, months), self.market_size
        )
        self._shares.replace(
            update_name, shares, old=self._shares.read(affected_markets, months)
        )

    def _add_up(self, file_weights: DataFrame, batch_no: int) -> None:
        file_ids = file_weights.select("file_id").distinct()
        increments = file_weights.withColumn("files", lit(1))
        if not self._seen.read(file_ids).isEmpty():
            # Scan prior batches only when an extract arrives in parts, to avoid counting it twice.
            prior_weights = read_batches(
                self.folder / "per_file", _PER_FILE_SCHEMA, before=batch_no
            )
            already_counted = file_weights.join(
                prior_weights, [*PANEL_KEY, "file_id"], "left_semi"
            )
            count_corrections = already_counted.select(
                *PANEL_KEY, lit(-1).alias("files")
            )
            increments = increments.unionByName(
                count_corrections, allowMissingColumns=True
            )
        (months,) = file_weights.agg(collect_set("date")).first()
        prior_totals = self._sums.read(
            file_weights.select(*PANEL_KEY).distinct(), months
        )
        sum_exprs = (
            F.sum(col_name).alias(col_name) for col_name in (ACTUAL_WEIGHT, "files")
        )
        totals = (
            prior_totals.unionByName(increments.drop("file_id"))
            .groupBy(*PANEL_KEY)
            .agg(*sum_exprs)
        )
        self._sums.upsert(batch_update_name(batch_no), totals)
        self._seen.upsert(batch_update_name(batch_no), file_ids)
