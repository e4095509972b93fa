"""Streams that maintain the share panel or a forecast derived from it.

A late row changes other products' shares and later months' trends, which no streaming aggregate
can express. Each batch is therefore merged into the stored roll-up like a delivery. That table is
the only state, so these streams can be rescaled freely and share a store with manual deliveries.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cargomix.columns import MARKET_COLUMNS, ROUTE_KEY, build_schema_ddl
from cargomix.functions.numbers import round_for_comparison
from cargomix.jobs.deliveries import RollupStore, TrendStore
from cargomix.models.base import ShareModel
from cargomix.operators.feature_panel import FeaturePanel
from cargomix.operators.ranking import leaders
from cargomix.operators.shares import MARKET_SIZE, TREND_THRESHOLD
from cargomix.sources.folders import Folder
from cargomix.sources.keyed_table import KeyedTable
from cargomix.streaming.runner import start_stream, batch_update_name


class TrendStream:
    """Updates shares, trend classes and leader flags on every batch."""

    def __init__(
        self,
        folder: Folder,
        market_size: float = MARKET_SIZE,
        trend_threshold: float = TREND_THRESHOLD,
    ):
        self.store = TrendStore(folder, market_size, trend_threshold)

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        shipments = feed.select(*MARKET_COLUMNS)
        return start_stream(
            shipments, self.store.folder / "checkpoint", self._on_batch, every
        )

    def read(self) -> DataFrame:
        return self.store.read()

    def _on_batch(self, shipments: DataFrame, batch_no: int) -> None:
        self.store.apply(batch_update_name(batch_no), shipments)


class ForecastStream:
    """Predicts each route's leading product for next month, using a model on unscaled features.

    One shipment can shift the quartile boundaries and peer means of all routes, so every batch
    replaces the whole forecast. It is built from the stored roll-up, never from earlier shipments.
    """

    def __init__(
        self, folder: Folder, model: ShareModel, market_size: float = MARKET_SIZE
    ):
        self.folder = folder
        self.model = model
        self.market_size = market_size
        self._rollup = RollupStore(folder / "rollup")
        schema = build_schema_ddl(
            *ROUTE_KEY, "product", "date", "weight_share", "pred_share"
        )
        self._forecast = KeyedTable(folder / "forecast", schema, ROUTE_KEY)

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        shipments = feed.select(*MARKET_COLUMNS)
        return start_stream(
            shipments, self.folder / "checkpoint", self._on_batch, every
        )

    def read(self) -> DataFrame:
        return self._forecast.read()

    def _on_batch(self, shipments: DataFrame, batch_no: int) -> None:
        self._rollup.merge(batch_update_name(batch_no), shipments)
        features = FeaturePanel.from_rollup(
            self._rollup.read(), self.market_size
        ).future()
        predictions = self.model.score(features, "pred_share")
        self._forecast.replace(
            batch_update_name(batch_no),
            leaders(predictions, round_for_comparison("pred_share")),
        )
