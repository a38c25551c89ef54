"""Continuous loading of the sales fact and the settlement mart.

Order documents and loyalty events arrive as two streams, in any order.  Each
micro-batch is carried into a stored warehouse (:mod:`forkyard.plans.refresh`), which
touches only the orders that the batch changes or names and the restaurant-days they
belong to.  Orders that cannot be resolved yet wait there: an order whose time becomes
known through a later order gets its sales then.  Loaded sales never change.

A batch that Spark repeats after a failure changes nothing.  Both streams may run at
once in one session: they take turns at the warehouse.
"""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from forkyard.plans.refresh import StoredWarehouse
from forkyard.sources.feeds import Feeds
from forkyard.sources.tables import new_work_folder
from forkyard.streaming.ingest import feed_stream, run_to_end


class SalesStreams:
    """The streaming sales load into the warehouse stored under ``root``."""

    def __init__(self, spark: SparkSession, static: Feeds, root: str, with_mart: bool = False):
        """Users, restaurants and deliveries of ``static`` are loaded first, as far as they are new."""
        self.warehouse = StoredWarehouse(spark, root, marts=("settlement_report",) if with_mart else ())
        self.turn = Lock()
        self.warehouse.refresh(static, ("user_docs", "restaurant_docs", "delivery_api"))

    def _start(self, stream: DataFrame, feed: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
        def apply(batch: DataFrame, batch_id: int) -> None:
            with self.turn:
                self.warehouse.load(**{feed: batch})

        writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def start_orders(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        return self._start(stream, "order_docs", checkpoint, trigger)

    def start_events(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        return self._start(stream, "bonus_events", checkpoint, trigger)


def _run(spark: SparkSession, folder: str, with_mart: bool) -> StoredWarehouse:
    root = new_work_folder(spark, "stream-sales")
    streams = SalesStreams(spark, Feeds.from_folder(spark, folder), f"{root}/warehouse", with_mart)
    run_to_end(streams.start_events(feed_stream(spark, folder, "bonus_events"), f"{root}/checkpoint-events"))
    run_to_end(streams.start_orders(feed_stream(spark, folder, "order_docs"), f"{root}/checkpoint-orders"))
    return streams.warehouse


def stream_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The product sales fact loaded from the order and loyalty streams."""
    return _run(spark, folder, with_mart=False).table("fct_product_sales")


def stream_settlement_report(spark: SparkSession, folder: str) -> DataFrame:
    """The settlement mart kept current from the order and loyalty streams."""
    return _run(spark, folder, with_mart=True).table("settlement_report")
