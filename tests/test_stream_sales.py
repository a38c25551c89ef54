"""Sales and settlement loaded from streams arriving in half-year rounds equal the batch build.

The rounds are cut from the small test feeds: orders by update time and loyalty
events by event time, so some events land before their order and some after.
"""

import datetime as dt
import os

from pyspark.sql import functions as F

from forkyard.functions.time import ntz
from forkyard.plans import queries
from forkyard.sources.feeds import Feeds
from forkyard.sources.tables import new_work_folder
from forkyard.streaming.ingest import run_to_end
from forkyard.streaming.sales import SalesStreams
from forkyard.schemas import FEEDS
from tests.compare import rows_of_spark


def test_streamed_sales_and_settlement_equal_batch(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    feeds = Feeds.from_folder(spark, folder)
    root = new_work_folder(spark, "test-stream-sales")
    streams = SalesStreams(spark, feeds, f"{root}/state", with_mart=True)
    orders_in, events_in = f"{root}/landing/orders", f"{root}/landing/events"

    def stream(name, path):
        return spark.readStream.schema(FEEDS[name]).option("recursiveFileLookup", "true").parquet(path)
    cuts = [dt.datetime(2023, 1, 1) + dt.timedelta(days=182 * i) for i in range(5)] + [dt.datetime(2100, 1, 1)]
    for i in range(len(cuts) - 1):
        lo, hi = ntz(cuts[i]), ntz(cuts[i + 1])
        low = ntz(dt.datetime(1900, 1, 1)) if i == 0 else lo
        feeds.order_docs.where((F.col("update_ts") >= low) & (F.col("update_ts") < hi)).write.parquet(
            f"{orders_in}/round={i:02d}")
        feeds.bonus_events.where((F.col("event_ts") >= low) & (F.col("event_ts") < hi)).write.parquet(
            f"{events_in}/round={i:02d}")
        order_stream, event_stream = stream("order_docs", orders_in), stream("bonus_events", events_in)
        if i % 2:
            run_to_end(streams.start_events(event_stream, f"{root}/cp-events"))
            run_to_end(streams.start_orders(order_stream, f"{root}/cp-orders"))
        else:
            run_to_end(streams.start_orders(order_stream, f"{root}/cp-orders"))
            run_to_end(streams.start_events(event_stream, f"{root}/cp-events"))
    assert rows_of_spark(streams.warehouse.table("fct_product_sales")) == rows_of_spark(queries.fct_product_sales(spark, folder))
    assert rows_of_spark(streams.warehouse.table("settlement_report")) == rows_of_spark(queries.settlement_report(spark, folder))


def test_day_of_an_order_that_lost_its_status_goes_and_streams_may_run_together(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    feeds = Feeds.from_folder(spark, folder)
    root = new_work_folder(spark, "test-stream-status")
    streams = SalesStreams(spark, feeds, f"{root}/state", with_mart=True)
    feeds.order_docs.write.parquet(f"{root}/orders/round=0")
    feeds.bonus_events.write.parquet(f"{root}/events/round=0")

    def stream(name, path):
        return spark.readStream.schema(FEEDS[name]).option("recursiveFileLookup", "true").parquet(path)

    running = [
        streams.start_orders(stream("order_docs", f"{root}/orders"), f"{root}/cp-orders"),
        streams.start_events(stream("bonus_events", f"{root}/events"), f"{root}/cp-events"),
    ]
    for query in running:
        run_to_end(query)
    assert rows_of_spark(streams.warehouse.table("fct_product_sales")) == rows_of_spark(queries.fct_product_sales(spark, folder))
    assert streams.warehouse.table("settlement_report").count()
    # Made up for the test: every order is sent again without a status.
    later = feeds.order_docs.withColumns(
        {"final_status": F.lit(None).cast("string"), "update_ts": F.col("update_ts") + F.expr("interval 9 years")}
    )
    later.write.parquet(f"{root}/orders/round=1")
    run_to_end(streams.start_orders(stream("order_docs", f"{root}/orders"), f"{root}/cp-orders"))
    assert streams.warehouse.table("settlement_report").count() == 0
