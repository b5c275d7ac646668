"""Alerts for orders that are not reported shipped in time, from the order and shipment feeds read as streams.

Both feeds run through one query. Each micro-batch stores what is new, then judges the orders that fell due since
the last judgement. An order is only judged once both feeds have passed its due time, so an alert is never wrong.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from martgraph.operators.storage import read_or_empty
from martgraph.operators.upsert import UpsertStore
from martgraph.session import new_run_dir
from martgraph.streaming.jobs import run_merge_stream
from martgraph.streaming.sources import feed_path, feed_stream

ALLOWED_DAYS = 7


def _columns(kind: T.DataType, *names: str) -> list[T.StructField]:
    return [T.StructField(name, kind) for name in names]


_RECEIVED = T.StructType(_columns(T.StringType(), "order_id", "customer_id") + _columns(T.TimestampType(), "updated_at"))
_SHIPPED = T.StructType(_columns(T.StringType(), "order_id") + _columns(T.TimestampType(), "updated_at"))
_ALERTS = T.StructType(_columns(T.StringType(), "order_id", "customer_id")
                       + _columns(T.TimestampType(), "received_at", "due_at"))
_SEEN = T.StructType(_columns(T.TimestampType(), "orders", "shipments", "judged"))


class OverdueOrders:
    """First versions of orders, first shipments and alerts, stored at ``root``."""

    def __init__(self, spark: SparkSession, root: str, allowed_days: int = ALLOWED_DAYS):
        self.spark, self.root = spark, root.rstrip("/")
        self.allowed = dt.timedelta(days=allowed_days)
        self.received = UpsertStore(spark, f"{self.root}/received", _RECEIVED, "order_id", keep="earliest")
        self.shipped = UpsertStore(spark, f"{self.root}/shipped", _SHIPPED, "order_id", keep="earliest")

    def alerts(self) -> DataFrame:
        """Every alert raised so far, with the time at which the order shipped after all."""
        raised = read_or_empty(self.spark, f"{self.root}/alerts", _ALERTS)
        shipped = self.shipped.read().select("order_id", F.col("updated_at").alias("shipped_at"))
        return raised.join(shipped, "order_id", "left")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a batch of (feed, order_id, customer_id, updated_at) and raise the alerts that became certain.

        Replaying a batch changes nothing: stores ignore known rows, and an order with an alert gets no second one.
        """
        batch = batch.persist()
        try:
            self.received.merge(batch.filter("feed = 'orders'").select(*_RECEIVED.names), f"orders-{batch_id}")
            self.shipped.merge(batch.filter("feed = 'shipments' and order_id is not null").select(*_SHIPPED.names),
                               f"shipments-{batch_id}")
            new = batch.groupBy().pivot("feed", ["orders", "shipments"]).agg(F.max("updated_at"))
            seen = (read_or_empty(self.spark, f"{self.root}/seen", _SEEN)
                    .unionByName(new, allowMissingColumns=True)
                    .agg(*[F.max(x).alias(x) for x in _SEEN.names]).first())
        finally:
            batch.unpersist()
        judged = seen.judged
        if seen.orders and seen.shipments:
            judged = min(seen.orders, seen.shipments)
            self._raise(seen.judged, judged)
        (self.spark.createDataFrame([(seen.orders, seen.shipments, judged)], _SEEN).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/seen"))

    def _raise(self, start: dt.datetime | None, end: dt.datetime) -> None:
        """Raise alerts for the orders due from ``start`` on and before ``end``.

        The feed comes in time order, so an order's stored row is its first, and only files of that time are read.
        """
        due = self.received.history().filter(F.col("updated_at") < F.lit(end - self.allowed))
        if start is not None:
            due = due.filter(F.col("updated_at") >= F.lit(start - self.allowed))
        due = due.select("order_id", "customer_id", F.col("updated_at").alias("received_at"),
                         (F.col("updated_at") + F.lit(self.allowed)).alias("due_at"))
        shipped = self.shipped.read().select(F.col("order_id").alias("known"), F.col("updated_at").alias("shipped_at"))
        late = due.join(shipped, (F.col("order_id") == F.col("known")) & (F.col("shipped_at") <= F.col("due_at")), "left_anti")
        raised = read_or_empty(self.spark, f"{self.root}/alerts", _ALERTS).select("order_id")
        late.join(raised, "order_id", "left_anti").write.mode("append").parquet(f"{self.root}/alerts")


def stream_overdue_orders(spark: SparkSession, orders: str, shipments: str, root: str,
                          allowed_days: int = ALLOWED_DAYS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run both streams as far as they have arrived and return all alerts.

    ``root`` holds the streams' checkpoint and the stores; a later run with the same ``root`` goes on from there.
    """
    both = None
    for feed, folder, name in (("orders", orders, "customer_orders"), ("shipments", shipments, "shipments")):
        rows = feed_stream(spark, folder, name, max_files_per_trigger=max_files_per_trigger)
        customer = F.col("customer_id") if feed == "orders" else F.lit(None).cast("string").alias("customer_id")
        rows = rows.select(F.lit(feed).alias("feed"), "order_id", customer, "updated_at")
        both = rows if both is None else both.unionByName(rows)
    store = OverdueOrders(spark, root, allowed_days)
    run_merge_stream(both, f"{store.root}/_checkpoint", store.apply)
    return store.alerts()


def stream_overdue_orders_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Runs the streams over a folder's feeds; a ``root`` kept between runs resumes where it stopped."""
    return stream_overdue_orders(spark, feed_path(base_dir, "customer_orders"), feed_path(base_dir, "shipments"),
                                 root or new_run_dir(spark, "overdue_orders"))


STREAM_OVERDUE_ORDERS_SQL = """
WITH o AS (SELECT order_id, arg_min(customer_id, updated_at) AS customer_id, min(updated_at) AS received_at
           FROM customer_orders GROUP BY order_id),
s AS (SELECT order_id, min(updated_at) AS shipped_at FROM shipments GROUP BY order_id)
SELECT order_id, customer_id, received_at, received_at + INTERVAL 7 DAY AS due_at, shipped_at
FROM o LEFT JOIN s USING (order_id)
WHERE (shipped_at IS NULL OR shipped_at > received_at + INTERVAL 7 DAY)
  AND received_at + INTERVAL 7 DAY < least((SELECT max(updated_at) FROM customer_orders),
                                           (SELECT max(updated_at) FROM shipments))
"""
