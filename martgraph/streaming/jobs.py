"""Streaming jobs over the feeds.

Every job reads a feed as a Structured Streaming source and merges each micro-batch into a stored
table with ``foreachBatch``. The stream's checkpoint records which files each batch held, and every
merge is idempotent (an anti join against what is stored), so a stop at any point followed by a
restart from the checkpoint neither loses nor double counts rows, even when a batch is replayed.
Runs use ``trigger(availableNow=True)``: process everything that has arrived, then stop; scheduling
the job again picks up newly arrived files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from martgraph.functions.dates import MICROS_PER_DAY, day_start_micros, written_after_days
from martgraph.functions.text import fold
from martgraph.operators.storage import read_or_empty
from martgraph.operators.upsert import UpsertStore
from martgraph.plans.history import normalise_shipments
from martgraph.sources.schemas import feed_schema
from martgraph.streaming.sources import feed_path, feed_stream


def run_merge_stream(stream: DataFrame, checkpoint: str,
                     on_batch: Callable[[DataFrame, int], None]) -> None:
    """Run ``on_batch`` on every micro-batch available now, then stop."""
    query = (stream.writeStream.foreachBatch(on_batch)
                   .option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_upsert_orders(spark: SparkSession, folder: str, store_root: str,
                         file_glob: str | None = None) -> DataFrame:
    """Keep ``store_root`` holding the latest version of every order from the order stream."""
    store = UpsertStore(spark, f"{store_root}/orders", feed_schema("customer_orders"), "order_id")
    run_merge_stream(feed_stream(spark, folder, "customer_orders", file_glob),
                     f"{store_root}/_checkpoint/orders",
                     lambda batch, batch_id: store.merge(batch, f"stream-{batch_id}"))
    return store.read()


def stream_shipment_status(spark: SparkSession, folder: str, store_root: str,
                           file_glob: str | None = None) -> DataFrame:
    """Keep ``store_root`` holding the latest, normalised status of every shipment."""
    store = UpsertStore(spark, f"{store_root}/shipments", feed_schema("shipments"), "shipment_id")
    run_merge_stream(feed_stream(spark, folder, "shipments", file_glob),
                     f"{store_root}/_checkpoint/shipments",
                     lambda batch, batch_id: store.merge(normalise_shipments(batch),
                                                         f"stream-{batch_id}"))
    return store.read()


def stream_campaign_response_counts(spark: SparkSession, folder: str, store_root: str,
                                    file_glob: str | None = None) -> DataFrame:
    """Response and customer counts per campaign and normalised response type.

    Each ``response_id`` is stored once (its first delivery), so repeated deliveries and replayed
    batches never count twice; the counts are aggregated over the stored responses.
    """
    store = UpsertStore(spark, f"{store_root}/responses", feed_schema("campaign_responses"),
                        "response_id", keep="earliest")
    run_merge_stream(feed_stream(spark, folder, "campaign_responses", file_glob),
                     f"{store_root}/_checkpoint/responses",
                     lambda batch, batch_id: store.merge(batch, f"stream-{batch_id}"))
    return (store.read()
            .groupBy("campaign_id", F.coalesce(fold("response_type"), F.lit("unknown"))
                     .alias("response_type"))
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.count_distinct("customer_id").alias("customers")))


_DAILY_SCHEMA = T.StructType([T.StructField("order_date", T.DateType()),
                              T.StructField("orders", T.LongType()),
                              T.StructField("booked", T.DecimalType(22, 2))])


def stream_daily_order_totals(spark: SparkSession, folder: str, store_root: str,
                              file_glob: str | None = None, lateness_days: int = 7) -> DataFrame:
    """Daily order counts and booked totals, accepting rows up to ``lateness_days`` late.

    A row is late (and dropped) when written more than ``lateness_days`` after the start of its
    order date. Each order counts once, by its earliest on-time row. Because the feed arrives in
    ``updated_at`` order, a day is final once a row written later than its lateness limit has been
    seen; final days are appended to the output table (``<store_root>/daily_totals``) as soon as
    that happens and never change afterwards. The returned result adds the days still open, as
    computed from the stream state so far, without writing them.
    """
    store = UpsertStore(spark, f"{store_root}/first_versions", feed_schema("customer_orders"),
                        "order_id", keep="earliest")
    out_path = f"{store_root}/daily_totals"

    def totals() -> DataFrame:
        return (store.read().groupBy("order_date")
                .agg(F.count(F.lit(1)).alias("orders"),
                     F.sum("total_amount").cast("decimal(22,2)").alias("booked")))

    def emit(final_before_micros: int) -> None:
        done = read_or_empty(spark, out_path, _DAILY_SCHEMA).select("order_date")
        days = totals().filter(day_start_micros("order_date")
                               + F.lit(lateness_days * MICROS_PER_DAY) < F.lit(final_before_micros))
        days.join(done, "order_date", "left_anti").write.mode("append").parquet(out_path)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        on_time = batch.filter(F.col("order_date").isNotNull()
                               & ~written_after_days("order_date", "updated_at", lateness_days))
        store.merge(on_time, f"stream-{batch_id}")
        seen = batch.agg(F.max(F.unix_micros("updated_at"))).first()[0]
        if seen is not None:
            emit(seen)

    run_merge_stream(feed_stream(spark, folder, "customer_orders", file_glob),
                     f"{store_root}/_checkpoint/orders", on_batch)
    final = read_or_empty(spark, out_path, _DAILY_SCHEMA)
    open_days = totals().join(final.select("order_date"), "order_date", "left_anti")
    return final.unionByName(open_days)


# ----------------------------------------------------------------------------- jobs over a folder

def _run_dir(spark: SparkSession, job: str) -> str:
    from martgraph.session import new_run_dir
    return new_run_dir(spark, job)


def stream_upsert_orders_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Runs the stream over a folder's feed; a ``root`` kept between runs resumes where it stopped."""
    return stream_upsert_orders(spark, feed_path(base_dir, "customer_orders"),
                            root or _run_dir(spark, "stream_orders"))


def stream_shipment_status_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Runs the stream over a folder's feed; a ``root`` kept between runs resumes where it stopped."""
    return stream_shipment_status(spark, feed_path(base_dir, "shipments"),
                              root or _run_dir(spark, "stream_shipments"))


def stream_campaign_response_counts_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Runs the stream over a folder's feed; a ``root`` kept between runs resumes where it stopped."""
    return stream_campaign_response_counts(spark, feed_path(base_dir, "campaign_responses"),
                                       root or _run_dir(spark, "stream_responses"))


def stream_daily_order_totals_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Runs the stream over a folder's feed; a ``root`` kept between runs resumes where it stopped."""
    return stream_daily_order_totals(spark, feed_path(base_dir, "customer_orders"),
                                 root or _run_dir(spark, "stream_daily_totals"))


def incremental_order_lines_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads the order lines in four increments, stopping after two and resuming, then retries
    the last increment (which must add nothing) and returns the stored table."""
    from martgraph.sources.tables import Feeds
    from martgraph.streaming.incremental import IncrementalLineLoad, increment_bounds
    feed = Feeds(spark, base_dir).order_lines
    load = IncrementalLineLoad(spark, _run_dir(spark, "incremental_order_lines"))
    bounds = increment_bounds(feed, 4)
    load.run(feed, bounds, stop_after=2)
    load.run(feed, bounds)
    if bounds:
        last = len(bounds) - 1
        lower = bounds[last - 1] if last > 0 else None
        retry = feed.filter(F.col("updated_at") <= F.lit(bounds[last]))
        if lower is not None:
            retry = retry.filter(F.col("updated_at") > F.lit(lower))
        load.apply(last, retry, bounds[last])
    return load.table()


# ----------------------------------------------------------------------------- reference SQL

_LATEST = """SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key}
    ORDER BY updated_at DESC) AS rn FROM {table}) WHERE rn = 1"""

STREAM_UPSERT_ORDERS_SQL = _LATEST.format(key="order_id", table="customer_orders")

STREAM_SHIPMENT_STATUS_SQL = f"""
SELECT shipment_id, order_id, ship_date, delivery_date,
       CASE lower(trim(regexp_replace(status, '\\s+', ' ', 'g')))
         WHEN 'delivered' THEN 'Delivered' WHEN 'in transit' THEN 'In Transit'
         ELSE trim(regexp_replace(status, '\\s+', ' ', 'g')) END AS status,
       trim(regexp_replace(carrier, '\\s+', ' ', 'g')) AS carrier, updated_at
FROM ({_LATEST.format(key='shipment_id', table='shipments')})
"""

STREAM_CAMPAIGN_RESPONSE_COUNTS_SQL = """
SELECT campaign_id,
       coalesce(lower(trim(regexp_replace(response_type, '\\s+', ' ', 'g'))), 'unknown')
         AS response_type,
       count(DISTINCT response_id) AS responses, count(DISTINCT customer_id) AS customers
FROM (SELECT DISTINCT ON (response_id) * FROM campaign_responses ORDER BY response_id, updated_at)
GROUP BY 1, 2
"""

STREAM_DAILY_ORDER_TOTALS_SQL = """
WITH on_time AS (SELECT * FROM customer_orders WHERE order_date IS NOT NULL
                   AND epoch_us(updated_at) <= epoch_us(order_date::TIMESTAMP) + 7 * 86400000000),
firsts AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id
             ORDER BY updated_at) AS rn FROM on_time) WHERE rn = 1)
SELECT order_date, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS booked
FROM firsts GROUP BY order_date
"""

INCREMENTAL_ORDER_LINES_LOAD_SQL = "SELECT DISTINCT * FROM order_lines"
