"""Synthetic transaction generators for the demonstration mart.

Each generator is a distributed ``range -> project`` job. Every random value is a keyed draw on
(seed, draw name, row number), so the same seed gives the same rows whatever the partitioning or
cluster size. Foreign keys are drawn uniformly from the distinct keys of a parent table: each row draws
a position, counts per hash bucket say where it lies, and an equi-join fetches the key.
"""

from __future__ import annotations

import datetime as dt
import math
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from martgraph.functions.keys import keyed_int, keyed_position, keyed_uniform, padded_id
from martgraph.sources.tables import Feeds

DEFAULT_SEED = 42
DEFAULT_AS_OF = dt.date(2026, 1, 1)
#: Hash buckets of a parent's keys; their sizes are the only thing about the keys that reaches the driver.
BUCKETS = 1 << 14

# Fixed values of the demonstration data set: carriers, shipment statuses, return reasons and
# response types, with the probabilities documented on each generator.
CARRIERS = ["DHL", "FedEx"]
RETURN_REASONS = ["Defective", "Wrong Item", "Customer Dissatisfaction"]


def key_buckets(parent: DataFrame, key: str) -> DataFrame:
    """Every distinct non-null key of ``parent`` with the hash bucket it falls into."""
    return (parent.select(key).filter(F.col(key).isNotNull()).distinct()
            .withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(BUCKETS))))


def draw_key(rows: DataFrame, parent: DataFrame, key: str, seed: int, draw: str) -> DataFrame:
    """Adds ``key``: one of the distinct keys of ``parent``, drawn uniformly for every row by its ``_i``.

    Each row draws a position among all keys. The sizes of the hash buckets tell which bucket holds the position, and
    only the keys of buckets that were drawn are sorted and numbered. A parent without keys gives nulls.
    """
    keys = key_buckets(parent, key)
    sizes = sorted((r["_bucket"], r["count"]) for r in keys.groupBy("_bucket").count().collect())
    if not sizes:
        return rows.withColumn(key, F.lit(None).cast("string"))
    ends = list(accumulate(size for _, size in sizes))
    starts = rows.sparkSession.createDataFrame(
        [(float(i), bucket, end - size) for i, ((bucket, size), end) in enumerate(zip(sizes, ends))],
        "_slot double, _bucket long, _start long")
    find = Bucketizer(splits=[-math.inf, *map(float, ends), math.inf], inputCol="_position", outputCol="_slot")
    drawn = (find.transform(rows.withColumn("_position", keyed_position(seed, draw, "_i", ends[-1])))
             .join(F.broadcast(starts), "_slot")
             .withColumn("_place", F.col("_position") - F.col("_start") + 1)
             .drop("_slot", "_start", "_position"))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(key))
    numbered = (keys.join(F.broadcast(drawn.select("_bucket").distinct()), "_bucket", "left_semi")
                .withColumn("_place", place.cast("long")))
    return drawn.join(numbered, ["_bucket", "_place"]).drop("_bucket", "_place")


def _ids(spark: SparkSession, n: int) -> DataFrame:
    return spark.range(1, n + 1).withColumnRenamed("id", "_i")


def _days_before(as_of: dt.date, seed: int, draw: str, low: int, high: int) -> Column:
    return F.date_sub(F.lit(as_of), keyed_int(seed, draw, "_i", low, high))


def _money(seed: int, draw: str, low: float, span: float, precision: int) -> Column:
    value = F.round(F.lit(low) + keyed_uniform(seed, draw, "_i") * F.lit(span), 2)
    return value.cast(f"decimal({precision},2)")


def generate_orders(customers: DataFrame, regions: DataFrame, n: int = 120, seed: int = DEFAULT_SEED,
                    as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Orders with a uniform customer and (independently) region, a date within the year before
    ``as_of`` and a total uniform in [100, 5100)."""
    spark = customers.sparkSession
    rows = _ids(spark, n)
    rows = draw_key(rows, customers, "customer_id", seed, "orders.customer")
    rows = draw_key(rows, regions, "region_id", seed, "orders.region")
    return rows.select(padded_id("O", "_i").alias("order_id"), "customer_id",
                       _days_before(as_of, seed, "orders.date", 0, 364).alias("order_date"),
                       "region_id", _money(seed, "orders.total", 100, 5000, 12).alias("total_amount"))


def generate_order_lines(orders: DataFrame, products: DataFrame, n: int = 349,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """Lines with a uniform order and product, quantity 1..5, unit price in [150, 950), a discount
    amount in [0, 15) and net = round(quantity x unit price - discount, 2)."""
    spark = orders.sparkSession
    rows = _ids(spark, n)
    rows = draw_key(rows, orders, "order_id", seed, "lines.order")
    rows = draw_key(rows, products, "product_id", seed, "lines.product")
    rows = rows.select("_i", "order_id", "product_id",
                       keyed_int(seed, "lines.quantity", "_i", 1, 5).alias("quantity"),
                       _money(seed, "lines.price", 150, 800, 10).alias("unit_price"),
                       _money(seed, "lines.discount", 0, 15, 5).alias("discount"))
    net = F.round(F.col("quantity") * F.col("unit_price") - F.col("discount"), 2)
    return rows.select(padded_id("OL", "_i").alias("order_line_id"), "order_id", "product_id",
                       "quantity", "unit_price", "discount", net.cast("decimal(10,2)")
                       .alias("net_amount"))


def generate_shipments(orders: DataFrame, n: int = 249, seed: int = DEFAULT_SEED,
                       as_of: dt.date = DEFAULT_AS_OF, carriers: list[str] | None = None
                       ) -> DataFrame:
    """Shipments of uniform orders dispatched 0..299 days before ``as_of``, delivered 0..6 days
    later whatever the status; Delivered with probability 0.8, each carrier with 0.5."""
    carriers = carriers or CARRIERS
    spark = orders.sparkSession
    rows = draw_key(_ids(spark, n), orders, "order_id", seed, "shipments.order")
    ship = _days_before(as_of, seed, "shipments.ship", 0, 299)
    return rows.select(
        padded_id("S", "_i").alias("shipment_id"), "order_id", ship.alias("ship_date"),
        F.date_add(ship, keyed_int(seed, "shipments.delivery", "_i", 0, 6)).alias("delivery_date"),
        F.when(keyed_uniform(seed, "shipments.status", "_i") < 0.8, "Delivered")
         .otherwise("In Transit").alias("status"),
        F.when(keyed_uniform(seed, "shipments.carrier", "_i") < 0.5, carriers[0])
         .otherwise(carriers[1]).alias("carrier"))


def generate_returns(order_lines: DataFrame, n: int = 99, lines_eligible: int = 250,
                     seed: int = DEFAULT_SEED, as_of: dt.date = DEFAULT_AS_OF,
                     reasons: list[str] | None = None) -> DataFrame:
    """Returns of uniform lines among the ``lines_eligible`` lowest-numbered lines, dated 0..179
    days before ``as_of``. Each reason test draws afresh, so the reasons split 40 / 42 / 18 %."""
    reasons = reasons or RETURN_REASONS
    spark = order_lines.sparkSession
    number = F.regexp_extract("order_line_id", r"(\d+)$", 1).cast("decimal(38,0)")
    eligible = (order_lines.select("order_line_id").distinct()
                .orderBy(number.asc_nulls_last(), F.col("order_line_id")).limit(lines_eligible))
    rows = draw_key(_ids(spark, n), eligible, "order_line_id", seed, "returns.line")
    reason = (F.when(keyed_uniform(seed, "returns.reason1", "_i") < 0.4, reasons[0])
               .when(keyed_uniform(seed, "returns.reason2", "_i") < 0.7, reasons[1])
               .otherwise(reasons[2]))
    return rows.select(padded_id("R", "_i").alias("return_id"), "order_line_id",
                       _days_before(as_of, seed, "returns.date", 0, 179).alias("return_date"),
                       reason.alias("reason"),
                       _money(seed, "returns.refund", 50, 600, 10).alias("refund_amount"))


def generate_campaign_responses(campaigns: DataFrame, customers: DataFrame, n: int = 119,
                                seed: int = DEFAULT_SEED, as_of: dt.date = DEFAULT_AS_OF
                                ) -> DataFrame:
    """Responses of uniform customers to uniform campaigns dated 0..59 days before ``as_of``,
    Clicked with probability 0.6, else Purchased."""
    spark = campaigns.sparkSession
    rows = _ids(spark, n)
    rows = draw_key(rows, campaigns, "campaign_id", seed, "responses.campaign")
    rows = draw_key(rows, customers, "customer_id", seed, "responses.customer")
    return rows.select(padded_id("RESP", "_i").alias("response_id"), "campaign_id", "customer_id",
                       _days_before(as_of, seed, "responses.date", 0, 59).alias("response_date"),
                       F.when(keyed_uniform(seed, "responses.type", "_i") < 0.6, "Clicked")
                        .otherwise("Purchased").alias("response_type"))


# ----------------------------------------------------------------------------- jobs over a folder

def generate_orders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Feeds(spark, base_dir)
    return generate_orders(f.customers, f.regions)


def generate_order_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Feeds(spark, base_dir)
    return generate_order_lines(f.customer_orders, f.products)


def generate_shipments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return generate_shipments(Feeds(spark, base_dir).customer_orders)


def generate_returns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return generate_returns(Feeds(spark, base_dir).order_lines)


def generate_campaign_responses_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Feeds(spark, base_dir)
    return generate_campaign_responses(f.campaigns, f.customers)
