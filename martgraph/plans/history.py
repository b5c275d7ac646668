"""Version history of the feeds: current states, validity intervals, deduplication and upserts.

Feeds deliver several versions of a key over time, in ``updated_at`` order, and sometimes deliver
the same row twice. Current state means the version with the greatest ``updated_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from martgraph.functions.text import canonical_label, collapse_spaces, identity_text
from martgraph.operators.upsert import UpsertStore
from martgraph.operators.versions import latest_by_key, one_per_key
from martgraph.session import new_run_dir
from martgraph.sources.schemas import feed_schema
from martgraph.sources.tables import Feeds

PRODUCT_STATUSES = ["Active", "Planned", "Retired"]
SHIPMENT_STATUSES = ["Delivered", "In Transit"]


def current_customers(customers: DataFrame) -> DataFrame:
    """Latest version of every customer, all columns as stored."""
    return latest_by_key(customers, "customer_id")


def current_products(products: DataFrame) -> DataFrame:
    """Latest version of every product with status written as Active, Planned or Retired."""
    cur = latest_by_key(products, "product_id")
    return cur.withColumn("status", canonical_label("status", PRODUCT_STATUSES))


def normalise_shipments(shipments: DataFrame) -> DataFrame:
    """Status and carrier trimmed with inner spaces collapsed; status in canonical spelling."""
    return (shipments
            .withColumn("status", canonical_label("status", SHIPMENT_STATUSES,
                                                  fallback=collapse_spaces("status")))
            .withColumn("carrier", collapse_spaces("carrier")))


def shipment_current_status(shipments: DataFrame) -> DataFrame:
    """Latest version of every shipment (only ``updated_at`` decides), normalised."""
    return normalise_shipments(latest_by_key(shipments, "shipment_id"))


SCD2_COLUMNS = ["customer_id", "customer_name", "segment", "email", "phone", "region_id",
                "partner_id"]


def customer_history(customers: DataFrame) -> DataFrame:
    """One row per distinct customer version with ``valid_from``/``valid_to``/``is_current``."""
    versions = customers.distinct()
    w = Window.partitionBy("customer_id").orderBy("updated_at")
    return (versions.withColumn("valid_to", F.lead("updated_at").over(w))
                    .select(*SCD2_COLUMNS, F.col("updated_at").alias("valid_from"), "valid_to",
                            F.col("valid_to").isNull().alias("is_current")))


def merge_customer_history(history: DataFrame, new_versions: DataFrame) -> DataFrame:
    """Merge new customer versions into a stored history, closing the previous current rows.

    Customers without new versions keep their rows untouched; for the others the intervals are
    recomputed from their stored and new versions together.
    """
    incoming = new_versions.select(*SCD2_COLUMNS, "updated_at")
    touched = incoming.select("customer_id").distinct()
    untouched = history.join(touched, "customer_id", "left_anti")
    reopened = (history.join(touched, "customer_id", "left_semi")
                       .select(*SCD2_COLUMNS, F.col("valid_from").alias("updated_at")))
    recomputed = customer_history(reopened.unionByName(incoming))
    return untouched.unionByName(recomputed)


def company_keys(customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What tells a company, (customer_id, match_key): normalised e-mails, and names with their region."""
    v = customers.select("customer_id", "region_id",
                         identity_text("email").alias("_email"),
                         identity_text("customer_name").alias("_name"))
    by_email = (v.filter(F.col("_email").isNotNull() & (F.col("_email") != ""))
                 .select("customer_id", F.col("_email").alias("match_key")).distinct())
    by_name = (v.filter(F.col("_name").isNotNull() & F.col("region_id").isNotNull())
                .select("customer_id", F.concat_ws("\u0000", "_name", "region_id")
                        .alias("match_key")).distinct())
    return by_email, by_name


def duplicate_customer_candidates(customers: DataFrame, salt_buckets: int = 8) -> DataFrame:
    """Unordered pairs of customer ids probably entered twice for the same company.

    Two ids match when some versions share a non-empty normalised e-mail, or the same normalised
    name and the same region. Normalisation is NFKC, trim, inner white space collapsed and case
    folding. Each self-join is salted so that a very common match key is split over several tasks.
    """
    by_email, by_name = company_keys(customers)

    def pairs(keys: DataFrame, flag: str) -> DataFrame:
        a = keys.select(F.col("customer_id").alias("id_a"), "match_key",
                        F.pmod(F.xxhash64("customer_id"), F.lit(salt_buckets)).alias("_salt"))
        b = (keys.select(F.col("customer_id").alias("id_b"), F.col("match_key").alias("_k"))
                 .withColumn("_salt_b", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))))
        j = a.join(b, (a["match_key"] == b["_k"]) & (a["_salt"] == b["_salt_b"]))
        return (j.filter(F.col("id_a") < F.col("id_b")).select("id_a", "id_b").distinct()
                 .withColumn(flag, F.lit(True)))

    both = pairs(by_email, "_e").join(pairs(by_name, "_n"), ["id_a", "id_b"], "full_outer")
    rule = (F.when(F.col("_e") & F.col("_n"), "both")
             .when(F.col("_e"), "email").otherwise("name_region"))
    return both.select("id_a", "id_b", F.coalesce(rule, F.lit("name_region")).alias("match_rule"))


# ----------------------------------------------------------------------------- jobs over a folder

def current_customers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_customers(Feeds(spark, base_dir).customers)


def current_products_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_products(Feeds(spark, base_dir).products)


def shipment_current_status_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return shipment_current_status(Feeds(spark, base_dir).shipments)


def customer_history_scd2_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Builds the stored history from the older half of the feed, merges the newer half into it
    and returns the stored result."""
    feed = Feeds(spark, base_dir).customers
    lo, hi = feed.agg(F.min("updated_at"), F.max("updated_at")).first()
    root = new_run_dir(spark, "customer_history")
    if lo is None:
        return customer_history(feed)
    cut = lo + (hi - lo) / 2
    first = customer_history(feed.filter(F.col("updated_at") <= F.lit(cut)))
    first.write.parquet(f"{root}/v1")
    stored = spark.read.parquet(f"{root}/v1")
    merged = merge_customer_history(stored, feed.filter(F.col("updated_at") > F.lit(cut)))
    merged.write.parquet(f"{root}/v2")
    return spark.read.parquet(f"{root}/v2")


def dedupe_order_lines(lines: DataFrame) -> DataFrame:
    """One row per order line as delivered; identical repeated deliveries collapse."""
    return one_per_key(lines, "order_line_id")


def dedupe_order_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the deduplicated order lines and returns the written table."""
    out = new_run_dir(spark, "order_lines_deduplicated")
    dedupe_order_lines(Feeds(spark, base_dir).order_lines).write.parquet(out)
    return spark.read.schema(feed_schema("order_lines")).parquet(out)


def upsert_orders_job(spark: SparkSession, base_dir: str, batches: int = 3) -> DataFrame:
    """Applies the order feed to a stored orders table in batches of ascending ``updated_at``,
    re-applies the last batch (which must change nothing) and returns the stored table."""
    feed = Feeds(spark, base_dir).customer_orders
    store = UpsertStore(spark, new_run_dir(spark, "orders"), feed_schema("customer_orders"),
                        "order_id")
    lo, hi = feed.agg(F.min("updated_at"), F.max("updated_at")).first()
    if lo is None:
        return store.read()
    bounds = [lo + (hi - lo) * i / batches for i in range(1, batches)]
    edges = [None, *bounds, None]
    batch = None
    for i in range(batches):
        batch = feed
        if edges[i] is not None:
            batch = batch.filter(F.col("updated_at") > F.lit(edges[i]))
        if edges[i + 1] is not None:
            batch = batch.filter(F.col("updated_at") <= F.lit(edges[i + 1]))
        store.merge(batch, batch_id=f"batch-{i}")
    store.merge(batch, batch_id=f"batch-{batches - 1}-retry")
    return store.read()


def duplicate_customer_candidates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_customer_candidates(Feeds(spark, base_dir).customers)


# ----------------------------------------------------------------------------- reference SQL

def _latest_sql(table: str, key: str) -> str:
    return (f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY updated_at DESC) AS rn FROM {table}) WHERE rn = 1")


CURRENT_CUSTOMERS_SQL = _latest_sql("customers", "customer_id")

CURRENT_PRODUCTS_SQL = f"""
SELECT product_id, product_name, category_id, launch_date, price,
       CASE lower(trim(regexp_replace(status, '\\s+', ' ', 'g')))
         WHEN 'active' THEN 'Active' WHEN 'planned' THEN 'Planned'
         WHEN 'retired' THEN 'Retired' ELSE status END AS status, updated_at
FROM ({_latest_sql('products', 'product_id')})
"""

SHIPMENT_CURRENT_STATUS_SQL = f"""
SELECT shipment_id, order_id, ship_date, delivery_date,
       CASE lower(trim(regexp_replace(status, '\\s+', ' ', 'g')))
         WHEN 'delivered' THEN 'Delivered' WHEN 'in transit' THEN 'In Transit'
         ELSE trim(regexp_replace(status, '\\s+', ' ', 'g')) END AS status,
       trim(regexp_replace(carrier, '\\s+', ' ', 'g')) AS carrier, updated_at
FROM ({_latest_sql('shipments', 'shipment_id')})
"""

CUSTOMER_HISTORY_SCD2_SQL = """
WITH v AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at) AS rn FROM customers)
  WHERE rn = 1)
SELECT customer_id, customer_name, segment, email, phone, region_id, partner_id,
       updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) IS NULL AS is_current
FROM v
"""

DEDUPE_ORDER_LINES_SQL = "SELECT DISTINCT * FROM order_lines"

UPSERT_ORDERS_SQL = _latest_sql("customer_orders", "order_id")
