"""Data-quality jobs: declared constraints checked over data, orphans, anomalies and lateness.

The mart declares NOT NULL columns, primary keys and foreign keys but Parquet enforces none of
them, so these jobs report violations. Child keys are pre-aggregated before they are matched to
parent keys, so a hot key costs one row per task rather than one per occurrence.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from martgraph.functions.dates import before_end_of_day, lag_days, written_after_days
from martgraph.operators.constraints import check_foreign_key, check_not_null, check_primary_key
from martgraph.operators.versions import latest_by_key
from martgraph.plans.sales import current_orders, unique_lines
from martgraph.session import new_run_dir
from martgraph.sources.schemas import NOT_NULL_COLUMNS, MART_FEEDS, feed_schema, key_column
from martgraph.sources.tables import Feeds

MART_TABLE_FEEDS = list(MART_FEEDS.values())
FEED_REQUIRED = {MART_FEEDS[t]: cols for t, cols in NOT_NULL_COLUMNS.items()}

# Every reference between feeds: (child feed, column, parent feed, parent key). The last one,
# shipments to orders, is not declared by the mart but is checked like the others.
FEED_LINKS = [
    ("products", "category_id", "product_taxonomy", "category_id"),
    ("customers", "region_id", "regions", "region_id"),
    ("customer_orders", "customer_id", "customers", "customer_id"),
    ("customer_orders", "region_id", "regions", "region_id"),
    ("order_lines", "order_id", "customer_orders", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("order_returns", "order_line_id", "order_lines", "order_line_id"),
    ("campaign_responses", "campaign_id", "campaigns", "campaign_id"),
    ("campaign_responses", "customer_id", "customers", "customer_id"),
    ("shipments", "order_id", "customer_orders", "order_id"),
]

# Business date of each versioned feed (customers and products have none).
BUSINESS_DATE = {"customer_orders": "order_date", "shipments": "ship_date",
                 "order_returns": "return_date", "campaign_responses": "response_date"}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_not_null_report(feeds: Feeds) -> DataFrame:
    """NULL counts of every declared NOT NULL column, all feed rows, zero counts kept."""
    return _union([check_not_null(feeds.table(t), cols)
                   .select(F.lit(t).alias("table_name"), "column_name", "null_count")
                   for t, cols in FEED_REQUIRED.items()])


def check_primary_key_report(feeds: Feeds) -> DataFrame:
    """Key values (first column) on two or more rows of each feed, identical repeats included."""
    return _union([check_primary_key(feeds.table(t), key_column(t))
                   .select(F.lit(t).alias("table_name"), "key_value", "row_count")
                   for t in MART_TABLE_FEEDS])


def orphan_order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct order-line rows whose non-NULL order id matches no order (any version)."""
    return check_foreign_key(lines.distinct(), orders, "order_id")


def mart_orphan_report(feeds: Feeds) -> DataFrame:
    """Every dangling reference: (child_table, fk_column, parent_table, orphan_key, child_rows).

    Only rows without a parent are counted by key, so no task holds all keys of its part of a feed.
    """
    frames = []
    for child, col, parent, pkey in FEED_LINKS:
        keys = feeds.table(child).filter(F.col(col).isNotNull()).select(F.col(col).alias("orphan_key"))
        parents = feeds.table(parent).select(F.col(pkey).alias("orphan_key"))
        orphans = keys.join(parents, "orphan_key", "left_anti")
        frames.append(orphans.groupBy("orphan_key").agg(F.count(F.lit(1)).alias("child_rows")).select(
            F.lit(child).alias("child_table"), F.lit(col).alias("fk_column"),
            F.lit(parent).alias("parent_table"), "orphan_key", "child_rows"))
    return _union(frames)


def feed_profile(feeds: Feeds) -> DataFrame:
    """Per versioned feed: rows, distinct rows, keys, repeats, superseded versions, late rows.

    One aggregation per feed: rows are first grouped by all columns (which counts repeats), then
    summarised.
    """
    frames = []
    for t in ("customers", "products", "customer_orders", "order_lines", "shipments",
              "order_returns", "campaign_responses"):
        df = feeds.table(t)
        if t == "order_lines":
            date = current_orders(feeds.customer_orders, ["order_date"])
            df = df.join(date.withColumnRenamed("order_id", "_oid"),
                         df["order_id"] == F.col("_oid"), "left").drop("_oid")
            late = written_after_days("order_date", "updated_at", 7)
            cols = feed_schema(t).names + ["order_date"]
        elif t in BUSINESS_DATE:
            late = written_after_days(BUSINESS_DATE[t], "updated_at", 7)
            cols = feed_schema(t).names
        else:
            late = None
            cols = feed_schema(t).names
        grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        late_rows = (F.sum(F.when(late, F.col("_n")).otherwise(0)) if late is not None
                     else F.lit(None))
        frames.append(grouped.agg(
            F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct(key_column(t)).alias("keys"), late_rows.cast("bigint").alias("late_rows"))
            .select(F.lit(t).alias("table_name"), "rows", "distinct_rows", "keys",
                    (F.col("rows") - F.col("distinct_rows")).alias("repeats"),
                    (F.col("distinct_rows") - F.col("keys")).alias("superseded"), "late_rows"))
    return _union(frames)


LINE_RULES = ["null_quantity", "nonpositive_quantity", "null_price", "null_net", "net_mismatch",
              "orphan_order", "orphan_product"]


def classify_order_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every line (one per ``order_line_id``) with ``reasons``, the rules it breaks, in order."""
    l = unique_lines(lines, ["order_id", "product_id", "quantity", "unit_price", "discount",
                             "net_amount", "updated_at"])
    known_orders = orders.select(F.col("order_id").alias("_o"), F.lit(True).alias("_has_order")) \
                         .distinct()
    known_products = products.select(F.col("product_id").alias("_p"),
                                     F.lit(True).alias("_has_product")).distinct()
    j = (l.join(known_orders, l["order_id"] == F.col("_o"), "left")
          .join(known_products, l["product_id"] == F.col("_p"), "left"))
    q, p, n = F.col("quantity"), F.col("unit_price"), F.col("net_amount")
    expected = q * p - F.coalesce(F.col("discount"), F.lit(0).cast("decimal(5,2)"))
    tests = {
        "null_quantity": q.isNull(),
        "nonpositive_quantity": q <= 0,
        "null_price": p.isNull(),
        "null_net": n.isNull(),
        "net_mismatch": q.isNotNull() & p.isNotNull() & n.isNotNull() & (n != expected),
        "orphan_order": F.col("_has_order").isNull(),
        "orphan_product": F.col("_has_product").isNull(),
    }
    reasons = F.filter(F.array(*[F.when(F.coalesce(tests[r], F.lit(False)), F.lit(r))
                                 for r in LINE_RULES]), lambda x: x.isNotNull())
    return j.withColumn("reasons", reasons).drop("_o", "_p", "_has_order", "_has_product")


def quarantine_invalid_order_lines(lines: DataFrame, orders: DataFrame, products: DataFrame,
                                   out_dir: str | None = None) -> DataFrame:
    """Lines breaking at least one rule, with their reasons. With ``out_dir``, clean lines are
    written to ``<out_dir>/order_lines`` and quarantined lines with reasons to
    ``<out_dir>/order_lines_quarantine``, and the quarantine table is read back."""
    classified = classify_order_lines(lines, orders, products)
    bad = classified.filter(F.size("reasons") > 0)
    if out_dir is None:
        return bad.select("order_line_id", "reasons")
    classified.filter(F.size("reasons") == 0).drop("reasons").write.parquet(f"{out_dir}/order_lines")
    bad.write.parquet(f"{out_dir}/order_lines_quarantine")
    spark = lines.sparkSession
    return spark.read.parquet(f"{out_dir}/order_lines_quarantine").select("order_line_id", "reasons")


def suspicious_refunds(returns: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Returns that refund more than the line's net amount, precede the order, or name no line."""
    r = returns.select("return_id", "order_line_id", "return_date", "refund_amount").distinct()
    l = unique_lines(lines, ["order_id", "net_amount"]).withColumn("_line", F.lit(True))
    o = current_orders(orders, ["order_date"])
    j = r.join(l, "order_line_id", "left").join(o, "order_id", "left")
    flags = j.select(
        "return_id",
        F.coalesce(F.col("refund_amount") > F.col("net_amount"), F.lit(False)).alias("over_refund"),
        F.coalesce(F.col("return_date") < F.col("order_date"), F.lit(False)).alias("before_order"),
        F.col("_line").isNull().alias("orphan_line"))
    return flags.filter(F.col("over_refund") | F.col("before_order") | F.col("orphan_line"))


def shipment_anomalies(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Shipments delivered before dispatch, dispatched before their order, or of no order."""
    s = latest_by_key(shipments.select("shipment_id", "order_id", "ship_date", "delivery_date",
                                       "updated_at"), "shipment_id")
    o = current_orders(orders, ["order_date"]).withColumn("_order", F.lit(True))
    j = s.join(o, "order_id", "left")
    flags = j.select(
        "shipment_id",
        F.coalesce(F.col("delivery_date") < F.col("ship_date"), F.lit(False))
         .alias("delivered_before_shipped"),
        F.coalesce(F.col("ship_date") < F.col("order_date"), F.lit(False))
         .alias("shipped_before_order"),
        F.col("_order").isNull().alias("orphan_order"))
    return flags.filter(F.col("delivered_before_shipped") | F.col("shipped_before_order")
                        | F.col("orphan_order"))


def unit_price_vs_list(lines: DataFrame, products: DataFrame, orders: DataFrame,
                       threshold: float = 0.2) -> DataFrame:
    """Lines sold more than ``threshold`` away from the product's list price at order time.

    The list price is that of the product version with the greatest ``updated_at`` on or before
    the end of the order date; without such a version the earliest; without a known order date the
    current one. A point-in-time join: lines meet every version of their product (products have a
    handful of versions each) and a per-line window picks one.
    """
    l = (unique_lines(lines, ["order_id", "product_id", "unit_price"])
         .filter(F.col("unit_price").isNotNull()))
    o = current_orders(orders, ["order_date"])
    lo = l.join(o, "order_id", "left")
    v = products.select(F.col("product_id").alias("_pid"), F.col("price").alias("list_price"),
                        F.col("updated_at").alias("_v_ts"))
    j = lo.join(v, lo["product_id"] == v["_pid"], "inner")
    known = F.col("order_date").isNotNull()
    fits = known & before_end_of_day("_v_ts", "order_date")
    ts = F.unix_micros("_v_ts")
    pick = Window.partitionBy("order_line_id").orderBy(
        F.when(~known, 0).when(fits, 1).otherwise(2),
        F.when(~known | fits, -ts).otherwise(ts))
    chosen = j.withColumn("_rank", F.row_number().over(pick)).filter("_rank = 1")
    dev = (F.col("unit_price").cast("double") / F.col("list_price").cast("double")) - 1
    return (chosen.filter(F.col("list_price") > 0)
                  .select("order_line_id", "product_id", "unit_price", "list_price",
                          dev.alias("deviation"))
                  .filter(F.abs("deviation") > threshold))


def late_arrival_report(feeds: Feeds) -> DataFrame:
    """Rows per (feed, month of business date): count, rows more than 7 days late, worst lag."""
    orders_dates = current_orders(feeds.customer_orders, ["order_date"])
    sources = {
        "customer_orders": feeds.customer_orders.select(F.col("order_date").alias("_d"),
                                                        "updated_at"),
        "order_lines": feeds.order_lines.select("order_id", "updated_at")
                            .join(orders_dates, "order_id", "inner")
                            .select(F.col("order_date").alias("_d"), "updated_at"),
        "shipments": feeds.shipments.select(F.col("ship_date").alias("_d"), "updated_at"),
        "order_returns": feeds.order_returns.select(F.col("return_date").alias("_d"), "updated_at"),
        "campaign_responses": feeds.campaign_responses.select(F.col("response_date").alias("_d"),
                                                              "updated_at"),
    }
    frames = []
    for name, df in sources.items():
        lag = lag_days("_d", "updated_at")
        frames.append(df.filter(F.col("_d").isNotNull())
                        .groupBy(F.trunc("_d", "month").alias("month"))
                        .agg(F.count(F.lit(1)).alias("rows"),
                             F.count_if(lag > 7).alias("late_rows"),
                             F.max(lag).alias("max_lag_days"))
                        .select(F.lit(name).alias("table_name"), "month", "rows", "late_rows",
                                "max_lag_days"))
    return _union(frames)


# ----------------------------------------------------------------------------- jobs over a folder

def check_not_null_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_not_null_report(Feeds(spark, base_dir))


def check_primary_key_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_primary_key_report(Feeds(spark, base_dir))


def check_foreign_key_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Feeds(spark, base_dir)
    return orphan_order_lines(f.order_lines, f.customer_orders)


def mart_orphan_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mart_orphan_report(Feeds(spark, base_dir))


def feed_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_profile(Feeds(spark, base_dir))


def quarantine_invalid_order_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Feeds(spark, base_dir)
    return quarantine_invalid_order_lines(f.order_lines, f.customer_orders, f.products,
                                          out_dir=new_run_dir(spark, "order_lines_checked"))


def suspicious_refunds_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Feeds(spark, base_dir)
    return suspicious_refunds(f.order_returns, f.order_lines, f.customer_orders)


def shipment_anomalies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Feeds(spark, base_dir)
    return shipment_anomalies(f.shipments, f.customer_orders)


def unit_price_vs_list_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Feeds(spark, base_dir)
    return unit_price_vs_list(f.order_lines, f.products, f.customer_orders, threshold=0.2)


def late_arrival_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_arrival_report(Feeds(spark, base_dir))


# ----------------------------------------------------------------------------- reference SQL

_NOT_NULL_PAIRS = [(t, c) for t, cols in FEED_REQUIRED.items() for c in cols]
CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) - count({c}) AS null_count "
    f"FROM {t}" for t, c in _NOT_NULL_PAIRS)

CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {key_column(t)} AS key_value, count(*) AS row_count FROM {t} "
    f"WHERE {key_column(t)} IS NOT NULL GROUP BY {key_column(t)} HAVING count(*) > 1"
    for t in MART_TABLE_FEEDS)

CHECK_FOREIGN_KEY_SQL = """
SELECT DISTINCT * FROM order_lines l
WHERE l.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_orders o WHERE o.order_id = l.order_id)
"""

MART_ORPHAN_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS child_table, '{col}' AS fk_column, '{p}' AS parent_table, "
    f"{col} AS orphan_key, count(*) AS child_rows FROM {c} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL) "
    f"GROUP BY {col}" for c, col, p, pk in FEED_LINKS)

_LATEST_ORDERS = """(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (
    PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM customer_orders) WHERE rn = 1)"""


def _profile_sql(t: str) -> str:
    key = key_column(t)
    if t == "order_lines":
        src = (f"(SELECT l.*, o.order_date AS _bd FROM order_lines l LEFT JOIN {_LATEST_ORDERS} o "
               f"ON l.order_id = o.order_id)")
        late = "count(*) FILTER (WHERE updated_at > _bd::TIMESTAMP + INTERVAL 7 DAY)"
    elif t in BUSINESS_DATE:
        src = t
        late = (f"count(*) FILTER (WHERE updated_at > {BUSINESS_DATE[t]}::TIMESTAMP "
                f"+ INTERVAL 7 DAY)")
    else:
        src, late = t, "CAST(NULL AS BIGINT)"
    return (f"SELECT '{t}' AS table_name, count(*) AS rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
            f"count(DISTINCT {key}) AS keys, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeats, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) - count(DISTINCT {key}) "
            f"AS superseded, {late} AS late_rows FROM {src}")


FEED_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(t) for t in (
    "customers", "products", "customer_orders", "order_lines", "shipments", "order_returns",
    "campaign_responses"))

QUARANTINE_INVALID_ORDER_LINES_SQL = """
WITH l AS (SELECT DISTINCT order_line_id, order_id, product_id, quantity, unit_price, discount,
                  net_amount FROM order_lines),
f AS (
  SELECT order_line_id, list_filter([
    CASE WHEN quantity IS NULL THEN 'null_quantity' END,
    CASE WHEN quantity <= 0 THEN 'nonpositive_quantity' END,
    CASE WHEN unit_price IS NULL THEN 'null_price' END,
    CASE WHEN net_amount IS NULL THEN 'null_net' END,
    CASE WHEN quantity IS NOT NULL AND unit_price IS NOT NULL AND net_amount IS NOT NULL
          AND net_amount <> quantity * unit_price - coalesce(discount, 0) THEN 'net_mismatch' END,
    CASE WHEN order_id NOT IN (SELECT order_id FROM customer_orders) THEN 'orphan_order' END,
    CASE WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'orphan_product' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM l)
SELECT order_line_id, reasons FROM f WHERE len(reasons) > 0
"""

SUSPICIOUS_REFUNDS_SQL = f"""
WITH r AS (SELECT DISTINCT return_id, order_line_id, return_date, refund_amount FROM order_returns),
l AS (SELECT DISTINCT order_line_id, order_id, net_amount FROM order_lines),
j AS (SELECT r.return_id,
             coalesce(r.refund_amount > l.net_amount, false) AS over_refund,
             coalesce(r.return_date < o.order_date, false) AS before_order,
             l.order_line_id IS NULL AS orphan_line
      FROM r LEFT JOIN l ON r.order_line_id = l.order_line_id
             LEFT JOIN {_LATEST_ORDERS} o ON l.order_id = o.order_id)
SELECT * FROM j WHERE over_refund OR before_order OR orphan_line
"""

SHIPMENT_ANOMALIES_SQL = f"""
WITH s AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (
    PARTITION BY shipment_id ORDER BY updated_at DESC) AS rn FROM shipments) WHERE rn = 1),
j AS (SELECT s.shipment_id,
             coalesce(s.delivery_date < s.ship_date, false) AS delivered_before_shipped,
             coalesce(s.ship_date < o.order_date, false) AS shipped_before_order,
             o.order_id IS NULL AS orphan_order
      FROM s LEFT JOIN {_LATEST_ORDERS} o ON s.order_id = o.order_id)
SELECT * FROM j WHERE delivered_before_shipped OR shipped_before_order OR orphan_order
"""

UNIT_PRICE_VS_LIST_SQL = f"""
WITH l AS (SELECT DISTINCT order_line_id, order_id, product_id, unit_price FROM order_lines
           WHERE unit_price IS NOT NULL),
lo AS (SELECT l.*, o.order_date FROM l LEFT JOIN {_LATEST_ORDERS} o ON l.order_id = o.order_id),
c AS (SELECT lo.*, p.price AS list_price, p.updated_at AS vts,
             lo.order_date IS NOT NULL
               AND p.updated_at < lo.order_date::TIMESTAMP + INTERVAL 1 DAY AS fits
      FROM lo JOIN products p ON p.product_id = lo.product_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY order_line_id ORDER BY
             CASE WHEN order_date IS NULL THEN 0 WHEN fits THEN 1 ELSE 2 END,
             CASE WHEN order_date IS NULL OR fits THEN -epoch_us(vts) ELSE epoch_us(vts) END) AS k
           FROM c)
SELECT order_line_id, product_id, unit_price, list_price,
       unit_price::DOUBLE / list_price::DOUBLE - 1 AS deviation
FROM ranked WHERE k = 1 AND list_price > 0
  AND abs(unit_price::DOUBLE / list_price::DOUBLE - 1) > 0.2
"""


def _late_sql(name: str, src: str, date: str) -> str:
    lag = f"CAST(floor((epoch_us(updated_at) - epoch_us({date}::TIMESTAMP)) / 86400000000) AS INT)"
    return (f"SELECT '{name}' AS table_name, CAST(date_trunc('month', {date}) AS DATE) AS month, "
            f"count(*) AS rows, count(*) FILTER (WHERE {lag} > 7) AS late_rows, "
            f"max({lag}) AS max_lag_days FROM {src} WHERE {date} IS NOT NULL GROUP BY 1, 2")


LATE_ARRIVAL_REPORT_SQL = "\nUNION ALL\n".join([
    _late_sql("customer_orders", "customer_orders", "order_date"),
    _late_sql("order_lines", f"(SELECT l.updated_at, o.order_date FROM order_lines l "
                             f"JOIN {_LATEST_ORDERS} o ON l.order_id = o.order_id)", "order_date"),
    _late_sql("shipments", "shipments", "ship_date"),
    _late_sql("order_returns", "order_returns", "return_date"),
    _late_sql("campaign_responses", "campaign_responses", "response_date"),
])
