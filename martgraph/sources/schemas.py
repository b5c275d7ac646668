"""Declared schemas of the raw feeds and of the eleven mart tables.

Feeds carry an ``updated_at`` timestamp per delivered version; the mart tables are the same columns
without it. The first column of every table is its key. Schemas are fixed here and never inferred
from values.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _TS, _I = T.StringType(), T.DateType(), T.TimestampType(), T.IntegerType()


def _dec(precision: int) -> T.DecimalType:
    return T.DecimalType(precision, 2)


# Raw feed columns and types, as delivered.
FEED_COLUMNS = {
    "regions": [("region_id", _S), ("region_name", _S), ("country", _S), ("geo_cluster", _S)],
    "product_taxonomy": [("category_id", _S), ("category_name", _S), ("parent_category_id", _S),
                         ("tags", T.ArrayType(_S))],
    "competitors": [("competitor_id", _S), ("competitor_name", _S), ("hq_region", _S),
                    ("website", _S)],
    "campaigns": [("campaign_id", _S), ("campaign_name", _S), ("start_date", _D),
                  ("end_date", _D), ("target_segment", _S)],
    "customers": [("customer_id", _S), ("customer_name", _S), ("segment", _S), ("email", _S),
                  ("phone", _S), ("region_id", _S), ("partner_id", _S), ("updated_at", _TS)],
    "products": [("product_id", _S), ("product_name", _S), ("category_id", _S),
                 ("launch_date", _D), ("price", _dec(10)), ("status", _S), ("updated_at", _TS)],
    "customer_orders": [("order_id", _S), ("customer_id", _S), ("order_date", _D),
                        ("region_id", _S), ("total_amount", _dec(12)), ("updated_at", _TS)],
    "order_lines": [("order_line_id", _S), ("order_id", _S), ("product_id", _S),
                    ("quantity", _I), ("unit_price", _dec(10)), ("discount", _dec(5)),
                    ("net_amount", _dec(10)), ("updated_at", _TS)],
    "shipments": [("shipment_id", _S), ("order_id", _S), ("ship_date", _D),
                  ("delivery_date", _D), ("status", _S), ("carrier", _S), ("updated_at", _TS)],
    "order_returns": [("return_id", _S), ("order_line_id", _S), ("return_date", _D),
                      ("reason", _S), ("refund_amount", _dec(10)), ("updated_at", _TS)],
    "campaign_responses": [("response_id", _S), ("campaign_id", _S), ("customer_id", _S),
                           ("response_date", _D), ("response_type", _S), ("updated_at", _TS)],
    "catalog_columns": [("table_name", _S), ("ordinal", _I), ("column_name", _S),
                        ("data_type", _S), ("comment", _S), ("table_type", _S)],
}

# Feeds that deliver versions of a key over time (they carry updated_at).
VERSIONED_FEEDS = ("customers", "products", "customer_orders", "order_lines", "shipments",
                   "order_returns", "campaign_responses")

# Mart table -> feed it is loaded from, in load (dependency) order.
MART_FEEDS = {
    "regions": "regions",
    "product_taxonomy": "product_taxonomy",
    "products": "products",
    "customers": "customers",
    "competitors": "competitors",
    "orders": "customer_orders",
    "order_lines": "order_lines",
    "shipments": "shipments",
    "returns": "order_returns",
    "campaigns": "campaigns",
    "campaign_responses": "campaign_responses",
}

# Columns the mart declares NOT NULL: every key plus the required references.
NOT_NULL_COLUMNS = {
    "regions": ["region_id"],
    "product_taxonomy": ["category_id"],
    "products": ["product_id", "category_id"],
    "customers": ["customer_id", "region_id"],
    "competitors": ["competitor_id"],
    "orders": ["order_id", "customer_id", "region_id"],
    "order_lines": ["order_line_id", "order_id", "product_id"],
    "shipments": ["shipment_id", "order_id"],
    "returns": ["return_id", "order_line_id"],
    "campaigns": ["campaign_id"],
    "campaign_responses": ["response_id", "campaign_id", "customer_id"],
}

# Declared foreign keys of the mart: (child table, column, parent table, parent key).
DECLARED_FOREIGN_KEYS = [
    ("products", "category_id", "product_taxonomy", "category_id"),
    ("customers", "region_id", "regions", "region_id"),
    ("orders", "customer_id", "customers", "customer_id"),
    ("orders", "region_id", "regions", "region_id"),
    ("order_lines", "order_id", "orders", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("returns", "order_line_id", "order_lines", "order_line_id"),
    ("campaign_responses", "campaign_id", "campaigns", "campaign_id"),
    ("campaign_responses", "customer_id", "customers", "customer_id"),
]


def feed_schema(name: str) -> T.StructType:
    """StructType of a raw feed."""
    return T.StructType([T.StructField(n, t, True) for n, t in FEED_COLUMNS[name]])


def mart_schema(table: str) -> T.StructType:
    """StructType of a mart table: its feed's columns without updated_at, keys NOT NULL."""
    required = set(NOT_NULL_COLUMNS[table])
    fields = [f for f in feed_schema(MART_FEEDS[table]).fields if f.name != "updated_at"]
    return T.StructType([T.StructField(f.name, f.dataType, f.name not in required)
                         for f in fields])


def key_column(table_or_feed: str) -> str:
    """The key (first column) of a feed or mart table."""
    name = MART_FEEDS.get(table_or_feed, table_or_feed)
    return feed_schema(name).fields[0].name
