"""The live Spark catalog as a source and a sink.

``catalog_listing`` exports the relations of a database in the same shape as a raw catalog
listing (``table_name, ordinal, column_name, data_type, comment, table_type``), so the schema-graph
jobs run unchanged on a live catalog. Reading schemas is metadata work done on the driver, one
lookup per relation; everything after that is a DataFrame.

The table helpers create typed tables, append rows by position after casting them to the declared
types, drop tables and define views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

LISTING_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("ordinal", T.IntegerType()),
    T.StructField("column_name", T.StringType()), T.StructField("data_type", T.StringType()),
    T.StructField("comment", T.StringType()), T.StructField("table_type", T.StringType())])


def list_relations(spark: SparkSession, database: str | None = None,
                   include_temporary: bool = False) -> DataFrame:
    """Relations of ``database`` (the current one by default), views included: SHOW TABLES.

    SHOW TABLES also lists every temporary view of the session; they are left out unless
    ``include_temporary`` is set."""
    stmt = "SHOW TABLES" if database is None else f"SHOW TABLES IN `{database}`"
    df = spark.sql(stmt).select(F.col("tableName").alias("table_name"), "isTemporary")
    return df if include_temporary else df.filter(~F.col("isTemporary"))


def catalog_listing(spark: SparkSession, database: str | None = None,
                    include_temporary: bool = False) -> DataFrame:
    """One row per column of every relation in ``database``, in column order from 1."""
    rows = []
    for table in spark.catalog.listTables(database):
        if table.isTemporary and not include_temporary:
            continue
        name = table.name if table.isTemporary or not database else f"{database}.{table.name}"
        fields = spark.table(name).schema.fields
        for i, field in enumerate(fields, start=1):
            comment = field.metadata.get("comment") if field.metadata else None
            rows.append((table.name, i, field.name, field.dataType.simpleString(), comment,
                         (table.tableType or "TEMPORARY").upper()))
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast columns by position to ``schema`` (strings to dates, doubles to decimals, ...);
    values that do not fit raise instead of being silently changed."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}")
    return df.select([F.col(f"`{c}`").cast(f.dataType).alias(f.name)
                      for c, f in zip(df.columns, schema.fields)])


def create_table(spark: SparkSession, name: str, schema: T.StructType, fmt: str = "parquet",
                 location: str | None = None) -> None:
    """Create ``name`` with the declared columns unless it exists.

    The table's files live at ``location`` (by default a fresh folder of this run under the shared
    checkpoint folder), so dropping the table later removes it from the catalog only and never
    deletes data.
    """
    from martgraph.session import new_run_dir
    where = location or f"{new_run_dir(spark, 'tables')}/{name.split('.')[-1]}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" + ("" if f.nullable else " NOT NULL")
                     for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING {fmt} LOCATION '{where}'")


def insert_rows(spark: SparkSession, name: str, rows: list[tuple]) -> None:
    """Append literal rows by position, conformed to the table's declared types."""
    schema = spark.table(name).schema
    decimals = [isinstance(f.dataType, T.DecimalType) for f in schema.fields]
    rows = [tuple(str(x) if exact and x is not None else x for exact, x in zip(decimals, row))
            for row in rows]
    raw = spark.createDataFrame(rows, T.StructType(
        [T.StructField(f"c{i}", _literal_type(f.dataType)) for i, f in enumerate(schema.fields)]))
    conform(raw, schema).write.insertInto(name)


def _literal_type(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, (T.DateType, T.TimestampType, T.DecimalType)):
        return T.StringType()
    return dtype


def insert_query(df: DataFrame, name: str) -> None:
    """Append a query result by position, conformed to the table's declared types."""
    conform(df, df.sparkSession.table(name).schema).write.insertInto(name)


def drop_tables(spark: SparkSession, names: list[str]) -> None:
    """Drop each table if it exists, in the order given (children before parents). Tables made by
    ``create_table`` are external, so only their catalog entries go."""
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def create_view(spark: SparkSession, name: str, query: str) -> None:
    """Define or replace a stored view over stored tables."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
