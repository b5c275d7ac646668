"""A sales mart that is kept current over repeated runs while its feeds grow.

Each run takes the feed rows written before its cut-off. It stores only the rows whose version or standing
changes, so unchanged rows are never rewritten. Changes cascade in load order: a parent that arrives late
releases its quarantined rows, and rows whose parent is no longer loaded are quarantined again. After every run
the tables equal a full load of all rows taken so far.

Tables that don't depend on each other are refreshed side by side, and a log records them once they are written.
Readers and later runs follow the log, so what a stopped run leaves behind is ignored, and the run resumes where
it stopped.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, functions as F, types as T

from martgraph.operators.storage import read_or_empty
from martgraph.operators.versions import latest_by_key
from martgraph.plans.mart import with_failed_rules
from martgraph.session import new_run_dir
from martgraph.sources.schemas import DECLARED_FOREIGN_KEYS, MART_FEEDS, NOT_NULL_COLUMNS, mart_schema
from martgraph.sources.tables import Feeds

CUT_OFFS = [dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc) for year in (2024, 2025, 2026)] + [None]
#: Tables that are refreshed together, after those that their foreign keys point to.
STEPS = [["regions", "product_taxonomy", "competitors", "campaigns", "shipments"], ["products", "customers"],
         ["orders", "campaign_responses"], ["order_lines"], ["returns"]]
#: After so many folders of changes, a run writes the whole table, and readers start from there.
CHANGES_BEFORE_REWRITE = 8
#: So many lost parents at most are sent to every task, which spares their children a shuffle.
BROADCAST_KEYS = 500_000

LOADED, QUARANTINED, ABSENT = "loaded", "quarantined", "absent"
_COUNTS = ["rows_loaded", "rows_quarantined", "added", "changed", "removed"]
_LOG = T.StructType([T.StructField("run", T.IntegerType()), T.StructField("table_name", T.StringType()),
                     T.StructField("cut_off", T.TimestampType()), T.StructField("folder", T.StringType()),
                     T.StructField("whole", T.BooleanType()),
                     *(T.StructField(x, T.LongType()) for x in _COUNTS)])


def _state_schema(table: str) -> T.StructType:
    """Stored rows: mart columns, version, failed rules, the run, and the row's standing before and after it."""
    columns = [T.StructField(f.name, f.dataType) for f in mart_schema(table).fields]
    return T.StructType([*columns, T.StructField("updated_at", T.TimestampType()),
                         T.StructField("failed_rules", T.ArrayType(T.StringType())),
                         T.StructField("run", T.IntegerType()), T.StructField("before", T.StringType()),
                         T.StructField("after", T.StringType())])


def _never_null(key: str) -> Column:
    """The key as text that is equal for null keys too.

    Finding the latest rows and joining them by the same column takes one shuffle; a null-safe join takes another.
    """
    return F.coalesce(F.concat(F.lit("="), F.col(key)), F.lit(""))


class ListedFeeds(Feeds):
    """Feeds whose files are listed once, so that every run sees the same rows."""

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.tables = {x: super(ListedFeeds, self).table(x) for x in MART_FEEDS.values()}

    def table(self, name: str) -> DataFrame:
        return self.tables[name]


class StoredMart:
    """The eleven mart tables at ``root``; one run at a time may write to it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def log(self) -> DataFrame:
        """One row for each table of each run that was written."""
        return read_or_empty(self.spark, f"{self.root}/_log", _LOG)

    def _read(self, table: str, steps: list[Row]) -> DataFrame:
        """All rows that the logged ``steps`` stored for a table."""
        schema = _state_schema(table)
        if not steps:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}")
                .parquet(*(f"{self.root}/{table}/{x.folder}" for x in steps)).select(*schema.names))

    def _rows(self, table: str, steps: list[Row], never_null: bool = False) -> DataFrame:
        """Each key's latest stored row after the logged ``steps``; ``never_null`` adds ``_key`` and deals rows by it."""
        steps = sorted((x for x in steps if x.table_name == table), key=lambda x: x.run)
        whole = max((i for i, x in enumerate(steps) if x.whole), default=0)
        rows, key = self._read(table, steps[whole:]), mart_schema(table).names[0]
        if never_null:
            rows, key = rows.withColumn("_key", _never_null(key)), "_key"
        if len(steps) - whole > 1:
            rows = latest_by_key(rows, key, "run")
        return rows.filter(F.col("after") != ABSENT)

    def table(self, table: str) -> DataFrame:
        """The loaded rows of a mart table."""
        return (self._rows(table, self.log().collect()).filter(F.col("after") == LOADED)
                .select(*mart_schema(table).names))

    def quarantine(self, table: str) -> DataFrame:
        """Current rows that break a declared key, with their ``failed_rules``."""
        return (self._rows(table, self.log().collect()).filter(F.col("after") == QUARANTINED)
                .select(*mart_schema(table).names, "failed_rules"))

    def refresh(self, feeds: Feeds, run: int, cut_off: dt.datetime | None = None,
                delay: dt.timedelta | None = None) -> None:
        """Bring every table to the state of the feed rows written before ``cut_off`` (None: all rows).

        Tables that an earlier attempt at this ``run`` has written are left alone. ``delay`` is the longest time
        between a row's ``updated_at`` and its delivery; when given, older parts of the feeds are not read again.
        """
        log = self.log().collect()
        done = {x.table_name for x in log if x.run == run}
        with ThreadPoolExecutor() as pool:
            for tables in STEPS:
                written = list(pool.map(lambda table: self._refresh_table(feeds, table, run, cut_off, delay, log),
                                        [x for x in tables if x not in done]))
                if written:
                    self.spark.createDataFrame(written, _LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/_log")
                    log = log + written

    def _refresh_table(self, feeds: Feeds, table: str, run: int, cut_off: dt.datetime | None,
                       delay: dt.timedelta | None, steps: list[Row]) -> Row:
        """Store what changes in a table; returns its entry for the log."""
        own = sorted((x for x in steps if x.table_name == table), key=lambda x: x.run)
        since_whole = next((i for i, x in enumerate(reversed(own)) if x.whole), len(own))
        whole = not own or since_whole >= CHANGES_BEFORE_REWRITE
        last_cut_off = own[-1].cut_off if own and delay is not None else None
        rows = self._judged(feeds, table, run, cut_off, last_cut_off, delay, steps, whole)
        if not whole:
            rows = rows.filter("touched")
        seen = Observation()
        before, after = F.col("before"), F.col("after")

        def standing(x: str) -> F.Column:
            return F.count_if(after == x) - F.count_if(before == x)

        rows = rows.observe(
            seen, standing(LOADED).alias("rows_loaded"), standing(QUARANTINED).alias("rows_quarantined"),
            F.count_if((after == LOADED) & (before != LOADED)).alias("added"),
            F.count_if((after == LOADED) & (before == LOADED) & F.col("differs")).alias("changed"),
            F.count_if((after != LOADED) & (before == LOADED)).alias("removed"))
        folder = f"written={run}-{uuid.uuid4().hex}"
        rows.select(*_state_schema(table).names).write.partitionBy("after").parquet(f"{self.root}/{table}/{folder}")
        counts = seen.get
        if own:
            for x in ("rows_loaded", "rows_quarantined"):
                counts[x] += own[-1][x]
        return Row(*_LOG.names)(run, table, cut_off, folder, whole, *(counts[x] for x in _COUNTS))

    def _judged(self, feeds: Feeds, table: str, run: int, cut_off: dt.datetime | None,
                last_cut_off: dt.datetime | None, delay: dt.timedelta | None, steps: list[Row],
                whole: bool) -> DataFrame:
        """Current rows with their standing before and after the run, and whether anything about them changed.

        Unless the ``whole`` table is asked for, rows that the run can't change are left out.
        """
        names = mart_schema(table).names
        feed = feeds.table(MART_FEEDS[table])
        versioned = "updated_at" in feed.columns
        if versioned:
            if cut_off:
                feed = feed.filter(F.col("updated_at") < F.lit(cut_off))
            if last_cut_off:
                feed = feed.filter((F.col("updated_at") >= F.lit(last_cut_off - delay)) | F.col("updated_at").isNull())
            taken = latest_by_key(feed.withColumn("_key", _never_null(names[0])), "_key")
        else:
            taken = (feed.withColumn("_key", _never_null(names[0])).dropDuplicates(["_key"])
                     .withColumn("updated_at", F.lit(None).cast("timestamp")))
        taken = taken.select("_key", F.struct(*names).alias("new"), F.col("updated_at").alias("new_at"))
        stored = self._rows(table, steps, never_null=True).select(
            "_key", F.struct(*names).alias("old"), F.col("updated_at").alias("old_at"), F.col("after").alias("before"),
            F.col("failed_rules").alias("old_rules"))
        both = taken.join(stored, "_key", "full_outer")
        known, offered = F.col("before").isNotNull(), F.col("new").isNotNull()
        other = F.col("new_at") > F.col("old_at") if versioned else ~F.col("new").eqNullSafe(F.col("old"))
        rows = (both.withColumn("fresh", offered & (~known | other))
                .withColumn("gone", ~offered if not versioned else F.lit(False))
                .withColumn("row", F.when(F.col("fresh"), F.col("new")).otherwise(F.col("old")))
                .withColumn("differs", ~F.col("row").eqNullSafe(F.col("old")))
                .select("row.*", F.when(F.col("fresh"), F.col("new_at")).otherwise(F.col("old_at")).alias("updated_at"),
                        F.coalesce("before", F.lit(ABSENT)).alias("before"), "old_rules", "fresh", "gone", "differs",
                        F.lit(run).alias("run")))

        parents = {parent for child, _, parent, _ in DECLARED_FOREIGN_KEYS if child == table}
        rows = self._to_judge(rows, table, run, steps)
        if not whole:
            rows = rows.filter("judge or gone")
        rows = with_failed_rules(rows, table,
                                 {x: self._rows(x, steps).filter(F.col("after") == LOADED) for x in parents})
        rules = F.when(F.col("judge"), F.col("_failed")).otherwise(F.col("old_rules"))
        return (rows.withColumn("failed_rules", rules)
                .withColumn("after", F.when(F.col("gone"), ABSENT).when(F.size("failed_rules") == 0, LOADED)
                            .otherwise(QUARANTINED))
                .withColumn("touched", F.col("fresh") | F.col("gone")
                            | ~F.col("failed_rules").eqNullSafe(F.col("old_rules"))))

    def _to_judge(self, rows: DataFrame, table: str, run: int, steps: list[Row]) -> DataFrame:
        """Adds ``judge``: whether the row is new or may have gained or lost a parent in this run.

        Only quarantined rows can have waited for a parent, so the others are compared with lost parents only.
        """
        judge = F.col("fresh")
        for child, column, parent, key in DECLARED_FOREIGN_KEYS:
            step = next((x for x in steps if (x.run, x.table_name) == (run, parent)), None)
            if child != table or not step.added + step.removed:
                continue
            judge = judge | (F.col("before") == QUARANTINED)
            if step.removed:
                lost = (self._read(parent, [step]).filter((F.col("before") == LOADED) & (F.col("after") != LOADED))
                        .select(F.col(key).alias(f"_lost_{column}")))
                rows = rows.join(F.broadcast(lost) if step.removed <= BROADCAST_KEYS else lost,
                                 F.col(column) == F.col(f"_lost_{column}"), "left")
                judge = judge | F.col(f"_lost_{column}").isNotNull()
        return rows.withColumn("judge", judge)


# ----------------------------------------------------------------------------- jobs over a folder

def refresh_sales_mart_job(spark: SparkSession, base_dir: str, root: str | None = None,
                           cut_offs: list[dt.datetime | None] | None = None) -> DataFrame:
    """Refreshes the stored mart once for each cut-off and returns what every run changed, by table.

    With a ``root`` kept between calls, runs that are complete are not repeated. A run that follows one of this
    call reads only what was written since that one's cut-off, as both see the same files.
    """
    mart = StoredMart(spark, root or new_run_dir(spark, "stored_mart"))
    feeds = ListedFeeds(spark, base_dir)
    earlier = {x.run for x in mart.log().select("run").distinct().collect()}
    for run, cut_off in enumerate(cut_offs or CUT_OFFS, 1):
        mart.refresh(feeds, run, cut_off, dt.timedelta(0) if run > 1 and run - 1 not in earlier else None)
    return mart.log().select("run", "table_name", "rows_loaded", "rows_quarantined", "added", "changed", "removed")


# ----------------------------------------------------------------------------- reference SQL

def _refresh_sql() -> str:
    tables, rows = [], []
    for run, cut_off in enumerate(CUT_OFFS, 1):
        for table in (x for step in STEPS for x in step):
            names = mart_schema(table).names
            columns, key = ", ".join(names), names[0]
            versioned = table not in ("regions", "product_taxonomy", "competitors", "campaigns")
            taken = f"WHERE updated_at < TIMESTAMP '{cut_off:%Y-%m-%d}'" if versioned and cut_off else ""
            order = "ORDER BY updated_at DESC" if versioned else ""
            tables.append(f"cur_{table}_{run} AS (SELECT {columns} FROM (SELECT *, row_number() OVER (PARTITION BY "
                          f"{key} {order}) AS n FROM {MART_FEEDS[table]} {taken}) WHERE n = 1)")
            good = [f"{c} IS NOT NULL" for c in NOT_NULL_COLUMNS[table]]
            good += [f"({column} IS NULL OR {column} IN (SELECT {parent_key} FROM {parent}_{run}))"
                     for child, column, parent, parent_key in DECLARED_FOREIGN_KEYS if child == table]
            tables.append(f"{table}_{run} AS (SELECT * FROM cur_{table}_{run} WHERE {' AND '.join(good)})")
            now, last = f"{table}_{run}", f"{table}_{run - 1}"
            differ = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in names)
            added = f"SELECT count(*) FROM {now}" + (f" ANTI JOIN {last} USING ({key})" if run > 1 else "")
            removed = f"SELECT count(*) FROM {last} ANTI JOIN {now} USING ({key})" if run > 1 else "SELECT 0"
            changed = f"SELECT count(*) FROM {now} a JOIN {last} b USING ({key}) WHERE {differ}" if run > 1 else "SELECT 0"
            rows.append(f"SELECT {run} AS run, '{table}' AS table_name, (SELECT count(*) FROM {now}) AS rows_loaded, "
                        f"(SELECT count(*) FROM cur_{now}) - (SELECT count(*) FROM {now}) AS rows_quarantined, "
                        f"({added}) AS added, ({changed}) AS changed, ({removed}) AS removed")
    return "WITH " + ",\n".join(tables) + "\n" + "\nUNION ALL\n".join(rows)


REFRESH_SALES_MART_SQL = _refresh_sql()
