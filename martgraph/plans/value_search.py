"""Which stored values a question names, so that a language model can write filters that match them.

A value is named when its words stand in the question, adjacent and in the same order. Case, white space and
punctuation don't matter, so the search also finds every spelling under which a value is stored.
"""

from __future__ import annotations

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from martgraph.plans.retrieval import WORD, words
from martgraph.sources.tables import Feeds

TABLES = ["regions", "product_taxonomy", "products", "customers", "competitors", "customer_orders", "order_lines",
          "shipments", "order_returns", "campaigns", "campaign_responses"]
QUESTIONS = ["Enterprise customers whose orders came damaged on arrival",
             "orders of CUST002 sent with Northway Freight", "retired edge products in the northern cluster"]


def phrases_of(question: str) -> set[str]:
    """Every run of adjacent words of a question, case-folded and joined by single spaces."""
    found = [x.casefold() for x in regex.findall(WORD, question)]
    return {" ".join(found[i:j]) for i in range(len(found)) for j in range(i + 1, len(found) + 1)}


def _casefold(values: pd.Series) -> pd.Series:
    return values.str.casefold()


def _cells(column: str, values: Column, row: Column) -> Column:
    return F.transform(values, lambda x: F.struct(F.lit(column).alias("column_name"), x.alias("value"), row.alias("row")))


def _stored_values(rows: DataFrame, name: str) -> DataFrame:
    """(table_name, column_name, value, row) for every string and every element of a list of strings.

    ``row`` tells the rows of a list column apart, as one row may hold a value in several spellings.
    """
    cells: list[Column] = []
    for field in rows.schema:
        if field.dataType == T.StringType():
            values = F.array(F.col(field.name))
        elif isinstance(field.dataType, T.ArrayType) and field.dataType.elementType == T.StringType():
            values = F.coalesce(F.col(field.name), F.array().cast("array<string>"))
        else:
            continue
        row = F.col("_row") if isinstance(field.dataType, T.ArrayType) else F.lit(None).cast("long")
        cells.append(_cells(field.name, values, row))
    return (rows.withColumn("_row", F.monotonically_increasing_id())
            .select(F.lit(name).alias("table_name"), F.inline(F.concat(*cells))))


def match_question_values(tables: dict[str, DataFrame], questions: list[str]) -> DataFrame:
    """One row per question, column and phrase that some value of the column consists of.

    Every row of every table is read once. Values of ASCII characters are compared before anything leaves the JVM;
    only the others need full case folding. What passes is aggregated before it is shuffled.
    """
    asked = [(q, p) for q in dict.fromkeys(questions) for p in sorted(phrases_of(q))]
    spark = next(iter(tables.values())).sparkSession
    stored = None
    for name, rows in tables.items():
        own = _stored_values(rows, name)
        stored = own if stored is None else stored.unionByName(own)
    phrase = F.array_join(words("value"), " ")
    maybe = stored.withColumn("phrase", phrase).filter(
        F.col("value").rlike(r"[^\x00-\x7F]") | F.lower("phrase").isin(sorted({p for _, p in asked})))
    found = (maybe.groupBy("table_name", "column_name", "phrase", "value", "row").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("phrase", F.pandas_udf(_casefold, "string")("phrase")))
    return (found.join(F.broadcast(spark.createDataFrame(asked, "question string, phrase string")), "phrase")
            .groupBy("question", "table_name", "column_name", "phrase")
            .agg(F.array_sort(F.collect_set("value")).alias("stored_values"),
                 (F.coalesce(F.sum(F.when(F.col("row").isNull(), F.col("n"))), F.lit(0))
                  + F.count_distinct("row")).alias("row_count")))


# ----------------------------------------------------------------------------- jobs over a folder

def match_question_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    feeds = Feeds(spark, base_dir)
    return match_question_values({x: feeds.table(x) for x in TABLES}, QUESTIONS)
