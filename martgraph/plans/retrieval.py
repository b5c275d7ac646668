"""Retrieval of the tables that a question is about, as context for a language model.

An inverted index maps each word to the tables that have it in their name, their column names or the columns'
comments. Rare words weigh more: a word counts ln(tables / tables that have it).
"""

from __future__ import annotations

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from martgraph.plans.catalog import describe_columns, is_header, key_columns, schema_context
from martgraph.sources.tables import Feeds

TABLES_PER_QUESTION = 10
QUESTIONS = ["order status per customer and region", "ship date and city of each order", "product price and quantity"]
#: A word is a run of Unicode letters and digits.
WORD = r"[\p{L}\p{Nd}]+"


def words_of(text: str) -> set[str]:
    """The distinct case-folded words of a text."""
    return {x.casefold() for x in regex.findall(WORD, text)}


def _casefold(words: pd.Series) -> pd.Series:
    return words.str.casefold()


def words(text: Column | str) -> Column:
    """All words of a text column as stored."""
    return F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1))


def casefolded_words(rows: DataFrame, text: str) -> DataFrame:
    """The case-folded words of a text column, each with the other columns of its row."""
    others = [x for x in rows.columns if x != text]
    found = rows.select(F.explode(words(text)).alias("word"), *others).distinct()
    return found.select(F.pandas_udf(_casefold, "string")("word").alias("word"), *others)


def table_words(catalog: DataFrame) -> DataFrame:
    """The inverted index of a catalog: each (word, table_name) once."""
    comments = (catalog.filter(~is_header()).groupBy("table_name", "column_name")
                .agg(F.min_by("comment", "ordinal").alias("comment")))
    texts = (catalog.select("table_name", F.col("table_name").alias("text")).distinct()
             .unionByName(comments.select("table_name", F.concat_ws(" ", "column_name", "comment").alias("text"))))
    return casefolded_words(texts, "text").distinct()


def retrieve_schema_context(catalog: DataFrame, questions: list[str], k: int = TABLES_PER_QUESTION) -> DataFrame:
    """For each question the ``k`` tables with the highest score, ties by name, and how they join.

    The score adds up the weights of the question's distinct words that the table has. ``joins_with`` lists the
    other tables returned for the question that share a key column name.
    """
    spark = catalog.sparkSession
    asked = spark.createDataFrame([(q, w) for q in dict.fromkeys(questions) for w in sorted(words_of(q))],
                                  "question string, word string")
    tables = catalog.select("table_name").distinct().agg(F.count(F.lit(1)).alias("tables"))
    index = table_words(catalog).join(asked.select("word").distinct(), "word", "left_semi")
    weights = (index.groupBy("word").agg(F.count(F.lit(1)).alias("holders")).crossJoin(tables)
               .select("word", F.log(F.col("tables") / F.col("holders")).alias("weight")))
    scores = (asked.join(index, "word").join(weights, "word").groupBy("question", "table_name")
              .agg(F.round(F.sum("weight"), 6).alias("score"), F.array_sort(F.collect_list("word")).alias("matched_words"))
              .filter("score > 0"))
    best = Window.partitionBy("question").orderBy(F.desc("score"), "table_name")
    found = scores.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)

    keys = found.select("question", "table_name").join(key_columns(describe_columns(catalog)), "table_name")
    other = keys.select("question", "column_name", F.col("table_name").alias("other"))
    joins = (keys.join(other, ["question", "column_name"]).filter("table_name <> other").groupBy("question", "table_name")
             .agg(F.array_sort(F.collect_set("other")).alias("joins_with")))
    text = schema_context(catalog).select("table_name", "columns_text")
    return (found.join(text, "table_name").join(joins, ["question", "table_name"], "left")
            .select("question", "rank", "table_name", "score", "matched_words", "columns_text",
                    F.coalesce("joins_with", F.array().cast("array<string>")).alias("joins_with")))


# ----------------------------------------------------------------------------- jobs over a folder

def retrieve_schema_context_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return retrieve_schema_context(Feeds(spark, base_dir).catalog_columns, QUESTIONS)
