"""Revenue drivers, reduced development copies of the feeds, and values named in questions."""

from __future__ import annotations

import os
from collections import defaultdict

import pandas as pd
import pytest
import regex
from martgraph.plans.retrieval import WORD
from martgraph.plans.revenue_drivers import REVENUE_CHANGE_DRIVERS_SQL, revenue_change_drivers_job
from martgraph.plans.value_search import QUESTIONS, TABLES, match_question_values, match_question_values_job, phrases_of
from martgraph.sources.tables import Feeds
from tests.conftest import assert_same_rows, data_root, duck


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_revenue_drivers_equal_sql_and_add_up(spark, folder):
    folder = os.path.join(data_root(), folder)
    found = revenue_change_drivers_job(spark, folder).toPandas()
    assert_same_rows(spark.createDataFrame(found), duck(folder, REVENUE_CHANGE_DRIVERS_SQL))
    parts = found[["new_products", "lost_products", "price_effect", "volume_effect", "mix_effect"]].astype(float)
    change = (found.revenue - found.previous_revenue).astype(float)
    assert (parts.sum(axis=1) - change).abs().max() < 0.03


def _named(tables: dict[str, pd.DataFrame], questions: list[str]) -> set:
    found = defaultdict(lambda: (set(), set()))
    phrases = {x: phrases_of(x) for x in questions}
    for name, rows in tables.items():
        for column in rows.columns:
            for row, cell in enumerate(rows[column]):
                for value in [cell] if isinstance(cell, str) else [] if cell is None or not hasattr(cell, "tolist") else cell:
                    if isinstance(value, str):
                        own = " ".join(x.casefold() for x in regex.findall(WORD, value))
                        for question in questions:
                            if own and own in phrases[question]:
                                spellings, holders = found[question, name, column, own]
                                spellings.add(value)
                                holders.add(row)
    return {(*key, tuple(sorted(x, key=str.encode)), len(rows)) for key, (x, rows) in found.items()}


def test_question_values_equal_a_plain_search(spark, odd):
    feeds = Feeds(spark, odd)
    tables = {x: feeds.table(x).select(*[c for c, kind in feeds.table(x).dtypes if "string" in kind]).toPandas()
              for x in TABLES}
    found = {(*r[:4], tuple(r[4]), r[5]) for r in match_question_values_job(spark, odd).collect()}
    assert found == _named(tables, QUESTIONS) and found


def test_spellings_and_lists_of_values(spark):
    rows = spark.createDataFrame([("STRASSE  nord", ["Edge", "edge", None]), ("Straße-Nord", None), ("  ", []), (None, ["x"])],
                                 "name string, tags array<string>")
    found = match_question_values({"t": rows}, ["Where is strasse NORD, at the edge?"])
    assert {(r.column_name, r.phrase, tuple(r.stored_values), r.row_count) for r in found.collect()} == {
        ("name", "strasse nord", ("STRASSE  nord", "Straße-Nord"), 2), ("tags", "edge", ("Edge", "edge"), 1)}
