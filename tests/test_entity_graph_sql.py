"""Sales entity graph and the parameterised SQL runner."""

from __future__ import annotations

import datetime as dt

from martgraph.plans import entity_graph, sql
from tests.conftest import assert_same_rows, duck


def test_entity_graph_matches_reference_sql(spark, sf01, odd):
    for base in (sf01, odd):
        assert_same_rows(entity_graph.build_sales_entity_graph_job(spark, base),
                         duck(base, entity_graph.BUILD_SALES_ENTITY_GRAPH_SQL))


def test_sql_query_matches_reference_sql(spark, sf01, odd):
    for base in (sf01, odd):
        assert_same_rows(sql.sql_query_job(spark, base), duck(base, sql.SQL_QUERY_SQL))


def test_sql_parameters_are_bound_not_pasted(spark, sf01):
    # made up for the test: a parameter value that would break a query if pasted into the text
    hostile = "x' OR '1'='1"
    df = sql.sql_query(spark, sf01, "SELECT count(*) AS n FROM regions WHERE region_id = :rid",
                       {"rid": hostile})
    assert df.first()["n"] == 0
    df = sql.sql_query(spark, sf01, "SELECT count(*) AS n FROM current_customer_orders "
                       "WHERE order_date < :d", {"d": dt.date(2000, 1, 1)})
    assert df.first()["n"] == 0
