"""Hot keys: the salted self-joins and the group-propagating graph algorithms stay exact when one
key holds a large share of all rows."""

from __future__ import annotations

import datetime as dt
import itertools

from martgraph.plans import catalog, history, schema_graph


def _hot_catalog(spark, tables=60, hot_share=3):
    rows = []
    for t in range(tables):
        name = f"t{t:03d}"
        cols = ["id", f"own{t}_id"]
        if t % hot_share == 0:
            cols.append("hot_id")
        if t % 7 == 0:
            cols.append("rare_id")
        rows += [(name, i + 1, c, "string", None, "MANAGED") for i, c in enumerate(cols)]
    return spark.createDataFrame(
        rows, "table_name string, ordinal int, column_name string, data_type string, "
              "comment string, table_type string"), rows


def test_salted_inference_is_exact_for_a_hot_key_name(spark):
    cat, rows = _hot_catalog(spark)
    keys = {}
    for t, _, c, *_ in rows:
        if c.endswith("_id"):
            keys.setdefault(c, set()).add(t)
    expected = {(a, b, c, c) for c, ts in keys.items()
                for a, b in itertools.permutations(sorted(ts), 2)}
    for buckets in (1, 3, 16):
        got = {tuple(r) for r in catalog.infer_foreign_keys(
            catalog.key_columns(catalog.describe_columns(cat)), salt_buckets=buckets).collect()}
        assert got == expected
    assert len([e for e in expected if e[2] == "hot_id"]) == 20 * 19


def test_components_and_paths_through_a_hot_name(spark):
    cat, rows = _hot_catalog(spark)
    comps = {r[0]: (r[1], r[2]) for r in schema_graph.schema_graph_components(cat).collect()}
    hot = sorted({t for t, _, c, *_ in rows if c in ("hot_id", "rare_id")})
    assert {comps[t] for t in hot} == {(hot[0], len(hot))}
    assert comps["t001"] == ("t001", 1)
    paths = {r[0]: (r[1], list(r[2]))
             for r in schema_graph.schema_join_path(cat, "t007", None).collect()}
    assert paths["t007"] == (0, ["t007"])
    assert paths["t003"] == (2, ["t007", "t000", "t003"])
    assert set(paths) == set(hot)


def test_duplicate_candidates_with_a_shared_email(spark):
    # made up for the test: many customer ids sharing one contact address
    rows = [(f"C{i:03d}", f"Company {i}", "info@shared.example", "R1", dt.datetime(2024, 1, 1))
            for i in range(30)]
    rows.append(("C900", "  company   1 ", None, "R1", dt.datetime(2024, 1, 2)))
    df = spark.createDataFrame(rows, "customer_id string, customer_name string, email string, "
                                     "region_id string, updated_at timestamp")
    got = {(r.id_a, r.id_b): r.match_rule
           for r in history.duplicate_customer_candidates(df, salt_buckets=4).collect()}
    ids = [f"C{i:03d}" for i in range(30)]
    expected = {(a, b): "email" for a, b in itertools.combinations(ids, 2)}
    expected[("C001", "C900")] = "name_region"
    assert got == expected
