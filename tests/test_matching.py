"""Column matching, asset resolution and schema-text round trips against plain-Python versions."""

from __future__ import annotations

import collections
import datetime as dt

from lakeward.operators import catalog, listing, matching
from lakeward.plans import queries as Q
from lakeward.sources.tables import SCHEMAS, Tables
from tests.helpers import diff, rows_of


def test_fuzzy_mapping_matches_plain_python(spark, data_dir):
    t = Tables(spark, str(data_dir / "sf0.01"))
    got = Q.fuzzy_map_columns(spark, str(data_dir / "sf0.01")).collect()
    pairs = Q._matches(t).collect()
    sniffed = [r for r in Q._sniffed(t).collect() if r["ordinal"] > 0]
    dbc = {r["column_qn"]: r for r in t.db_columns.collect()}.values()

    def keyed(rows):
        out = {}
        for name, ordinal in rows:
            k = name.lower()
            first, best_ord, best = out.get(k, (ordinal, -1, None))
            first = min(first, ordinal)
            if ordinal > best_ord:
                best_ord, best = ordinal, name
            out[k] = (first, best_ord, best)
        return sorted(out.items(), key=lambda kv: kv[1][0])
    files = collections.defaultdict(list)
    for r in sniffed:
        files[r["qualified_name"]].append((r["name"], r["ordinal"]))
    tables = collections.defaultdict(list)
    for r in dbc:
        tables[r["table_qn"]].append((r["name"], r["ordinal"]))
    exp = []
    for m in pairs:
        for side, tq in (("source", m["source_qn"]), ("warehouse", m["warehouse_qn"])):
            if tq is None:
                continue
            fk, tk = keyed(files[m["qualified_name"]]), keyed(tables[tq])
            tkeys = {k for k, _ in tk}
            used = set()
            for k, (_, _, fname) in fk:
                if k in tkeys:
                    exp.append((m["qualified_name"], side, fname, dict(tk)[k][2], "exact"))
                    used.add(k)
                    continue
                hit = next((kk for kk, _ in tk if k in kk or kk in k or
                            k.replace("_", "").replace("-", "") == kk.replace("_", "").replace("-", "")), None)
                if hit is None:
                    exp.append((m["qualified_name"], side, fname, None, "file_only"))
                else:
                    used.add(hit)
                    exp.append((m["qualified_name"], side, fname, dict(tk)[hit][2], "similar"))
            for kk, (_, _, dname) in tk:
                if kk not in used:
                    exp.append((m["qualified_name"], side, None, dname, "db_only"))
    a, e = rows_of(got), rows_of(exp)
    assert a == e, diff(a, e)


def test_resolution_tiers_match_plain_python(spark, data_dir):
    t = Tables(spark, str(data_dir / "sf0.01"))
    meta = listing.object_metadata(listing.discover_objects(t.lake_objects))
    got = catalog.resolve_assets(meta, t.catalog_assets).collect()
    cands = [r for r in t.catalog_assets.collect() if r["status"] == "ACTIVE" and r["type_name"] == "S3Object"]
    exp = []
    for o in meta.collect():
        k = o["key"]
        best = None
        for c in cands:
            n = c["name"]
            tier = 1 if n == k else 2 if k in n else 3 if n.lower() == k.lower() else \
                4 if k.lower() in n.lower() else None
            if tier is not None:
                cand = (tier, c["qualified_name"], c["guid"])
                best = cand if best is None or cand < best else best
        exp.append((o["qualified_name"], k) + ((best[0], best[2], best[1]) if best else (None, None, None)))
    a, e = rows_of(got), rows_of(exp)
    assert a == e, diff(a, e)


def test_schema_text_round_trip(spark):
    ts = dt.datetime(2025, 1, 1)
    sniffed = spark.createDataFrame(
        [("q1", 1, "ORDER_ID", "int64", ["1", "2", "3"], 3, 3, None),
         ("q1", 2, "Email Address", "object", [], 3, 3, None),
         ("q1", 3, "amount", "float64", ["1.5"], 3, 3, None),
         ("q2", 0, None, None, None, 0, 0, "no head")],
        "qualified_name string, ordinal int, name string, type string, samples array<string>, "
        "row_count_sample int, column_count int, error string")
    meta = spark.createDataFrame([("q1", "T1"), ("q2", "T2")], "qualified_name string, table_name string")
    text = {r["qualified_name"]: r for r in listing.describe_schemas(meta, sniffed).collect()}
    assert text["q1"]["long_text"] == ("Data for table T1\n\nSchema: 3 columns - ORDER_ID (int64) [e.g., 1, 2]; "
                                       "Email Address (object); amount (float64) [e.g., 1.5]")
    assert text["q1"]["short_text"] == "Columns: ORDER_ID, Email Address, amount"
    assert text["q2"]["long_text"] == "Data for table T2" == text["q2"]["short_text"]
    rows = [(f"g{i}", q, "S3Object", "n", None, None, "ACTIVE", text[q][style], None, None, None, None,
             None, None, None, None, None, None, "u", "u", ts, ts)
            for i, (q, style) in enumerate([("q1", "long_text"), ("q1", "short_text")])]
    assets = spark.createDataFrame(rows, SCHEMAS["catalog_assets"])
    rec = {(r["guid"], r["ordinal"]): (r["name"], r["type"]) for r in catalog.recover_columns(assets).collect()}
    assert rec == {("g0", 1): ("ORDER_ID", "int64"), ("g0", 2): ("Email Address", "object"),
                   ("g0", 3): ("amount", "float64"), ("g1", 1): ("ORDER_ID", "unknown"),
                   ("g1", 2): ("Email Address", "unknown"), ("g1", 3): ("amount", "unknown")}


def test_case_insensitive_mapping_keeps_last_file_column(spark):
    matches = spark.createDataFrame([("o", "b", "k.csv", "K", "db/t", None, False)],
                                    "qualified_name string, bucket string, key string, lookup_name string, "
                                    "source_qn string, warehouse_qn string, matched boolean")
    sniffed = spark.createDataFrame([("o", 1, "Id", "int64", None, 1, 2, None), ("o", 2, "ID", "int64", None, 1, 2, None)],
                                    "qualified_name string, ordinal int, name string, type string, "
                                    "samples array<string>, row_count_sample int, column_count int, error string")
    cols = spark.createDataFrame([("db/t/id", "db/t", "id", 1, "int", True, None, None)], SCHEMAS["db_columns"])
    r = matching.map_columns(matches, sniffed, cols).collect()
    assert [(x["db_column"], x["file_column"]) for x in r] == [("id", "ID")]


def test_containment_join_is_exact(spark):
    keys = spark.createDataFrame([(1, "a"), (2, "ab.csv"), (3, "Straße.csv"), (4, "zzzz"), (5, ""), (6, "b.c")],
                                 "kid int, k string")
    cands = spark.createDataFrame([(10, "x/ab.csv"), (11, "ab.csv.bak"), (12, "Straße.csv"), (13, "b.c"),
                                   (14, "nothing")], "cid int, name string")
    got = {(r["kid"], r["cid"]) for r in catalog.contains_pairs(keys, cands, "k", "name").collect()}
    exp = {(kid, cid) for kid, k in keys.collect() for cid, n in cands.collect() if k and k in n}
    # The empty key has no substrings and is left unmatched; discovered object keys are never empty.
    assert got == exp


def test_fuzzy_mapping_reads_each_table_column_once(spark):
    matches = spark.createDataFrame([("o", "b", "k.csv", "K", "db/t", "wh/t", True)],
                                    "qualified_name string, bucket string, key string, lookup_name string, "
                                    "source_qn string, warehouse_qn string, matched boolean")
    sniffed = spark.createDataFrame([("o", 1, "order_id"), ("o", 2, "zip")], "qualified_name string, ordinal int, name string")
    cols = spark.createDataFrame([(f"{t}/{n}", t, n, i + 1, "int", True, None, None) for t, names in
                                  (("db/t", ["ORDER_ID", "zipcode"]), ("wh/t", ["other", None])) for i, n in enumerate(names)],
                                 SCHEMAS["db_columns"])
    fuzzy = matching.fuzzy_map_columns(matches, sniffed, cols)
    plan = fuzzy._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 2
    assert collections.Counter((r["side"], r["file_column"], r["db_column"], r["match_type"]) for r in fuzzy.collect()) == \
        collections.Counter([("source", "order_id", "ORDER_ID", "exact"), ("source", "zip", "zipcode", "similar"),
                             ("warehouse", "order_id", None, "file_only"), ("warehouse", "zip", None, "file_only"),
                             ("warehouse", None, "other", "db_only"), ("warehouse", None, None, "db_only")])
