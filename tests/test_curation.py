"""Hand-worked curation, documentation, enrichment and learning cases on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeward.operators import catalog, classify, learn, matching, model
from lakeward.plans import queries as Q
from lakeward.sources.tables import SCHEMAS, Tables

T0 = dt.datetime(2025, 1, 1)


def _asset(guid, qn, type_name="Table", name="n", conn=None, status="ACTIVE", desc=None, udesc=None,
           readme=None, users=None, groups=None, tags=None):
    return (guid, qn, type_name, name, conn, None, status, desc, udesc, readme, users, groups, None, None, None,
            tags, None, None, "u", "u", T0, T0)


def test_documentation_status(spark):
    assets = spark.createDataFrame([
        _asset("g1", "t1", desc=" ", users=["u"]), _asset("g2", "t2", desc="d", udesc="", groups=[]),
        _asset("g3", "o1", type_name="S3Object", desc="Data for table X\n\nSchema: 1 columns - a (int64)",
               readme="x"),
        _asset("g4", "o2", type_name="S3Object", desc="plain")], SCHEMAS["catalog_assets"])
    cols = spark.createDataFrame([("t1/c", "t1", "c", 1, "int", True, None, None)], SCHEMAS["db_columns"])
    got = {r["guid"]: r for r in catalog.documentation_status(assets, cols, catalog.recover_columns(assets)).collect()}
    assert got["g1"]["effective_description"] == " " and got["g1"]["has_description"] and got["g1"]["has_owners"]
    assert got["g1"]["has_columns"] and not got["g2"]["has_columns"] and not got["g2"]["has_owners"]
    assert got["g3"]["has_columns"] and got["g3"]["has_readme"] and not got["g4"]["has_columns"]


def test_indicator_tags_and_value_rules(spark):
    assets = spark.createDataFrame([("a", "indonesia_sales"), ("b", "plain")], "asset_qn string, asset_name string")
    cols = spark.createDataFrame([("a", "amount", 1), ("b", "client_email", 1), ("b", "bank_code", 2)],
                                 "asset_qn string, column_name string, ordinal int")
    got = {(r["asset_qn"], r["tag"]) for r in classify.indicator_tags(assets, cols).collect()}
    assert got == {("a", "indonesia_pp71"), ("b", "singapore_pdpa"), ("b", "gdpr_equivalent"),
                   ("b", "financial_sensitive")}
    # Invented file head: contacts, card numbers and addresses that look real but are made up for the test.
    head = ("mail,phone,card,ip,note\n"
            "a@b.co, +65 6274 8378 ,4342 7565 1262 7446,10.0.0.1,x\n"
            "c@d.org,(050) 9467-2659,4342756512627446,999.1.1.1,y\n"
            "nope,,1234,1.2.3,z\n")
    lo = spark.createDataFrame([("b", "f.csv", 1, T0, '"e"', None, None, T0)], SCHEMAS["lake_objects"])
    oh = spark.createDataFrame([("b", "f.csv", T0, head, None)], SCHEMAS["object_heads"])
    from lakeward.operators import listing
    r = classify.classify_by_values(listing.discover_objects(lo), oh).collect()[0]
    assert r["pii_types"] == ["email", "financial", "id", "phone"]
    assert r["sensitive_columns"] == ["mail", "phone", "card", "ip"] and r["sensitivity_level"] == "High"


def test_requests_and_descriptions(spark, data_dir):
    t = Tables(spark, str(data_dir / "sf0.001"))
    reqs = Q.build_model_requests(spark, str(data_dir / "sf0.001")).collect()
    import json
    for r in reqs:
        if r["kind"] == "pii_classification":
            p = json.loads(r["payload"])
            assert p["table_name"] == r["qualified_name"].split("/", 4)[4] and p["columns"]
            assert all(c["column_qualified_name"] == p["table_name"] + "." + c["column_name"] for c in p["columns"])
        else:
            assert r["payload"] is None and len(r["column_lines"]) <= 10
    plain = Q.build_model_requests(spark, str(data_dir / "sf0.001"), include_samples=False).collect()
    assert all("Examples: N/A" in line for r in plain if r["column_lines"] for line in r["column_lines"])
    desc = Q._descriptions(t).collect()
    assert all(r["description"].startswith("Data file containing ") for r in desc if r["status"] == "error")


def test_learned_classifier_held_out_accuracy(spark, data_dir):
    t = Tables(spark, str(data_dir / "sf0.1"))
    labelled = learn.labelled_columns(model.latest_model_answers(t.model_responses))
    train, test = labelled.randomSplit([0.8, 0.2], seed=11)
    fitted = learn.fit_classifier(train)
    scored = learn.predict(fitted, test)
    acc = scored.agg(F.avg((F.col("predicted_type") == F.col("label")).cast("double"))).collect()[0][0]
    majority = test.groupBy("label").count().agg(F.max("count")).collect()[0][0] / test.count()
    assert acc > majority + 0.1 and acc > 0.8


def test_similar_names_map_many_to_one(spark):
    matches = spark.createDataFrame([("o", "b", "k.csv", "K", "db/t", None, False)],
                                    "qualified_name string, bucket string, key string, lookup_name string, "
                                    "source_qn string, warehouse_qn string, matched boolean")
    sniffed = spark.createDataFrame(
        [("o", i + 1, n, "object", None, 0, 4, None) for i, n in enumerate(["order_id", "Order-Id", "zip", "x"])],
        "qualified_name string, ordinal int, name string, type string, samples array<string>, "
        "row_count_sample int, column_count int, error string")
    cols = spark.createDataFrame([("db/t/" + n, "db/t", n, i + 1, "int", True, None, None)
                                  for i, n in enumerate(["id", "orderid", "zipcode", "other"])], SCHEMAS["db_columns"])
    got = {(r["file_column"], r["db_column"], r["match_type"]) for r in
           matching.fuzzy_map_columns(matches, sniffed, cols).collect()}
    assert got == {("order_id", "id", "similar"), ("Order-Id", "id", "similar"), ("zip", "zipcode", "similar"),
                   ("x", None, "file_only"), (None, "orderid", "db_only"), (None, "other", "db_only")}
