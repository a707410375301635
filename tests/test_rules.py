"""Hand-worked cases for the personal-data rules, ratings and tags."""

from __future__ import annotations

import json

from lakeward.operators import classify, model


def _classify(spark, columns):
    cols = spark.createDataFrame(columns, "asset_qn string, column_name string, ordinal int")
    assets = cols.select("asset_qn").distinct()
    return {r["asset_qn"]: r for r in classify.classify_assets(assets, classify.classify_columns(cols)).collect()}


def test_keywords_over_match_and_ignore_case(spark):
    cols = spark.createDataFrame([("a", "PAID", 1), ("a", "hotel_code", 2), ("a", "EMAIL_ADDRESS", 3)],
                                 "asset_qn string, column_name string, ordinal int")
    hits = {(r["column_name"], r["pii_type"]) for r in classify.classify_columns(cols).collect()}
    assert ("PAID", "id") in hits and ("hotel_code", "phone") in hits
    assert {t for c, t in hits if c == "EMAIL_ADDRESS"} == {"email", "address"}


def test_ratings(spark):
    got = _classify(spark, [("diag", "diagnosis", 1), ("mail", "email_address", 1), ("none", "amount", 1),
                            ("mix", "card_no", 1), ("mix", "first_name", 2), ("mix", "fingerprint", 3)])
    d = got["diag"]
    assert (d["sensitivity_level"], d["confidentiality"], d["integrity"], d["availability"]) == \
        ("Restricted", "Restricted", "High", "High")
    m = got["mail"]
    assert m["pii_types"] == ["address", "email"] and m["sensitivity_level"] == "Medium" and m["confidence"] == 0.85
    n = got["none"]
    assert not n["has_pii"] and n["sensitivity_level"] == "Low" and n["confidence"] == 0.7
    assert n["pii_types"] == [] and n["sensitive_columns"] == []
    x = got["mix"]
    assert x["sensitive_columns"] == ["card_no", "first_name", "fingerprint"]
    assert (x["confidentiality"], x["integrity"], x["availability"]) == ("Restricted", "High", "Medium")


def test_compliance_tags(spark):
    got = _classify(spark, [("d", "diagnosis", 1), ("c", "customer_name", 1), ("c", "account", 2),
                            ("k", "customer_ref", 1)])
    cls = spark.createDataFrame(list(got.values()))
    tags = {}
    for r in classify.compliance_tags(cls).collect():
        tags.setdefault(r["asset_qn"], []).append((r["rank"], r["tag"]))
    assert "d" not in tags or tags["d"] == []
    assert [t for _, t in sorted(tags["c"])] == ["singapore_pdpa", "indonesia_pp71", "gdpr_equivalent",
                                                 "financial_sensitive", "customer_data"]
    # 'customer_ref' has no rule type, so no tag at all.
    assert "k" not in tags


def test_normalize_tags(spark):
    assets = spark.createDataFrame(
        [("g1", "q1", "ACTIVE", ["singapore_pdpa", "pii", " PII", "hr_restricted", "Financial", None]),
         ("g2", "q2", "ACTIVE", None), ("g3", "q3", "DELETED", ["customer_data"])],
        "guid string, qualified_name string, status string, tags array<string>")
    got = {(r["guid"], r["tag"]) for r in classify.normalize_tags(assets).collect()}
    assert got == {("g1", "PDPA"), ("g1", "PII"), ("g1", "Sensitive"), ("g1", "Financial")}


def test_asset_name_rules(spark):
    meta = spark.createDataFrame([("q1", "CUSTOMER_ORDERS.csv"), ("q2", "ORDERS.csv"), ("q3", "x/customers.csv"),
                                  ("q4", "notes.csv")], "qualified_name string, key string")
    got = {r["qualified_name"]: r for r in classify.classify_by_asset_name(meta).collect()}
    assert got["q1"]["has_pii"] and got["q1"]["tags"] == ["gdpr_equivalent", "singapore_pdpa"]
    assert not got["q2"]["has_pii"] and got["q2"]["tags"] == ["financial_sensitive"]
    assert got["q3"]["confidence"] == 0.95 and got["q4"]["tags"] == []


def _answers(spark, texts):
    rows = [(f"q{i}", "pii_classification", i, "ok" if e is None else "error", t, e, 1)
            for i, (t, e) in enumerate(texts)]
    return spark.createDataFrame(rows, "asset_qn string, request_kind string, response_id long, status string, "
                                       "response_text string, error string, attempts long")


def test_model_answers_never_read_clean_on_failure(spark):
    good = {"classifications": [{"table_name": "t", "columns": [
        {"column_name": "NAME", "pi_classification_type": "name", "has_pii": True},
        {"column_name": "CITY", "has_pii": "false"},
        {"column_name": "X", "pi_classification_type": "not_pii", "has_pii": True},
        {"column_name": "Y", "pi_classification_type": "id", "has_pii": 0}]},
        {"table_name": "second", "columns": [{"column_name": "Z", "pi_classification_type": "financial",
                                              "has_pii": True}]}]}
    texts = [("Here you go:\n```json\n" + json.dumps(good) + "\n```", None),
             ('{"classifications": []}', None),
             ('{"classifications": [{"columns": [{"has_pii": true}]', None),
             ("no json here", None),
             (None, "429 Resource has been exhausted"),
             ('{"classifications": [{"columns": [{"pi_classification_type": "id", "has_pii": true}]}]}', None)]
    got = {r["asset_qn"]: r for r in model.classify_from_responses(_answers(spark, texts)).collect()}
    p = got["q0"]
    assert p["status"] == "parsed" and p["has_pii"]
    assert p["pii_types"] == ["name", None] and p["sensitive_columns"] == ["NAME", "CITY"]
    assert p["tags"] == ["PII", "PDPA", "GDPR", "Customer Data", "Sensitive"]
    assert (p["sensitivity_level"], p["confidence"]) == ("Medium", 0.9)
    assert got["q1"]["status"] == "empty" and got["q1"]["confidence"] == 0.5
    assert got["q2"]["status"] == "parse_error" and got["q2"]["confidence"] == 0.0
    assert "q3" not in got
    assert got["q4"]["status"] == "call_error" and not got["q4"]["has_pii"]
    assert got["q5"]["status"] == "parse_error"


def test_column_description_answers(spark):
    rows = [("t1", "column_descriptions", 1, "ok", '```json\n{"A": "first", "B": 2, "A": "last", "C": null}\n```', None, 1),
            ("t2", "column_descriptions", 2, "ok", "[1, 2]", None, 1),
            ("t3", "column_descriptions", 3, "error", None, "SAFETY: blocked", 2),
            ("t4", "column_descriptions", 4, "ok", '{"A": "b"} and more', None, 1)]
    latest = spark.createDataFrame(rows, "asset_qn string, request_kind string, response_id long, status string, "
                                         "response_text string, error string, attempts long")
    got = sorted((tuple(r) for r in model.generate_column_descriptions(latest).collect()), key=str)
    assert got == sorted([("t1", "A", "last", "ok", None), ("t1", "B", "2", "ok", None), ("t1", "C", "null", "ok", None),
                          ("t2", None, None, "parse_error", None), ("t3", None, None, "call_error", "SAFETY: blocked"),
                          ("t4", None, None, "parse_error", None)], key=str)


def test_notes_of_earlier_runs_leave_other_text(spark):
    from lakeward.plans.jobs import NOTE_MARK, _strip_note
    note = NOTE_MARK + "- Has PII: Yes\n- Availability: Low\n"
    df = spark.createDataFrame([("before" + note + "after",), ("no note",), (None,)], "d string")
    assert [r[0] for r in df.select(_strip_note(df["d"])).collect()] == ["beforeafter", "no note", None]


def test_decode_is_exact(spark):
    assets = spark.createDataFrame(
        [("g", "default/s3/s3-lk/b/k.csv", "k.csv", "S3Object", None, "ACTIVE", None,
          ("yes", " email, ,phone ", None, "a,b"), None)],
        "guid string, qualified_name string, name string, type_name string, connection_qn string, status string, "
        "tags array<string>, pii_classification struct<has_pii: string, pii_types: string, "
        "sensitivity_level: string, sensitive_columns: string>, "
        "cia_rating struct<confidentiality: string, integrity: string, availability: string>")
    conns = spark.createDataFrame([], "connection_qn string, name string")
    r = classify.decode_classifications(assets, conns).collect()[0]
    assert not r["has_pii"] and r["pii_types"] == ["email", "phone"] and r["sensitivity_level"] == "Low"
    assert r["confidentiality"] is None and r["tags"] == []


def test_whole_token_option(spark):
    cols = spark.createDataFrame([("a", "PAID", 1), ("a", "hotel_code", 2), ("a", "customerName", 3),
                                  ("a", "EMAIL-address", 4), ("a", "user_id", 5)],
                                 "asset_qn string, column_name string, ordinal int")
    hits = {(r["column_name"], r["pii_type"]) for r in classify.classify_columns(cols, whole_tokens=True).collect()}
    assert hits == {("customerName", "name"), ("EMAIL-address", "email"), ("EMAIL-address", "address"),
                    ("user_id", "id")}


def test_basename_option(spark):
    from lakeward.operators import matching
    meta = spark.createDataFrame([("q1", "b", "exports/ORDERS.v2.csv")], "qualified_name string, bucket string, key string")
    tables = spark.createDataFrame([("src/ORDERS", "ORDERS", "c", "source")],
                                   "qualified_name string, name string, connection_qn string, side string")
    keep = matching.match_tables(meta, tables).collect()[0]
    base = matching.match_tables(meta, tables, basename=True).collect()[0]
    assert keep["lookup_name"] == "EXPORTS/ORDERS" and keep["source_qn"] is None
    assert base["lookup_name"] == "ORDERS" and base["source_qn"] == "src/ORDERS"
