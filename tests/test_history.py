"""Changes of file columns over time, stale descriptions and lineage hubs on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeward.functions import rules
from lakeward.operators import history, lineage
from lakeward.sources.tables import SCHEMAS, read_table

DAY = [dt.datetime(2025, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 9)]
QN = "default/s3/s3-lk/b/a.csv"


def _assets(spark, rows):
    cols = "guid string, qualified_name string, type_name string, status string, description string"
    return spark.createDataFrame(rows, cols)


def _heads(spark, rows):
    return spark.createDataFrame([("b", *r) for r in rows], SCHEMAS["head_history"])


def test_columns_between_fetches(spark):
    heads = [("a.csv", DAY[0], "id,name,old\n1,x,2\n", None), ("a.csv", DAY[0], "id,name,old\n1,x,2\n", None),
             ("a.csv", DAY[1], None, "timeout"), ("a.csv", DAY[2], "Id,name\n1,5\n", None),
             ("a.csv", DAY[3], "name,Id,old\n7,1,2\n", None), ("other.csv", DAY[0], "x\n1\n", None),
             ("other.csv", DAY[1], "y\n1\n", None)]
    assets = _assets(spark, [("g", QN, "S3Object", "ACTIVE", None), ("h", QN, "S3Object", "ACTIVE", None),
                             ("i", "default/s3/s3-lk/b/other.csv", "S3Object", "DELETED", None)])
    rows = history.object_columns_history(_heads(spark, heads), assets).collect()
    got = sorted((r["fetched_at"].day, r["column_name"], r["previous_fetched_at"].day, r["change"],
                  r["old_type"] is None, r["new_type"] is None) for r in rows)
    assert got == [(3, "Id", 1, "added", True, False), (3, "id", 1, "dropped", False, True),
                   (3, "name", 1, "retyped", False, False), (3, "old", 1, "dropped", False, True),
                   (4, "old", 3, "added", True, False)]
    assert history.object_columns_history(_heads(spark, []), assets).count() == 0


def test_descriptions_behind_their_files(spark):
    def told(columns):
        return f"Data for table A\n\nSchema: 2 columns - {columns}"
    assets = _assets(spark, [
        ("stale", QN, "S3Object", "ACTIVE", told("id (object); gone (int64)")),
        ("short", QN, "S3Object", "ACTIVE", "Columns: id, new"),
        ("no file", "default/s3/s3-lk/b/z.csv", "S3Object", "ACTIVE", "Columns: id"),
        ("no columns", QN, "S3Object", "ACTIVE", "A file")])
    latest = _heads(spark, [("a.csv", DAY[1], "id\n1\n", None)])
    log = _heads(spark, [("a.csv", DAY[0], "gone\n1\n", None), ("a.csv", DAY[1], " id ,new\n1,2\n", None),
                         ("a.csv", DAY[2], None, "timeout")])
    rows = history.stale_descriptions(assets, latest, log).collect()
    assert [(r["guid"], r["fetched_at"].day, r["gone_columns"], r["new_columns"], r["retyped_columns"]) for r in rows] == \
        [("stale", 2, ["gone"], ["new"], ["id"])]


def test_periods_with_personal_data(spark):
    heads = [("a.csv", DAY[0], "qty\n1\n", None), ("a.csv", DAY[1], "qty,email\n1,x\n", None),
             ("a.csv", DAY[1], "qty,email\n1,x\n", None), ("a.csv", DAY[2], None, "timeout"),
             ("a.csv", DAY[3], "Mail_2,qty\nx,1\n", None), ("a.csv", DAY[4], "qty\n1\n", None),
             ("a.csv", DAY[5], "email\nx\n", None)]
    rows = history.pii_exposure_periods(_heads(spark, heads)).where("pii_type = 'email'").collect()
    got = sorted((r["first_seen"].day, r["last_seen"].day, r["absent_before"].day,
                  r["absent_after"] and r["absent_after"].day, r["column_names"]) for r in rows)
    assert got == [(2, 4, 1, 5, ["Mail_2", "email"]), (6, 6, 5, None, ["email"])]
    assert {r["qualified_name"] for r in rows} == {QN}
    assert history.pii_exposure_periods(_heads(spark, [])).count() == 0


def test_periods_match_a_plain_walk_through_the_fetches(spark, data_dir):
    heads = read_table(spark, str(data_dir / "sf0.01"), "head_history")
    fetches = {}
    for r in (history.fetched_columns(heads.select("bucket", "key", "fetched_at", "head", "error"))
              .select("qualified_name", "fetched_at", F.explode_outer("columns.name").alias("name"))
              .select("*", rules.types_for_name(F.col("name")).alias("types")).collect()):
        types = fetches.setdefault(r["qualified_name"], {}).setdefault(r["fetched_at"], {})
        for t in r["types"] or []:
            types.setdefault(t, set()).add(r["name"])
    expected = set()
    for name, by_time in fetches.items():
        times = sorted(by_time)
        for t in {t for types in by_time.values() for t in types}:
            start = None
            for i, at in enumerate([*times, None]):
                if at is not None and t in by_time[at]:
                    start = i if start is None else start
                elif start is not None:
                    names = set().union(*(by_time[x][t] for x in times[start:i]))
                    expected.add((name, t, times[start], times[i - 1], times[start - 1] if start else None, at, tuple(sorted(names))))
                    start = None
    rows = history.pii_exposure_periods(heads).collect()
    assert expected and len(rows) == len(expected)
    assert {(*r[:6], tuple(r["column_names"])) for r in rows} == expected


def _edges(spark, rows):
    """(guid, inputs, outputs, status, sql) as edges of the lake connection."""
    full = [(g, "Process", g, "default/s3/s3-lk", i, o, None, status, None, sql, "test", DAY[0]) for g, i, o, status, sql in rows]
    return spark.createDataFrame(full, SCHEMAS["lineage_edges"])


def test_lineage_hubs(spark):
    pairs = [(f"s{i}", "hub") for i in range(40)] + [("s0", "t"), ("hub", "hub"), ("hub", None)]
    edges = _edges(spark, [(str(n), [a], [b], "ACTIVE", None) for n, (a, b) in enumerate(pairs + pairs[:5])])
    rated = spark.createDataFrame([("s0", True), ("s1", True), ("s2", False)], "asset_qn string, has_pii boolean")
    rows = {r["asset_qn"]: r for r in lineage.lineage_hub_report(rated, edges).collect()}
    assert rows["hub"].asDict() == {"asset_qn": "hub", "fan_in": 40, "fan_out": 0, "side": "in", "pii_links": 2, "pii_share": 2 / 3}
    assert rows["s0"]["side"] == "out" and rows["s0"]["pii_links"] == 2
    none = lineage.lineage_hub_report(rated.where("false"), edges).collect()
    assert {r["pii_share"] for r in none} == {None}
    assert lineage.lineage_hub_report(rated, edges.where("false")).count() == 0


def test_one_bucket_leaves_other_lineage_alone(spark):
    prefix = "default/s3/s3-lk"
    old = _edges(spark, [("of b", [f"{prefix}/b/a.csv"], ["w"], "ACTIVE", None), ("of c", [f"{prefix}/c/a.csv"], ["w"], "ACTIVE", None),
                         ("through b", ["s"], ["v"], "ACTIVE", f"-- copied through {prefix}/b/a.csv"), ("same ends", ["s"], ["w"], "ACTIVE", None),
                         ("elsewhere", ["s"], ["x"], "ACTIVE", None), ("new", ["s"], ["w"], "DELETED", None)])
    new = _edges(spark, [("new", ["s"], ["w"], "ACTIVE", None)])
    removed, refreshed = lineage.refresh_lineage(old, new, bucket="b")
    assert {r["edge_guid"] for r in removed.collect()} == {"of b", "through b", "same ends"}
    assert sorted((r["edge_guid"], r["status"]) for r in refreshed.collect()) == \
        [("elsewhere", "ACTIVE"), ("new", "ACTIVE"), ("of c", "ACTIVE")]
    removed, refreshed = lineage.refresh_lineage(old, new)
    assert removed.count() == 5 and refreshed.count() == 1


def test_one_bucket_takes_along_the_edges_through_its_objects(spark):
    prefix = "default/s3/s3-lk"
    old = _edges(spark, [("in", ["s"], [f"{prefix}/b/a.csv"], "ACTIVE", None), ("out", [f"{prefix}/b/a.csv"], ["v"], "ACTIVE", None),
                         ("tables", ["s"], ["v"], "ACTIVE", "-- ETL process from S to V via S3"), ("other", ["s"], ["x"], "ACTIVE", None)])
    removed, _ = lineage.refresh_lineage(old, old.where("false"), bucket="b")
    assert {r["edge_guid"] for r in removed.collect()} == {"in", "out", "tables"}


def test_returning_asset_gets_a_new_guid(spark):
    from pyspark.sql import functions as F

    from lakeward.operators import catalog
    name = spark.createDataFrame([(QN,)], "qualified_name string")
    held, guids = _assets(spark, [("other", QN, "S3Object", "DELETED", None)]), []
    for _ in range(3):
        row = catalog.new_asset_rows(name, held, DAY[0]).withColumn("status", F.lit("DELETED"))
        guids.append(row.first()["guid"])
        held = held.unionByName(spark.createDataFrame(row.collect(), held.schema))
    assert len(set(guids)) == 3 and None not in guids


def test_answers_with_trailing_text_or_repeated_members(spark):
    from lakeward.operators import model
    good = '{"classifications":[{"columns":[{"column_name":"a","column_name":"b","has_pii":true,"pi_classification_type":"name"}]}]}'
    rows = [("repeated", good), ("trailing", good + " and {}"), ("two", good + "," + good), ("fenced", f"```json\n{good}\n```")]
    latest = spark.createDataFrame([(a, "pii_classification", "ok", t, None) for a, t in rows],
                                   "asset_qn string, request_kind string, status string, response_text string, error string")
    got = {r["asset_qn"]: (r["status"], r["sensitive_columns"]) for r in model.classify_from_responses(latest).collect()}
    assert got == {"repeated": ("parsed", ["b"]), "fenced": ("parsed", ["b"]),
                   "trailing": ("parse_error", []), "two": ("parse_error", [])}
