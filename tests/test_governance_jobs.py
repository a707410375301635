"""Jobs over the catalog: reruns, failed runs, and what changed columns break."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakeward.operators import history, review, subjects
from lakeward.plans import jobs, queries
from lakeward.sources.tables import Tables
from tests.helpers import diff, rows_of


def _with_tables(base: Path, written: dict[str, Path]) -> str:
    """A folder like ``base`` in which some tables are others."""
    folder = Path(tempfile.mkdtemp(prefix="run-"))
    for table in base.glob("*.parquet"):
        (folder / table.name).symlink_to(written.get(table.stem, table))
    return str(folder)


def test_a_rerun_with_the_model_changes_nothing(spark, data_dir):
    base, out = data_dir / "sf0.01", Path(tempfile.mkdtemp(prefix="run-"))
    t = Tables(spark, str(base))
    rated = queries.classify_assets(spark, str(base)).where("has_pii AND asset_qn NOT LIKE 'default/s3/%'").first()
    # A view made up for the test, which only lineage tells to hold personal data.
    view = {"guid": "view", "qualified_name": "view", "type_name": "View", "name": "view", "connection_qn": "c"}
    edge = {"edge_guid": "view", "connection_qn": "c", "inputs": [rated["asset_qn"]], "outputs": ["view"]}
    for table, like, new in (("catalog_assets", t.catalog_assets, view), ("lineage_edges", t.lineage_edges, edge)):
        row = like.where("status = 'ACTIVE'").drop(*new).limit(1)
        if table == "lineage_edges":
            row = like.where("status = 'ACTIVE' AND type_name = 'Process'").drop(*new).limit(1)
        for name, value in new.items():
            row = row.withColumn(name, F.lit(value))
        like.unionByName(row).write.parquet(str(out / "input" / table))
    first = jobs.govern_lake_with_model(spark, _with_tables(base, {x: out / "input" / x for x in ("catalog_assets", "lineage_edges")}),
                                        str(out / "run"))
    second = jobs.govern_lake_with_model(spark, _with_tables(base, {x: out / "run" / x for x in ("catalog_assets", "lineage_edges")}))
    before, after = rows_of(first.collect()), rows_of(second.collect())
    assert before == after, diff(after, before)
    by_name = {r["asset_qn"]: r for r in first.collect()}
    assert len(by_name) == first.count() and {"parsed", "rules"} <= {r["status"] for r in by_name.values()}
    reached = by_name["view"]
    assert reached["status"] == "propagated" and reached["has_pii"] and set(rated["pii_types"]) <= set(reached["pii_types"])


def test_a_failed_scheduled_run_keeps_the_mark(spark, data_dir, monkeypatch):
    t, state = Tables(spark, str(data_dir / "sf0.001")), tempfile.mkdtemp(prefix="run-")
    jobs.scheduled_catalog_run(t, "2025-01-01T00:00:00Z", state)
    mark = jobs.last_mark(spark, state)
    want = rows_of(jobs.scheduled_catalog_runs(spark, t.base).where("run_start > '2025-01-01'").collect())
    with monkeypatch.context() as m:
        m.setattr(jobs, "write_back_classifications", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.scheduled_catalog_run(t, "2025-01-02T00:00:00Z", state)
    assert jobs.last_mark(spark, state) == mark is not None
    assert rows_of(jobs.scheduled_catalog_run(t, "2025-01-02T00:00:00Z", state).collect()) == want


def test_changed_columns_and_what_they_feed(spark):
    def fetches(*heads):
        return [("b", "T.csv", f"2025-01-0{i} 00:00:00", h, None) for i, h in enumerate(heads, 1)]
    log = spark.createDataFrame(fetches("ID,Amount,note\n1,2,x\n", "ID,note\n1,x\n", "ID,AMOUNT,note\nz,2,x\n", "ID,AMOUNT,note\n1,2,7\n"),
                                "bucket string, key string, fetched_at string, head string, error string").selectExpr(
        "bucket", "key", "CAST(fetched_at AS timestamp) AS fetched_at", "head", "error")
    qn = "default/s3/s3-lk/b/T.csv"
    assets = spark.createDataFrame([(qn, "S3Object", "ACTIVE")], "qualified_name string, type_name string, status string")
    matches = spark.createDataFrame([(qn, "w/T")], "qualified_name string, warehouse_qn string")
    columns = spark.createDataFrame([("w/T", c, f"w/T/{c}", "TEXT") for c in ("ID", "AMOUNT", "NOTE", "NOTE")],
                                    "table_qn string, name string, column_qn string, data_type string")
    edges = spark.createDataFrame([("Process", "ACTIVE", ["w/T"], ["w/T", "x", "y"]), ("Process", "ACTIVE", ["w/T", "q"], ["x"]),
                                   ("Process", "DELETED", ["w/T"], ["z"])], "type_name string, status string, inputs array<string>, outputs array<string>")
    got = history.schema_change_impact(history.object_columns_history(log, assets), log, matches, columns, edges)
    assert sorted((str(r["fetched_at"].day), r["column_name"], r["warehouse_column_qn"], r["change"], r["new_type"], r["still_open"], r["readers"])
                  for r in got.collect()) == [
        ("2", "Amount", "w/T/AMOUNT", "dropped", None, False, 2), ("3", "ID", "w/T/ID", "retyped", "object", False, 2),
        ("4", "ID", "w/T/ID", "retyped", "int64", True, 2), ("4", "note", "w/T/NOTE", "retyped", "int64", True, 2)]


def test_looking_people_up(spark):
    # Made-up addresses.
    places = spark.createDataFrame([("a@x.org", "page", "1"), ("b@x.org", "page", "1"), ("a@x.org", "document", "2")],
                                   "address string, place_kind string, place_id string")
    index = subjects.write_index(places, tempfile.mkdtemp(prefix="run-") + "/index")
    assert {tuple(r) for r in subjects.places_of(index, ["A@x.org"]).collect()} == {("a@x.org", "page", "1"), ("a@x.org", "document", "2")}


def test_addresses_that_touch(spark):
    # Made-up text: an address that starts where another ends, and a long run of letters without one.
    text = "a@b.com+x@c.org Z@d.net a@b.c1@d.com " + "x" * 200_000
    got = spark.createDataFrame([(text,)], "t string").select(subjects.addresses(F.col("t"))).first()[0]
    assert got == ["a@b.com", "+x@c.org", "z@d.net", "b.c1@d.com"]


def test_stored_and_current_ratings(spark):
    stored = spark.createDataFrame([(g, g, h, t, level) for g, h, t, level in (
        ("new", False, [], "Low"), ("gone", True, ["id"], "High"), ("up", True, ["ID"], "medium"), ("types", True, ["Id", "name"], "High"),
        ("same", True, ["ID"], "High"))], "guid string, qualified_name string, has_pii boolean, pii_types array<string>, sensitivity_level string")
    now = spark.createDataFrame([(q, q != "gone", [] if q == "gone" else ["id"], "Low" if q == "gone" else "High") for q in (
        "new", "gone", "up", "types", "same")], "asset_qn string, has_pii boolean, pii_types array<string>, sensitivity_level string")
    got = {r["guid"]: (r["change"], r["added_types"], r["removed_types"]) for r in review.reclassification_review(stored, now).collect()}
    assert got == {"new": ("new_pii", ["id"], []), "gone": ("cleared", [], ["id"]), "up": ("raised", [], []), "types": ("types", [], ["name"])}


def test_every_regulation_is_reported(spark, data_dir):
    base = str(data_dir / "sf0.001")
    tags, assets = queries.compliance_tags(spark, base), Tables(spark, base).catalog_assets
    active = assets.where("status = 'ACTIVE' AND type_name IN ('Table', 'S3Object')").selectExpr("qualified_name AS asset_qn", "guid")
    want = {r["tag"]: r["count"] for r in tags.join(active, "asset_qn").groupBy("tag").count().collect()}
    got = {r["tag"]: r for r in queries.compliance_report(spark, base).collect()}
    assert len(got) == 5 and {t: r["assets"] for t, r in got.items() if r["assets"]} == want
    assert all(max(r["restricted"], r["untagged"], r["unowned"], r["undescribed"]) <= r["assets"] for r in got.values())


def test_edges_tell_their_sql(spark, data_dir):
    out = tempfile.mkdtemp(prefix="run-")
    rows = jobs.lineage_sql(spark, str(data_dir / "sf0.01"), out).collect()
    written = {r["sql"] for r in spark.read.parquet(f"{out}/lineage_edges").select("sql").collect()}
    starts = {r["sql"].split("\n")[0].split(" ")[1] for r in rows}
    assert starts == {"ETL", "Extract", "Load", "Column"} and {r["sql"] for r in rows} <= written
    load = next(r for r in rows if r["sql"].startswith("-- Load"))
    key = load["via_qn"].split("/", 4)[4]
    assert load["sql"].split("\n")[1:] == [f"COPY INTO {load['dst_qn'].split('/')[-1]} ", f"FROM @s3_stage/{key}",
                                           "FILE_FORMAT = (TYPE = 'CSV' FIELD_DELIMITER = ',' SKIP_HEADER = 1);"]
