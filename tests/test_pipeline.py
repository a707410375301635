"""The governance run: counts, write-back, and a rerun over its own outputs."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

from lakeward.plans import jobs

TABLES = ["connections", "lake_objects", "object_heads", "catalog_assets", "db_columns", "lineage_edges",
          "model_responses", "curation_edits", "column_dictionary", "object_events", "run_log"]


def test_rerun_over_written_outputs(spark, data_dir):
    src = data_dir / "sf0.001"
    out1 = tempfile.mkdtemp(prefix="run-")
    first = jobs.govern_lake(spark, str(src), out=out1).collect()[0].asDict()
    assert first["objects_discovered"] > 0 and first["descriptions_generated"] == 0
    # A folder whose catalog and lineage tables are the first run's outputs.
    second_in = Path(tempfile.mkdtemp(prefix="run-"))
    for name in TABLES:
        target = Path(out1) / name if name in ("catalog_assets", "lineage_edges") else src / f"{name}.parquet"
        os.symlink(target, second_in / f"{name}.parquet")
    second = jobs.govern_lake(spark, str(second_in), out=tempfile.mkdtemp(prefix="run-")).collect()[0].asDict()
    assert second["assets_created"] == 0
    assert {k: v for k, v in second.items() if k != "assets_created"} == \
        {k: v for k, v in first.items() if k != "assets_created"}
    # Ratings that lineage carried along stand in the catalog itself.
    rated = {r["qualified_name"]: r["pii_classification"] for r in
             spark.read.parquet(f"{out1}/catalog_assets").where("status = 'ACTIVE'").collect()}
    carried = spark.read.parquet(f"{out1}/propagation").where("status = 'propagated'").collect()
    assert carried and all((rated[r["asset_qn"]]["has_pii"], rated[r["asset_qn"]]["pii_types"], rated[r["asset_qn"]]["sensitivity_level"])
                           == ("Yes", ",".join(r["pii_types"]), r["sensitivity_level"]) for r in carried)
    log = spark.read.parquet(f"{out1}/run_log").collect()
    assert {r["operation"] for r in log} == {"catalog", "lineage", "classify", "propagate", "inventory"}
    for part in ("summary", "by_source", "by_pii_type", "sensitive_assets", "report_json"):
        assert (Path(out1) / "inventory" / part).exists()


def test_dry_run_writes_nothing(spark, data_dir):
    r = jobs.triggered_lake_run(spark, str(data_dir / "sf0.001"), dry_run=True).collect()[0]
    assert r["status"] == "dry_run" and r["objects_discovered"] is None


def test_unknown_bucket_is_not_an_error(spark, data_dir):
    r = jobs.triggered_lake_run(spark, str(data_dir / "sf0.001"), bucket_name="no-such-bucket",
                                out=tempfile.mkdtemp(prefix="run-")).collect()[0]
    assert r["status"] == "success" and r["objects_discovered"] == 0 and r["assets_created"] == 0


def test_model_answers_reach_the_catalog(spark, data_dir):
    out = tempfile.mkdtemp(prefix="run-")
    counts = jobs.govern_lake(spark, str(data_dir / "sf0.001"), out=out, bucket="landing-zone-main", enable_ai=True).first()
    results = spark.read.parquet(f"{out}/enrichment").where("description IS NOT NULL").collect()
    assert results and counts["descriptions_generated"] == len(results)
    stored = {r["qualified_name"]: r for r in spark.read.parquet(f"{out}/catalog_assets").where("status = 'ACTIVE'").collect()}
    for r in results:
        asset = stored[r["asset_qn"]]
        assert asset["description"] == r["description"] and asset["user_description"].startswith(r["description"])
        assert set(r["tags"]) <= set(asset["tags"])
