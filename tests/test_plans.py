"""Plan checks: no cartesian products or nested-loop joins, no Python workers, filters reach the scans."""

from __future__ import annotations

import pytest

from lakeward.plans import queries as Q

LAZY_QUERIES = [
    "discover_objects", "object_metadata", "sniff_csv_schemas", "infer_column_types", "classify_columns",
    "classify_assets", "compliance_tags", "indicator_tags", "normalize_tags", "classify_by_values",
    "decode_classifications", "pii_without_tags", "scan_assets", "catalog_objects", "recover_columns",
    "resolve_assets", "glossary_items", "asset_details", "documentation_status", "documentation_coverage",
    "undocumented_columns", "match_tables", "map_columns", "compare_schemas", "schema_match_report",
    "fuzzy_map_columns", "mapping_summary", "lineage_coverage", "table_lineage", "column_lineage",
    "propagate_pii", "pii_column_flows", "dangling_lineage",
    
    "classify_from_responses", "generate_asset_descriptions", "generate_column_descriptions",
    "build_model_requests", "rule_model_disagreements", "scan_values_for_pii",
    "approx_column_distinct", "object_size_quantiles", "catalog_reconciliation", "describe_schemas",
    "transitive_pii_propagation", "lineage_cycles", "profile_columns", "classify_shared_tables"]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"]


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_cross_join_or_python(spark, data_dir, name):
    df = getattr(Q, name)(spark, str(data_dir / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, (name, op)


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    df = Q.scan_assets(spark, str(data_dir / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(status,ACTIVE)" in plan and "EqualTo(type_name,Table)" in plan
    assert "StringContains(name,snowflake)" in plan
    assert "ReadSchema: struct<guid:string,qualified_name:string,type_name:string,name:string," in plan


def test_asset_search_copies_no_names_to_every_process(spark, data_dir):
    plan = Q.resolve_assets(spark, str(data_dir / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
