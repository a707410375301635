"""Listing a folder of files and fetching their heads feeds discovery and sniffing."""

from __future__ import annotations

import tempfile
from pathlib import Path

from lakeward.operators import listing
from lakeward.sources import files


def test_folder_of_exported_tables(spark, data_dir):
    root = Path(tempfile.mkdtemp(prefix="run-")) / "lake"
    (root / "exports").mkdir(parents=True)
    region = spark.read.parquet(str(data_dir / "sf0.001" / "region.parquet")).toPandas()
    nation = spark.read.parquet(str(data_dir / "sf0.001" / "nation.parquet")).toPandas()
    region.to_csv(root / "region.csv", index=False)
    nation.to_csv(root / "exports" / "nation.csv", index=False)
    (root / "notes.txt").write_text("not a table\n")
    (root / "EMPTY.CSV").write_text("")
    lst = files.list_objects(spark, str(root), bucket="lake")
    keys = {r["key"] for r in lst.collect()}
    # Spark's file sources leave out zero-byte files.
    assert keys == {"region.csv", "exports/nation.csv", "notes.txt"}
    heads = files.fetch_heads(lst)
    objs = listing.discover_objects(lst.drop("path"))
    assert {r["key"] for r in objs.collect()} == {"region.csv", "exports/nation.csv"}
    sniffed = {(r["qualified_name"].split("/", 4)[4], r["ordinal"]): r
               for r in listing.sniff_csv_schemas(objs, heads).collect()}
    assert [sniffed[("region.csv", i + 1)]["name"] for i in range(len(region.columns))] == list(region.columns)
    assert sniffed[("region.csv", 1)]["type"] == "int64"
    assert sniffed[("exports/nation.csv", 2)]["samples"] == [str(v) for v in nation.iloc[:3, 1]]
