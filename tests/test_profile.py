"""Column profiles against a full sort of each column."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeward.operators import values
from lakeward.sources.tables import SHARED_TABLES, Tables


def test_profile_samples_match_full_sort(spark, data_dir):
    t = Tables(spark, str(data_dir / "sf0.01"))
    tables = {n: getattr(t, n) for n in SHARED_TABLES}
    got = {(r["table_name"], r["ordinal"]): r for r in values.profile_columns(tables).collect()}
    for name, df in tables.items():
        first = df.columns[0]
        n = df.count()
        for i, f in enumerate(df.schema.fields):
            r = got[(name, i + 1)]
            assert (r["column_name"], r["data_type"], r["row_count"]) == (f.name, f.dataType.simpleString(), n)
            assert r["null_count"] == df.where(F.col(f.name).isNull()).count()
            if f.dataType.typeName() in ("array", "map", "struct"):
                assert r["samples"] is None
                continue
            exp = [x[0] for x in df.where(F.col(f.name).isNotNull())
                   .select(F.col(f.name).cast("string").alias("v"), F.col(first).alias("k"))
                   .orderBy(F.col("k").asc_nulls_last(), F.col("v")).limit(3).collect()]
            assert r["samples"] == exp, (name, f.name)


def test_bounds_keep_ties_on_the_key(spark):
    # Rows invented for the test: the key repeats, so ties are broken by the value's text.
    rows = [(1, "b"), (1, "a"), (1, None), (2, "c"), (None, "z"), (3, "d")]
    bulk = spark.range(1_000_000).select(F.lit(5).cast("long").alias("k"), F.lit("e").alias("v"))
    df = spark.createDataFrame(rows, "k long, v string").unionByName(bulk)
    r = {x["column_name"]: x for x in values.profile_columns({"t": df}).collect()}
    assert r["v"]["samples"] == ["a", "b", "c"] and r["k"]["samples"] == ["1", "1", "1"]
    assert r["v"]["null_count"] == 1 and r["k"]["null_count"] == 1
