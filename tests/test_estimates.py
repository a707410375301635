"""Estimating queries stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeward.operators import listing, values
from lakeward.plans import queries as Q
from lakeward.sources.tables import SHARED_TABLES, Tables


def test_distinct_estimates_within_five_percent(spark, data_dir):
    base = str(data_dir / "sf0.01")
    t = Tables(spark, base)
    est = {(r["table_name"], r["column_name"]): r for r in Q.approx_column_distinct(spark, base).collect()}
    for name in SHARED_TABLES:
        df = getattr(t, name)
        scalar = [f.name for f in df.schema.fields if f.dataType.typeName() not in ("array", "map", "struct")]
        exact = df.agg(F.count(F.lit(1)).alias("n"), *[F.countDistinct(c).alias(c) for c in scalar]).collect()[0]
        for c in scalar:
            r = est[(name, c)]
            assert r["rows"] == exact["n"]
            if exact[c] == 0:
                assert r["distinct_estimate"] == 0
            else:
                assert abs(r["distinct_estimate"] - exact[c]) <= 0.05 * exact[c], (name, c)


def test_sampled_share_within_ten_percent(spark, data_dir):
    base = str(data_dir / "sf0.01")
    exact = {(r["table_name"], r["column_name"], r["pattern"]): r for r in Q.scan_values_for_pii(spark, base).collect()}
    est = Q.approx_value_pii_share(spark, base).collect()
    assert len(est) == len(exact)
    for r in est:
        e = exact[(r["table_name"], r["column_name"], r["pattern"])]
        assert r["rows"] == e["rows"]
        if e["share"] in (None, 0):
            assert r["share_estimate"] in (None, 0)
        else:
            assert abs(r["share_estimate"] - e["share"]) <= 0.1 * e["share"]


def test_sampling_path_used_for_dense_columns(spark):
    # Invented text rows: half hold an address-like pattern, so the sample is thick enough.
    rows = [(f"mail{i}@example.org" if i % 2 else "plain words",) for i in range(60000)]
    df = spark.createDataFrame(rows, "text string")
    est = values.approx_value_pii_share({"t": df}, columns={"t": ["text"]}, fraction=0.2,
                                        min_sample_hits=1000).collect()
    by = {r["pattern"]: r["share_estimate"] for r in est}
    assert abs(by["email"] - 0.5) <= 0.05 and by["card"] == 0


def test_size_quantiles_rank_error(spark, data_dir):
    t = Tables(spark, str(data_dir / "sf0.01"))
    got = {r["bucket"]: r for r in Q.object_size_quantiles(spark, str(data_dir / "sf0.01")).collect()}
    cur = listing.current_listing(t.lake_objects).select("bucket", "size").collect()
    sizes = {}
    for r in cur:
        sizes.setdefault(r["bucket"], []).append(r["size"])
    for b, s in sizes.items():
        g = got[b]
        assert g["objects"] == len(s) and g["total_bytes"] == sum(s)
        for f, q in ((0.5, g["p50"]), (0.9, g["p90"]), (0.99, g["p99"])):
            assert sum(x < q for x in s) <= (f + 0.01) * len(s)
            assert sum(x <= q for x in s) >= (f - 0.01) * len(s)
