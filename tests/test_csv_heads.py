"""File-head schema sniffing and type inference against a plain-Python reading of the same heads."""

from __future__ import annotations

import datetime as dt

import pytest

from lakeward.operators import listing
from lakeward.sources.tables import SCHEMAS, Tables
from tests import reference_parsing as ref
from tests.helpers import diff, rows_of


def _expected_sniff(objects, heads, max_rows):
    latest = {}
    for h in heads:
        k = (h["bucket"], h["key"])
        if k not in latest or h["fetched_at"] > latest[k]["fetched_at"]:
            latest[k] = h
    out = []
    for o in objects:
        qn = f"default/s3/s3-lk/{o['bucket']}/{o['key']}"
        h = latest.get((o["bucket"], o["key"]))
        err, names, rows = ref.parse(h["head"] if h else None, h is not None, max_rows)
        out.append((qn, err, names, rows))
    return out


def _sniff_rows(parsed):
    res = []
    for qn, err, names, rows in parsed:
        if err:
            res.append((qn, 0, None, None, None, 0, 0, "x"))
            continue
        for j, n in enumerate(names):
            vals = [r[j] for r in rows]
            t = ref.dtype(vals)
            samples = [ref.as_text(v, t) for v in vals if v is not None][:3]
            res.append((qn, j + 1, n, t, samples, len(rows), len(names), None))
    return res


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sniff_matches_plain_python(spark, data_dir, scale):
    folder = data_dir / scale if (data_dir / scale).exists() else data_dir.parent / scale
    t = Tables(spark, str(folder))
    objs = listing.discover_objects(t.lake_objects)
    got = listing.sniff_csv_schemas(objs, t.object_heads).collect()
    got = [tuple(r[:7]) + (None if r["error"] is None else "x",) for r in got]
    exp = _expected_sniff([r.asDict() for r in objs.collect()], [r.asDict() for r in t.object_heads.collect()],
                          5)
    a, e = rows_of(got), rows_of(_sniff_rows(exp))
    assert a == e, diff(a, e)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_infer_types_matches_plain_python(spark, data_dir, scale):
    folder = data_dir / scale if (data_dir / scale).exists() else data_dir.parent / scale
    t = Tables(spark, str(folder))
    objs = listing.discover_objects(t.lake_objects)
    got = listing.infer_column_types(objs, t.object_heads).collect()
    exp = []
    for qn, err, names, rows in _expected_sniff([r.asDict() for r in objs.collect()],
                                                [r.asDict() for r in t.object_heads.collect()], None):
        if err:
            continue
        for j, n in enumerate(names):
            vals = [r[j] for r in rows]
            exp.append((qn, j + 1, n, ref.dtype(vals), len(rows), sum(v is None for v in vals)))
    a, e = rows_of(got), rows_of(exp)
    assert a == e, diff(a, e)


# Heads invented for the test: each line exercises one parsing rule.
HEADS = {
    "bom.csv": "﻿id,name\r\n1,Ann\r\n2,Bob\r\n",
    "quoted.csv": 'a,b,c\n"x,y",2,"say ""hi"""\n"p",3,q\n',
    "nulls.csv": "n,f,b,o\n1,1.5,True,x\nNA,2,false,\n3,N/A,TRUE,y\n",
    "repeat.csv": "a,a,,a\n1,2,3,4\n",
    "header_only.csv": "only,header\n",
    "cut.csv": "a,b\n1,2\n3,",
    "no_newline.csv": "a,b,c",
    "too_many.csv": "a,b\n1,2,3\n",
    "floats.csv": "x\n072\n1.50\n\n",
    "inf.csv": "x\ninf\n-Infinity\n2e3\n",
    "beyond.csv": "x\n12e3456\n-1e999\n1e-999\n",
    "empty.csv": "",
}


def test_edge_case_heads(spark):
    ts = dt.datetime(2025, 1, 1)
    listing_rows = [("b", k, 10, ts, '"e"', None, None, ts) for k in list(HEADS) + ["never_fetched.csv"]]
    heads = [("b", k, ts, h, None) for k, h in HEADS.items()]
    heads.append(("b", "failed.csv", ts, None, "AccessDenied"))
    listing_rows.append(("b", "failed.csv", 10, ts, '"e"', None, None, ts))
    lo = spark.createDataFrame(listing_rows, SCHEMAS["lake_objects"])
    oh = spark.createDataFrame(heads, SCHEMAS["object_heads"])
    objs = listing.discover_objects(lo)
    got = {(r["qualified_name"].rsplit("/", 1)[1], r["ordinal"]): r
           for r in listing.sniff_csv_schemas(objs, oh).collect()}
    assert got[("bom.csv", 1)]["name"] == "id" and got[("bom.csv", 1)]["type"] == "int64"
    assert got[("bom.csv", 2)]["samples"] == ["Ann", "Bob"]
    assert got[("quoted.csv", 1)]["samples"] == ["x,y", "p"]
    assert got[("quoted.csv", 3)]["samples"] == ['say "hi"', "q"]
    assert [got[("nulls.csv", i)]["type"] for i in (1, 2, 3, 4)] == ["float64", "float64", "bool", "object"]
    assert got[("nulls.csv", 1)]["samples"] == ["1.0", "3.0"]
    assert got[("nulls.csv", 3)]["samples"] == ["True", "False", "True"]
    assert [got[("repeat.csv", i)]["name"] for i in (1, 2, 3, 4)] == ["a", "a.1", "Unnamed: 2", "a.2"]
    assert got[("header_only.csv", 1)]["type"] == "object" and got[("header_only.csv", 1)]["row_count_sample"] == 0
    assert got[("cut.csv", 1)]["row_count_sample"] == 1
    assert got[("floats.csv", 1)]["samples"] == ["72.0", "1.5"]
    assert got[("inf.csv", 1)]["type"] == "float64" and got[("inf.csv", 1)]["samples"] == ["inf", "-inf", "2000.0"]
    assert got[("beyond.csv", 1)]["type"] == "float64" and got[("beyond.csv", 1)]["samples"] == ["inf", "-inf", "0.0"]
    for bad in ("no_newline.csv", "too_many.csv", "empty.csv", "never_fetched.csv", "failed.csv"):
        row = got[(bad, 0)]
        assert row["error"] and row["name"] is None and row["column_count"] == 0
    assert got[("failed.csv", 0)]["error"] == "AccessDenied"
