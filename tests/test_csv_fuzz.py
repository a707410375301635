"""Randomly generated CSV heads written by Python's csv module parse back to the same cells and types."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random

from lakeward.operators import listing
from lakeward.sources.tables import SCHEMAS
from tests import reference_parsing as ref

POOL = ["", "NA", "null", "1", "-2", "007", "3.5", "-.5", "1e3", "True", "false", "TRUE", "a,b", 'say "hi"',
        " spaced ", "ünïcödé", "x", "12345678901234567890", "1.0.0", "inf", "nan", "#N/A", ";", '"', ",,",
        "1e8", "1.5e-7", "0.00001", "-0", "0.1", "123456789.123", "4342756512627446", "2.50", "-Infinity"]


def _random_head(rnd: random.Random) -> str:
    n_cols = rnd.randint(1, 6)
    names = [rnd.choice(["id", "name", "Name", "amount", "a,b", 'q"t', "", "x y", "é"]) for _ in range(n_cols)]
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator=rnd.choice(["\n", "\r\n"]))
    w.writerow(names)
    for _ in range(rnd.randint(0, 8)):
        width = n_cols if rnd.random() < 0.8 else rnd.randint(1, n_cols)
        w.writerow([rnd.choice(POOL) for _ in range(width)])
    text = buf.getvalue()
    if rnd.random() < 0.3:
        text += "partial,row"
    if rnd.random() < 0.2:
        text = "﻿" + text
    return text


def test_random_heads_round_trip(spark):
    rnd = random.Random(20250101)
    heads = {f"f{i}.csv": _random_head(rnd) for i in range(300)}
    ts = dt.datetime(2025, 1, 1)
    lo = spark.createDataFrame([("b", k, 1, ts, '"e"', None, None, ts) for k in heads], SCHEMAS["lake_objects"])
    oh = spark.createDataFrame([("b", k, ts, h, None) for k, h in heads.items()], SCHEMAS["object_heads"])
    objs = listing.discover_objects(lo)
    got = {}
    for r in listing.infer_column_types(objs, oh).collect():
        got.setdefault(r["qualified_name"].rsplit("/", 1)[1], []).append(
            (r["ordinal"], r["name"], r["type"], r["rows"], r["nulls"]))
    for key, head in heads.items():
        err, names, rows = ref.parse(head, True, None)
        if err:
            assert key not in got, key
            continue
        exp = []
        for j, n in enumerate(names):
            vals = [r[j] for r in rows]
            exp.append((j + 1, n, ref.dtype(vals), len(rows), sum(v is None for v in vals)))
        assert sorted(got[key]) == exp, (key, head)


def test_float_samples_print_like_python(spark):
    values = ["1e8", "1.5e-7", "0.00001", "-0", "0.1", "123456789.123", "4342756512627446", "2.50",
              "12345678901234567890", "1e16", "-3.25E2", "007", ".5", "5.", "inf", "-Infinity"]
    ts = dt.datetime(2025, 1, 1)
    head = "x\n" + "\n".join(values) + "\n\n"
    lo = spark.createDataFrame([("b", "f.csv", 1, ts, '"e"', None, None, ts)], SCHEMAS["lake_objects"])
    oh = spark.createDataFrame([("b", "f.csv", ts, head, None)], SCHEMAS["object_heads"])
    from lakeward.functions import csvhead
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(F.expr(csvhead.float_text_sql("v"))).collect()]
    assert got == [repr(float(v)) for v in values]
    assert listing.sniff_csv_schemas(listing.discover_objects(lo), oh).collect()[0]["type"] == "float64"
