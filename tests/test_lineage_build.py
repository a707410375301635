"""Column mapping, coverage, column lineage and mapping summaries against plain-Python versions."""

from __future__ import annotations

import collections

from lakeward.plans import queries as Q
from lakeward.sources.tables import Tables
from tests.helpers import diff, rows_of


def _inputs(spark, data_dir):
    base = str(data_dir / "sf0.01")
    t = Tables(spark, base)
    matches = Q._matches(t).collect()
    sniffed = Q._sniffed(t).collect()
    db = list({r["column_qn"]: r for r in t.db_columns.collect()}.values())
    names = {}
    for r in t.catalog_assets.collect():
        if r["status"] == "ACTIVE" and r["type_name"] == "Table":
            names[r["qualified_name"]] = min(names.get(r["qualified_name"], r["name"]), r["name"])
    return base, matches, sniffed, db, names


def _mapped(matches, sniffed, db):
    files = collections.defaultdict(dict)
    for r in sniffed:
        if r["ordinal"] > 0:
            k = r["name"].lower()
            cur = files[r["qualified_name"]].get(k)
            if cur is None or r["ordinal"] > cur[1]:
                files[r["qualified_name"]][k] = (r["name"], r["ordinal"])
    by_table = collections.defaultdict(list)
    for c in db:
        by_table[c["table_qn"]].append(c)
    out = []
    for m in matches:
        for side, tq in (("source", m["source_qn"]), ("warehouse", m["warehouse_qn"])):
            if tq is None:
                continue
            for c in by_table[tq]:
                f = files[m["qualified_name"]].get(c["name"].lower())
                if f:
                    out.append((m["qualified_name"], side, tq, c["name"], c["ordinal"], f[0], c["column_qn"]))
    return out


def test_map_columns(spark, data_dir):
    base, matches, sniffed, db, _ = _inputs(spark, data_dir)
    got = Q.map_columns(spark, base).collect()
    exp = [m[:6] for m in _mapped(matches, sniffed, db)]
    a, e = rows_of(got), rows_of(exp)
    assert a == e, diff(a, e)


def test_column_lineage_and_coverage(spark, data_dir):
    base, matches, sniffed, db, names = _inputs(spark, data_dir)
    mapped = _mapped(matches, sniffed, db)
    exp_edges, exp_cov = [], []
    counts = collections.Counter(c["table_qn"] for c in db)
    for m in matches:
        if not m["matched"]:
            continue
        qn, S, W, K = m["qualified_name"], names[m["source_qn"]], names[m["warehouse_qn"]], m["key"]
        src = sorted([x for x in mapped if x[0] == qn and x[1] == "source"], key=lambda x: x[4])
        wh = {}
        for x in sorted([x for x in mapped if x[0] == qn and x[1] == "warehouse"], key=lambda x: x[4]):
            wh[x[5]] = x
        for x in src:
            if x[5] in wh:
                q = wh[x[5]]
                exp_edges.append((qn, x[6], q[6], f"{x[3]} → {q[3]}",
                                  f"Direct column lineage: {S}.{x[3]} → {W}.{q[3]} (via S3 {K})", f"ETL: {S} → {W}"))
        cols = sorted([r for r in sniffed if r["qualified_name"] == qn and r["ordinal"] > 0], key=lambda r: r["ordinal"])
        paths = [f"{x[3]} → {x[5]} → {wh[x[5]][3] if x[5] in wh else '❌ No mapping'}" for x in src] \
            if src and wh else []
        n_src = counts[m["source_qn"]]
        exp_cov.append((qn, n_src, len(cols), counts[m["warehouse_qn"]], len(src), [c["name"] for c in cols[:5]],
                        paths, len(src) / n_src * 100 if src and n_src else None))
    a, e = rows_of(Q.column_lineage(spark, base).collect()), rows_of(exp_edges)
    assert a == e, diff(a, e)
    a, e = rows_of(Q.lineage_coverage(spark, base).collect()), rows_of(exp_cov)
    assert a == e, diff(a, e)


def test_mapping_summary(spark, data_dir):
    base, matches, sniffed, db, _ = _inputs(spark, data_dir)
    fuzzy = Q.fuzzy_map_columns(spark, base).collect()
    per = collections.defaultdict(collections.Counter)
    for r in fuzzy:
        per[(r["object_qn"], r["side"])][r["match_type"]] += 1
    table_of = {}
    for m in matches:
        for side, tq in (("source", m["source_qn"]), ("warehouse", m["warehouse_qn"])):
            if tq is not None:
                table_of[(m["qualified_name"], side)] = tq
    ncols = collections.Counter(r["qualified_name"] for r in sniffed if r["ordinal"] > 0)
    ndb = collections.Counter(c["table_qn"] for c in db)
    exp = []
    for (o, side), c in per.items():
        tq = table_of[(o, side)]
        d = max(ncols[o], ndb[tq])
        exp.append((o, side, tq, c["exact"], c["similar"], c["file_only"], c["db_only"], ncols[o], ndb[tq],
                    c["exact"] / d * 100 if d else None))
    a, e = rows_of(Q.mapping_summary(spark, base).collect()), rows_of(exp)
    assert a == e, diff(a, e)
