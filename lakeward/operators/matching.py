"""Matching lake objects to database tables and file columns to table columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.operators.classify import distinct_columns


def match_tables(metadata: DataFrame, tables: DataFrame, basename: bool = False) -> DataFrame:
    """Same-named source and warehouse table of each discovered object.

    The lookup name is the key up to its first dot, upper-cased, folders
    kept; with ``basename`` the folders are dropped first. Among
    several tables of that exact name the smallest qualified name wins.
    Tables are reduced to one row per (side, name) before the join, so the
    join is many-to-one.
    """
    by_name = tables.groupBy("side", "name").agg(F.min("qualified_name").alias("qn"))
    src = by_name.where(F.col("side") == "source").select(
        F.col("name").alias("lookup_name"), F.col("qn").alias("source_qn"))
    wh = by_name.where(F.col("side") == "warehouse").select(
        F.col("name").alias("lookup_name"), F.col("qn").alias("warehouse_qn"))
    name = F.substring_index("key", "/", -1) if basename else F.col("key")
    objs = metadata.select("qualified_name", "bucket", "key",
                           F.upper(F.substring_index(name, ".", 1)).alias("lookup_name"))
    j = objs.join(src, "lookup_name", "left").join(wh, "lookup_name", "left")
    return j.select("qualified_name", "bucket", "key", "lookup_name", "source_qn", "warehouse_qn",
                    (F.col("source_qn").isNotNull() & F.col("warehouse_qn").isNotNull()).alias("matched"))


def match_pairs(matches: DataFrame) -> DataFrame:
    """(object_qn, side, table_qn) for each matched side of each object."""
    s = matches.where(F.col("source_qn").isNotNull()).select(
        F.col("qualified_name").alias("object_qn"), F.lit("source").alias("side"),
        F.col("source_qn").alias("table_qn"))
    w = matches.where(F.col("warehouse_qn").isNotNull()).select(
        F.col("qualified_name").alias("object_qn"), F.lit("warehouse").alias("side"),
        F.col("warehouse_qn").alias("table_qn"))
    return s.unionByName(w)


def standing_file_columns(sniffed: DataFrame) -> DataFrame:
    """Per object and lower-cased file column name: the greatest-ordinal column and the first ordinal."""
    return (sniffed.where(F.col("ordinal") > 0)
            .groupBy(F.col("qualified_name").alias("object_qn"), F.lower("name").alias("key"))
            .agg(F.max_by("name", "ordinal").alias("file_column"), F.min("ordinal").alias("file_first")))


def map_columns(matches: DataFrame, sniffed: DataFrame, db_columns: DataFrame) -> DataFrame:
    """Database columns of each matched table mapped to the object's file column by lower-cased name."""
    pairs = match_pairs(matches)
    cols = distinct_columns(db_columns).select(
        "table_qn", "column_qn", F.col("name").alias("db_column"), F.col("ordinal").alias("db_ordinal"),
        F.lower("name").alias("key"))
    files = standing_file_columns(sniffed).select("object_qn", "key", "file_column")
    return (pairs.join(cols, "table_qn").join(files, ["object_qn", "key"])
            .select("object_qn", "side", "table_qn", "db_column", "db_ordinal", "file_column", "column_qn"))


def compare_schemas(tables: DataFrame, db_columns: DataFrame) -> DataFrame:
    """Columns of same-named source and warehouse tables: matching, left_only or right_only."""
    by_name = tables.groupBy("name").agg(
        F.min(F.when(F.col("side") == "source", F.col("qualified_name"))).alias("left_qn"),
        F.min(F.when(F.col("side") == "warehouse", F.col("qualified_name"))).alias("right_qn"))
    cols = (distinct_columns(db_columns)
            .groupBy("table_qn", F.lower("name").alias("column_key"))
            .agg(F.max_by(F.struct("name", "data_type"), "ordinal").alias("c")))
    ok = by_name.where(F.col("left_qn").isNotNull() & F.col("right_qn").isNotNull())
    left = ok.join(cols.withColumnRenamed("table_qn", "left_qn"), "left_qn").select(
        F.col("name").alias("table_name"), "column_key",
        F.col("c.name").alias("left_name"), F.col("c.data_type").alias("left_type"))
    right = ok.join(cols.withColumnRenamed("table_qn", "right_qn"), "right_qn").select(
        F.col("name").alias("table_name"), "column_key",
        F.col("c.name").alias("right_name"), F.col("c.data_type").alias("right_type"))
    both = left.join(right, ["table_name", "column_key"], "full_outer")
    status = (F.when(F.col("left_name").isNotNull() & F.col("right_name").isNotNull(), "matching")
              .when(F.col("left_name").isNotNull(), "left_only").otherwise("right_only"))
    rows = both.select("table_name", "column_key", status.alias("status"),
                       "left_name", "left_type", "right_name", "right_type")
    errors = by_name.where(F.col("left_qn").isNull() | F.col("right_qn").isNull()).select(
        F.col("name").alias("table_name"), F.lit(None).cast("string").alias("column_key"),
        F.lit("error").alias("status"), *[F.lit(None).cast("string").alias(c) for c in
                                          ("left_name", "left_type", "right_name", "right_type")])
    return rows.unionByName(errors)


def schema_match_report(comparison: DataFrame) -> DataFrame:
    """Per table name: counts of each comparison status and the match percentage."""
    g = comparison.groupBy("table_name").agg(
        F.bool_or(F.col("status") == "error").alias("is_error"),
        F.count_if(F.col("status") == "matching").alias("matching"),
        F.count_if(F.col("status") == "left_only").alias("left_only"),
        F.count_if(F.col("status") == "right_only").alias("right_only"),
        F.count_if(F.col("left_name").isNotNull()).alias("left_columns"),
        F.count_if(F.col("right_name").isNotNull()).alias("right_columns"))
    denom = F.greatest("left_columns", "right_columns")
    pct = F.when(denom > 0, F.col("matching") / denom * 100)

    def ok(c):
        return F.when(~F.col("is_error"), c)
    return g.select("table_name", F.when(F.col("is_error"), "error").otherwise("ok").alias("status"),
                    *[ok(F.col(c)).cast("bigint").alias(c) for c in
                      ("matching", "left_only", "right_only", "left_columns", "right_columns")],
                    ok(pct).cast("double").alias("match_percentage"))


def _strip(c):
    return F.regexp_replace(c, "[_-]", "")


def fuzzy_map_columns(matches: DataFrame, sniffed: DataFrame, db_columns: DataFrame) -> DataFrame:
    """File columns mapped to table columns by exact, then similar, name; leftovers on each side.

    The columns of a file, and those of a table, are gathered into one array
    each, so every matched pair is one row and its names are compared inside
    it. The arrays are bounded by the widths of one file and one table.
    """
    files = (standing_file_columns(sniffed).groupBy("object_qn")
             .agg(F.collect_list(F.struct("key", _strip(F.col("key")).alias("bare"), "file_column")).alias("fcols")))
    tables = (distinct_columns(db_columns)
              .groupBy("table_qn", F.lower("name").alias("tkey"))
              .agg(F.max_by("name", "ordinal").alias("db_column"), F.min("ordinal").alias("db_first"))
              .groupBy("table_qn")
              .agg(F.collect_list(F.struct("db_first", "tkey", "db_column", _strip(F.col("tkey")).alias("bare")))
                   .alias("tcols")))
    pairs = match_pairs(matches).join(files, "object_qn", "left").join(tables, "table_qn", "left").select(
        "object_qn", "side", "table_qn", *[F.coalesce(c, F.array()).alias(c) for c in ("fcols", "tcols")])

    def table_column(f):
        exact = F.filter("tcols", lambda t: t["tkey"] == f["key"])
        similar = F.filter("tcols", lambda t: t["tkey"].contains(f["key"]) | f["key"].contains(t["tkey"])
                           | (t["bare"] == f["bare"]))
        return F.coalesce(F.get(exact, F.lit(0)), F.array_min(similar))

    found = pairs.withColumn("found", F.transform("fcols", lambda f: F.struct(
        f["key"].alias("key"), f["file_column"].alias("file_column"), table_column(f).alias("t"))))
    file_rows = F.transform("found", lambda m: F.struct(
        m["key"].alias("key"), m["t"]["tkey"].alias("tkey"), m["file_column"].alias("file_column"),
        m["t"]["db_column"].alias("db_column"),
        F.when(m["t"].isNull(), "file_only").when(m["t"]["tkey"] == m["key"], "exact").otherwise("similar")
        .alias("match_type")))
    unused = F.filter("tcols", lambda t: ~F.coalesce(
        F.exists("found", lambda m: m["t"]["tkey"] == t["tkey"]), F.lit(False)))
    missing = F.lit(None).cast("string")
    db_rows = F.transform(unused, lambda t: F.struct(
        missing.alias("key"), t["tkey"].alias("tkey"), missing.alias("file_column"),
        t["db_column"].alias("db_column"), F.lit("db_only").alias("match_type")))
    return found.select("object_qn", "side", "table_qn", F.inline(F.concat(file_rows, db_rows)))


def mapping_summary(fuzzy: DataFrame, sniffed: DataFrame, db_columns: DataFrame) -> DataFrame:
    """Per (object, side): counts per match type and exact matches over raw column counts."""
    g = fuzzy.groupBy("object_qn", "side", "table_qn").agg(
        *[F.count_if(F.col("match_type") == t).alias(t) for t in ("exact", "similar", "file_only", "db_only")])
    fc = sniffed.groupBy(F.col("qualified_name").alias("object_qn")).agg(
        F.count_if(F.col("ordinal") > 0).alias("file_columns"))
    dc = distinct_columns(db_columns).groupBy("table_qn").agg(F.count(F.lit(1)).alias("db_columns"))
    j = g.join(fc, "object_qn", "left").join(dc, "table_qn", "left")
    fcol = F.coalesce("file_columns", F.lit(0)).cast("bigint")
    dcol = F.coalesce("db_columns", F.lit(0)).cast("bigint")
    denom = F.greatest(fcol, dcol)
    return j.select("object_qn", "side", "table_qn",
                    *[F.col(t).cast("bigint").alias(t) for t in ("exact", "similar", "file_only", "db_only")],
                    fcol.alias("file_columns"), dcol.alias("db_columns"),
                    F.when(denom > 0, F.col("exact") / denom * 100).cast("double").alias("match_percentage"))


def lineage_coverage(matches: DataFrame, sniffed: DataFrame, db_columns: DataFrame,
                     mapped: DataFrame) -> DataFrame:
    """Per fully matched object: columns per system, source→file→warehouse paths and match rate."""
    m = matches.where("matched").select("qualified_name", "source_qn", "warehouse_qn")
    dc = distinct_columns(db_columns).groupBy("table_qn").agg(F.count(F.lit(1)).alias("n"))
    fc = (sniffed.groupBy("qualified_name").agg(
        F.count_if(F.col("ordinal") > 0).alias("file_columns"),
        F.array_sort(F.collect_list(F.when(F.col("ordinal") > 0, F.struct("ordinal", "name")))).alias("fcols")))
    src_map = mapped.where(F.col("side") == "source")
    wh_best = (mapped.where(F.col("side") == "warehouse")
               .groupBy("object_qn", "file_column").agg(F.max_by("db_column", "db_ordinal").alias("w")))
    paths = (src_map.join(wh_best, ["object_qn", "file_column"], "left")
             .groupBy("object_qn").agg(
                 F.count(F.lit(1)).alias("mapped"),
                 F.array_sort(F.collect_list(F.struct("db_ordinal", "db_column", "file_column", "w"))).alias("p")))
    has_wh = mapped.where(F.col("side") == "warehouse").select("object_qn").distinct() \
        .withColumn("has_wh", F.lit(True))
    j = (m.join(dc.select(F.col("table_qn").alias("source_qn"), F.col("n").alias("source_columns")),
                "source_qn", "left")
         .join(dc.select(F.col("table_qn").alias("warehouse_qn"), F.col("n").alias("warehouse_columns")),
               "warehouse_qn", "left")
         .join(fc, "qualified_name", "left")
         .join(paths.withColumnRenamed("object_qn", "qualified_name"), "qualified_name", "left")
         .join(has_wh.withColumnRenamed("object_qn", "qualified_name"), "qualified_name", "left"))
    mapped_n = F.coalesce("mapped", F.lit(0)).cast("bigint")
    src_n = F.coalesce("source_columns", F.lit(0)).cast("bigint")
    path_text = F.transform("p", lambda r: F.concat(
        r["db_column"], F.lit(" → "), r["file_column"], F.lit(" → "),
        F.coalesce(r["w"], F.lit("❌ No mapping"))))
    both = (mapped_n > 0) & F.coalesce("has_wh", F.lit(False))
    return j.select(
        "qualified_name", src_n.alias("source_columns"),
        F.coalesce("file_columns", F.lit(0)).cast("bigint").alias("file_columns"),
        F.coalesce("warehouse_columns", F.lit(0)).cast("bigint").alias("warehouse_columns"),
        mapped_n.alias("mapped"),
        F.transform(F.slice(F.coalesce("fcols", F.array()), 1, 5), lambda c: c["name"])
        .cast("array<string>").alias("first_file_columns"),
        F.when(both, path_text).otherwise(F.array().cast("array<string>")).alias("paths"),
        F.when((mapped_n > 0) & (src_n > 0), mapped_n / src_n * 100).cast("double").alias("match_rate"))
