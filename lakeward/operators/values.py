"""Full-table scans: value patterns, column profiles and distinct-count estimates.

Each table is read once per query: every column and pattern becomes one
aggregate expression of a single wide ``agg``, which Spark evaluates in one
pass with partial aggregation on the map side.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Tables whose profiling jobs are submitted to Spark at the same time.
TABLES_AT_ONCE = 4

# Patterns for personal data anywhere in a text value (Java and RE2 compatible).
TEXT_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    "phone": r"\+\d{1,3} ?\(\d{3}\) ?\d{3}-\d{4}",
    "card": r"\b\d{16}\b",
    "ipv4": r"\b\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\b",
}

# Text columns scanned for personal data, per table.
TEXT_COLUMNS = {
    "documents": ["text"],
    "pages": ["url", "html"],
    "conversations": ["text"],
    "events": ["props"],
    "benchmark": ["text"],
    "object_heads": ["head"],
}


def scan_values_for_pii(tables: dict[str, DataFrame], columns: dict | None = None,
                        patterns: dict | None = None, min_share: float = 0.001) -> DataFrame:
    """Per text column and pattern: non-null rows, rows with a match, share and the PII flag."""
    columns = columns or TEXT_COLUMNS
    patterns = patterns or TEXT_PATTERNS
    parts = []
    for t, cols in columns.items():
        df = tables[t].select(*cols)
        exprs, keys = [], []
        for c in cols:
            exprs.append(F.count(F.col(c)).alias(f"n__{c}"))
            for p, pat in patterns.items():
                exprs.append(F.count_if(F.col(c).rlike(pat)).alias(f"h__{c}__{p}"))
                keys.append((c, p))
        row = df.agg(*exprs)
        cells = [F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.lit(p).alias("pattern"),
                          F.col(f"n__{c}").alias("rows"), F.col(f"h__{c}__{p}").alias("hits")) for c, p in keys]
        parts.append(row.select(F.inline(F.array(*cells))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    share = F.when(F.col("rows") > 0, F.col("hits") / F.col("rows"))
    return out.select("table_name", "column_name", "pattern", F.col("rows").cast("bigint"),
                      F.col("hits").cast("bigint"), share.alias("share"),
                      F.coalesce(share >= min_share, F.lit(False)).alias("is_pii"))


def approx_value_pii_share(tables: dict[str, DataFrame], columns: dict | None = None,
                           patterns: dict | None = None, fraction: float = 0.1,
                           min_sample_hits: int = 1600, min_share: float = 0.001, seed: int = 7) -> DataFrame:
    """Estimated share of values matching each pattern, testing the patterns on a sample of rows.

    One pass counts non-null rows exactly and evaluates the (costly)
    patterns only on rows drawn with probability ``fraction``. A cell whose
    sample holds fewer than ``min_sample_hits`` matches is too thin for a
    reliable estimate; those cells are counted exactly in a second pass, so
    every estimate stays within a few per cent of the true share and a true
    share of zero is always reported as zero.
    """
    columns = columns or TEXT_COLUMNS
    patterns = patterns or TEXT_PATTERNS
    parts = []
    for t, cols in columns.items():
        df = tables[t].select(*cols).withColumn("__draw", F.rand(seed) < fraction)
        exprs, keys = [], []
        for c in cols:
            exprs.append(F.count(F.col(c)).alias(f"n__{c}"))
            exprs.append(F.count_if(F.col("__draw") & F.col(c).isNotNull()).alias(f"s__{c}"))
            for p, pat in patterns.items():
                exprs.append(F.count_if(F.col("__draw") & F.col(c).rlike(pat)).alias(f"h__{c}__{p}"))
                keys.append((c, p))
        sampled = df.agg(*exprs).collect()[0]
        thin = [(c, p) for c, p in keys if sampled[f"h__{c}__{p}"] < min_sample_hits]
        exact = {}
        if thin:
            ex = df.agg(*[F.count_if(F.col(c).rlike(patterns[p])).alias(f"x__{c}__{p}") for c, p in thin]).collect()[0]
            exact = {(c, p): ex[f"x__{c}__{p}"] for c, p in thin}
        for c, p in keys:
            rows = sampled[f"n__{c}"]
            if (c, p) in exact:
                est = exact[(c, p)] / rows if rows else None
            else:
                s = sampled[f"s__{c}"]
                est = sampled[f"h__{c}__{p}"] / s if s else None
            parts.append((t, c, p, int(rows), est))
    spark = next(iter(tables.values())).sparkSession
    out = spark.createDataFrame(parts, "table_name string, column_name string, pattern string, rows bigint, "
                                       "share_estimate double")
    return out.withColumn("is_pii", F.coalesce(F.col("share_estimate") >= min_share, F.lit(False)))


def _is_nested(dtype) -> bool:
    return dtype.typeName() in ("array", "map", "struct")


def _profile(name: str, df: DataFrame, n: int, head: int) -> DataFrame:
    """The profile of one table (see ``profile_columns``)."""
    fields = df.schema.fields
    k = F.col(fields[0].name)
    scalar = [(i, f) for i, f in enumerate(fields) if not _is_nested(f.dataType)]
    keys = []
    if not _is_nested(fields[0].dataType):
        keys = [r[0] for r in df.select(k).where(k.isNotNull()).orderBy(k).limit(head).collect()]
    # The last of the first n keys, and the last of all that were read.
    bounds = [F.lit(keys[n - 1]), F.lit(keys[-1])] if len(keys) >= n else []
    row = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count(F.col(f.name)).alias(f"v{i}") for i, f in enumerate(fields)],
                 *[F.count_if(F.col(f.name).isNotNull() & (k <= b)).alias(f"b{j}_{i}")
                   for i, f in scalar for j, b in enumerate(bounds)]).first()

    def cell(i, f):
        keep = F.col(f.name).isNotNull()
        enough = [b for j, b in enumerate(bounds) if row[f"b{j}_{i}"] >= n]
        if enough:
            keep = keep & F.coalesce(k <= enough[0], F.lit(False))
        return F.when(keep, F.struct(F.lit(i + 1).alias("ordinal"), F.col(f.name).cast("string").alias("v")))

    meta = df.sparkSession.createDataFrame(
        [(name, i + 1, f.name, f.dataType.simpleString(), row["rows"], row["rows"] - row[f"v{i}"]) for i, f in enumerate(fields)],
        "table_name string, ordinal int, column_name string, data_type string, row_count bigint, null_count bigint")
    filled = [cell(i, f) for i, f in scalar if row[f"v{i}"]]
    none = F.array().cast("array<string>")
    if not filled:
        return meta.withColumn("samples", F.when(F.col("ordinal").isin([i + 1 for i, _ in scalar]), none))
    long = df.select(k.alias("k"), F.explode(F.array_compact(F.array(*filled))).alias("c")).select("k", "c.ordinal", "c.v")
    w = Window.partitionBy("ordinal").orderBy(F.col("k").asc_nulls_last(), "v")
    top = (long.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)
           .groupBy("ordinal").agg(F.array_sort(F.collect_list(F.struct("rn", "v"))).getField("v").alias("samples")))
    return meta.join(top, "ordinal", "left").select(
        *meta.columns, F.when(F.col("ordinal").isin([i + 1 for i, _ in scalar]), F.coalesce("samples", none)).alias("samples"))


def profile_columns(tables: dict[str, DataFrame], n_samples: int = 3, head: int = 1000) -> DataFrame:
    """Per column of each table: ordinal, type, row and null counts and the first non-null values.

    Samples are the first values in order of the table's first column (ties
    by the value's text). The ``head`` smallest keys are read first, which
    needs that one column only and no full sort. One aggregate pass then
    counts rows and nulls, and tells for which columns the rows up to the last
    of these keys hold enough values. Only such rows are ranked; columns that
    are almost always null there are ranked whole. Tables are profiled side by side.
    """
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        parts = list(pool.map(lambda t: _profile(t, tables[t], n_samples, head), tables))
    return reduce(DataFrame.unionByName, parts)


def _sketch_input(field):
    """A column in a type the sketch accepts, equal exactly when Spark deems the values equal."""
    t = field.dataType.typeName()
    c = F.col(field.name)
    if t in ("integer", "long"):
        return c
    if t == "binary":
        c = F.hex(c)
    if t in ("string", "binary"):
        # The sketch skips empty values, which are values like any other.
        return F.concat(F.lit("="), c)
    if t in ("double", "float"):
        # -0.0 and 0.0 are one value to Spark's comparisons.
        c = F.when(c == 0, F.lit(0.0)).otherwise(c.cast("double"))
    return c.cast("string")


def approx_column_distinct(tables: dict[str, DataFrame], lg_k: int = 16) -> DataFrame:
    """Estimated distinct non-null values of every scalar column.

    One HyperLogLog sketch per column (``2**lg_k`` buckets, about
    ``1.04 / sqrt(2**lg_k)`` relative error; exact for small counts), merged
    across partitions, so the pass is a single map-side aggregate.
    """
    parts = []
    for t, df in tables.items():
        scalar = [f for f in df.schema.fields if not _is_nested(f.dataType)]
        if not scalar:
            continue
        row = df.agg(F.count(F.lit(1)).alias("rows"),
                     *[F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(f), lg_k)).alias(f"d{i}")
                       for i, f in enumerate(scalar)])
        parts.append(row.select(F.lit(t).alias("table_name"), "rows", F.inline(F.array(*[F.struct(
            F.lit(f.name).alias("column_name"), F.col(f"d{i}").cast("double").alias("distinct_estimate"))
            for i, f in enumerate(scalar)]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", F.col("rows").cast("bigint"), "distinct_estimate")
