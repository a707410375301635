"""Bucket listing, object discovery, metadata and file-head schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions import csvhead
from lakeward.session import shuffle_partitions

LAKE_CONNECTION = "default/s3/s3-lk"
LAKE_SUFFIX = "lk"

_LISTING_COLS = ["size", "last_modified", "etag", "storage_class", "content_type"]


def object_qn(bucket, key, connection: str = LAKE_CONNECTION):
    return F.concat(F.lit(connection + "/"), bucket, F.lit("/"), key)


def current_listing(lake_objects: DataFrame) -> DataFrame:
    """Per (bucket, key) the most recently listed row.

    A hash aggregate with map-side partial aggregation: a bucket or key that
    holds a large share of the listing is reduced on each map task before
    the shuffle, so no single task receives all its rows.
    """
    latest = F.max_by(F.struct(*_LISTING_COLS, "listed_at"), "listed_at")
    return (lake_objects.groupBy("bucket", "key").agg(latest.alias("r"))
            .select("bucket", "key", *[F.col("r." + c).alias(c) for c in _LISTING_COLS + ["listed_at"]]))


def discover_objects(lake_objects: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Current-listing objects whose key ends in ``suffix`` (case-sensitive)."""
    # The suffix test is on a grouping key, so Catalyst evaluates it before the aggregate.
    listed = lake_objects.where(F.col("key").endswith(suffix))
    return current_listing(listed).select("bucket", "key", *_LISTING_COLS)


def object_metadata(objects: DataFrame, suffix: str = LAKE_SUFFIX) -> DataFrame:
    """Catalog metadata of discovered objects: ARN, qualified name, table name and defaults."""
    connection = f"default/s3/s3-{suffix.lower()}"
    return objects.select(
        "bucket", "key",
        F.concat(F.lit("arn:aws:s3:::"), "bucket", F.lit(f"-{suffix}/"), "key").alias("arn"),
        object_qn(F.col("bucket"), F.col("key"), connection).alias("qualified_name"),
        F.upper(F.expr("substring(key, 1, char_length(key) - 4)")).alias("table_name"),
        F.regexp_replace("etag", '^"+|"+$', "").alias("etag"),
        F.coalesce("storage_class", F.lit("STANDARD")).alias("storage_class"),
        F.coalesce("content_type", F.lit("text/csv")).alias("content_type"),
        "size", "last_modified")


def modified_since(objects: DataFrame, mark=None, now=None, default_days: int = 30) -> DataFrame:
    """Objects modified strictly after ``mark``; without one, after ``now`` minus 30 days."""
    if mark is None:
        start = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
        cutoff = start - F.expr(f"INTERVAL {int(default_days)} DAYS")
    else:
        cutoff = F.lit(mark).cast("timestamp")
    return objects.where(F.col("last_modified") > cutoff)


def latest_heads(object_heads: DataFrame) -> DataFrame:
    """Per (bucket, key) the most recent fetch of the file head."""
    return (object_heads.groupBy("bucket", "key")
            .agg(F.max_by(F.struct("head", "error"), "fetched_at").alias("h"))
            .select("bucket", "key", F.col("h.head").alias("head"),
                    F.col("h.error").alias("head_error")))


def parsed_objects(objects: DataFrame, object_heads: DataFrame, max_rows: int | None) -> DataFrame:
    """Discovered objects joined to their latest head and parsed (see ``csvhead.parse_heads``)."""
    # Heads are reduced to the latest fetch first (combined map-side, so a key
    # fetched many times never lands whole in one task), then both sides are
    # hash-partitioned on the join key with an explicit count, which keeps
    # the CPU-bound parse below from being coalesced into a few tasks.
    n = shuffle_partitions(objects.sparkSession)
    heads = latest_heads(object_heads).repartition(n, "bucket", "key").withColumn("has_head", F.lit(True))
    joined = (objects.select("bucket", "key").repartition(n, "bucket", "key")
              .join(heads, ["bucket", "key"], "left")
              .withColumn("has_head", F.coalesce("has_head", F.lit(False)))
              .withColumn("qualified_name", object_qn(F.col("bucket"), F.col("key"))))
    return csvhead.parse_heads(joined, max_rows)


def sniff_csv_schemas(objects: DataFrame, object_heads: DataFrame,
                      n_rows: int = csvhead.SNIFF_ROWS) -> DataFrame:
    """Columns, dtypes and first three samples of each object from its head.

    One row per object and header column; an unreadable object gives one
    row with ordinal 0 and its error.
    """
    p = parsed_objects(objects, object_heads, n_rows)
    cols = (f"transform({csvhead.column_values_sql()}, c -> named_struct("
            f"'ordinal', c.ordinal, 'name', c.name, 'type', {csvhead.column_type_sql('c.vals')}, "
            f"'vals', c.vals))")
    samples = f"slice({csvhead.typed_text_sql('c.vals', 'c.type')}, 1, 3)"
    # One output array per object, either its columns or a single error row,
    # so the parse is evaluated once and no union re-reads the heads.
    out_rows = (
        f"CASE WHEN parse_error IS NULL THEN transform({cols}, c -> named_struct("
        f"'ordinal', c.ordinal, 'name', c.name, 'type', c.type, 'samples', {samples}, "
        f"'row_count_sample', n_rows, 'column_count', size(names), 'error', CAST(NULL AS STRING))) "
        f"ELSE array(named_struct('ordinal', 0, 'name', CAST(NULL AS STRING), 'type', CAST(NULL AS STRING), "
        f"'samples', CAST(NULL AS ARRAY<STRING>), 'row_count_sample', 0, 'column_count', 0, "
        f"'error', parse_error)) END")
    return (p.select("qualified_name", F.inline(F.expr(out_rows)))
            .select("qualified_name", F.col("ordinal").cast("int"), "name", "type", "samples",
                    F.col("row_count_sample").cast("int"), F.col("column_count").cast("int"), "error"))


def infer_column_types(objects: DataFrame, object_heads: DataFrame) -> DataFrame:
    """Column dtypes decided over every complete row of each head; failed objects give no rows."""
    p = parsed_objects(objects, object_heads, None).where(F.col("parse_error").isNull())
    cols = (f"transform({csvhead.column_values_sql()}, c -> named_struct("
            f"'ordinal', c.ordinal, 'name', c.name, 'type', {csvhead.column_type_sql('c.vals')}, "
            f"'rows', size(c.vals), 'nulls', size(filter(c.vals, v -> v IS NULL))))")
    return (p.select("qualified_name", F.inline(F.expr(cols)))
            .select("qualified_name", F.col("ordinal").cast("int"), "name", "type",
                    F.col("rows").cast("int"), F.col("nulls").cast("int")))


def file_columns(sniffed: DataFrame) -> DataFrame:
    """Sniffed columns as (asset_qn, column_name, ordinal), failures left out."""
    return (sniffed.where(F.col("ordinal") > 0)
            .select(F.col("qualified_name").alias("asset_qn"), F.col("name").alias("column_name"),
                    "ordinal"))


def column_counts(sniffed: DataFrame) -> DataFrame:
    """Per object: its sniffed column count (0 on a sniff error)."""
    return sniffed.groupBy("qualified_name").agg(F.max("column_count").cast("int").alias("column_count"))


def object_size_quantiles(lake_objects: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per bucket: object count, total bytes and approximate p50/p90/p99 sizes.

    ``percentile_approx`` keeps a mergeable sketch per partition, so a bucket
    holding most of the listing is summarised on the map side.
    """
    cur = current_listing(lake_objects)
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return (cur.groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("objects"), F.sum("size").alias("total_bytes"), q.alias("q"))
            .select("bucket", "objects", "total_bytes",
                    F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"),
                    F.col("q")[2].cast("bigint").alias("p99")))


def catalog_reconciliation(lake_objects: DataFrame, catalog_assets: DataFrame) -> DataFrame:
    """Objects not yet cataloged ('new'), cataloged and listed ('present'), cataloged but gone ('missing')."""
    listed = current_listing(lake_objects).select(
        object_qn(F.col("bucket"), F.col("key")).alias("qualified_name"),
        F.col("key").endswith(".csv").alias("is_csv"))
    cataloged = (catalog_assets.where((F.col("status") == "ACTIVE") & (F.col("type_name") == "S3Object"))
                 .select("qualified_name", "guid"))
    new = (listed.where("is_csv").join(cataloged, "qualified_name", "left_anti")
           .select("qualified_name", F.lit(None).cast("string").alias("guid"), F.lit("new").alias("status")))
    known = cataloged.join(listed.select("qualified_name").withColumn("listed", F.lit(True)),
                           "qualified_name", "left")
    known = known.select("qualified_name", "guid",
                         F.when(F.col("listed"), "present").otherwise("missing").alias("status"))
    return new.unionByName(known)


def describe_schemas(metadata: DataFrame, sniffed: DataFrame) -> DataFrame:
    """Long and short catalog description text of each object from its sniffed schema."""
    cols = (sniffed.where(F.col("ordinal") > 0)
            .groupBy("qualified_name")
            .agg(F.array_sort(F.collect_list(F.struct("ordinal", "name", "type", "samples"))).alias("cols")))
    base = F.concat(F.lit("Data for table "), F.col("table_name"))
    entry = F.transform("cols", lambda c: F.concat(
        c["name"], F.lit(" ("), c["type"], F.lit(")"),
        F.when(F.size(F.coalesce(c["samples"], F.array())) > 0,
               F.concat(F.lit(" [e.g., "), F.array_join(F.slice(c["samples"], 1, 2), ", "), F.lit("]")))
        .otherwise(F.lit(""))))
    has_cols = F.coalesce(F.size("cols"), F.lit(0)) > 0
    out = metadata.select("qualified_name", "table_name").join(cols, "qualified_name", "left")
    return out.select(
        "qualified_name",
        F.when(has_cols, F.concat(base, F.lit("\n\nSchema: "), F.size("cols").cast("string"),
                                  F.lit(" columns - "), F.array_join(entry, "; "))).otherwise(base)
        .alias("long_text"),
        F.when(has_cols, F.concat(F.lit("Columns: "),
                                  F.array_join(F.transform("cols", lambda c: c["name"]), ", ")))
        .otherwise(base).alias("short_text"))
