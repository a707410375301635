"""Listing a real folder or bucket and fetching file heads, in the governance table layouts.

``list_objects`` uses Spark's binary-file source without selecting the
content column, so only file metadata is read; ``fetch_heads`` reads the
first bytes of each listed file on the executors through Arrow's
filesystem layer (local, HDFS or object-store URIs), one ranged read per
file, and records a failed read as an error instead of stopping the job.
The outputs have the ``lake_objects`` and ``object_heads`` layouts, so every
listing and sniffing operator works on them unchanged. Spark's file sources
leave out zero-byte files and names starting with ``_`` or ``.``, and a file
system has no ETag or storage class; use a bucket listing table where those
matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.sources.tables import SCHEMAS

HEAD_BYTES = 1000


def list_objects(spark: SparkSession, root: str, bucket: str | None = None, glob: str | None = None) -> DataFrame:
    """Files below ``root`` (any depth) as listing rows: bucket, key relative to root, size, times."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(root).select("path", "length", "modificationTime")
    tail = _without_scheme(root.rstrip("/") + "/")
    # The key is everything after the first occurrence of the root in the reported path.
    key = F.regexp_extract(F.col("path"), r"^.*?\Q" + tail + r"\E(.*)$", 1)
    return files.select(
        F.lit(bucket or root.rstrip("/").rsplit("/", 1)[-1]).alias("bucket"), key.alias("key"),
        F.col("length").alias("size"), F.col("modificationTime").alias("last_modified"),
        F.lit(None).cast("string").alias("etag"), F.lit(None).cast("string").alias("storage_class"),
        F.lit(None).cast("string").alias("content_type"), F.current_timestamp().alias("listed_at"),
        F.col("path").alias("path"))


def _without_scheme(path: str) -> str:
    """The part of a path after its scheme ('file:/a/b/' -> '/a/b/', 's3a://bkt/a/' -> 'bkt/a/')."""
    if "://" in path:
        return path.split("://", 1)[1]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def fetch_heads(listing: DataFrame, n_bytes: int = HEAD_BYTES) -> DataFrame:
    """The first ``n_bytes`` of each listed file (``path`` column), as object_heads rows."""
    import datetime as dt

    import pandas as pd

    def read_heads(batches):
        from pyarrow import fs as pafs
        for b in batches:
            heads, errors = [], []
            for path in b["path"]:
                try:
                    filesystem, inner = pafs.FileSystem.from_uri(path)
                    with filesystem.open_input_stream(inner) as stream:
                        heads.append(stream.read(n_bytes).decode("utf-8", errors="replace"))
                    errors.append(None)
                except Exception as exc:
                    heads.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            now = dt.datetime.now(dt.timezone.utc)
            yield pd.DataFrame({"bucket": b["bucket"], "key": b["key"], "fetched_at": [now] * len(b),
                                "head": heads, "error": errors})
    return listing.select("bucket", "key", "path").mapInPandas(read_heads, SCHEMAS["object_heads"])
