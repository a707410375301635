"""Saving intermediate frames in the shared work folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.session import run_folder
from lakeward.sources.tables import table_path


# Whether Spark removes a query's shuffle files when it ends, rather than some time after.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared checkpoint folder and read it back.

    Later steps read only the columns they need, never repeat the work, and
    survive the loss of any executor. What the work has shuffled is of no more
    use then, so its files go at once and do not pile up from step to step.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder."""
    return spark.read.parquet(table_path(folder, name))


def row_key() -> Column:
    """A 64-bit key of a document row, from doc_id and text; rows that repeat both share it."""
    return F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("null")), F.col("text"))
