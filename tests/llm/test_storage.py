"""Saved steps leave nothing behind but their rows."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from lakeward.llm.storage import SHUFFLE_CLEANUP, saved


def test_shuffle_files_go_once_a_step_is_saved(spark):
    def files():
        return spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size()
    before, setting = files(), spark.conf.get(SHUFFLE_CLEANUP)
    step = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    rows = saved(step, "step")
    end = time.time() + 20
    while files() > before and time.time() < end:
        time.sleep(0.2)
    assert files() <= before
    assert rows.agg(F.sum("n")).first()[0] == 1000
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
