"""How the columns of lake files change from fetch to fetch, and which catalog descriptions that leaves behind."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions import csvhead, rules
from lakeward.operators.catalog import active, recover_columns, ws_trim
from lakeward.operators.lineage import process_pairs
from lakeward.operators.listing import object_qn


def _types_by_name(columns):
    """Map of column name to type; of equal names the first counts."""
    names = F.transform(columns, lambda c: c["name"])
    return F.map_from_entries(F.transform(
        F.filter(columns, lambda c, i: F.array_position(names, c["name"]) == i + 1),
        lambda c: F.struct(c["name"], c["type"])))


def fetched_columns(fetches: DataFrame) -> DataFrame:
    """``fetches`` with ``columns``, the name and type of each column of the head; unreadable heads are left out.

    Heads are parsed where they are read, so that only names and types are shuffled later.
    """
    parsed = csvhead.parse_heads(
        fetches.withColumnRenamed("error", "head_error").withColumn("has_head", F.lit(True))
        .withColumn("qualified_name", object_qn(F.col("bucket"), F.col("key"))), csvhead.SNIFF_ROWS)
    columns = F.expr(f"transform({csvhead.column_values_sql()}, "
                     f"c -> named_struct('name', c.name, 'type', {csvhead.column_type_sql('c.vals')}))")
    return parsed.where(F.col("parse_error").isNull()).select(
        "qualified_name", *[c for c in fetches.columns if c not in ("bucket", "key", "head", "error")], columns.alias("columns"))


def object_columns_history(head_history: DataFrame, catalog_assets: DataFrame) -> DataFrame:
    """Columns added, dropped or retyped between successive readable fetches of each cataloged object.

    A respelled column is one dropped and one added. Repeated fetches count once.
    """
    from pyspark.sql import Window

    known = active(catalog_assets).where(F.col("type_name") == "S3Object").select("qualified_name").distinct()
    fetched = (fetched_columns(head_history.select("bucket", "key", "fetched_at", "head", "error"))
               .join(known, "qualified_name", "left_semi").dropDuplicates(["qualified_name", "fetched_at"])
               .select("qualified_name", "fetched_at", _types_by_name(F.col("columns")).alias("new")))
    order = Window.partitionBy("qualified_name").orderBy("fetched_at")
    name, old, new = F.col("column_name"), F.col("old_type"), F.col("new_type")
    return (fetched.withColumn("before", F.lag(F.struct("fetched_at", F.col("new").alias("old"))).over(order))
            .where(F.col("before").isNotNull())
            .select("*", F.explode(F.array_union(F.map_keys("new"), F.map_keys("before.old"))).alias("column_name"))
            .withColumn("old_type", F.try_element_at("before.old", name))
            .withColumn("new_type", F.try_element_at("new", name))
            .where(~old.eqNullSafe(new))
            .select("qualified_name", "fetched_at", "column_name", F.col("before.fetched_at").alias("previous_fetched_at"),
                    F.when(old.isNull(), "added").when(new.isNull(), "dropped").otherwise("retyped").alias("change"),
                    "old_type", "new_type"))


def stale_descriptions(catalog_assets: DataFrame, object_heads: DataFrame, head_history: DataFrame) -> DataFrame:
    """Lake objects whose catalog description lists other columns than their latest readable file head.

    Only columns described with a type can be retyped. Of two fetches at the same time the one in the history counts.
    """
    described = (recover_columns(catalog_assets).groupBy("guid", "qualified_name")
                 .agg(F.array_sort(F.collect_list(F.struct("ordinal", "name", "type"))).alias("columns"))
                 .select("guid", "qualified_name", _types_by_name(F.col("columns")).alias("told")))
    cols = ["bucket", "key", "fetched_at", "head", "error"]
    fetches = (object_heads.select(*cols, F.lit(0).alias("source"))
               .unionByName(head_history.select(*cols, F.lit(1).alias("source"))))
    current = (fetched_columns(fetches).join(described.select("qualified_name").distinct(), "qualified_name", "left_semi")
               .groupBy("qualified_name")
               .agg(F.max_by(F.struct("fetched_at", "columns"), F.struct("fetched_at", "source")).alias("latest"))
               .select("qualified_name", "latest.fetched_at", _types_by_name(F.transform(
                   "latest.columns", lambda c: F.struct(ws_trim(c["name"]).alias("name"), c["type"].alias("type")))).alias("now")))
    told, now = F.map_keys("told"), F.map_keys("now")
    retyped = F.filter(F.array_intersect(told, now), lambda c: (F.try_element_at("told", c) != "unknown")
                       & (F.try_element_at("told", c) != F.try_element_at("now", c)))
    return (described.join(current, "qualified_name")
            .select("guid", "qualified_name", "fetched_at", F.array_sort(F.array_except(told, now)).alias("gone_columns"),
                    F.array_sort(F.array_except(now, told)).alias("new_columns"), F.array_sort(retyped).alias("retyped_columns"))
            .where((F.size("gone_columns") > 0) | (F.size("new_columns") > 0) | (F.size("retyped_columns") > 0)))


def pii_exposure_periods(head_history: DataFrame) -> DataFrame:
    """Periods in which a lake file had columns of a PII type, by their names.

    A period is an unbroken run of readable fetches that show the type, whichever columns it is in.
    absent_before and absent_after are the readable fetches next to it, null if there is none: the
    type came and went somewhere between them and the run. Unreadable fetches end no period.
    """
    from pyspark.sql import Window

    order = Window.partitionBy("qualified_name").orderBy("fetched_at")
    fetched = (fetched_columns(head_history.select("bucket", "key", "fetched_at", "head", "error"))
               .dropDuplicates(["qualified_name", "fetched_at"])
               .select("qualified_name", "fetched_at", F.transform("columns", lambda c: c["name"]).alias("names"))
               .select("*", F.row_number().over(order).alias("place"), F.lag("fetched_at").over(order).alias("before"),
                       F.lead("fetched_at").over(order).alias("after")))
    shown = (fetched.withColumn("column_name", F.explode("names"))
             .withColumn("pii_type", F.explode(rules.types_for_name(F.col("column_name"))))
             .groupBy("qualified_name", "pii_type", "place", "fetched_at", "before", "after")
             .agg(F.collect_set("column_name").alias("names")))
    # Inside a run, the place among all fetches and the one among those with the type grow alike.
    run = F.col("place") - F.row_number().over(Window.partitionBy("qualified_name", "pii_type").orderBy("place"))
    return (shown.withColumn("run", run).groupBy("qualified_name", "pii_type", "run")
            .agg(F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
                 F.min_by("before", "place").alias("absent_before"), F.max_by("after", "place").alias("absent_after"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("names")))).alias("column_names"))
            .drop("run"))


def schema_change_impact(history: DataFrame, head_history: DataFrame, matches: DataFrame, db_columns: DataFrame,
                         lineage_edges: DataFrame) -> DataFrame:
    """Warehouse columns fed by a lake-file column that was dropped or retyped.

    ``history`` has the changes (``object_columns_history``), ``matches`` the warehouse table of each
    object. A break still stands if the newest readable fetch lacks the column, or its earlier type.
    readers counts the other assets that the warehouse table feeds directly.
    """
    broken = (history.where(F.col("change").isin("dropped", "retyped"))
              .join(matches.where("warehouse_qn is not null").select("qualified_name", "warehouse_qn"), "qualified_name")
              .withColumn("column_key", F.lower("column_name")))
    columns = db_columns.select(F.col("table_qn").alias("warehouse_qn"), F.lower("name").alias("column_key"),
                                F.col("column_qn").alias("warehouse_column_qn"), F.col("data_type").alias("warehouse_type")).distinct()
    newest = (fetched_columns(head_history.select("bucket", "key", "fetched_at", "head", "error"))
              .join(broken.select("qualified_name").distinct(), "qualified_name", "left_semi")
              .groupBy("qualified_name").agg(F.max_by("columns", "fetched_at").alias("now")))
    fed = (process_pairs(lineage_edges).where("src != dst").groupBy(F.col("src").alias("warehouse_qn"))
           .agg(F.count(F.lit(1)).alias("readers")))
    stands = F.exists("now", lambda c: (F.lower(c["name"]) == F.col("column_key"))
                      & ((F.col("change") == "dropped") | (c["type"] == F.col("old_type"))))
    return (broken.join(columns, ["warehouse_qn", "column_key"]).join(newest, "qualified_name").join(fed, "warehouse_qn", "left")
            .select("qualified_name", "fetched_at", "column_name", "warehouse_column_qn", "change", "new_type", "warehouse_type",
                    (~stands).alias("still_open"), F.coalesce("readers", F.lit(0)).cast("bigint").alias("readers")))
