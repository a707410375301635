"""Table and column lineage: building, refreshing, propagating labels and graph queries.

Graph traversals are frontier joins: each round joins the newly reached
nodes to the edge table and anti-joins what was already visited, then cuts
the plan's lineage with a reliable checkpoint so long traversals neither
grow the plan nor lose work when an executor goes away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions import rules
from lakeward.operators.components import strong_components
from lakeward.operators.listing import LAKE_CONNECTION
from lakeward.session import materialize

ARROW = " → "


def _names(tables: DataFrame) -> DataFrame:
    return tables.groupBy("qualified_name").agg(F.min("name").alias("name"))


def table_lineage(matches: DataFrame, tables: DataFrame) -> DataFrame:
    """Three edges per fully matched object: ETL source→warehouse, Extract source→object, Load object→warehouse."""
    n = _names(tables)
    m = (matches.where("matched")
         .join(n.select(F.col("qualified_name").alias("source_qn"), F.col("name").alias("S")), "source_qn")
         .join(n.select(F.col("qualified_name").alias("warehouse_qn"), F.col("name").alias("W")), "warehouse_qn"))
    S, W, K = F.col("S"), F.col("W"), F.col("key")
    edges = F.array(
        F.struct(F.concat(F.lit("ETL: "), S, F.lit(ARROW), W).alias("name"),
                 F.col("source_qn").alias("src_qn"), F.col("warehouse_qn").alias("dst_qn"),
                 F.concat(F.lit("End-to-end lineage from "), S, F.lit(" to "), W,
                          F.lit(", intermediated by S3.")).alias("description"),
                 F.concat(F.lit("-- ETL process from "), S, F.lit(" to "), W, F.lit(" via S3")).alias("sql")),
        F.struct(F.concat(F.lit("Extract: "), S, F.lit(ARROW), K).alias("name"),
                 F.col("source_qn").alias("src_qn"), F.col("qualified_name").alias("dst_qn"),
                 F.concat(F.lit("Extract data from PostgreSQL "), S, F.lit(" to S3 object "), K)
                 .alias("description"),
                 F.concat(F.lit("-- Extract from PostgreSQL to S3\nSELECT * FROM "), S,
                          F.lit(";\n-- Output to: s3://"), "bucket", F.lit("/"), K).alias("sql")),
        F.struct(F.concat(F.lit("Load: "), K, F.lit(ARROW), W).alias("name"),
                 F.col("qualified_name").alias("src_qn"), F.col("warehouse_qn").alias("dst_qn"),
                 F.concat(F.lit("Load data from S3 object "), K, F.lit(" to Snowflake table "), W)
                 .alias("description"),
                 F.concat(F.lit("-- Load from S3 to Snowflake\nCOPY INTO "), W, F.lit(" \nFROM @s3_stage/"), K,
                          F.lit("\nFILE_FORMAT = (TYPE = 'CSV' FIELD_DELIMITER = ',' SKIP_HEADER = 1);")).alias("sql")))
    return m.select(F.col("qualified_name").alias("via_qn"), F.inline(edges)) \
        .select("via_qn", "name", "src_qn", "dst_qn", "description", "sql")


def column_lineage(matches: DataFrame, tables: DataFrame, mapped: DataFrame) -> DataFrame:
    """Source column → warehouse column when both map to the same file column of a matched object."""
    n = _names(tables)
    m = (matches.where("matched").select(F.col("qualified_name").alias("object_qn"), "key",
                                         "source_qn", "warehouse_qn")
         .join(n.select(F.col("qualified_name").alias("source_qn"), F.col("name").alias("S")), "source_qn")
         .join(n.select(F.col("qualified_name").alias("warehouse_qn"), F.col("name").alias("W")), "warehouse_qn"))
    src = mapped.where(F.col("side") == "source").select(
        "object_qn", "file_column", F.col("db_column").alias("P"), F.col("column_qn").alias("src_column_qn"))
    wh = (mapped.where(F.col("side") == "warehouse")
          .groupBy("object_qn", "file_column")
          .agg(F.max_by(F.struct(F.col("db_column").alias("Q"), F.col("column_qn").alias("dst_column_qn")),
                        "db_ordinal").alias("wm")))
    j = m.join(src, "object_qn").join(wh, ["object_qn", "file_column"])
    P, Q, S, W = F.col("P"), F.col("wm.Q"), F.col("S"), F.col("W")
    return j.select(
        F.col("object_qn").alias("via_qn"), "src_column_qn", F.col("wm.dst_column_qn").alias("dst_column_qn"),
        F.concat(P, F.lit(ARROW), Q).alias("name"),
        F.concat(F.lit("Direct column lineage: "), S, F.lit("."), P, F.lit(ARROW), W, F.lit("."), Q,
                 F.lit(" (via S3 "), F.col("key"), F.lit(")")).alias("description"),
        F.concat(F.lit("ETL: "), S, F.lit(ARROW), W).alias("parent_name"),
        F.concat(F.lit("-- Column mapping: "), P, F.lit(" -> "), Q, F.lit(" via S3 column "), "file_column").alias("sql"))


def new_edges(table_edges: DataFrame, column_edges: DataFrame) -> DataFrame:
    """Built edges in one frame: kind, name, src_qn, dst_qn, via_qn, parent_name, description, sql."""
    t = table_edges.select(F.lit("Process").alias("kind"), "name", "src_qn", "dst_qn", "via_qn",
                           F.lit(None).cast("string").alias("parent_name"), "description", "sql")
    c = column_edges.select(F.lit("ColumnProcess").alias("kind"), "name",
                            F.col("src_column_qn").alias("src_qn"), F.col("dst_column_qn").alias("dst_qn"),
                            "via_qn", "parent_name", "description", "sql")
    return t.unionByName(c)


def _edge_guid(kind, src, dst, via):
    return F.sha2(F.concat_ws("\u0001", kind, src, dst, via), 256)


def edges_as_catalog_rows(built: DataFrame, table_edges: DataFrame, create_time,
                          connection: str = LAKE_CONNECTION, created_by: str = "lakeward") -> DataFrame:
    """Built edges in the lineage_edges layout, with deterministic guids and parent links."""
    etl = (table_edges.where(F.col("name").startswith("ETL: "))
           .select("via_qn", F.col("name").alias("parent_name"),
                   _edge_guid(F.lit("Process"), F.col("src_qn"), F.col("dst_qn"), F.col("via_qn"))
                   .alias("parent_guid")))
    rows = built.join(etl, ["via_qn", "parent_name"], "left")
    return rows.select(
        _edge_guid(F.col("kind"), F.col("src_qn"), F.col("dst_qn"), F.col("via_qn")).alias("edge_guid"),
        F.col("kind").alias("type_name"), "name", F.lit(connection).alias("connection_qn"),
        F.array("src_qn").alias("inputs"), F.array("dst_qn").alias("outputs"),
        F.when(F.col("kind") == "ColumnProcess", F.col("parent_guid")).alias("parent_guid"),
        F.lit("ACTIVE").alias("status"), "description", "sql",
        F.lit(created_by).alias("created_by"), F.lit(create_time).cast("timestamp").alias("create_time"))


def _through_objects(edges: DataFrame, prefix: str) -> DataFrame:
    """(edge_guid) of edges between two tables that are both linked to one object below ``prefix``, and of their column edges."""
    pairs = process_pairs(edges)
    into = pairs.where(F.col("dst").startswith(prefix)).select("src", F.col("dst").alias("object"))
    out = pairs.where(F.col("src").startswith(prefix)).select(F.col("src").alias("object"), "dst")
    ends = into.join(out, "object").select(F.array("src").alias("inputs"), F.array("dst").alias("outputs")).distinct()
    tables = edges.where(F.col("type_name") == "Process").join(ends, ["inputs", "outputs"], "left_semi").select("edge_guid")
    columns = edges.join(tables.select(F.col("edge_guid").alias("parent_guid")), "parent_guid", "left_semi").select("edge_guid")
    return tables.unionByName(columns)


def refresh_lineage(lineage_edges: DataFrame, new_rows: DataFrame,
                    connection: str = LAKE_CONNECTION, bucket: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(removed, refreshed): drop the ACTIVE edges of the connection and add the new rows once.

    With a ``bucket``, only edges that name one of its objects, lead through one, or join the same
    two ends as a new edge, are dropped. A DELETED edge that is built again is replaced.
    """
    new_rows = new_rows.dropDuplicates(["edge_guid"]).select(*lineage_edges.columns)
    is_removed = F.coalesce((F.col("status") == "ACTIVE") & (F.col("connection_qn") == connection), F.lit(False))
    if bucket is not None:
        prefix = f"{connection}/{bucket}/"
        ends = ["type_name", "inputs", "outputs"]
        through = _through_objects(lineage_edges, prefix).distinct().withColumn("through", F.lit(True))
        lineage_edges = (lineage_edges.join(new_rows.select(*ends, F.lit(True).alias("rebuilt")).distinct(), ends, "left")
                         .join(through, "edge_guid", "left"))
        named = F.concat(*[F.coalesce(c, F.array().cast("array<string>")) for c in (F.col("inputs"), F.col("outputs"))])
        is_removed = is_removed & (F.col("rebuilt").isNotNull() | F.col("through").isNotNull() | F.exists(
            named, lambda x: F.coalesce(x.startswith(prefix), F.lit(False))) | F.coalesce(F.col("sql").contains(prefix), F.lit(False)))
    removed = lineage_edges.where(is_removed)
    kept = (lineage_edges.where(~is_removed).select(*new_rows.columns)
            .join(new_rows.select("edge_guid"), "edge_guid", "left_anti"))
    refreshed = kept.unionByName(new_rows)
    return removed.select("edge_guid", "type_name", "name", "created_by"), refreshed


def process_pairs(lineage_edges: DataFrame, type_name: str = "Process") -> DataFrame:
    """ACTIVE edges of a type as distinct (src, dst) pairs: every input leads to every output."""
    e = lineage_edges.where((F.col("status") == "ACTIVE") & (F.col("type_name") == type_name))
    return (e.select(F.explode_outer("inputs").alias("src"), "outputs")
            .select("src", F.explode_outer("outputs").alias("dst"))
            .where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct())


def _rank(c, levels=rules.LEVELS):
    return rules.rank_of(c, levels)


def propagate_pii(classified: DataFrame, catalog_assets: DataFrame, lineage_edges: DataFrame) -> DataFrame:
    """Each PII asset's classification copied one hop up and down active lineage, merged per neighbour."""
    seeds = classified.where("has_pii").select(
        F.col("asset_qn").alias("seed"), F.col("pii_types").alias("s_types"),
        F.col("sensitivity_level").alias("s_sens"), F.col("confidentiality").alias("s_c"),
        F.col("integrity").alias("s_i"), F.col("availability").alias("s_a"))
    pairs = process_pairs(lineage_edges)
    down = pairs.select(F.col("src").alias("seed"), F.col("dst").alias("asset_qn"), F.lit("downstream").alias("dir"))
    up = pairs.select(F.col("dst").alias("seed"), F.col("src").alias("asset_qn"), F.lit("upstream").alias("dir"))
    hops = down.unionByName(up).join(seeds, "seed").where(F.col("asset_qn") != F.col("seed"))
    own = classified.select("asset_qn", F.col("pii_types").alias("o_types"),
                            F.col("sensitivity_level").alias("o_sens"), F.col("confidentiality").alias("o_c"),
                            F.col("integrity").alias("o_i"), F.col("availability").alias("o_a"))
    g = hops.groupBy("asset_qn").agg(
        F.array_sort(F.collect_set("dir")).alias("dirs"),
        F.array_sort(F.collect_set("seed")).alias("sources"),
        F.array_distinct(F.flatten(F.collect_set("s_types"))).alias("types"),
        F.max(_rank(F.col("s_sens"))).alias("r_sens"), F.max(_rank(F.col("s_c"))).alias("r_c"),
        F.max(_rank(F.col("s_i"))).alias("r_i"),
        F.max(_rank(F.col("s_a"), rules.AVAILABILITY_LEVELS)).alias("r_a"))
    active = (catalog_assets.where(F.col("status") == "ACTIVE").select(F.col("qualified_name").alias("asset_qn"))
              .distinct().withColumn("known", F.lit(True)))
    j = g.join(own, "asset_qn", "left").join(active, "asset_qn", "left")

    def top(r, o, levels=rules.LEVELS):
        return rules.label_of(F.greatest(F.col(r), F.coalesce(_rank(F.col(o), levels), F.lit(1))), levels)
    direction = F.when(F.size("dirs") > 1, "both").otherwise(F.col("dirs")[0])
    return j.select(
        "asset_qn", direction.alias("direction"), "sources",
        F.array_sort(F.array_distinct(F.concat("types", F.coalesce("o_types", F.array().cast("array<string>")))))
        .alias("pii_types"),
        top("r_sens", "o_sens").alias("sensitivity_level"), top("r_c", "o_c").alias("confidentiality"),
        rules.label_of(F.least(F.greatest(F.col("r_i"), F.coalesce(_rank(F.col("o_i")), F.lit(1))), F.lit(3)))
        .alias("integrity"),
        top("r_a", "o_a", rules.AVAILABILITY_LEVELS).alias("availability"),
        F.when(F.col("known"), "propagated").otherwise("failed").alias("status"))


def reachable(seeds: DataFrame, pairs: DataFrame, max_depth: int | None = None) -> DataFrame:
    """(asset_qn, hops): nodes reached from any seed in 1..max_depth steps, seeds excluded.

    Breadth-first: each round expands only the new frontier, so every node
    is joined once; a cycle stops growing once its nodes are visited.
    """
    frontier = materialize(seeds.select(F.col("asset_qn").alias("node")).distinct())
    visited = frontier
    reached = None
    depth = 0
    while max_depth is None or depth < max_depth:
        depth += 1
        nxt = (frontier.join(pairs.select(F.col("src").alias("node"), "dst"), "node")
               .select(F.col("dst").alias("node")).distinct()
               .join(visited, "node", "left_anti"))
        nxt = materialize(nxt)
        if nxt.isEmpty():
            break
        level = nxt.select(F.col("node").alias("asset_qn"), F.lit(depth).alias("hops"))
        reached = level if reached is None else reached.unionByName(level)
        # A union of checkpointed levels: its plan stays flat without another write.
        visited = visited.unionByName(nxt)
        frontier = nxt
    if reached is None:
        return seeds.sparkSession.createDataFrame([], "asset_qn string, hops int")
    return reached.select("asset_qn", F.col("hops").cast("int"))


def impact_analysis(seeds: DataFrame, lineage_edges: DataFrame, direction: str = "downstream",
                    max_depth: int = 10) -> DataFrame:
    """Assets reachable from the seeds along active table lineage, with the least hop count."""
    pairs = process_pairs(lineage_edges)
    if direction == "upstream":
        pairs = pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return reachable(seeds, pairs, max_depth)


def transitive_pii_propagation(classified: DataFrame, lineage_edges: DataFrame) -> DataFrame:
    """PII labels carried downstream to a fixed point: union of types, highest sensitivity, seed count.

    Tracks (seed, node) pairs, expanding only pairs new in the last round,
    so each pair crosses the edge table once.
    """
    seeds = classified.where("has_pii").select(
        F.col("asset_qn").alias("seed"), "pii_types", _rank(F.col("sensitivity_level")).alias("r"))
    pairs = process_pairs(lineage_edges).select(F.col("src").alias("node"), "dst")
    frontier = materialize(seeds.select("seed", F.col("seed").alias("node")))
    visited = frontier
    levels = []
    depth = 0
    while True:
        depth += 1
        nxt = (frontier.join(pairs, "node").select("seed", F.col("dst").alias("node")).distinct()
               .join(visited, ["seed", "node"], "left_anti"))
        nxt = materialize(nxt)
        if nxt.isEmpty():
            break
        levels.append(nxt.withColumn("hops", F.lit(depth)))
        visited = visited.unionByName(nxt)
        frontier = nxt
    spark = classified.sparkSession
    if not levels:
        return spark.createDataFrame(
            [], "asset_qn string, hops int, pii_types array<string>, sensitivity_level string, seeds bigint")
    reach = levels[0]
    for lv in levels[1:]:
        reach = reach.unionByName(lv)
    seed_names = seeds.select(F.col("seed").alias("node")).distinct()
    reach = reach.join(seed_names, "node", "left_anti").join(seeds, "seed")
    g = reach.groupBy(F.col("node").alias("asset_qn")).agg(
        F.min("hops").cast("int").alias("hops"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("pii_types")))).alias("pii_types"),
        rules.label_of(F.max("r")).alias("sensitivity_level"),
        F.countDistinct("seed").alias("seeds"))
    return g


def lineage_hub_report(classified: DataFrame, lineage_edges: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Assets whose fan-in or fan-out exceeds the mean by ``deviations`` standard deviations.

    ``pii_links`` counts the links of a hub, in either direction, that start at
    an asset with personal data; ``pii_share`` is their share of all such links.
    """
    pii = classified.where("has_pii").select(F.col("asset_qn").alias("src")).distinct().withColumn("pii", F.lit(1))
    links = (process_pairs(lineage_edges).where(F.col("src") != F.col("dst")).join(pii, "src", "left")
             .select("src", "dst", F.coalesce("pii", F.lit(0)).alias("pii")))
    ends = F.array(F.struct(F.col("src").alias("asset_qn"), F.lit(0).alias("i"), F.lit(1).alias("o")),
                   F.struct(F.col("dst").alias("asset_qn"), F.lit(1).alias("i"), F.lit(0).alias("o")))
    fans = materialize(links.select("pii", F.inline(ends)).groupBy("asset_qn").agg(
        F.sum("i").alias("fan_in"), F.sum("o").alias("fan_out"), F.sum("pii").alias("pii_links"),
        F.sum(F.col("pii") * F.col("o")).alias("pii_out")))
    # One row of scalars; each link leaves one asset, so the outgoing ones add up to all.
    s = fans.agg(*[(F.mean(c) + deviations * F.stddev_pop(c)).alias(c) for c in ("fan_in", "fan_out")],
                 F.sum("pii_out").alias("pii_out")).first()
    above_in, above_out = F.col("fan_in") > F.lit(s["fan_in"]), F.col("fan_out") > F.lit(s["fan_out"])
    return fans.where(above_in | above_out).select(
        "asset_qn", "fan_in", "fan_out",
        F.when(above_in & above_out, "both").when(above_in, "in").otherwise("out").alias("side"), "pii_links",
        F.try_divide(F.col("pii_links").cast("double"), F.lit(s["pii_out"]).cast("double")).alias("pii_share"))


def pii_column_flows(lineage_edges: DataFrame) -> DataFrame:
    """Column-lineage flows from a PII-named column, with the types the target name no longer shows."""
    e = lineage_edges.where((F.col("status") == "ACTIVE") & (F.col("type_name") == "ColumnProcess"))
    p = (e.select("edge_guid", F.explode("inputs").alias("src_column_qn"), "outputs")
         .select("edge_guid", "src_column_qn", F.explode("outputs").alias("dst_column_qn"))
         .where(F.col("src_column_qn").isNotNull() & F.col("dst_column_qn").isNotNull())
         .dropDuplicates(["edge_guid", "src_column_qn", "dst_column_qn"]))

    def types(c):
        return F.array_sort(rules.types_for_name(F.substring_index(c, "/", -1)))
    out = p.select("edge_guid", "src_column_qn", "dst_column_qn",
                   types(F.col("src_column_qn")).alias("src_types"),
                   types(F.col("dst_column_qn")).alias("dst_types"))
    return (out.where(F.size("src_types") > 0)
            .withColumn("types_lost", F.array_sort(F.array_except("src_types", "dst_types"))))


def dangling_lineage(lineage_edges: DataFrame, catalog_assets: DataFrame, db_columns: DataFrame) -> DataFrame:
    """Active edges pointing at assets or columns the catalog lacks, and column edges without a live parent."""
    e = lineage_edges.where(F.col("status") == "ACTIVE")
    assets = (catalog_assets.where(F.col("status") == "ACTIVE")
              .select(F.col("qualified_name").alias("ref")).distinct())
    columns = (db_columns.join(assets.withColumnRenamed("ref", "table_qn"), "table_qn", "left_semi")
               .select(F.col("column_qn").alias("ref")).distinct())
    ends = (e.select("edge_guid", "type_name", F.explode("inputs").alias("ref"), F.lit("missing_input").alias("problem"))
            .unionByName(e.select("edge_guid", "type_name", F.explode("outputs").alias("ref"),
                                  F.lit("missing_output").alias("problem")))
            .where(F.col("ref").isNotNull()))
    proc = ends.where(F.col("type_name") == "Process").join(assets, "ref", "left_anti")
    cols = ends.where(F.col("type_name") == "ColumnProcess").join(columns, "ref", "left_anti")
    live = (e.where(F.col("type_name") == "Process").select(F.col("edge_guid").alias("parent_guid"))
            .distinct().withColumn("live", F.lit(True)))
    parent = (e.where(F.col("type_name") == "ColumnProcess").join(live, "parent_guid", "left")
              .where(F.col("live").isNull())
              .select("edge_guid", "type_name", F.lit("missing_parent").alias("problem"),
                      F.col("parent_guid").alias("ref")))
    return (proc.unionByName(cols).select("edge_guid", "type_name", "problem", "ref")
            .unionByName(parent).distinct())


def lineage_cycles(lineage_edges: DataFrame) -> DataFrame:
    """Assets on lineage cycles, grouped by strongly connected component.

    Returns asset_qn, component (the smallest name in it) and size. An asset
    that only feeds itself is a component of size 1. Names are numbered first,
    so that the rounds of the search move numbers only.
    """
    pairs = materialize(process_pairs(lineage_edges))
    names = materialize(pairs.select(F.explode(F.array("src", "dst")).alias("asset_qn")).distinct()
                        .withColumn("node", F.monotonically_increasing_id()))
    edges = (pairs.where(F.col("src") != F.col("dst"))
             .join(names.select(F.col("asset_qn").alias("src"), F.col("node").alias("from")), "src")
             .join(names.select(F.col("asset_qn").alias("dst"), F.col("node").alias("to")), "dst")
             .select(F.col("from").alias("src"), F.col("to").alias("dst")))
    members = materialize(strong_components(edges).join(names, "node").select("asset_qn", "component"))
    named = members.groupBy("component").agg(F.min("asset_qn").alias("name"), F.count(F.lit(1)).alias("size"))
    loops = (pairs.where(F.col("src") == F.col("dst")).select(F.col("src").alias("asset_qn")).distinct()
             .join(members, "asset_qn", "left_anti"))
    return (members.join(named, "component").select("asset_qn", F.col("name").alias("component"), "size")
            .unionByName(loops.select("asset_qn", F.col("asset_qn").alias("component"), F.lit(1).cast("long").alias("size"))))
