"""Catalog operators: selection, insert-if-absent merges, search and documentation state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.operators.classify import distinct_columns
from lakeward.operators.listing import LAKE_CONNECTION

_WS_TRIM = r"(?U)^\s+|\s+$"


def ws_trim(c):
    """Strip leading and trailing white space (all Unicode white space, not only blanks)."""
    return F.regexp_replace(c, _WS_TRIM, "")


def non_empty(c):
    """True when the text is neither null nor ''."""
    return c.isNotNull() & (c != "")


def active(catalog_assets: DataFrame) -> DataFrame:
    return catalog_assets.where(F.col("status") == "ACTIVE")


def scan_assets(catalog_assets: DataFrame, connections: DataFrame, type_name: str = "Table",
                connection: str = "snowflake", match: str = "contains") -> DataFrame:
    """ACTIVE assets of one type whose connection's name equals or contains a value."""
    conn = connections.select("connection_qn", F.col("name").alias("connection_name"))
    cond = (F.col("connection_name") == connection) if match == "equals" \
        else F.col("connection_name").contains(connection)
    conn = conn.where(cond)
    return (active(catalog_assets).where(F.col("type_name") == type_name)
            .join(conn, "connection_qn")
            .select("guid", "qualified_name", "name", "connection_qn", "connection_name"))


def catalog_objects(metadata: DataFrame, catalog_assets: DataFrame,
                    connection: str = LAKE_CONNECTION) -> DataFrame:
    """Assets to create so every discovered object, its bucket and the connection are cataloged.

    Insert-if-absent by anti joins; applying the rows and rerunning yields none.
    """
    act = active(catalog_assets)
    objects = act.where(F.col("type_name") == "S3Object").select("qualified_name")
    buckets = act.where(F.col("type_name") == "S3Bucket").select("qualified_name")
    absent = metadata.join(objects, "qualified_name", "left_anti")
    new_objects = absent.select(
        "qualified_name", F.lit("S3Object").alias("type_name"), F.col("key").alias("name"),
        F.concat(F.lit(connection + "/"), "bucket").alias("parent_qn"), F.lit(connection).alias("connection_qn"))
    new_buckets = (absent.select(F.concat(F.lit(connection + "/"), "bucket").alias("qualified_name"),
                                 F.col("bucket").alias("name")).distinct()
                   .join(buckets, "qualified_name", "left_anti")
                   .select("qualified_name", F.lit("S3Bucket").alias("type_name"), "name",
                           F.lit(connection).alias("parent_qn"), F.lit(connection).alias("connection_qn")))
    created = new_objects.unionByName(new_buckets)
    # The connection row: needed when something is created and no ACTIVE asset
    # holds the connection's name. One grouped flag row (combined map-side)
    # instead of a join on a constant key.
    flags = (created.select(F.lit(connection).alias("qualified_name"), F.lit(1).alias("needed"),
                            F.lit(0).alias("present"))
             .unionByName(act.where(F.col("qualified_name") == connection)
                          .select("qualified_name", F.lit(0).alias("needed"), F.lit(1).alias("present")))
             .groupBy("qualified_name").agg(F.max("needed").alias("needed"), F.max("present").alias("present")))
    conn_row = (flags.where((F.col("needed") == 1) & (F.col("present") == 0))
                .select("qualified_name", F.lit("Connection").alias("type_name"),
                        F.lit(connection.rsplit("/", 1)[-1]).alias("name"),
                        F.lit(None).cast("string").alias("parent_qn"), F.lit(connection).alias("connection_qn")))
    return created.unionByName(conn_row)


def new_asset_rows(created: DataFrame, template: DataFrame, now, created_by: str = "lakeward") -> DataFrame:
    """Catalog rows (in the layout of the catalog ``template``) for assets to create.

    The guid is a hash of the qualified name. Where an older row of that name,
    such as a deleted one, already has it, a counter is hashed along.
    """
    held = template.groupBy("qualified_name").agg(F.collect_set("guid").alias("held"))
    created = created.join(held, "qualified_name", "left").withColumn(
        "held", F.coalesce("held", F.array().cast("array<string>")))
    own = F.transform(F.sequence(F.lit(0), F.size("held")), lambda i: F.sha2(F.concat(
        "qualified_name", F.when(i > 0, F.concat(F.lit("#"), i.cast("string"))).otherwise("")), 256))
    cols = {
        "guid": F.array_except(own, F.col("held"))[0], "status": F.lit("ACTIVE"),
        "created_by": F.lit(created_by), "updated_by": F.lit(created_by),
        "create_time": F.lit(now).cast("timestamp"), "update_time": F.lit(now).cast("timestamp"),
    }
    out = []
    for f in template.schema.fields:
        if f.name in cols:
            out.append(cols[f.name].alias(f.name))
        elif f.name in created.columns:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    return created.select(*out)


def _between(text, marker):
    """Text after the first ``marker`` up to the next one (or the end); null without a marker."""
    return F.when(F.instr(text, marker) > 0, F.element_at(F.split(text, marker.replace("-", "\\-")), 2))


def recover_columns(catalog_assets: DataFrame) -> DataFrame:
    """Column names and types of lake objects recovered from schema summaries in their descriptions."""
    objs = active(catalog_assets).where(F.col("type_name") == "S3Object").select("guid", "qualified_name",
                                                                                 "description")
    d = F.col("description")
    schema_part = ws_trim(_between(d, "Schema:"))
    long_part = F.when(F.instr(schema_part, "columns -") > 0, ws_trim(_between(schema_part, "columns -"))) \
        .otherwise(schema_part)
    long_pieces = F.filter(F.transform(F.split(long_part, ";"), ws_trim),
                           lambda x: (x != "") & (F.instr(x, "(") > 0))
    short_pieces = F.filter(F.transform(F.split(_between(d, "Columns:"), ","), ws_trim), lambda x: x != "")
    pieces = (F.when(F.instr(d, "Schema:") > 0,
                     F.transform(long_pieces, lambda x: F.struct(
                         ws_trim(F.substring_index(x, "(", 1)).alias("name"),
                         ws_trim(F.substring_index(F.substring(x, F.instr(x, "(") + 1, 1 << 30), ")", 1))
                         .alias("type"))))
              .when(F.instr(d, "Columns:") > 0,
                    F.transform(short_pieces, lambda x: F.struct(x.alias("name"), F.lit("unknown").alias("type")))))
    return (objs.select("guid", "qualified_name", F.posexplode(pieces).alias("pos", "c"))
            .select("guid", "qualified_name", (F.col("pos") + 1).cast("int").alias("ordinal"),
                    F.col("c.name").alias("name"), F.col("c.type").alias("type")))


def _grams(c, q: int):
    """Distinct length-``q`` substrings of a text (empty when shorter than ``q``)."""
    n = F.char_length(c)
    return F.when(n >= q, F.array_distinct(F.transform(F.sequence(F.lit(1), n - q + 1),
                                                       lambda i: F.substring(c, i, q)))) \
        .otherwise(F.array().cast("array<string>"))


def contains_pairs(keys: DataFrame, cands: DataFrame, key_col: str, cand_col: str, q: int = 4) -> DataFrame:
    """Pairs of ``keys`` rows and ``cands`` rows whose ``cand_col`` contains ``key_col``.

    Exact blocking on q-grams: a text containing the key contains each of
    the key's q-grams, in particular its rarest one. Each key joins only the
    candidates holding that rarest q-gram, then the containment test is
    applied, so no key meets the whole candidate set and a common q-gram
    never becomes a hot join key. Keys shorter than ``q`` join the
    candidates' substrings of their own length, again an equi-join.

    The q-grams take far more room than the texts whose size Spark knows, so
    the joins ask for sorted partitions rather than a copy in every process.
    """
    cand_grams = cands.select("*", F.explode(_grams(F.col(cand_col), q)).alias("__gram"))
    freq = cand_grams.groupBy("__gram").agg(F.count(F.lit(1)).alias("__n"))
    long_keys = keys.where(F.char_length(key_col) >= q)
    key_grams = long_keys.select("*", F.explode(_grams(F.col(key_col), q)).alias("__gram"))
    rarest = (key_grams.join(freq.hint("merge"), "__gram", "left")
              .withColumn("__n", F.coalesce("__n", F.lit(0)))
              .groupBy(*long_keys.columns)
              .agg(F.min_by("__gram", F.struct("__n", "__gram")).alias("__gram")))
    pairs = (rarest.join(cand_grams.hint("merge"), "__gram")
             .where(F.col(cand_col).contains(F.col(key_col))).drop("__gram"))
    # Keys shorter than q: equi-join on the candidates' substrings of the key's own length.
    short = keys.where(F.char_length(key_col) < q)
    subs = cands.select("*", F.explode(F.array_distinct(F.flatten(F.array(
        *[_grams(F.col(cand_col), k) for k in range(1, q)])))).alias("__sub"))
    short_pairs = short.join(subs.hint("merge"), F.col(key_col) == F.col("__sub")).drop("__sub")
    return pairs.unionByName(short_pairs)


def resolve_assets(metadata: DataFrame, catalog_assets: DataFrame) -> DataFrame:
    """Catalog asset of each object key by tiered search: exact, contains, lower equal, lower contains.

    Exact and lower-case-equal tiers are equi-joins; only keys without an
    exact match take the containment joins, which are blocked on q-grams.
    Equal keys are searched once, and of candidates with equal names only the
    one that would be chosen takes part.
    """
    chosen = F.min(F.struct(F.col("qualified_name").alias("asset_qn"), "guid")).alias("chosen")
    named = active(catalog_assets).where(F.col("type_name") == "S3Object")
    names = named.groupBy(F.col("name").alias("c_name")).agg(chosen)
    lower_names = named.groupBy(F.lower("name").alias("l_name")).agg(chosen)
    keys = metadata.select("qualified_name", "key")
    wanted = keys.select("key", F.lower("key").alias("l_key")).distinct()

    def pick(pairs, cands, name, tier):
        found = pairs.join(cands.hint("merge"), name)
        return found.select("key", F.struct(F.lit(tier).alias("tier"), "chosen.asset_qn", "chosen.guid").alias("m"))
    t1 = pick(wanted.withColumn("c_name", F.col("key")), names, "c_name", 1)
    t3 = pick(wanted.withColumn("l_name", F.col("l_key")), lower_names, "l_name", 3)
    rest = wanted.join(names.select(F.col("c_name").alias("key")).hint("merge"), "key", "left_anti")
    t2 = pick(contains_pairs(rest, names.select("c_name"), "key", "c_name"), names, "c_name", 2)
    t4 = pick(contains_pairs(rest, lower_names.select("l_name"), "l_key", "l_name"), lower_names, "l_name", 4)
    best = t1.unionByName(t2).unionByName(t3).unionByName(t4).groupBy("key").agg(F.min("m").alias("m"))
    out = keys.join(best.hint("merge"), "key", "left")
    return out.select("qualified_name", "key", F.col("m.tier").cast("int").alias("tier"),
                      F.col("m.guid").alias("guid"), F.col("m.asset_qn").alias("asset_qn"))


def search_assets(catalog_assets: DataFrame, needles: list[str]) -> DataFrame:
    """ACTIVE assets whose lower-cased name contains a lower-cased needle; one row per needle and asset.

    The needles are a caller-supplied list, so broadcasting them is bounded
    by the request, not by the data.
    """
    spark = catalog_assets.sparkSession
    nd = spark.createDataFrame([(n,) for n in needles], "needle string").withColumn("l_needle", F.lower("needle"))
    a = active(catalog_assets).select("guid", "qualified_name", "name", "type_name")
    return (a.join(F.broadcast(nd), F.lower("name").contains(F.col("l_needle")))
            .select("needle", "guid", "qualified_name", "name", "type_name"))


def glossary_items(catalog_assets: DataFrame) -> DataFrame:
    """ACTIVE glossary terms and categories with their description and readme."""
    t = F.lower("type_name")
    return (active(catalog_assets).where(t.contains("glossary") | t.contains("term"))
            .select("guid", "qualified_name", "name",
                    F.when(t.contains("category"), "category").otherwise("term").alias("kind"),
                    F.when(non_empty(F.col("description")), F.col("description"))
                    .when(non_empty(F.col("user_description")), F.col("user_description"))
                    .otherwise(F.lit("")).alias("description"),
                    F.coalesce("readme", F.lit("")).alias("readme")))


def effective_description(user_col, system_col):
    return (F.when(non_empty(user_col), user_col).when(non_empty(system_col), system_col)
            .otherwise(F.lit("")))


def asset_details(requests: DataFrame, catalog_assets: DataFrame, db_columns: DataFrame) -> DataFrame:
    """Full record, column count and column names (by position and by name) of requested assets."""
    req = requests.select(F.col("asset_qn").alias("qualified_name")).distinct()
    first = (active(catalog_assets).join(req, "qualified_name", "left_semi")
             .groupBy("qualified_name")
             .agg(F.min_by(F.struct("guid", "name", "type_name", "description", "user_description", "readme",
                                    "owner_users", "owner_groups"), "guid").alias("a")))
    cols = (distinct_columns(db_columns).join(req.withColumnRenamed("qualified_name", "table_qn"),
                                              "table_qn", "left_semi")
            .groupBy(F.col("table_qn").alias("qualified_name"))
            .agg(F.count(F.lit(1)).alias("column_count"),
                 F.array_sort(F.collect_list(F.struct("ordinal", "name"))).alias("by_pos"),
                 F.array_sort(F.collect_list("name")).alias("columns_by_name")))
    j = first.join(cols, "qualified_name", "left")
    empty = F.array().cast("array<string>")
    return j.select(
        F.col("a.guid").alias("guid"), "qualified_name", F.col("a.name").alias("name"),
        F.col("a.type_name").alias("type_name"), F.col("a.description").alias("description"),
        F.col("a.user_description").alias("user_description"), F.col("a.readme").alias("readme"),
        F.coalesce("a.owner_users", empty).alias("owner_users"),
        F.coalesce("a.owner_groups", empty).alias("owner_groups"),
        F.coalesce("column_count", F.lit(0)).cast("bigint").alias("column_count"),
        F.coalesce(F.transform("by_pos", lambda c: c["name"]), empty).alias("columns_by_position"),
        F.coalesce("columns_by_name", empty).alias("columns_by_name"))


def documentation_status(catalog_assets: DataFrame, db_columns: DataFrame, recovered: DataFrame) -> DataFrame:
    """Per ACTIVE table and lake object: effective description and has-description/owners/readme/columns."""
    a = active(catalog_assets).where(F.col("type_name").isin("Table", "S3Object"))
    tcols = db_columns.select(F.col("table_qn").alias("qualified_name")).distinct().withColumn("t_cols", F.lit(True))
    ocols = recovered.select("guid").distinct().withColumn("o_cols", F.lit(True))
    j = a.join(tcols, "qualified_name", "left").join(ocols, "guid", "left")
    eff = effective_description(F.col("user_description"), F.col("description"))
    has_cols = F.when(F.col("type_name") == "Table", F.coalesce("t_cols", F.lit(False))) \
        .otherwise(F.coalesce("o_cols", F.lit(False)))
    return j.select(
        "guid", "qualified_name", "name", "type_name", "connection_qn", eff.alias("effective_description"),
        (eff != "").alias("has_description"),
        ((F.coalesce(F.size("owner_users"), F.lit(0)) > 0) | (F.coalesce(F.size("owner_groups"), F.lit(0)) > 0))
        .alias("has_owners"),
        non_empty(F.col("readme")).alias("has_readme"), has_cols.alias("has_columns"))


def documentation_coverage(status: DataFrame) -> DataFrame:
    """Per (connection, asset type): counts and shares of documented assets."""
    g = status.groupBy("connection_qn", "type_name").agg(
        F.count(F.lit(1)).alias("assets"), F.count_if("has_description").alias("described"),
        F.count_if("has_owners").alias("owned"), F.count_if("has_readme").alias("with_readme"),
        F.count_if("has_columns").alias("with_columns"))
    return g.select("connection_qn", "type_name", *[F.col(c).cast("bigint") for c in
                                                    ("assets", "described", "owned", "with_readme",
                                                     "with_columns")],
                    (F.col("described") / F.col("assets")).alias("described_share"),
                    (F.col("owned") / F.col("assets")).alias("owned_share"))


def undocumented_columns(catalog_assets: DataFrame, db_columns: DataFrame) -> DataFrame:
    """Columns of ACTIVE tables whose effective description is empty."""
    t = (active(catalog_assets).where(F.col("type_name") == "Table")
         .select(F.col("qualified_name").alias("table_qn")).distinct())
    c = distinct_columns(db_columns).join(t, "table_qn", "left_semi")
    return (c.where(effective_description(F.col("user_description"), F.col("description")) == "")
            .select("column_qn", "table_qn", "name", "ordinal"))
