"""Personal-data classification and tagging of tables and lake files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions import csvhead, rules
from lakeward.operators import listing

SOURCE_CONNECTION = "default/postgres/1736920001"
WAREHOUSE_CONNECTION = "default/snowflake/1736920044"



def empty_strings():
    """An empty array<string> literal."""
    return F.array().cast("array<string>")


def db_tables(catalog_assets: DataFrame, source: str = SOURCE_CONNECTION,
              warehouse: str = WAREHOUSE_CONNECTION) -> DataFrame:
    """ACTIVE source and warehouse tables: qualified_name, name, connection_qn, side."""
    side = (F.when(F.col("connection_qn") == source, "source")
            .when(F.col("connection_qn") == warehouse, "warehouse"))
    return (catalog_assets
            .where((F.col("status") == "ACTIVE") & (F.col("type_name") == "Table")
                   & F.col("connection_qn").isin(source, warehouse))
            .select("qualified_name", "name", "connection_qn", side.alias("side")))


def distinct_columns(db_columns: DataFrame) -> DataFrame:
    """db_columns with repeated rows collapsed (rows sharing a column_qn are equal)."""
    return db_columns.dropDuplicates(["column_qn"])


def table_columns(tables: DataFrame, db_columns: DataFrame) -> DataFrame:
    """Columns of the given tables as (asset_qn, column_name, ordinal)."""
    qns = tables.select(F.col("qualified_name").alias("table_qn")).distinct()
    return (distinct_columns(db_columns).join(qns, "table_qn", "left_semi")
            .select(F.col("table_qn").alias("asset_qn"), F.col("name").alias("column_name"), "ordinal"))


def rule_assets(tables: DataFrame, metadata: DataFrame) -> DataFrame:
    """Every classified asset: (asset_qn, asset_name), tables by catalog name, objects by key."""
    t = tables.groupBy(F.col("qualified_name").alias("asset_qn")).agg(F.min("name").alias("asset_name"))
    o = metadata.select(F.col("qualified_name").alias("asset_qn"), F.col("key").alias("asset_name"))
    return t.unionByName(o).dropDuplicates(["asset_qn"])


def asset_columns(tables: DataFrame, db_columns: DataFrame, sniffed: DataFrame) -> DataFrame:
    """Columns of every classified asset: database columns and sniffed file columns."""
    return table_columns(tables, db_columns).unionByName(listing.file_columns(sniffed))


def classify_columns(columns: DataFrame, keywords: dict | None = None, whole_tokens: bool = False) -> DataFrame:
    """One row per column and PII type whose keyword occurs in the lower-cased column name.

    ``whole_tokens`` restricts matches to whole name tokens (see ``rules.types_for_name``).
    """
    types = rules.types_for_name(F.col("column_name"), keywords, whole_tokens)
    return (columns.select("asset_qn", "column_name", "ordinal", F.explode(types).alias("pii_type"))
            .dropDuplicates(["asset_qn", "column_name", "pii_type"]))


def _ratings(types_col):
    return rules.rating_columns(types_col)


def classify_assets(assets: DataFrame, hits: DataFrame) -> DataFrame:
    """Per asset: PII types, sensitive columns, sensitivity, CIA rating and confidence."""
    per = (hits.groupBy("asset_qn")
           .agg(F.array_sort(F.collect_set("pii_type")).alias("pii_types"),
                F.array_sort(F.collect_set(F.struct("ordinal", "column_name"))).alias("cols")))
    j = assets.select("asset_qn").join(per, "asset_qn", "left")
    types = F.coalesce(F.col("pii_types"), empty_strings())
    sens = F.array_distinct(F.transform(F.coalesce(F.col("cols"), F.array()), lambda c: c["column_name"]))
    j = j.select("asset_qn", types.alias("pii_types"), sens.cast("array<string>").alias("sensitive_columns"))
    r = _ratings(F.col("pii_types"))
    return j.select("asset_qn", r[0], "pii_types", "sensitive_columns", *r[1:])


def with_propagated(classified: DataFrame, propagated: DataFrame) -> DataFrame:
    """``classify_assets`` rows with the ratings that lineage carried to cataloged assets.

    A propagated rating already includes the asset's own; assets without one
    of their own are added, with no sensitive columns.
    """
    merged = ["pii_types", "sensitivity_level", "confidentiality", "integrity", "availability"]
    p = propagated.where(F.col("status") == "propagated").select("asset_qn", F.struct(*merged).alias("p"))
    cols = {c: F.coalesce(F.col("p")[c], F.col(c)) for c in merged} | {
        "has_pii": F.col("p").isNotNull() | F.coalesce("has_pii", F.lit(False)),
        "sensitive_columns": F.coalesce("sensitive_columns", empty_strings())}
    return classified.join(p, "asset_qn", "full_outer").select(*[cols.get(c, F.col(c)).alias(c) for c in classified.columns])


def compliance_tags(classified: DataFrame) -> DataFrame:
    """One row per classified asset and regulatory tag id that applies, with the tag's rank."""
    ranks = F.create_map(*[x for k, v in rules.TAG_RANKS.items() for x in (F.lit(k), F.lit(v))])
    tags = rules.compliance_tag_array(F.col("has_pii"), F.col("pii_types"), F.col("sensitive_columns"))
    return (classified.select("asset_qn", F.explode(tags).alias("tag"))
            .select("asset_qn", "tag", F.element_at(ranks, F.col("tag")).cast("int").alias("rank")))


def with_compliance_ids(classified: DataFrame) -> DataFrame:
    """Classified rows with their compliance tag ids as an array column ``tag_ids``."""
    return classified.withColumn("tag_ids", rules.compliance_tag_array(
        F.col("has_pii"), F.col("pii_types"), F.col("sensitive_columns")))


def indicator_tags(assets: DataFrame, columns: DataFrame) -> DataFrame:
    """Tags straight from indicator words in column names (and 'indonesia' in the asset name)."""
    low = F.lower(F.col("column_name"))
    aggs = []
    for tag, words in rules.INDICATOR_WORDS.items():
        cond = F.lit(False)
        for w in words:
            cond = cond | low.contains(w)
        aggs.append(F.bool_or(cond).alias(tag))
    per = columns.groupBy("asset_qn").agg(*aggs)
    j = assets.join(per, "asset_qn", "left")
    flags = []
    for tag in rules.INDICATOR_WORDS:
        cond = F.coalesce(F.col(tag), F.lit(False))
        if tag == "indonesia_pp71":
            cond = cond | F.coalesce(F.lower("asset_name").contains("indonesia"), F.lit(False))
        flags.append(F.when(cond, F.lit(tag)))
    return (j.select("asset_qn", F.explode(F.filter(F.array(*flags), lambda x: x.isNotNull())).alias("tag")))


def normalize_tags(catalog_assets: DataFrame) -> DataFrame:
    """Stored tags of ACTIVE assets mapped to allowed display tags, with PII added where implied."""
    return (catalog_assets.where(F.col("status") == "ACTIVE")
            .select("guid", "qualified_name", F.explode(rules.normalize_tag_array(F.col("tags"))).alias("tag")))


def classify_by_asset_name(metadata: DataFrame) -> DataFrame:
    """Classification and tags of lake objects from their key alone."""
    k = F.upper("key")
    customer = k.contains("CUSTOMER")
    fin = k.contains("ORDER") | k.contains("PAYMENT")
    return metadata.select(
        "qualified_name",
        customer.alias("has_pii"),
        F.when(customer, F.array(*map(F.lit, ["address", "email", "name"]))).otherwise(empty_strings()).alias("pii_types"),
        F.when(customer, F.lit(0.95)).otherwise(F.lit(0.1)).alias("confidence"),
        F.when(customer, F.array(F.lit("gdpr_equivalent"), F.lit("singapore_pdpa")))
        .when(fin, F.array(F.lit("financial_sensitive"))).otherwise(empty_strings()).alias("tags"))


def _split_list(c):
    parts = F.transform(F.split(F.coalesce(c, F.lit("")), ","), lambda x: F.regexp_replace(x, r"(?U)^\s+|\s+$", ""))
    return F.filter(parts, lambda x: x != "")


def decode_classifications(catalog_assets: DataFrame, connections: DataFrame) -> DataFrame:
    """Classification text stored on catalog assets as typed rows, one per asset and system group."""
    active = catalog_assets.where(F.col("status") == "ACTIVE")
    s3 = active.where(F.col("type_name") == "S3Object").withColumn("grp", F.lit("s3"))
    conn = connections.select("connection_qn", F.col("name").alias("connection_name"))
    tables = active.where(F.col("type_name") == "Table").join(conn, "connection_qn")
    groups = [s3]
    for g in ("postgres", "snowflake"):
        groups.append(tables.where(F.col("connection_name").contains(g)).drop("connection_name")
                      .withColumn("grp", F.lit(g)))
    allg = groups[0].unionByName(groups[1]).unionByName(groups[2])
    pc, cia = F.col("pii_classification"), F.col("cia_rating")

    def level(field):
        return F.when(cia.isNotNull(), F.coalesce(cia[field], F.lit("Low")))
    return allg.select(
        "guid", "qualified_name", "name", "type_name", "grp",
        F.coalesce(pc["has_pii"] == "Yes", F.lit(False)).alias("has_pii"),
        _split_list(pc["pii_types"]).alias("pii_types"),
        _split_list(pc["sensitive_columns"]).alias("sensitive_columns"),
        F.coalesce(pc["sensitivity_level"], F.lit("Low")).alias("sensitivity_level"),
        level("confidentiality").alias("confidentiality"),
        level("integrity").alias("integrity"),
        level("availability").alias("availability"),
        F.coalesce("tags", empty_strings()).alias("tags"))


# Whole-value patterns for values in file heads, per PII type.
VALUE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    "phone": r"\+\d{1,3}[ -]\d{3,4}[ -]\d{3,4}([ -]\d{3,4})?|\(\d{2,4}\) ?\d{3,4}-\d{3,4}",
    "financial": r"\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}",
    "id": r"\d{1,3}(\.\d{1,3}){3}",
}


def classify_by_values(objects: DataFrame, object_heads: DataFrame,
                       patterns: dict | None = None, min_share: float = 0.5) -> DataFrame:
    """Classify lake objects from the values in their file heads.

    A column hits a type when at least ``min_share`` of its non-null values,
    trimmed, match the type's pattern as a whole.
    """
    patterns = patterns or VALUE_PATTERNS
    p = listing.parsed_objects(objects, object_heads, None)
    checks = []
    for t, pat in patterns.items():
        sql_pat = "^(?:" + pat.replace("\\", "\\\\") + ")$"
        checks.append(
            f"CASE WHEN size(filter(c.vals, v -> v IS NOT NULL)) > 0 AND "
            f"size(filter(c.vals, v -> regexp_replace(v, '(?U)^\\\\s+|\\\\s+$', '') rlike '{sql_pat}')) >= "
            f"{min_share} * size(filter(c.vals, v -> v IS NOT NULL)) THEN '{t}' END")
    col_hits = (f"transform({csvhead.column_values_sql()}, c -> named_struct('name', c.name, "
                f"'types', filter(array({', '.join(checks)}), x -> x IS NOT NULL)))")
    parsed = p.withColumn("hits", F.expr(f"CASE WHEN parse_error IS NULL THEN {col_hits} END"))
    types = F.array_sort(F.array_distinct(F.flatten(F.transform(
        F.coalesce(F.col("hits"), F.array()), lambda h: h["types"]))))
    sens = F.transform(F.filter(F.coalesce(F.col("hits"), F.array()), lambda h: F.size(h["types"]) > 0),
                       lambda h: h["name"])
    out = parsed.select("qualified_name", types.cast("array<string>").alias("pii_types"),
                        sens.cast("array<string>").alias("sensitive_columns"))
    r = rules.rating_columns(F.col("pii_types"))
    return out.select("qualified_name", r[0], "pii_types", "sensitive_columns", *r[1:])


def pii_note(has_pii, types, level, columns, conf, integ, avail):
    """Text appended to a user description: the classification and CIA rating."""
    lines = [
        F.lit("\n\nPII Classification:\n"),
        F.concat(F.lit("- Has PII: "), F.when(has_pii, "Yes").otherwise("No"), F.lit("\n")),
        F.concat(F.lit("- PII Types: "),
                 F.when(F.size(types) > 0, F.array_join(F.array_sort(types), ", ")).otherwise("None"),
                 F.lit("\n")),
        F.concat(F.lit("- Sensitivity Level: "), level, F.lit("\n")),
        F.when(F.size(columns) > 0,
               F.concat(F.lit("- Sensitive Columns: "), F.array_join(columns, ", "), F.lit("\n")))
        .otherwise(F.lit("")),
        F.lit("\nCIA Rating:\n"),
        F.concat(F.lit("- Confidentiality: "), conf, F.lit("\n")),
        F.concat(F.lit("- Integrity: "), integ, F.lit("\n")),
        F.concat(F.lit("- Availability: "), avail, F.lit("\n")),
    ]
    return F.concat(*lines)


def classify_lake_assets(classified: DataFrame) -> DataFrame:
    """Rule classification with display tags and the PII note for write-back."""
    ids = rules.compliance_tag_array(F.col("has_pii"), F.col("pii_types"), F.col("sensitive_columns"))
    return classified.select(
        "asset_qn", "has_pii", "pii_types", "sensitivity_level", "confidentiality", "integrity",
        "availability", "confidence", "sensitive_columns",
        rules.normalize_tag_array(ids).alias("tags"),
        pii_note(F.col("has_pii"), F.col("pii_types"), F.col("sensitivity_level"), F.col("sensitive_columns"),
                 F.col("confidentiality"), F.col("integrity"), F.col("availability")).alias("note"))


def pii_without_tags(classified: DataFrame, catalog_assets: DataFrame) -> DataFrame:
    """Cataloged assets whose name rules show PII but which lack the display tags those rules imply."""
    exp = (classified.where("has_pii")
           .select("asset_qn", "sensitivity_level",
                   rules.normalize_tag_array(rules.compliance_tag_array(
                       F.col("has_pii"), F.col("pii_types"), F.col("sensitive_columns"))).alias("expected_tags")))
    cat = (catalog_assets.where(F.col("status") == "ACTIVE")
           .select("guid", F.col("qualified_name").alias("asset_qn"),
                   rules.normalize_tag_array(F.col("tags")).alias("current_tags")))
    j = exp.join(cat, "asset_qn")
    return (j.select("guid", "asset_qn", "sensitivity_level", "expected_tags", "current_tags",
                     F.array_sort(F.array_except("expected_tags", "current_tags")).alias("missing_tags"))
            .where(F.size("missing_tags") > 0))
