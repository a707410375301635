"""Recorded model answers: settling retries, reading classifications and descriptions, building requests.

Answers are rows of a response table, so reading them is plain DataFrame
work. ``requests`` sends what is still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions import rules
from lakeward.operators.catalog import ws_trim

EMPTY_SQL = "CAST(array() AS array<string>)"


def latest_model_answers(responses: DataFrame) -> DataFrame:
    """One final answer or error per (asset_qn, request_kind): greatest attempt, then time, then id."""
    order = F.struct("attempt", "responded_at", "response_id")
    g = responses.groupBy("asset_qn", "request_kind").agg(
        F.max_by(F.struct("response_id", "response_text", "error"), order).alias("r"),
        F.count(F.lit(1)).alias("attempts"))
    return g.select("asset_qn", "request_kind", F.col("r.response_id").alias("response_id"),
                    F.when(F.col("r.error").isNull(), "ok").otherwise("error").alias("status"),
                    F.col("r.response_text").alias("response_text"), F.col("r.error").alias("error"),
                    F.col("attempts").cast("bigint"))


def _truthy_sql(v: str) -> str:
    """SQL: JSON truthiness of a variant value (true, non-zero number, non-empty string/list/object)."""
    t = f"schema_of_variant({v})"
    return (f"CASE WHEN {v} IS NULL OR is_variant_null({v}) THEN false "
            f"WHEN {t} = 'BOOLEAN' THEN cast({v} AS boolean) "
            f"WHEN {t} = 'STRING' THEN length(cast({v} AS string)) > 0 "
            f"WHEN {t} LIKE 'ARRAY%' THEN to_json({v}) <> '[]' "
            f"WHEN {t} LIKE 'OBJECT%' THEN to_json({v}) <> '{{}}' "
            f"ELSE try_cast({v} AS double) <> 0 END")


def classify_from_responses(latest: DataFrame) -> DataFrame:
    """Model PII answers turned into classifications and tags, with call and parse failures marked."""
    pii = latest.where(F.col("request_kind") == "pii_classification")
    span = F.regexp_extract(F.coalesce("response_text", F.lit("")), r"(?s)\{.*\}", 0)
    p = (pii.select("asset_qn", "status", "error", span.alias("span"))
         .where((F.col("status") == "error") | (F.col("span") != ""))
         # Inside brackets, text after the object makes the whole answer invalid.
         .withColumn("whole", F.expr("try_variant_get(try_parse_json(concat('[', span, ']')), '$', 'array<variant>')"))
         .withColumn("v", F.expr("CASE WHEN size(whole) = 1 THEN whole[0] END"))
         .withColumn("tables", F.expr("try_variant_get(v, '$.classifications', 'array<variant>')"))
         .withColumn("cols", F.expr("try_variant_get(get(tables, 0), '$.columns', 'array<variant>')"))
         .withColumn("counted", F.expr(
             "filter(transform(coalesce(cols, array()), c -> named_struct("
             f"'truthy', {_truthy_sql('try_variant_get(c, ' + chr(39) + '$.has_pii' + chr(39) + ')')}, "
             "'type', try_variant_get(c, '$.pi_classification_type', 'string'), "
             "'name', try_variant_get(c, '$.column_name', 'string'))), "
             "x -> x.truthy AND (x.type IS NULL OR x.type <> 'not_pii'))"))
         .withColumn("state", F.expr(
             "CASE WHEN status = 'error' THEN 'call_error' WHEN v IS NULL THEN 'parse_error' "
             "WHEN tables IS NULL OR size(tables) = 0 THEN 'empty' "
             "WHEN exists(counted, x -> x.name IS NULL) THEN 'parse_error' ELSE 'parsed' END")))
    parsed = F.col("state") == "parsed"
    types = F.when(parsed, F.array_distinct(F.transform("counted", lambda x: x["type"]))).otherwise(
        F.expr(EMPTY_SQL))
    cols = F.when(parsed, F.transform("counted", lambda x: x["name"])).otherwise(F.expr(EMPTY_SQL))
    q = p.select("asset_qn", F.col("state").alias("status"), types.alias("pii_types"),
                 cols.alias("sensitive_columns"))
    has = F.size("pii_types") > 0

    def t(x):
        return F.array_contains(F.col("pii_types"), x)
    customer = (t("name") | t("id")
                | F.lower(F.array_join("sensitive_columns", " ")).contains("customer"))
    tags = F.filter(F.array(
        F.when(has, F.lit("PII")),
        F.when(t("name") | t("contact") | t("location"), F.lit("PDPA")),
        F.when(t("name") & (F.size("pii_types") > 1), F.lit("GDPR")),
        F.when(t("financial"), F.lit("Financial")),
        F.when(has & customer, F.lit("Customer Data")),
        F.when(has, F.lit("Sensitive"))), lambda x: x.isNotNull())
    med = F.col("status").eqNullSafe("parsed") & has
    return q.select(
        "asset_qn", "status", has.alias("has_pii"), "pii_types", "sensitive_columns",
        F.when(med, "Medium").otherwise("Low").alias("sensitivity_level"),
        F.when(med, "Medium").otherwise("Low").alias("confidentiality"),
        F.when(med, "Medium").otherwise("Low").alias("integrity"),
        F.lit("Low").alias("availability"),
        F.when(F.col("status") == "parsed", 0.9).when(F.col("status") == "empty", 0.5)
        .otherwise(0.0).alias("confidence"),
        F.when(has, tags).otherwise(F.expr(EMPTY_SQL)).alias("tags"))


def generate_asset_descriptions(metadata: DataFrame, counts: DataFrame, latest: DataFrame) -> DataFrame:
    """Catalog description of each discovered object from its answer, or a fallback sentence."""
    a = latest.where(F.col("request_kind") == "asset_description").select(
        F.col("asset_qn").alias("qualified_name"), "status", "response_text")
    j = metadata.select("qualified_name").join(a, "qualified_name").join(counts, "qualified_name", "left")
    n = F.coalesce("column_count", F.lit(0)).cast("string")
    return j.select("qualified_name",
                    F.when(F.col("status") == "ok", ws_trim(F.col("response_text")))
                    .otherwise(F.concat(F.lit("Data file containing "), n, F.lit(" columns of business data.")))
                    .alias("description"), "status")


def generate_column_descriptions(latest: DataFrame) -> DataFrame:
    """Answers mapping column names to descriptions, one row per column; failures kept apart.

    An answer must be one JSON object and nothing else. A repeated member keeps
    its last value, and values other than strings are kept as JSON text.
    """
    a = latest.where(F.col("request_kind") == "column_descriptions")
    text = ws_trim(F.replace(F.replace(F.coalesce("response_text", F.lit("")), F.lit("```json"), F.lit("")),
                             F.lit("```"), F.lit("")))
    # Inside brackets, text after the object makes the whole answer invalid.
    members = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>",
                          {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    entries = F.map_entries(F.when((F.size(members) == 1) & text.startswith("{"), members[0]))
    last = F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.greatest(F.size(entries) - i - 1, F.lit(0))), lambda later: later["key"] == e["key"]))
    parsed = a.select("asset_qn", "status", "error", last.alias("m"))
    errors = parsed.where(F.col("status") == "error").select(
        "asset_qn", F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("string").alias("description"),
        F.lit("call_error").alias("status"), "error")
    bad = parsed.where((F.col("status") == "ok") & F.col("m").isNull()).select(
        "asset_qn", F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("string").alias("description"),
        F.lit("parse_error").alias("status"), F.lit(None).cast("string").alias("error"))
    ok = (parsed.where((F.col("status") == "ok") & F.col("m").isNotNull())
          .select("asset_qn", F.explode("m").alias("e"))
          .select("asset_qn", F.col("e.key").alias("column_name"), F.coalesce("e.value", F.lit("null")).alias("description"), F.lit("ok").alias("status"),
                  F.lit(None).cast("string").alias("error")))
    return ok.unionByName(errors).unionByName(bad)


def build_model_requests(metadata: DataFrame, sniffed: DataFrame, include_samples: bool = True) -> DataFrame:
    """One model request per discovered object and kind, with the schema context it needs."""
    samples = F.col("samples") if include_samples else F.lit(None).cast("array<string>")
    cols = (sniffed.where(F.col("ordinal") > 0)
            .select("qualified_name", "ordinal", "name", "type", samples.alias("samples"))
            .groupBy("qualified_name")
            .agg(F.array_sort(F.collect_list(F.struct("ordinal", "name", "type", "samples"))).alias("cols")))
    j = metadata.select("qualified_name", "key").join(cols, "qualified_name", "left")
    cs = F.coalesce("cols", F.array())

    def sample_text(c, n):
        s = F.slice(F.coalesce(c["samples"], F.array().cast("array<string>")), 1, n) if n else \
            F.coalesce(c["samples"], F.array().cast("array<string>"))
        return F.when(F.size(s) > 0, F.array_join(s, ", ")).otherwise(F.lit("N/A"))
    lines = F.transform(F.slice(cs, 1, 10), lambda c: F.concat(
        c["name"], F.lit(" ("), c["type"], F.lit("): Examples: "), sample_text(c, 3)))
    desc = j.select("qualified_name", F.lit("asset_description").alias("kind"),
                    lines.cast("array<string>").alias("column_lines"), F.lit(None).cast("string").alias("payload"))
    payload = F.to_json(F.struct(
        F.col("key").alias("table_name"),
        F.concat(F.lit("S3 object containing data with "), F.size(cs).cast("string"), F.lit(" columns"))
        .alias("table_description"),
        F.transform(cs, lambda c: F.struct(
            c["name"].alias("column_name"), F.concat(F.col("key"), F.lit("."), c["name"]).alias("column_qualified_name"),
            F.concat(F.lit("Sample values: "), sample_text(c, 0)).alias("column_description"),
            c["type"].alias("column_data_type"))).alias("columns")))
    pii = j.where(F.size(cs) > 0).select("qualified_name", F.lit("pii_classification").alias("kind"),
                                         F.lit(None).cast("array<string>").alias("column_lines"),
                                         payload.alias("payload"))
    reqs = desc.unionByName(pii)
    prompt = (F.when(F.col("kind") == "asset_description", F.concat(
        F.lit("Write a short business description of the data file whose columns are listed below.\n"),
        F.array_join("column_lines", "\n")))
        .otherwise(F.concat(
            F.lit("Classify each column of this table for personal data. Answer with JSON of the form "
                  '{"classifications":[{"table_name":...,"columns":[{"column_name":...,'
                  '"pi_classification_type":"name|contact|location|id|financial|other|not_pii",'
                  '"has_pii":true|false}]}]}.\n'), F.col("payload"))))
    rid = F.sha2(F.concat_ws("\u0001", F.col("kind"), F.coalesce(F.array_join("column_lines", "\u0002"), F.lit("")),
                             F.coalesce("payload", F.lit(""))), 256)
    return reqs.select("qualified_name", "kind", "column_lines", "payload", prompt.alias("prompt"),
                       rid.alias("request_id"))


def own_ratings(rule_cls: DataFrame, model_cls: DataFrame, metadata: DataFrame) -> DataFrame:
    """Rule ratings, replaced by the model's for discovered objects that have one; ``source`` tells which."""
    fields = ["has_pii", "pii_types", "sensitivity_level", "confidentiality", "integrity", "availability", "confidence",
              "sensitive_columns"]
    by_model = (model_cls.join(metadata.select(F.col("qualified_name").alias("asset_qn")), "asset_qn", "left_semi")
                .select("asset_qn", F.struct(F.col("status").alias("source"), *fields).alias("m")))
    own = F.coalesce("m", F.struct(F.lit("rules").alias("source"), *fields))
    return (rule_cls.select("asset_qn", *fields).join(by_model, "asset_qn", "left").select("asset_qn", own.alias("own"))
            .select("asset_qn", "own.*").withColumn("pii_types", F.array_compact("pii_types")))


def enrich_assets_with_model(metadata: DataFrame, responses: DataFrame, descriptions: DataFrame,
                             model_cls: DataFrame, rule_cls: DataFrame) -> DataFrame:
    """Model path per discovered object with an answer: description, classification (or rules) and tags."""
    answered = (responses.where(F.col("request_kind").isin("asset_description", "pii_classification"))
                .select(F.col("asset_qn").alias("qualified_name")).distinct())
    objs = metadata.select("qualified_name").join(answered, "qualified_name", "left_semi")
    m = model_cls.select(F.col("asset_qn").alias("qualified_name"), F.struct(
        "status", "has_pii", "pii_types", "sensitivity_level", "confidence",
        rules.normalize_tag_array(F.col("tags")).alias("tags")).alias("m"))
    r = rule_cls.select(F.col("asset_qn").alias("qualified_name"), F.struct(
        F.lit("rules").alias("status"), "has_pii", "pii_types", "sensitivity_level", "confidence",
        rules.normalize_tag_array(rules.compliance_tag_array(
            F.col("has_pii"), F.col("pii_types"), F.col("sensitive_columns"))).alias("tags")).alias("r"))
    j = (objs.join(descriptions.select("qualified_name", "description"), "qualified_name", "left")
         .join(m, "qualified_name", "left").join(r, "qualified_name", "left"))
    c = F.coalesce("m", "r")
    return j.select(F.col("qualified_name").alias("asset_qn"), "description", c["status"].alias("status"),
                    c["has_pii"].alias("has_pii"), c["pii_types"].alias("pii_types"),
                    c["sensitivity_level"].alias("sensitivity_level"), c["confidence"].alias("confidence"),
                    c["tags"].alias("tags"))


def rule_model_disagreements(metadata: DataFrame, rule_cls: DataFrame, model_cls: DataFrame) -> DataFrame:
    """Where name rules and parsed model answers disagree about the personal data of an object."""
    m = model_cls.where(F.col("status") == "parsed").select(
        F.col("asset_qn").alias("qualified_name"), F.col("has_pii").alias("model_has_pii"),
        F.array_sort(F.array_distinct("sensitive_columns")).alias("model_columns"))
    r = rule_cls.select(F.col("asset_qn").alias("qualified_name"), F.col("has_pii").alias("rule_has_pii"),
                        F.col("pii_types").alias("rule_types"),
                        F.array_sort(F.col("sensitive_columns")).alias("rule_columns"))
    j = metadata.select("qualified_name").join(m, "qualified_name").join(r, "qualified_name", "left")
    return j.select("qualified_name", "rule_has_pii", "model_has_pii", "rule_types", "rule_columns",
                    "model_columns", (F.col("rule_has_pii") == F.col("model_has_pii")).alias("agree"),
                    F.array_sort(F.array_except("rule_columns", "model_columns")).alias("only_rule"),
                    F.array_sort(F.array_except("model_columns", "rule_columns")).alias("only_model"))
