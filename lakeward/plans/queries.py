"""Every query of the engine as a function of (spark, base folder).

Each function reads the tables it needs from ``base`` and composes the
operators; the DataFrame it returns is still lazy, so callers decide whether
to collect, write or explain it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators import (catalog, classify, history, lineage, listing, matching,
                                model, review, values)
from lakeward.sources.tables import SHARED_TABLES, Tables

# ---------------------------------------------------------------- shared inputs


def _objects(t: Tables) -> DataFrame:
    return t.derived("objects", lambda: listing.discover_objects(t.lake_objects))


def _metadata(t: Tables) -> DataFrame:
    return listing.object_metadata(_objects(t))


def _sniffed(t: Tables) -> DataFrame:
    return t.derived("sniffed", lambda: listing.sniff_csv_schemas(_objects(t), t.object_heads))


def _rule_inputs(t: Tables):
    """Assets, their columns and the name-rule column hits."""
    tables = classify.db_tables(t.catalog_assets)
    meta = _metadata(t)
    cols = classify.asset_columns(tables, t.db_columns, _sniffed(t))
    assets = classify.rule_assets(tables, meta)
    return assets, cols


def _classified(t: Tables) -> DataFrame:
    def build():
        assets, cols = _rule_inputs(t)
        return classify.classify_assets(assets, classify.classify_columns(cols))
    return t.derived("classified", build)


# ---------------------------------------------------------------- listing and files


def discover_objects(spark: SparkSession, base: str) -> DataFrame:
    """CSV objects of the current bucket listing."""
    return _objects(Tables(spark, base, keep=False))


def object_metadata(spark: SparkSession, base: str) -> DataFrame:
    """ARN, qualified name, table name, bare ETag and defaults of each discovered object."""
    return _metadata(Tables(spark, base, keep=False))


def sniff_csv_schemas(spark: SparkSession, base: str) -> DataFrame:
    """Columns, dtypes and samples of each discovered object from its file head."""
    return _sniffed(Tables(spark, base, keep=False))


def infer_column_types(spark: SparkSession, base: str) -> DataFrame:
    """Column dtypes over every complete row of each file head."""
    t = Tables(spark, base, keep=False)
    return listing.infer_column_types(_objects(t), t.object_heads)


def modified_since(spark: SparkSession, base: str, mark: str = "2024-12-01T00:00:00Z") -> DataFrame:
    """Discovered objects modified strictly after the last run's mark."""
    return listing.modified_since(_objects(Tables(spark, base, keep=False)), mark=mark)


def describe_schemas(spark: SparkSession, base: str) -> DataFrame:
    """Long and short schema description text of each discovered object."""
    t = Tables(spark, base)
    return listing.describe_schemas(_metadata(t), _sniffed(t))


def object_size_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per bucket: object count, bytes and approximate size quantiles."""
    return listing.object_size_quantiles(Tables(spark, base).lake_objects)


def catalog_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Listing versus catalog: new, present and missing lake objects."""
    t = Tables(spark, base)
    return listing.catalog_reconciliation(t.lake_objects, t.catalog_assets)


# ---------------------------------------------------------------- classification


def classify_columns(spark: SparkSession, base: str) -> DataFrame:
    """Column-name PII hits of every table and lake file."""
    _, cols = _rule_inputs(Tables(spark, base))
    return classify.classify_columns(cols)


def classify_assets(spark: SparkSession, base: str) -> DataFrame:
    """Rule classification of every table and lake file."""
    return _classified(Tables(spark, base, keep=False))


def compliance_tags(spark: SparkSession, base: str) -> DataFrame:
    """Regulatory tag ids of each classified asset."""
    return classify.compliance_tags(_classified(Tables(spark, base, keep=False)))


def indicator_tags(spark: SparkSession, base: str) -> DataFrame:
    """Tags from indicator words in column names."""
    assets, cols = _rule_inputs(Tables(spark, base))
    return classify.indicator_tags(assets, cols)


def normalize_tags(spark: SparkSession, base: str) -> DataFrame:
    """Stored catalog tags mapped to the allowed display tags."""
    return classify.normalize_tags(Tables(spark, base).catalog_assets)


def classify_by_asset_name(spark: SparkSession, base: str) -> DataFrame:
    """Classification of lake objects from their key alone."""
    return classify.classify_by_asset_name(_metadata(Tables(spark, base, keep=False)))


def decode_classifications(spark: SparkSession, base: str) -> DataFrame:
    """Stored classification text decoded into typed rows."""
    t = Tables(spark, base)
    return classify.decode_classifications(t.catalog_assets, t.connections)


def classify_by_values(spark: SparkSession, base: str) -> DataFrame:
    """Classification of lake objects from values in their file heads."""
    t = Tables(spark, base, keep=False)
    return classify.classify_by_values(_objects(t), t.object_heads)


def classify_lake_assets(spark: SparkSession, base: str) -> DataFrame:
    """Rule classification with display tags and the PII note (no write-back)."""
    return classify.classify_lake_assets(_classified(Tables(spark, base)))


def pii_without_tags(spark: SparkSession, base: str) -> DataFrame:
    """Cataloged assets with rule PII but missing the implied display tags."""
    t = Tables(spark, base)
    return classify.pii_without_tags(_classified(t), t.catalog_assets)


def reclassification_review(spark: SparkSession, base: str) -> DataFrame:
    """Cataloged assets whose stored PII rating differs from what their columns show today."""
    t = Tables(spark, base)
    stored = t.catalog_assets.where("pii_classification is not null")
    return review.reclassification_review(classify.decode_classifications(stored, t.connections), _classified(t))


def compliance_report(spark: SparkSession, base: str) -> DataFrame:
    """Per regulation: covered assets, and those without its tag, an owner or a description."""
    t = Tables(spark, base)
    return review.compliance_report(_classified(t), _doc_status(t), t.catalog_assets)


# ---------------------------------------------------------------- catalog


def scan_assets(spark: SparkSession, base: str, type_name: str = "Table", connection: str = "snowflake",
                match: str = "contains") -> DataFrame:
    """ACTIVE assets of a type on connections whose name equals or contains a value."""
    t = Tables(spark, base)
    return catalog.scan_assets(t.catalog_assets, t.connections, type_name, connection, match)


def catalog_objects(spark: SparkSession, base: str) -> DataFrame:
    """Assets to create for discovered objects, their buckets and the lake connection."""
    t = Tables(spark, base)
    return catalog.catalog_objects(_metadata(t), t.catalog_assets)


def recover_columns(spark: SparkSession, base: str) -> DataFrame:
    """Columns recovered from schema summaries in lake-object descriptions."""
    return catalog.recover_columns(Tables(spark, base).catalog_assets)


def resolve_assets(spark: SparkSession, base: str) -> DataFrame:
    """Catalog asset of each discovered key by tiered name search."""
    t = Tables(spark, base)
    return catalog.resolve_assets(_metadata(t), t.catalog_assets)


SEARCH_WORDS = ["customer", "Payment", "patients_1", "straße"]


def search_assets(spark: SparkSession, base: str, needles: list[str] | None = None) -> DataFrame:
    """ACTIVE assets whose name contains a search word, ignoring case."""
    return catalog.search_assets(Tables(spark, base).catalog_assets, SEARCH_WORDS if needles is None else needles)


def glossary_items(spark: SparkSession, base: str) -> DataFrame:
    """The business glossary: active terms and categories."""
    return catalog.glossary_items(Tables(spark, base).catalog_assets)


def asset_details(spark: SparkSession, base: str) -> DataFrame:
    """Full records of the assets users are curating."""
    t = Tables(spark, base)
    return catalog.asset_details(t.curation_edits, t.catalog_assets, t.db_columns)


def _doc_status(t: Tables) -> DataFrame:
    return catalog.documentation_status(t.catalog_assets, t.db_columns, catalog.recover_columns(t.catalog_assets))


def documentation_status(spark: SparkSession, base: str) -> DataFrame:
    """Per table and lake object: effective description and documentation flags."""
    return _doc_status(Tables(spark, base))


def documentation_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Documentation coverage per connection and asset type."""
    return catalog.documentation_coverage(_doc_status(Tables(spark, base)))


def undocumented_columns(spark: SparkSession, base: str) -> DataFrame:
    """Columns of active tables without any description."""
    t = Tables(spark, base)
    return catalog.undocumented_columns(t.catalog_assets, t.db_columns)


# ---------------------------------------------------------------- matching


def _matches(t: Tables) -> DataFrame:
    return t.derived("matches", lambda: matching.match_tables(_metadata(t), classify.db_tables(t.catalog_assets)))


def _mapped(t: Tables) -> DataFrame:
    return t.derived("mapped", lambda: matching.map_columns(_matches(t), _sniffed(t), t.db_columns))


def match_tables(spark: SparkSession, base: str) -> DataFrame:
    """Same-named source and warehouse tables of each discovered object."""
    return _matches(Tables(spark, base, keep=False))


def map_columns(spark: SparkSession, base: str) -> DataFrame:
    """Matched table columns mapped to file columns by case-insensitive name."""
    return _mapped(Tables(spark, base)).drop("column_qn")


def _compare(t: Tables) -> DataFrame:
    return matching.compare_schemas(classify.db_tables(t.catalog_assets), t.db_columns)


def compare_schemas(spark: SparkSession, base: str) -> DataFrame:
    """Source versus warehouse columns of same-named tables."""
    return _compare(Tables(spark, base))


def schema_match_report(spark: SparkSession, base: str) -> DataFrame:
    """Per table name: comparison counts and match percentage."""
    return matching.schema_match_report(_compare(Tables(spark, base)))


def _fuzzy(t: Tables) -> DataFrame:
    return matching.fuzzy_map_columns(_matches(t), _sniffed(t), t.db_columns)


def fuzzy_map_columns(spark: SparkSession, base: str) -> DataFrame:
    """File columns mapped to table columns by exact, then similar, name."""
    return _fuzzy(Tables(spark, base)).select("object_qn", "side", "file_column", "db_column", "match_type")


def mapping_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per object and side: match-type counts and exact-match percentage."""
    t = Tables(spark, base)
    return matching.mapping_summary(_fuzzy(t), _sniffed(t), t.db_columns)


def lineage_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per fully matched object: column counts, mapping paths and match rate."""
    t = Tables(spark, base)
    return matching.lineage_coverage(_matches(t), _sniffed(t), t.db_columns, _mapped(t))


# ---------------------------------------------------------------- lineage


def _table_edges(t: Tables) -> DataFrame:
    return lineage.table_lineage(_matches(t), classify.db_tables(t.catalog_assets))


def _column_edges(t: Tables) -> DataFrame:
    return lineage.column_lineage(_matches(t), classify.db_tables(t.catalog_assets), _mapped(t))


def table_lineage(spark: SparkSession, base: str) -> DataFrame:
    """Three table-level edges per fully matched object."""
    return _table_edges(Tables(spark, base)).drop("sql")


def column_lineage(spark: SparkSession, base: str) -> DataFrame:
    """Source-to-warehouse column edges through shared file columns."""
    return _column_edges(Tables(spark, base)).drop("sql")


def propagate_pii(spark: SparkSession, base: str) -> DataFrame:
    """PII classifications copied one hop along active lineage."""
    t = Tables(spark, base)
    return lineage.propagate_pii(_classified(t), t.catalog_assets, t.lineage_edges)


def transitive_pii_propagation(spark: SparkSession, base: str) -> DataFrame:
    """PII labels carried downstream through lineage to a fixed point."""
    t = Tables(spark, base)
    return lineage.transitive_pii_propagation(_classified(t), t.lineage_edges)


def pii_column_flows(spark: SparkSession, base: str) -> DataFrame:
    """Column flows from PII-named columns and the types their targets lose."""
    return lineage.pii_column_flows(Tables(spark, base).lineage_edges)


def dangling_lineage(spark: SparkSession, base: str) -> DataFrame:
    """Active edges pointing at unknown assets or columns, and orphan column edges."""
    t = Tables(spark, base)
    return lineage.dangling_lineage(t.lineage_edges, t.catalog_assets, t.db_columns)


def lineage_cycles(spark: SparkSession, base: str) -> DataFrame:
    """Assets on lineage cycles grouped by strongly connected component."""
    return lineage.lineage_cycles(Tables(spark, base).lineage_edges)


# ---------------------------------------------------------------- inventory and runs


def _decoded(t: Tables) -> DataFrame:
    return classify.decode_classifications(t.catalog_assets, t.connections)


# ---------------------------------------------------------------- curation


def _latest(t: Tables) -> DataFrame:
    return t.derived("latest", lambda: model.latest_model_answers(t.model_responses))


def _generated_columns(t: Tables) -> DataFrame:
    return model.generate_column_descriptions(_latest(t))


# ---------------------------------------------------------------- model answers


def latest_model_answers(spark: SparkSession, base: str) -> DataFrame:
    """One settled answer or error per asset and request kind."""
    return _latest(Tables(spark, base))


def _model_cls(t: Tables) -> DataFrame:
    return model.classify_from_responses(_latest(t))


def classify_from_responses(spark: SparkSession, base: str) -> DataFrame:
    """Classifications and tags from recorded model PII answers."""
    return _model_cls(Tables(spark, base))


def _descriptions(t: Tables) -> DataFrame:
    return model.generate_asset_descriptions(_metadata(t), listing.column_counts(_sniffed(t)), _latest(t))


def generate_asset_descriptions(spark: SparkSession, base: str) -> DataFrame:
    """Catalog descriptions of discovered objects from recorded answers."""
    return _descriptions(Tables(spark, base))


def generate_column_descriptions(spark: SparkSession, base: str) -> DataFrame:
    """Column descriptions read from recorded answers, errors kept apart."""
    return _generated_columns(Tables(spark, base))


def build_model_requests(spark: SparkSession, base: str, include_samples: bool = True) -> DataFrame:
    """One model request per discovered object and kind."""
    t = Tables(spark, base)
    return model.build_model_requests(_metadata(t), _sniffed(t), include_samples)


def rule_model_disagreements(spark: SparkSession, base: str) -> DataFrame:
    """Where name rules and model answers disagree about an object's PII."""
    t = Tables(spark, base)
    return model.rule_model_disagreements(_metadata(t), _classified(t), _model_cls(t))


# ---------------------------------------------------------------- events


def object_columns_history(spark: SparkSession, base: str) -> DataFrame:
    """Columns added, dropped or retyped between successive fetches of each cataloged object."""
    t = Tables(spark, base)
    return history.object_columns_history(t.head_history, t.catalog_assets)


def pii_exposure_periods(spark: SparkSession, base: str) -> DataFrame:
    """Since when, and until when, each lake file had columns of each PII type."""
    return history.pii_exposure_periods(Tables(spark, base).head_history)


def schema_change_impact(spark: SparkSession, base: str) -> DataFrame:
    """Warehouse columns broken by dropped or retyped file columns, and who reads their table."""
    t = Tables(spark, base)
    changes = history.object_columns_history(t.head_history, t.catalog_assets)
    return history.schema_change_impact(changes, t.head_history, _matches(t), t.db_columns, t.lineage_edges)


def stale_descriptions(spark: SparkSession, base: str) -> DataFrame:
    """Catalog descriptions that no longer match the columns of the object's file."""
    t = Tables(spark, base)
    return history.stale_descriptions(t.catalog_assets, t.object_heads, t.head_history)


def lineage_hub_report(spark: SparkSession, base: str) -> DataFrame:
    """Assets with far more lineage links than others, and the share of PII flows through them."""
    t = Tables(spark, base)
    return lineage.lineage_hub_report(_classified(t), t.lineage_edges)


# ---------------------------------------------------------------- value scans


def _shared(t: Tables) -> dict[str, DataFrame]:
    return {n: getattr(t, n) for n in SHARED_TABLES}


def _text_tables(t: Tables) -> dict[str, DataFrame]:
    return {n: getattr(t, n) for n in values.TEXT_COLUMNS}


def scan_values_for_pii(spark: SparkSession, base: str) -> DataFrame:
    """Per text column and pattern: share of values that look like personal data."""
    return values.scan_values_for_pii(_text_tables(Tables(spark, base)))


def approx_value_pii_share(spark: SparkSession, base: str) -> DataFrame:
    """Sampled estimate of the PII share of text columns."""
    return values.approx_value_pii_share(_text_tables(Tables(spark, base)))


def profile_columns(spark: SparkSession, base: str) -> DataFrame:
    """Profile of every column of the shared tables."""
    return values.profile_columns(_shared(Tables(spark, base)))


def approx_column_distinct(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct counts of every scalar column of the shared tables."""
    return values.approx_column_distinct(_shared(Tables(spark, base)))


def learn_pii_column_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Predicted PII type of every database column, learned from model-labelled columns."""
    from lakeward.operators import learn
    t = Tables(spark, base)
    return learn.learn_pii_column_classifier(_latest(t), t.db_columns)


def classify_shared_tables(spark: SparkSession, base: str) -> DataFrame:
    """Which shared business tables hold personal data: column names → name rules → rating → tags, one row per table.

    The names come from the tables' schemas, so no rows are read.
    """
    names = [(table, name, i) for table, df in _shared(Tables(spark, base)).items() for i, name in enumerate(df.columns, 1)]
    cols = spark.createDataFrame(names, "asset_qn string, column_name string, ordinal int")
    assets = cols.select("asset_qn").distinct()
    cls = classify.classify_assets(assets, classify.classify_columns(cols))
    tags = classify.with_compliance_ids(cls)
    return tags.select(F.col("asset_qn").alias("table_name"), "has_pii", "pii_types", "sensitive_columns",
                       "sensitivity_level", "confidentiality", "integrity", "availability", "confidence",
                       F.col("tag_ids").alias("tags"))
