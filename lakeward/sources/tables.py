"""Declared schemas of the governance tables and a reader for a table folder.

Governance tables are read with a declared schema, so a changed file layout
fails loudly instead of silently shifting columns, and Parquet scans prune to
the selected columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "connections": "connection_qn string, connector string, name string, status string, "
                   "created_at timestamp",
    "lake_objects": "bucket string, key string, size bigint, last_modified timestamp, etag string, "
                    "storage_class string, content_type string, listed_at timestamp",
    "object_heads": "bucket string, key string, fetched_at timestamp, head string, error string",
    "head_history": "bucket string, key string, fetched_at timestamp, head string, error string",
    "catalog_assets": (
        "guid string, qualified_name string, type_name string, name string, connection_qn string, "
        "parent_qn string, status string, description string, user_description string, "
        "readme string, owner_users array<string>, owner_groups array<string>, "
        "certificate_status string, announcement_title string, announcement_message string, "
        "tags array<string>, "
        "pii_classification struct<has_pii: string, pii_types: string, sensitivity_level: string, "
        "sensitive_columns: string>, "
        "cia_rating struct<confidentiality: string, integrity: string, availability: string>, "
        "created_by string, updated_by string, create_time timestamp, update_time timestamp"),
    "db_columns": "column_qn string, table_qn string, name string, ordinal int, data_type string, "
                  "is_nullable boolean, description string, user_description string",
    "lineage_edges": "edge_guid string, type_name string, name string, connection_qn string, "
                     "inputs array<string>, outputs array<string>, parent_guid string, "
                     "status string, description string, sql string, created_by string, "
                     "create_time timestamp",
    "model_responses": "response_id bigint, request_kind string, asset_qn string, "
                       "requested_at timestamp, responded_at timestamp, attempt int, "
                       "response_text string, error string",
    "curation_edits": "edit_id bigint, asset_qn string, column_name string, field string, "
                      "new_value string, editor string, edited_at timestamp, received_at timestamp",
    "column_dictionary": "table_name string, column_name string, description string, "
                         "curated_by string, updated_at timestamp",
    "object_events": "event_id bigint, bucket string, key string, event_name string, "
                     "event_time timestamp, arrival_time timestamp, size bigint, etag string, "
                     "sequencer string",
    "run_log": "run_id string, operation string, start_time timestamp, end_time timestamp, "
               "duration double, success boolean, error_message string, "
               "metadata map<string, string>",
}

# The shared business tables that column profiling and value scans cover.
SHARED_TABLES = ["region", "nation", "customer", "supplier", "part", "orders", "lineitem",
                 "events", "documents", "embeddings", "pages", "benchmark", "labels",
                 "conversations"]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a folder; governance tables use their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, base).lake_objects``.

    With ``keep=False``, for queries that use each derived frame once, nothing is written in between.
    """

    def __init__(self, spark: SparkSession, base: str, keep: bool = True):
        self.spark = spark
        self.base = base
        self.keep = keep
        self._derived: dict = {}

    def derived(self, key: str, build) -> DataFrame:
        """A derived frame computed once per accessor and written to the shared checkpoint folder.

        Frames that many downstream operators share (sniffed schemas, table
        matches, classifications) are written once to the shared checkpoint
        folder, so their plan is not repeated in every branch of a query and
        a lost executor does not force recomputing them from the raw tables.
        """
        if not self.keep:
            return build()
        if key not in self._derived:
            from lakeward.session import materialize
            self._derived[key] = materialize(build())
        return self._derived[key]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)
