"""Jobs that write their results: catalog merges, lineage refresh, curation and the governance run.

Each job computes new snapshots as DataFrames and writes them under a run
folder (by default a fresh folder below the session's shared checkpoint
root); Parquet has no MERGE, so a merge is a new snapshot. The returned
DataFrame is read back from what was written.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions import rules
from lakeward.operators import (catalog, classify, curate, events, inventory, lineage, listing, matching,
                                model, requests, runs, subjects)
from lakeward.plans import queries as Q
from lakeward.session import checkpoint_root, materialize, run_folder
from lakeward.sources.tables import Tables

NOTE_MARK = "\n\nPII Classification:\n"


def _save(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _out(spark: SparkSession, job: str, out: str | None) -> str:
    return out or run_folder(spark, job)


def _strip_note(c):
    """User description without the PII notes of earlier runs; text before and after a note stays."""
    return F.regexp_replace(c, f"(?s){NOTE_MARK}.*?- Availability: [^\n]*\n?", "")


def _save_edges(t: Tables, rows: DataFrame, out: str, bucket: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the refreshed lineage, the removed edges and their number; returns (removed, refreshed)."""
    removed, refreshed = lineage.refresh_lineage(t.lineage_edges, rows, bucket=bucket)
    removed = _save(removed, f"{out}/removed_edges")
    _save(removed.agg(F.count(F.lit(1)).alias("removed")), f"{out}/removed_edge_count")
    return removed, _save(refreshed, f"{out}/lineage_edges")


# ---------------------------------------------------------------- catalog


def catalog_lake_objects_frames(t: Tables, bucket: str | None = None):
    """(result rows, catalog snapshot, object columns, sniffed schemas, objects) of the catalog step."""
    checkpoint_root(t.spark)
    objs = listing.discover_objects(t.lake_objects)
    if bucket is not None:
        objs = objs.where(F.col("bucket") == bucket)
    objs = materialize(objs)
    meta = listing.object_metadata(objs)
    sniffed = materialize(listing.sniff_csv_schemas(objs, t.object_heads))
    desc = listing.describe_schemas(meta, sniffed)
    counts = listing.column_counts(sniffed)
    cat = t.catalog_assets
    existing = (catalog.active(cat).where(F.col("type_name") == "S3Object")
                .groupBy("qualified_name").agg(F.min_by("description", "guid").alias("existing_description"),
                                               F.lit(True).alias("exists")))
    rows = (meta.join(existing, "qualified_name", "left").join(desc, "qualified_name", "left")
            .join(counts, "qualified_name", "left")
            .select("qualified_name", "bucket", "key", "table_name",
                    F.when(F.col("exists"), "existing").otherwise("created").alias("status"),
                    F.coalesce("column_count", F.lit(0)).cast("int").alias("column_count"),
                    F.when(F.col("exists"), F.col("existing_description")).otherwise(F.col("long_text"))
                    .alias("description")))
    created = catalog.catalog_objects(meta, cat).join(
        desc.select("qualified_name", F.col("long_text").alias("description")), "qualified_name", "left")
    new_rows = catalog.new_asset_rows(created, cat, dt.datetime.now(dt.timezone.utc))
    snapshot = cat.unionByName(new_rows)
    columns = sniffed.where(F.col("ordinal") > 0).select(
        F.col("qualified_name").alias("asset_qn"), "ordinal", "name", F.col("type").alias("data_type"),
        F.col("samples").alias("sample_values"))
    return rows, snapshot, columns, sniffed, objs


def catalog_lake_objects(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Catalog discovered CSV objects: write the new catalog snapshot and object columns."""
    t = Tables(spark, base)
    out = _out(spark, "catalog_lake_objects", out)
    rows, snapshot, columns, sniffed, _ = catalog_lake_objects_frames(t)
    _save(snapshot, f"{out}/catalog_assets")
    _save(columns, f"{out}/object_columns")
    _save(unreadable(sniffed), f"{out}/unreadable_objects")
    return _save(rows, f"{out}/result")


def unreadable(sniffed: DataFrame) -> DataFrame:
    """Objects whose head could not be read, with the reason."""
    return sniffed.where(F.col("error").isNotNull()).select("qualified_name", "error")


# ---------------------------------------------------------------- lineage


def lineage_frames(t: Tables, objs: DataFrame, sniffed: DataFrame):
    """(built edges, table edges, matches, catalog rows of the edges)."""
    checkpoint_root(t.spark)
    tables = classify.db_tables(t.catalog_assets)
    meta = listing.object_metadata(objs)
    matches = materialize(matching.match_tables(meta, tables))
    mapped = materialize(matching.map_columns(matches, sniffed, t.db_columns))
    tedges = lineage.table_lineage(matches, tables)
    cedges = lineage.column_lineage(matches, tables, mapped)
    built = lineage.new_edges(tedges, cedges)
    rows = lineage.edges_as_catalog_rows(built, tedges, dt.datetime.now(dt.timezone.utc))
    return built, tedges, matches, rows


def build_lineage(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Build table and column lineage and replace the lake connection's edges."""
    t = Tables(spark, base)
    out = _out(spark, "build_lineage", out)
    objs = materialize(listing.discover_objects(t.lake_objects))
    sniffed = materialize(listing.sniff_csv_schemas(objs, t.object_heads))
    built, _, matches, rows = lineage_frames(t, objs, sniffed)
    _save_edges(t, rows, out)
    _save(matches.where(~F.col("matched")), f"{out}/unmatched_objects")
    return _save(built.select("kind", "name", "src_qn", "dst_qn", "via_qn", "parent_name"), f"{out}/result")


def lineage_sql(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The SQL text that explains each new edge, as stored on the written edge."""
    t = Tables(spark, base)
    out = _out(spark, "lineage_sql", out)
    objs = materialize(listing.discover_objects(t.lake_objects))
    sniffed = materialize(listing.sniff_csv_schemas(objs, t.object_heads))
    built, _, _, rows = lineage_frames(t, objs, sniffed)
    _save_edges(t, rows, out)
    return _save(built.select("kind", "via_qn", "src_qn", "dst_qn", "sql"), f"{out}/result")


def refresh_lineage(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Replace every active lake-connection edge with the built edges; return the removed ones."""
    t = Tables(spark, base)
    out = _out(spark, "refresh_lineage", out)
    objs = materialize(listing.discover_objects(t.lake_objects))
    sniffed = materialize(listing.sniff_csv_schemas(objs, t.object_heads))
    _, _, _, rows = lineage_frames(t, objs, sniffed)
    return _save_edges(t, rows, out)[0]


# ---------------------------------------------------------------- classification write-back


def _stored_classification(cls: DataFrame) -> DataFrame:
    """Rule classifications in the catalog's stored text form, keyed by qualified_name."""
    return cls.select(
        F.col("asset_qn").alias("qualified_name"),
        F.struct(F.when(F.col("has_pii"), "Yes").otherwise("No").alias("has_pii"),
                 F.array_join("pii_types", ",").alias("pii_types"),
                 F.col("sensitivity_level").alias("sensitivity_level"),
                 F.array_join("sensitive_columns", ",").alias("sensitive_columns")).alias("new_pc"),
        F.struct(F.col("confidentiality"), F.col("integrity"), F.col("availability")).alias("new_cia"),
        F.col("tags").alias("new_tags"), F.col("note").alias("new_note"))


def write_back_classifications(catalog_snapshot: DataFrame, lake_cls: DataFrame) -> DataFrame:
    """Catalog snapshot with ratings, tags and the PII note set on classified ACTIVE assets."""
    s = _stored_classification(lake_cls)
    j = catalog_snapshot.join(s, "qualified_name", "left")
    hit = F.col("new_pc").isNotNull() & (F.col("status") == "ACTIVE")
    cols = []
    for c in catalog_snapshot.columns:
        if c == "pii_classification":
            cols.append(F.when(hit, F.col("new_pc")).otherwise(F.col(c)).alias(c))
        elif c == "cia_rating":
            cols.append(F.when(hit, F.col("new_cia")).otherwise(F.col(c)).alias(c))
        elif c == "tags":
            cols.append(F.when(hit, F.array_sort(F.array_distinct(F.concat(
                F.coalesce(F.col(c), F.array().cast("array<string>")), "new_tags")))).otherwise(F.col(c)).alias(c))
        elif c == "user_description":
            cols.append(F.when(hit, F.concat(F.coalesce(_strip_note(F.col(c)), F.lit("")), F.col("new_note")))
                        .otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def classify_lake_assets(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Rule classification and tags of objects and tables, written back to the catalog."""
    t = Tables(spark, base)
    out = _out(spark, "classify_lake_assets", out)
    cls = _save(classify.classify_lake_assets(Q._classified(t)), f"{out}/classifications")
    _save(cls.select("asset_qn", F.explode("tags").alias("tag")), f"{out}/asset_tags")
    _save(write_back_classifications(t.catalog_assets, cls), f"{out}/catalog_assets")
    return cls


def propagate_pii(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One-hop PII propagation with the merged classifications written for propagated assets."""
    t = Tables(spark, base)
    out = _out(spark, "propagate_pii", out)
    cls = Q._classified(t)
    res = _save(lineage.propagate_pii(cls, t.catalog_assets, t.lineage_edges), f"{out}/result")
    merged = classify.classify_lake_assets(classify.with_propagated(cls, res))
    changed = merged.join(res.where(F.col("status") == "propagated"), "asset_qn", "left_semi")
    _save(write_back_classifications(t.catalog_assets, changed), f"{out}/catalog_assets")
    seeds = cls.agg(F.count_if("has_pii").alias("seeds_processed"))
    outcome = res.agg(F.count_if(F.col("status") == "propagated").alias("propagated"),
                      F.count_if(F.col("status") == "failed").alias("failed"))
    counts = {**seeds.collect()[0].asDict(), **outcome.collect()[0].asDict()}
    _save(spark.createDataFrame([tuple(counts.values())], ", ".join(f"{k} bigint" for k in counts)),
          f"{out}/counts")
    return res


def pii_inventory_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """PII inventory from stored classifications, written as JSON and four CSV sets."""
    t = Tables(spark, base)
    out = _out(spark, "pii_inventory_report", out)
    d = materialize(Q._decoded(t))
    sens = _save(inventory.sensitive_assets(d), f"{out}/sensitive_assets_table")
    inventory.write_inventory(spark, out, inventory.inventory_summary(d), inventory.inventory_by_source(d),
                              inventory.inventory_by_pii_type(d), sens, dt.datetime.now(dt.timezone.utc))
    return sens


# ---------------------------------------------------------------- curation


def _column_table(db_columns: DataFrame, updates: DataFrame) -> DataFrame:
    """Distinct column table with user descriptions replaced where an update exists."""
    u = updates.select("column_qn", F.col("user_description").alias("__new"))
    j = classify.distinct_columns(db_columns).join(u, "column_qn", "left")
    return j.select(*[F.coalesce("__new", "user_description").alias(c) if c == "user_description" else F.col(c)
                      for c in db_columns.columns])


def apply_column_descriptions(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Column description edits applied and the column table written."""
    t = Tables(spark, base)
    out = _out(spark, "apply_column_descriptions", out)
    res = _save(curate.apply_column_descriptions(t.curation_edits, t.db_columns), f"{out}/result")
    _save(_column_table(t.db_columns, res), f"{out}/db_columns")
    return res


def fix_table_descriptions(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Dictionary (or generated) column descriptions for warehouse tables, written to the column table."""
    t = Tables(spark, base)
    out = _out(spark, "fix_table_descriptions", out)
    res = _save(curate.fix_table_descriptions(Q._wh_tables(t), t.db_columns, t.column_dictionary,
                                              Q._generated_columns(t)), f"{out}/result")
    _save(_column_table(t.db_columns, res), f"{out}/db_columns")
    return res


def curate_column_descriptions(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Generated descriptions for undocumented warehouse columns, written to the column table."""
    t = Tables(spark, base)
    out = _out(spark, "curate_column_descriptions", out)
    wh = Q._wh_tables(t)
    with_answer = wh.join(Q._latest(t).where(F.col("request_kind") == "column_descriptions")
                          .select(F.col("asset_qn").alias("table_qn")), "table_qn", "left_semi")
    res = _save(curate.curate_column_descriptions(
        with_answer, catalog.undocumented_columns(t.catalog_assets, t.db_columns), Q._generated_columns(t)),
        f"{out}/result")
    _save(_column_table(t.db_columns, res), f"{out}/db_columns")
    return res


def _patched_catalog(cat: DataFrame, patch: DataFrame) -> DataFrame:
    p = patch.select("guid", *[F.col(c).alias("__" + c) for c in patch.columns if c not in ("guid", "qualified_name")])
    j = cat.join(p, "guid", "left")
    has = F.col("__marker").isNotNull()
    return j.select(*[F.when(has, F.col("__" + c)).otherwise(F.col(c)).alias(c)
                      if "__" + c in p.columns else F.col(c) for c in cat.columns])


def patch_assets(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Asset description and readme edits applied; the patched catalog snapshot written."""
    t = Tables(spark, base)
    out = _out(spark, "patch_assets", out)
    res = _save(curate.patch_assets(t.curation_edits, t.catalog_assets), f"{out}/result")
    _save(_patched_catalog(t.catalog_assets, res.withColumn("marker", F.lit(True))), f"{out}/catalog_assets")
    return res


def glossary_readmes(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Glossary readmes from answers (or placeholders), saved on the items via the readme rule."""
    t = Tables(spark, base)
    out = _out(spark, "glossary_readmes", out)
    res = _save(curate.glossary_readmes(catalog.glossary_items(t.catalog_assets), Q._latest(t)), f"{out}/result")
    new = res.select("qualified_name", F.col("readme").alias("new_readme")).where(
        catalog.non_empty(F.col("new_readme")))
    patch = (catalog.active(t.catalog_assets).select("guid", "qualified_name").join(new, "qualified_name")
             .select("guid", F.col("new_readme").alias("readme"), F.lit(True).alias("marker")))
    _save(_patched_catalog(t.catalog_assets, patch), f"{out}/catalog_assets")
    return res


def apply_insights(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Descriptions, notes and tags merged onto lake-object assets; updated assets and tags written."""
    t = Tables(spark, base)
    out = _out(spark, "apply_insights", out)
    res = _save(curate.apply_insights(t.catalog_assets, Q._metadata(t), Q._descriptions(t), Q._classified(t)),
                f"{out}/result")
    _save(_patched_catalog(t.catalog_assets, res.withColumn("marker", F.lit(True))), f"{out}/catalog_assets")
    _save(res.select("guid", F.explode("tags").alias("tag")), f"{out}/asset_tags")
    return res


def latest_model_answers(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Settled answers, persisted per (asset, kind) so a retried task reuses them."""
    t = Tables(spark, base, keep=False)
    out = _out(spark, "latest_model_answers", out)
    return _save(Q._latest(t), f"{out}/answers")


def write_back_model_results(catalog_snapshot: DataFrame, results: DataFrame, model_cls: DataFrame,
                             rule_cls: DataFrame) -> DataFrame:
    """Catalog snapshot with the descriptions, notes and tags of the model path set on ACTIVE assets."""
    ratings = F.struct("confidentiality", "integrity", "availability", "sensitive_columns")
    rating = F.when(F.col("status") == "rules", F.col("by_rules")).otherwise(F.col("by_model"))
    full = (results.join(model_cls.select("asset_qn", ratings.alias("by_model")), "asset_qn", "left")
            .join(rule_cls.select("asset_qn", ratings.alias("by_rules")), "asset_qn", "left").withColumn("rating", rating))
    note = classify.pii_note(F.col("has_pii"), F.col("pii_types"), F.col("sensitivity_level"),
                             F.col("rating.sensitive_columns"), F.col("rating.confidentiality"),
                             F.col("rating.integrity"), F.col("rating.availability"))
    found = full.select(F.col("asset_qn").alias("qualified_name"), F.col("description").alias("new_desc"),
                        note.alias("note"), F.col("tags").alias("new_tags"))
    hit = F.col("note").isNotNull() & (F.col("status") == "ACTIVE")
    new = {
        "description": F.coalesce("new_desc", "description"),
        "user_description": F.concat(F.coalesce(F.col("new_desc"), _strip_note(F.col("user_description")), F.lit("")),
                                     F.col("note")),
        "tags": F.array_sort(F.array_distinct(F.concat(rules.normalize_tag_array(F.col("tags")), F.col("new_tags")))),
    }
    return catalog_snapshot.join(found, "qualified_name", "left").select(
        *[F.when(hit, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in catalog_snapshot.columns])


def enrich_assets_with_model(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Model path for discovered objects from recorded answers, written back to the catalog."""
    t = Tables(spark, base)
    out = _out(spark, "enrich_assets_with_model", out)
    res = model.enrich_assets_with_model(Q._metadata(t), t.model_responses, Q._descriptions(t), Q._model_cls(t),
                                         Q._classified(t))
    res = _save(res, f"{out}/result")
    _save(write_back_model_results(t.catalog_assets, res, Q._model_cls(t), Q._classified(t)), f"{out}/catalog_assets")
    return res


def run_model_requests(spark: SparkSession, base: str, call: Callable[[dict], str], store: str | None = None) -> DataFrame:
    """Answers to all model requests: recorded ones, and those that ``call`` gives for the rest.

    Pass the same ``store`` again to go on from its answers; only failed requests are then sent again.
    """
    t = Tables(spark, base)
    store = store or run_folder(spark, "model_answers")
    open_requests = materialize(model.build_model_requests(Q._metadata(t), Q._sniffed(t)))
    return requests.answer_requests(open_requests, Q._latest(t), call, store)


def data_subject_index(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Where each e-mail address occurs, written as an index to look people up in."""
    t = Tables(spark, base)
    out = _out(spark, "data_subject_index", out)
    places = subjects.subject_places(t.object_heads, t.documents, t.pages, t.conversations)
    return subjects.write_index(places, f"{out}/index").select("address", "place_kind", "place_id")


def object_state_from_events(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Listing snapshot with the change log applied, written as the object table."""
    t = Tables(spark, base)
    out = _out(spark, "object_state_from_events", out)
    return _save(events.object_state_from_events(t.lake_objects, t.object_events), f"{out}/objects")


# ---------------------------------------------------------------- governance run


COUNT_COLUMNS = ["objects_discovered", "assets_created", "tables_matched", "edges_written",
                 "column_edges_written", "assets_classified", "assets_with_pii", "assets_tagged",
                 "propagated_to", "propagation_failed", "descriptions_generated"]


def govern_lake(spark: SparkSession, base: str, out: str | None = None, bucket: str | None = None,
                enable_ai: bool = False) -> DataFrame:
    """The whole governance batch over one table folder; returns the run's counts.

    Catalog → lineage → rule classification and tags → model answers, if ``enable_ai``
    → one-hop propagation → inventory. With a ``bucket``, only its
    objects are cataloged and only their lineage is replaced. Every phase writes its outputs under ``out`` and appends a
    run-log row.
    """
    t = Tables(spark, base)
    out = _out(spark, "govern_lake", out)
    run_id = uuid.uuid4().hex
    phases = []

    def phase(name, fn):
        start = dt.datetime.now(dt.timezone.utc)
        try:
            result = fn()
            phases.append((name, start, dt.datetime.now(dt.timezone.utc), True, None, result[1]))
            return result[0]
        except Exception as exc:
            phases.append((name, start, dt.datetime.now(dt.timezone.utc), False, str(exc), 0))
            runs.run_log_rows(spark, run_id, phases, bucket).write.mode("append").parquet(f"{out}/run_log")
            raise

    def do_catalog():
        rows, snapshot, columns, sniffed, objs = catalog_lake_objects_frames(t, bucket)
        rows = _save(rows, f"{out}/catalog_result")
        snap = _save(snapshot, f"{out}/catalog_assets_catalogued")
        _save(columns, f"{out}/object_columns")
        _save(unreadable(sniffed), f"{out}/unreadable_objects")
        return (rows, snap, sniffed, objs), rows.count()
    rows, snap, sniffed, objs = phase("catalog", do_catalog)

    def do_lineage():
        built, _, matches, edge_rows = lineage_frames(t, objs, sniffed)
        _, refreshed = _save_edges(t, edge_rows, out, bucket)
        built = _save(built, f"{out}/lineage_result")
        return (built, refreshed, matches), built.count()
    built, refreshed, matches = phase("lineage", do_lineage)

    def do_classify():
        tables = classify.db_tables(t.catalog_assets)
        meta = listing.object_metadata(objs)
        cols = classify.asset_columns(tables, t.db_columns, sniffed)
        cls = classify.classify_assets(classify.rule_assets(tables, meta), classify.classify_columns(cols))
        lake = _save(classify.classify_lake_assets(cls), f"{out}/classifications")
        _save(lake.select("asset_qn", F.explode("tags").alias("tag")), f"{out}/asset_tags")
        return (lake,), lake.count()
    (lake,) = phase("classify", do_classify)

    described, enriched, own = 0, None, lake
    if enable_ai:
        def do_enrich():
            meta = listing.object_metadata(objs)
            latest = materialize(model.latest_model_answers(t.model_responses))
            desc = model.generate_asset_descriptions(meta, listing.column_counts(sniffed), latest)
            by_model = materialize(model.classify_from_responses(latest))
            res = _save(model.enrich_assets_with_model(meta, t.model_responses, desc, by_model, lake), f"{out}/enrichment")
            ratings = _save(model.own_ratings(lake, by_model, meta), f"{out}/own_ratings")
            n = res.where(F.col("description").isNotNull()).count()
            return (n, (res, by_model), ratings), n
        described, enriched, own = phase("enrich", do_enrich)

    def do_propagate():
        res = _save(lineage.propagate_pii(own, snap, refreshed), f"{out}/propagation")
        return (res,), res.count()
    (prop,) = phase("propagate", do_propagate)

    def do_inventory():
        merged = classify.with_propagated(own, prop)
        final = write_back_classifications(snap, classify.classify_lake_assets(merged))
        if enriched:
            final = write_back_model_results(final, *enriched, lake)
            _save(governed_assets(merged, own, lake, enriched[0], rows), f"{out}/assets")
        final = _save(final, f"{out}/catalog_assets")
        d = classify.decode_classifications(final, t.connections)
        sens = inventory.sensitive_assets(d)
        inventory.write_inventory(spark, f"{out}/inventory", inventory.inventory_summary(d),
                                  inventory.inventory_by_source(d), inventory.inventory_by_pii_type(d), sens,
                                  dt.datetime.now(dt.timezone.utc))
        return (None,), 0
    phase("inventory", do_inventory)

    runs.run_log_rows(spark, run_id, phases, bucket).write.mode("append").parquet(f"{out}/run_log")
    # Each aggregate is one row of scalars; they are gathered into the one-row result.
    values = {}
    for frame, aggs in (
            (rows, [F.count(F.lit(1)).alias("objects_discovered"),
                    F.count_if(F.col("status") == "created").alias("assets_created")]),
            (matches, [F.count_if("matched").alias("tables_matched")]),
            (built, [F.count_if(F.col("kind") == "Process").alias("edges_written"),
                     F.count_if(F.col("kind") == "ColumnProcess").alias("column_edges_written")]),
            (lake, [F.count(F.lit(1)).alias("assets_classified"), F.count_if("has_pii").alias("assets_with_pii"),
                    F.count_if(F.size("tags") > 0).alias("assets_tagged")]),
            (prop, [F.count_if(F.col("status") == "propagated").alias("propagated_to"),
                    F.count_if(F.col("status") == "failed").alias("propagation_failed")])):
        values.update(frame.agg(*aggs).collect()[0].asDict())
    values["descriptions_generated"] = described
    counts = spark.createDataFrame([tuple(int(values[c] or 0) for c in COUNT_COLUMNS)],
                                   ", ".join(f"{c} bigint" for c in COUNT_COLUMNS))
    return _save(counts.select(*[F.col(c).cast("bigint") for c in COUNT_COLUMNS]), f"{out}/result")


def governed_assets(merged: DataFrame, own: DataFrame, rule_cls: DataFrame, enriched: DataFrame, cataloged: DataFrame) -> DataFrame:
    """Description, merged ratings and tags of each asset after a run with the model on."""
    model_text = enriched.select("asset_qn", F.col("description").alias("by_model"), F.col("tags").alias("model_tags"))
    text = cataloged.select(F.col("qualified_name").alias("asset_qn"), "description")
    ratings = ["has_pii", "pii_types", "sensitivity_level", "confidentiality", "integrity", "availability"]
    return (merged.select("asset_qn", *ratings).join(own.select("asset_qn", "source"), "asset_qn", "left")
            .join(model_text, "asset_qn", "left").join(text, "asset_qn", "left")
            .join(rule_cls.select("asset_qn", "tags"), "asset_qn", "left")
            .select("asset_qn", F.coalesce("source", F.lit("propagated")).alias("status"),
                    F.coalesce("by_model", "description").alias("description"), "has_pii",
                    F.array_sort(F.array_compact("pii_types")).alias("pii_types"), *ratings[2:],
                    F.coalesce("model_tags", "tags", classify.empty_strings()).alias("tags")))


def govern_lake_with_model(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The governance batch with recorded model answers; returns what the catalog then says of each asset."""
    out = _out(spark, "govern_lake", out)
    govern_lake(spark, base, out=out, enable_ai=True)
    return spark.read.parquet(f"{out}/assets")


# ---------------------------------------------------------------- scheduled runs


def last_mark(spark: SparkSession, state: str) -> dt.datetime | None:
    """The start of the last successful run over a state folder, if there was one."""
    try:
        return spark.read.schema("run_start timestamp").parquet(f"{state}/marks").agg(F.max("run_start")).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def scheduled_catalog_run(t: Tables, start: str, state: str, since_days: int = 30) -> DataFrame:
    """Catalog what changed since the stored mark, and store ``start`` as the new mark once all is written.

    ``state`` is a folder that the runs of one schedule share. Each run writes below a folder of its
    own, and its mark names that folder's catalog, so a run that fails leaves mark and catalog as they were.
    """
    spark, run = t.spark, f"{state}/runs/{uuid.uuid4().hex}"
    began, mark = F.lit(start).cast("timestamp"), last_mark(spark, state)
    cat = t.catalog_assets
    if mark is not None:
        last = spark.read.parquet(f"{state}/marks").agg(F.max_by("catalog", "run_start")).first()[0]
        cat = spark.read.schema(cat.schema).parquet(last)
    since = F.lit(mark).cast("timestamp") if mark is not None else began - F.make_dt_interval(F.lit(since_days))
    objs = listing.discover_objects(t.lake_objects.where(F.col("listed_at") <= began))
    objs = materialize(objs.where(F.col("last_modified") > since))
    meta = listing.object_metadata(objs)
    sniffed = _save(listing.sniff_csv_schemas(objs, t.object_heads), f"{run}/object_columns")
    tables = classify.db_tables(cat).limit(0)
    found = classify.classify_columns(classify.asset_columns(tables, t.db_columns, sniffed))
    rated = classify.classify_lake_assets(classify.classify_assets(classify.rule_assets(tables, meta), found))
    rated = _save(rated, f"{run}/classifications")
    created = catalog.catalog_objects(meta, cat).join(
        listing.describe_schemas(meta, sniffed).select("qualified_name", F.col("long_text").alias("description")), "qualified_name", "left")
    snapshot = cat.unionByName(catalog.new_asset_rows(created, cat, dt.datetime.now(dt.timezone.utc)))
    _save(write_back_classifications(snapshot, rated), f"{run}/catalog_assets")
    known = (catalog.active(cat).where("type_name = 'S3Object'").select("qualified_name").distinct().withColumn("known", F.lit(True)))
    taken = _save(meta.join(known, "qualified_name", "left").select(
        began.alias("run_start"), "qualified_name", since.alias("mark"), "size", "last_modified",
        F.when(F.col("known"), "updated").otherwise("created").alias("action")), f"{run}/result")
    spark.range(1).select(began.alias("run_start"), F.lit(f"{run}/catalog_assets").alias("catalog")).write.mode("append").parquet(f"{state}/marks")
    return taken


def scheduled_catalog_runs(spark: SparkSession, base: str, state: str | None = None,
                           starts: tuple[str, ...] = ("2025-01-01T00:00:00Z", "2025-01-02T00:00:00Z")) -> DataFrame:
    """The runs of a schedule, one after the other: what each took, and whether it created or updated it."""
    t = Tables(spark, base)
    state = state or run_folder(spark, "scheduled_catalog_runs")
    runs_taken = [scheduled_catalog_run(t, start, state) for start in starts]
    taken = runs_taken[0]
    for more in runs_taken[1:]:
        taken = taken.unionByName(more)
    return taken


def triggered_lake_run(spark: SparkSession, base: str, bucket_name: str = "landing-zone-main",
                       dry_run: bool = False, enable_ai: bool = False, out: str | None = None) -> DataFrame:
    """On-demand run for one bucket, with a dry-run switch; returns one status row."""
    schema = ("status string, bucket string, objects_discovered bigint, assets_created bigint, "
              "edges_written bigint, assets_with_pii bigint")
    if dry_run:
        return spark.createDataFrame([("dry_run", bucket_name, None, None, None, None)], schema)
    counts = govern_lake(spark, base, out=out, bucket=bucket_name, enable_ai=enable_ai)
    return counts.select(F.lit("success").alias("status"), F.lit(bucket_name).alias("bucket"),
                         "objects_discovered", "assets_created", "edges_written",
                         # Without objects there was nothing to rate for this bucket.
                         F.when(F.col("objects_discovered") > 0, F.col("assets_with_pii")).otherwise(0).alias("assets_with_pii"))
