"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

from lakeward.operators import classify, listing, matching
from lakeward.sources.tables import Tables
from tests.helpers import rows_of


def _classified(t_objects, t_heads, catalog, columns):
    objs = listing.discover_objects(t_objects)
    sniffed = listing.sniff_csv_schemas(objs, t_heads)
    tables = classify.db_tables(catalog)
    cols = classify.asset_columns(tables, columns, sniffed)
    assets = classify.rule_assets(tables, listing.object_metadata(objs))
    cls = classify.classify_assets(assets, classify.classify_columns(cols))
    fuzzy = matching.fuzzy_map_columns(matching.match_tables(listing.object_metadata(objs), tables), sniffed, columns)
    return cls, fuzzy


def test_repartitioned_inputs_give_equal_results(spark, data_dir):
    folder = data_dir / "odd" if (data_dir / "odd").exists() else data_dir / "sf0.01"
    t = Tables(spark, str(folder))
    a_cls, a_fuzzy = _classified(t.lake_objects, t.object_heads, t.catalog_assets, t.db_columns)
    b_cls, b_fuzzy = _classified(t.lake_objects.repartition(13), t.object_heads.repartition(7),
                                 t.catalog_assets.repartition(5), t.db_columns.repartition(11))
    assert rows_of(a_cls.collect()) == rows_of(b_cls.collect())
    assert rows_of(a_fuzzy.collect()) == rows_of(b_fuzzy.collect())
