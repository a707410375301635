"""Reports that compare what the catalog says with what the rules find today."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions import rules


def reclassification_review(decoded: DataFrame, classified: DataFrame) -> DataFrame:
    """Assets whose stored rating differs from the current one, with the first difference that counts.

    ``decoded`` has the stored ratings. Types are compared lower-cased; unknown levels rank lowest.
    """
    def lowered(c):
        return F.array_sort(F.array_distinct(F.transform(c, F.lower)))
    stored = decoded.dropDuplicates(["guid"]).select(
        "guid", "qualified_name", F.col("has_pii").alias("had"), F.col("sensitivity_level").alias("stored_level"),
        lowered(F.col("pii_types")).alias("old"))
    now = classified.select(F.col("asset_qn").alias("qualified_name"), "has_pii", F.col("sensitivity_level").alias("current_level"),
                            lowered(F.col("pii_types")).alias("new"))
    before, after = (F.coalesce(rules.rank_of(F.col(c), rules.LEVELS), F.lit(1)) for c in ("stored_level", "current_level"))
    change = (F.when(F.col("has_pii") & ~F.col("had"), "new_pii").when(F.col("had") & ~F.col("has_pii"), "cleared")
              .when(after > before, "raised").when(after < before, "lowered").when(F.col("old") != F.col("new"), "types"))
    return (stored.join(now, "qualified_name").withColumn("change", change).where("change is not null")
            .select("guid", "qualified_name", "change", "stored_level", "current_level",
                    F.array_except("new", "old").alias("added_types"), F.array_except("old", "new").alias("removed_types")))


def compliance_report(classified: DataFrame, documented: DataFrame, catalog_assets: DataFrame) -> DataFrame:
    """Per regulatory tag: the assets it covers and those without its display tag, an owner or a description.

    ``documented`` has a row for each table and lake object of the catalog (``documentation_status``).
    """
    covered = classified.select(
        F.col("asset_qn").alias("qualified_name"), (F.col("sensitivity_level") == "Restricted").alias("restricted"),
        F.explode(rules.compliance_tag_array(F.col("has_pii"), F.col("pii_types"), F.col("sensitive_columns"))).alias("tag"))
    shown = F.create_map(*[F.lit(x) for t in rules.TAG_RANKS for x in (t, rules.TAG_DISPLAY[t])])
    tagged = catalog_assets.select("guid", rules.normalize_tag_array(F.col("tags")).alias("tags"))
    rows = (documented.select("guid", "qualified_name", "has_owners", "has_description").join(tagged, "guid").join(covered, "qualified_name")
            .withColumn("untagged", ~F.array_contains("tags", shown[F.col("tag")])))
    counts = rows.groupBy("tag").agg(
        F.count(F.lit(1)).alias("assets"), F.count_if("restricted").alias("restricted"), F.count_if("untagged").alias("untagged"),
        F.count_if(~F.col("has_owners")).alias("unowned"), F.count_if(~F.col("has_description")).alias("undescribed"))
    tags = classified.sparkSession.createDataFrame([(t,) for t in rules.TAG_RANKS], "tag string")
    return tags.join(counts, "tag", "left").fillna(0)
