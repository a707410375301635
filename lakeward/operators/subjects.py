"""An index of the people whose e-mail addresses occur in files and texts.

Requests for access or erasure name a person; the index tells where to look.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.operators.listing import latest_heads, object_qn

# An address starts where its first part does, or right after the address before it. Without this
# rule and the possessive ++, long runs of letters would be searched again from each of them.
ADDRESS = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
SHARDS = 256


def addresses(text: Column) -> Column:
    """The distinct addresses in a text, lower-cased."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(ADDRESS), F.lit(0)), F.lower))


def subject_places(object_heads: DataFrame, documents: DataFrame, pages: DataFrame, conversations: DataFrame) -> DataFrame:
    """(address, place_kind, place_id): each place that holds an e-mail address, once.

    Of a file's newest head only whole lines count. Texts are searched where they are read, so only
    addresses and places are dealt out, and an address that is everywhere is spread over all tasks.
    """
    heads = latest_heads(object_heads)
    whole = F.regexp_extract("head", r"(?s)^(.*\n)", 1)
    texts = [("object", object_qn(F.col("bucket"), F.col("key")), whole, heads),
             ("document", F.col("doc_id"), F.col("text"), documents),
             ("page", F.col("page_id"), F.col("html"), pages),
             ("conversation", F.col("conv_id"), F.col("text"), conversations)]
    found = None
    for kind, place, text, table in texts:
        rows = table.select(F.explode(addresses(text)).alias("address"), F.lit(kind).alias("place_kind"),
                            place.cast("string").alias("place_id"))
        found = rows if found is None else found.unionByName(rows)
    return found.distinct()


def _shard(address: Column) -> Column:
    return (F.crc32(address.cast("binary")) % SHARDS).cast("int")


def write_index(places: DataFrame, path: str) -> DataFrame:
    """Write an index so that looking up an address reads one of its ``SHARDS`` folders."""
    sharded = places.withColumn("shard", _shard(F.col("address")))
    sharded.repartition("shard", F.crc32(F.col("place_id").cast("binary")) % 8).sortWithinPartitions("shard", "address").write.partitionBy(
        "shard").parquet(path)
    return places.sparkSession.read.parquet(path)


def places_of(index: DataFrame, people: list[str]) -> DataFrame:
    """The places of some addresses, in any case, from a written index."""
    wanted = [a.lower() for a in people]
    shards = [r[0] for r in index.sparkSession.createDataFrame([(a,) for a in wanted], "a string").select(_shard(F.col("a"))).collect()]
    return index.where(F.col("shard").isin(shards) & F.col("address").isin(wanted)).drop("shard")
