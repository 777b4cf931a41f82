"""A random order for a whole corpus, written as shards: a two-pass external shuffle.

The first pass scatters the records into buckets by a seeded hash; a bucket is small enough
for a task's memory. The second pass puts each bucket into random order with a Fisher-Yates
shuffle. Buckets one after the other are the new order, which is cut into shards whose
numbers of records differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertally.llm.frames import cut_lineage, parts_of

SHARDS = 8
BUCKET_BYTES = 8 << 20
SEED = 20_261
SENT_BUCKETS = 100_000  # places of so many buckets are sent to every task; more are shuffled


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, key: str = "doc_id",
                 text: str = "text", seed: int = SEED, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write all rows, with all columns, in random order to a new folder of Parquet shards.

    Adds ``shard`` (the folder's partition) and ``slot``, the place in the shard from 0 on;
    columns of these names are replaced. The order depends on ``seed`` and the rows alone.
    Rows are scattered by key and text, so only rows that repeat both share a bucket. Empty
    tables give no shards.
    """
    docs = docs.drop("shard", "slot")
    buckets = parts_of(docs, bucket_bytes, text)
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), F.lit(buckets)).cast("int")
    # The sizes of the buckets, one row for each, give every record its place in the whole order.
    sizes = docs.select(bucket.alias("bucket")).groupBy("bucket").count()
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut_lineage(sizes.select(
        "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"),
        F.sum("count").over(Window.partitionBy()).alias("total")))
    # A task draws the random numbers for its buckets in a row, so it takes them in a fixed order.
    order = F.shuffle(F.array_sort(F.collect_list(F.struct(F.xxhash64("record").alias("hash"), "record"))), seed)
    place = F.col("start") + F.col("pos")
    small, larger = F.floor(F.col("total") / shards), F.col("total") % shards
    # The first ``larger`` shards have one record more than the others.
    border = larger * (small + 1)
    (docs.select(F.struct("*").alias("record"), bucket.alias("bucket"))
     .repartition(buckets, "bucket").sortWithinPartitions("bucket").groupBy("bucket").agg(order.alias("order"))
     .join(F.broadcast(starts) if buckets <= SENT_BUCKETS else starts, "bucket")
     .select("start", "total", F.posexplode("order").alias("pos", "entry"))
     .withColumn("shard", F.when(place < border, F.floor(place / (small + 1)))
                 .otherwise(larger + F.floor((place - border) / F.greatest(small, F.lit(1)))).cast("int"))
     .withColumn("slot", place - F.least("shard", larger) - F.col("shard") * small)
     .select("entry.record.*", "shard", "slot")
     .write.partitionBy("shard").parquet(path))
