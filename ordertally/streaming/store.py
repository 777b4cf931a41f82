"""Tables in which a batch that is written again replaces itself.

They are plain Parquet tables, partitioned by batch id. Spark writes to a hidden folder and puts
the new partitions in the place of the old ones when every task is done (dynamic partition
overwrite). So readers never see a write that failed or is still going on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertally.sources.tables import read_or_empty


class BatchTable:
    """Rows stored per batch id.

    Every write of a batch adds a row that has only the batch id (and the partition). With it, a
    batch without rows counts as written, and takes the place of the rows it had before.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, partition_by: str | None = None,
                 batches_per_folder: int = 1):
        """``schema`` has a column ``batch_id``. ``partition_by`` names a further column to
        partition by. Where a batch has few rows, ``batches_per_folder`` keeps neighbouring
        batches in one partition."""
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.partition_by, self.batches_per_folder = partition_by, batches_per_folder
        self.folders = ["batches"] + ([partition_by] if partition_by else [])

    def _stored(self) -> DataFrame:
        return read_or_empty(self.spark, self.root, T.StructType([*self.schema.fields, T.StructField("batches", T.LongType())]))

    def _of_folder(self, batch_id: F.Column) -> F.Column:
        return F.floor(batch_id / self.batches_per_folder).cast("bigint")

    def _replace(self, rows: DataFrame, written: DataFrame) -> None:
        """Store ``rows`` in the place of all that the batches in ``written`` (column
        ``batch_id``, each once) had."""
        typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        marks = written.select("batch_id")
        if self.partition_by or self.batches_per_folder > 1:
            stored = self._stored().join(written.select(self._of_folder(F.col("batch_id")).alias("batches")).distinct(), "batches", "left_semi")
        if self.partition_by:  # also where only the old rows of a batch lie
            marks = marks.unionByName(stored.join(written, "batch_id", "left_semi").select("batch_id", self.partition_by).distinct(),
                                      allowMissingColumns=True)
        everything = typed.unionByName(marks, allowMissingColumns=True)
        if self.batches_per_folder > 1:
            everything = everything.unionByName(stored.join(written, "batch_id", "left_anti").drop("batches"))
        (everything.withColumn("batches", self._of_folder(F.col("batch_id"))).hint("rebalance", *self.folders)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*self.folders).parquet(self.root))

    def is_written(self, batch_id: int) -> bool:
        folder = batch_id // self.batches_per_folder
        return not self._stored().where((F.col("batches") == folder) & (F.col("batch_id") == batch_id)).isEmpty()

    def write(self, rows: DataFrame, batch_id: int, transactional: bool = False) -> bool:
        """Store ``rows`` as batch ``batch_id``. If it is there already, they replace it; with
        ``transactional`` they are skipped, and the answer is False."""
        if transactional and self.is_written(batch_id):
            return False
        self._replace(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                      self.spark.range(batch_id, batch_id + 1, 1, 1).withColumnRenamed("id", "batch_id"))
        return True

    def write_many(self, rows: DataFrame, transactional: bool = False) -> None:
        """Store rows of many batches (column ``batch_id``) at once, by the same rules."""
        if transactional:
            rows = rows.join(self._stored().select("batch_id").distinct(), "batch_id", "left_anti")
        rows = rows.persist()  # read twice: for the batch ids and for the rows
        try:
            self._replace(rows, rows.select("batch_id").distinct())
        finally:
            rows.unpersist()

    def rows(self) -> DataFrame:
        """All stored rows, with their ``batch_id``."""
        values = [name for name in self.schema.names if name not in ("batch_id", self.partition_by)]
        return self._stored().dropna("all", subset=values).select(*self.schema.names)

    def current(self, key: list[str]) -> DataFrame:
        """The row with the highest batch id of each key."""
        return self.latest(self.rows(), key)

    @staticmethod
    def latest(rows: DataFrame, key: list[str]) -> DataFrame:
        """Of some rows of a table, the one with the highest batch id of each key."""
        values = [name for name in rows.columns if name not in key]
        newest = rows.groupBy(*key).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
        return newest.select(*key, *[F.col(f"_v.{v}").alias(v) for v in values])

    def history(self, key: list[str], versions: int) -> DataFrame:
        """The ``versions`` latest rows of each key, ``version`` 1 being the newest."""
        newest = Window.partitionBy(*key).orderBy(F.desc("batch_id"))
        return self.rows().withColumn("version", F.row_number().over(newest)).where(F.col("version") <= versions)

    def trim(self, key: list[str], versions: int) -> None:
        """Keep only the ``versions`` latest rows of each key; the partitions are written anew."""
        most = self.rows().groupBy(*key).count().agg(F.max("count")).first()[0] or 0
        if most > versions:
            self._replace(self.history(key, versions), self._stored().select("batch_id").distinct())

    def make_room(self, key: list[str], batch_id: int, versions: int) -> None:
        """Call before writing batch ``batch_id``, so that no key ever holds more than
        ``versions`` rows (2 at least).

        A batch adds one row to a key at most. So every tenth part of the bound, as many old
        rows are removed as the next batches can add.
        """
        step = max(1, versions // 10)
        if batch_id % step == 0:
            self.trim(key, versions - step)


def replace_table(rows: DataFrame, root: str) -> DataFrame:
    """Store a table as a whole in the place of the one before, and return it."""
    schema = rows.schema
    (rows.withColumn("part", F.lit(0)).hint("rebalance", "part").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(root))
    return rows.sparkSession.read.schema(schema).parquet(root).select(*schema.names)


class SeenIds:
    """The ids that earlier batches of a stream have had, stored by day.

    Copies of a message carry the same time, so a batch needs only the ids of its own days and
    times. However late a copy comes, it is recognised, and no state grows with the stream.
    """

    def __init__(self, spark: SparkSession, root: str, ids: list[str], time: str):
        """Rows that agree in the columns ``ids`` are copies; ``time`` is the timestamp that gives the day."""
        self.spark, self.root, self.ids, self.time = spark, root, ids, time

    def new_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The rows of a batch that are no copies, each once.

        A batch that runs again gets the same rows again. Call :meth:`add` when they are used.
        """
        new = batch.dropDuplicates(self.ids)
        if batch_id == 0:  # nothing came earlier, so the batch need not be read for its times
            return new
        first, last, days = batch.agg(F.min(self.time), F.max(self.time), F.collect_set(self._day().cast("string"))).first()
        schema = T.StructType([*batch.select(*self.ids, self.time).schema, T.StructField("batch_id", T.LongType())])
        # Only the folders of these days are listed, and files of other times are skipped.
        earlier = (read_or_empty(self.spark, f"{self.root}/day={{{','.join(sorted(days))}}}", schema)
                   .where(F.col(self.time).between(first, last) & (F.col("batch_id") < batch_id)))
        return new.join(earlier.select(*self.ids), self.ids, "left_anti")

    def add(self, new: DataFrame, batch_id: int) -> None:
        """Store the ids of the new rows of a batch, when everything else of the batch is stored.

        The write makes Spark drop what it has cached of ``new``, as that was read from here.
        """
        (new.select(*self.ids, self.time, F.lit(batch_id).cast("bigint").alias("batch_id"), self._day().alias("day"))
         .hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(self.root))

    def _day(self) -> F.Column:
        return F.to_date(self.time)
