"""Vectors of whole numbers, stored in shards, and searches that take queries to shards.

Searches compare each query with all rows. The rows lie in shards of bounded size and the
queries in blocks of bounded size, so that one task holds one shard and one block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.llm.frames import store

SHARD_ROWS = 8192
BLOCK_ROWS = 32768


def whole_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 256,
                  label: str | None = None) -> DataFrame:
    """``id``, ``vector`` and, if named, ``label`` of each row that searches can use.

    A component x becomes floor(scale * x). Rows are left out if their key, label or vector is
    null or a component is null or not finite. Of rows that repeat a key, the one with the
    smallest vector (then label) counts.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    columns = [whole.alias("vector")] + ([F.col(label).alias("label")] if label else [])
    known = rows.where(usable).dropna(subset=[key, *([label] if label else [])])
    return (known.select(F.col(key).alias("id"), F.struct(*columns).alias("row"))
            .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))


def store_shards(rows: DataFrame, shard_rows: int = SHARD_ROWS) -> tuple[DataFrame, int]:
    """Store rows with a column ``shard``, which deals them out by ``id`` into shards of about
    ``shard_rows`` rows; returns them with the number of shards."""
    stored = store(rows, "vectors")
    shards = -(-stored.count() // shard_rows) or 1
    return stored.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")), shards


def visit_shards(queries: DataFrame, rows: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table],
                 result: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Call ``search(queries, rows)`` for each shard and each block of the queries that visit it.

    ``queries`` name the shards to visit in the array column ``shards``. ``result`` is the DDL of
    what ``search`` returns. Either side may be empty; the rows of a shard come sorted by id.
    """
    blocks = -(-queries.count() // block_rows) or 1
    of_block = F.pmod(F.xxhash64("id", F.lit("block")), F.lit(blocks)).cast("int")
    sent = queries.withColumns({"shard": F.explode("shards"), "block": of_block}).drop("shards")
    # Renewed columns, as queries and rows may come from the same table.
    held = rows.select(*[F.col(name).alias(name) for name in rows.columns]).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    place = ["shard", "block"]
    return (sent.groupBy(*place).cogroup(held.groupBy(*place))
            .applyInArrow(lambda some, shard: search(some, shard.sort_by("id")), result))


def filled(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones are filled up with zeros."""
    lists = lists.combine_chunks()
    matrix = np.zeros((len(lists), width), dtype=np.int64)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten().to_numpy()
    return matrix


def matrices(left: pa.ChunkedArray, right: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Two columns of vectors as matrices whose inner products are exact.

    Products of whole numbers are exact in floating point below 2**53, and far faster than in
    integers, which serve beyond that.
    """
    pair = filled(left, width), filled(right, width)
    most = [float(np.abs(matrix.astype(float)).max(initial=0)) for matrix in pair]
    exact = most[0] * most[1] * width < 2.0 ** 53
    return tuple(matrix.astype(float) if exact else matrix for matrix in pair)


def width_of(rows: DataFrame) -> int:
    """Components of the longest vector."""
    return rows.agg(F.max(F.size("vector"))).first()[0] or 0
