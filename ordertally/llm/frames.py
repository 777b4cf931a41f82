"""Small helpers that the corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertally.llm.words import slices
from ordertally.session import checkpoint_root


def add_text_columns(docs: DataFrame, fields: str,
                     compute: Callable[[pa.Array], Sequence[pa.Array]],
                     text: str = "text") -> DataFrame:
    """Append columns that ``compute`` makes from slices of the text column.

    ``fields`` is a DDL string such as ``"n_words long, kept boolean"``. Columns of
    ``docs`` with these names are replaced; all others stay as they are.
    """
    added = T.StructType.fromDDL(fields)
    rest = docs.drop(*added.names)
    names = rest.columns + added.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                new = compute(part.column(text))
                yield pa.RecordBatch.from_arrays([*part.columns, *new], names=names)

    return rest.mapInArrow(run, T.StructType([*rest.schema.fields, *added.fields]))


def cut_lineage(frame: DataFrame) -> DataFrame:
    """Store a frame in the shared checkpoint folder and go on from the stored rows."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def parts_of(docs: DataFrame, part_bytes: int, text: str = "text") -> int:
    """Number of parts of about ``part_bytes`` that hold all texts."""
    size = docs.agg(F.sum(F.octet_length(text) + 64)).first()[0] or 0
    return int(size // part_bytes) + 1


def new_folder(spark: SparkSession, job: str) -> str:
    """A path in the shared checkpoint folder that no other run uses; Spark creates it."""
    return f"{checkpoint_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"


def store(frame: DataFrame, job: str) -> DataFrame:
    """Write a frame to a folder of its own in the shared checkpoint folder and read it from there."""
    path = new_folder(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
