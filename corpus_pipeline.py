"""The corpus pipeline: from raw documents to piece ids for training.

Each stage takes what the one before kept, and all but the last return the columns of
``documents``. ``run`` stores every stage's result, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.llm import decontaminate, personal_data, pieces, quality, simhash
from ordertally.llm.frames import new_folder
from ordertally.sources.tables import table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality.drop_bad_texts(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that repeat a passage of a benchmark item."""
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    return decontaminate.drop_contaminated(docs, benchmark)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    return personal_data.redact_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts as piece ids."""
    encoded = pieces.encode_pieces(docs, pieces.read_model())
    return encoded.select("doc_id", "lang", "source", F.size("pieces").alias("n_pieces"), "pieces")


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", hide_personal_data),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    path = new_folder(spark, "pipeline")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{place}")
        docs = spark.read.parquet(f"{path}/{place}")
    return docs
