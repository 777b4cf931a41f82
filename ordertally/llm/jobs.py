"""Ready-to-run corpus jobs over a folder of Parquet tables.

Each job is a function ``(spark, folder) -> DataFrame`` that applies one operator, with the
parameters used in production, to a whole table and reports its result for each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertally.llm import (archives, ball_tree, decontaminate, hard_negatives, language, passages, periodic_runs,
                            personal_data, pieces, quality, quality_model, sharding, simhash, vectors)
from ordertally.llm.frames import new_folder
from ordertally.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "documents").select("doc_id", "text")


def _fold(key: str, folds: int) -> Column:
    """A fixed fold of each row, from 0 on, by the CRC-32 of its key."""
    return F.crc32(F.col(key).cast("string")) % folds


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the smallest id among its near copies."""
    groups = simhash.near_duplicates(_texts(spark, folder))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Store all pages as web archives, equal payloads once, and list the records read back."""
    path = new_folder(spark, "archives")
    archives.write_archives(_table(spark, folder, "pages"), path)
    return archives.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, compression and the keep-or-drop decision for each document."""
    return quality.judge_quality(_texts(spark, folder)).drop("text")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents in random order as eight shards and list what they hold."""
    path = new_folder(spark, "shards")
    docs = _table(spark, folder, "documents")
    sharding.write_shards(docs, path)
    text = F.coalesce("text", F.lit(""))
    written = T.StructType([*docs.schema, *T.StructType.fromDDL("slot long, shard int")])
    return spark.read.schema(written).parquet(path).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from three of four folds of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    learned = language.learn_dictionaries(docs, _fold("doc_id", 4) != 2)
    return (language.identify_language(docs.select("doc_id", "text"), learned)
            .select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "certain"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of each document and the text decoded from them."""
    model = pieces.read_model()
    encoded = pieces.encode_pieces(_texts(spark, folder), model).drop("text")
    return pieces.decode_pieces(encoded, model).select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "decoded")


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from four of five folds of the labels."""
    texts = _texts(spark, folder)
    model = quality_model.learn_quality(texts, _table(spark, folder, "labels"), _fold("doc_id", 5) != 0)
    return quality_model.score_quality(texts, model).select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score",
        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: counts by kind, the spans, and a digest of those whose
    kinds are always reported."""
    always = [kind.name for kind in personal_data.KINDS if kind.certain]
    found = personal_data.find_personal_data(_texts(spark, folder)).drop("text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in always],
        F.sha2(listed(F.filter("personal_data", lambda s: s["kind"].isin(always))), 256).alias("base_sha256"),
        listed(F.col("personal_data")).alias("spans"), "personal_data")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat passages of benchmark items, and of which."""
    found = decontaminate.benchmark_overlap(_texts(spark, folder), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def recurring_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages that recur in the corpus, and a digest
    of the text without them."""
    return passages.remove_recurring_passages(_texts(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def most_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five most similar other vectors of every fiftieth one, among all."""
    rows = vectors.whole_vectors(_table(spark, folder, "embeddings"))
    return ball_tree.highest_inner_products(rows, F.col("id") % 50 == 0).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def hard_negative_triples(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for the positives of every hundredth vector."""
    rows = vectors.whole_vectors(embeddings, label="label")
    return hard_negatives.mine_hard_negatives(rows, F.col("id") % 100 == 0)


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """How often each document goes round in circles: the number of its runs, the longest one,
    and digests of all runs and of the text with each run reduced to its first round."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text")).drop("text")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *[r[name].cast("string") for name in ("start", "length", "period")]))
    found = found.withColumns({"longest": longest, "lines": F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), "")})
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
        length.alias("length"), period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
