"""Language identification by compression.

A text compresses best with a dictionary of its own language. Each language's dictionary is
raw text, sampled from labelled documents; a new text is encoded once with each, and the
smallest result names its language. Only letters count, in lower case. If the runner-up is
nearly as small, the text is marked as not certain.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertally.llm.frames import add_text_columns, store
from ordertally.llm.words import buffers

UNKNOWN = "und"
SAMPLE_DOCS = 200  # labelled documents read for each language
DICTIONARY_BYTES = 96 << 10
BLOCK_LANGUAGES = 100  # dictionaries sent to a task at once, about 10 MB
MIN_MARGIN = 0.02
LEVEL = 3


def _letters(texts: pa.Array) -> pa.Array:
    """The texts in lower case, with one space for all that stands between letters."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}]+", " ")


def learn_dictionaries(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text",
                       lang: str = "lang", sample_docs: int = SAMPLE_DOCS,
                       dictionary_bytes: int = DICTIONARY_BYTES) -> DataFrame:
    """Raw-content dictionaries (``lang``, ``dictionary``) of all languages with labelled documents.

    Of the rows for which ``training`` holds, up to ``sample_docs`` of each language are
    chosen by a hash of their key. Each gives a passage of up to 1/32 of the dictionary, until
    it is full, so that no long text fills it alone. The hash also chooses where in the text the
    passage begins, so that a notice which opens many texts is not learned as their language.
    """
    place = F.xxhash64(key)
    share = max(1, dictionary_bytes // 32)
    begin = 1 + F.pmod(place, F.greatest(F.lit(1), F.length(text) - share + 1).cast("long")).cast("int")
    rows = (docs.where(training & F.col(lang).isNotNull() & (F.length(text) > 0))
            .select(F.col(lang).alias("lang"), place.alias("place"), F.substring(F.col(text), begin, F.lit(share)).alias("text")))
    chosen = Window.partitionBy("lang").orderBy("place", "text")
    learned = (rows.withColumn("n", F.row_number().over(chosen)).where(F.col("n") <= sample_docs)
               .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("n", "text"))).alias("passages"))
               .select("lang", F.array_join("passages.text", " ").alias("text")))
    cut = lambda texts: [pa.array([words.encode()[:dictionary_bytes] for words in _letters(texts).to_pylist()], pa.binary())]
    return store(add_text_columns(learned, "dictionary binary", cut).drop("text"), "dictionaries")


def identify_language(docs: DataFrame, dictionaries: DataFrame, text: str = "text",
                      min_margin: float = MIN_MARGIN, level: int = LEVEL, block: int = BLOCK_LANGUAGES) -> DataFrame:
    """Add the language whose dictionary encodes each whole text in the fewest bytes.

    ``lang_pred`` is ``und`` if the text is null or has no letter. ``score`` is the margin to
    the runner-up as a share of its size, from 0 to 1, and ``certain`` tells whether the
    margin reaches ``min_margin``. Equal sizes go to the first name in order. Columns of
    ``docs`` with these names are replaced. Tasks get ``block`` dictionaries at a time, so their
    number has no bound.
    """
    spark = docs.sparkSession
    names = [row["lang"] for row in dictionaries.select("lang").orderBy("lang").collect()]
    found = docs.drop("lang_pred", "score", "certain")
    columns = found.columns
    blocks = range(0, len(names), block)
    for first in blocks:
        rows = dictionaries.where(F.col("lang").isin(names[first:first + block])).orderBy("lang").collect()
        samples = spark.sparkContext.broadcast([(row["lang"], bytes(row["dictionary"])) for row in rows])
        found = add_text_columns(found, f"_lang{first} string, _size{first} long, _next{first} long",
                                 _smallest(samples, level), text)
    # The two smallest results of all are among the two smallest of each block.
    sizes = F.array_sort(F.array_compact(F.array(F.lit(None).cast("long"), *[F.col(f"_{what}{i}") for i in blocks for what in ("size", "next")])))
    best = F.array_min(F.array(F.lit(None).cast("struct<size: long, lang: string>"), *[
        F.when(F.col(f"_size{i}").isNotNull(), F.struct(F.col(f"_size{i}").alias("size"), F.col(f"_lang{i}").alias("lang"))) for i in blocks]))
    size, runner_up = F.get(sizes, F.lit(0)), F.coalesce(F.get(sizes, F.lit(1)), 2 * F.get(sizes, F.lit(0)))
    letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return (found.withColumns({"lang_pred": F.when(letter, best["lang"]), "score": F.when(letter, 1 - size / runner_up)})
            .select(*columns, F.coalesce("lang_pred", F.lit(UNKNOWN)).alias("lang_pred"), F.coalesce("score", F.lit(0.0)).alias("score"))
            .withColumn("certain", (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_margin)))


def _smallest(samples: Broadcast, level: int):
    """For each text the language with the smallest result, this size and the next one."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        coders = [_coder(sample, level) for _, sample in samples.value]
        data, offsets = buffers(_letters(texts))
        view = memoryview(np.ascontiguousarray(data))
        best = []
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            sizes = [len(coder(view[start:end])) for coder in coders] if end > start else []
            at = min(range(len(sizes)), key=sizes.__getitem__, default=None)
            best.append((None, None, None) if at is None else (
                samples.value[at][0], sizes[at], min(sizes[:at] + sizes[at + 1:], default=None)))
        lang, size, other = zip(*best) if best else ((), (), ())
        return [pa.array(lang, pa.string()), pa.array(size, pa.int64()), pa.array(other, pa.int64())]

    return compute


_coders: dict[tuple[bytes, int], object] = {}


def _coder(sample: bytes, level: int):
    """The encoder with a dictionary, prepared once in each Python worker."""
    if (sample, level) not in _coders:
        if len(_coders) >= 2 * BLOCK_LANGUAGES:
            _coders.clear()
        words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=level)
        _coders[sample, level] = zstandard.ZstdCompressor(
            dict_data=words, write_content_size=False, write_dict_id=False).compress
    return _coders[sample, level]
