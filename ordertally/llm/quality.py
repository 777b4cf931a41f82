"""Quality rules for texts: counts of words, symbols and repeats, and compression bands.

How well a text compresses tells how repetitive it is. Repeated phrases and lists
compress far better than prose, encoded data and random characters far worse. The ratio
grows with the length of a text, so each range of lengths has a band of its own. Within it,
the corpus itself sets a closer limit: texts that compress clearly better than most others of
their length are repetitive. Chunks of one fixed size share a band; they show texts of which
only a part is bad.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.llm.frames import add_text_columns
from ordertally.llm.words import NOT_SPACE, Words, buffers, mix, sequence_hashes, split_words

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WORDS = 8
LEVEL = 3

# (bytes of text from, lowest ratio, highest ratio) of original to compressed size. Texts
# under 100 bytes are not judged: there the format's own bytes outweigh the text.
BANDS = [(100, 0.85, 2.2), (200, 1.05, 2.3), (400, 1.2, 2.5), (800, 1.35, 2.8),
         (1_600, 1.5, 3.0), (3_200, 1.5, 3.3), (12_800, 1.5, 3.6)]
# A text may compress by so much more than the median of all texts of its length. Medians are taken
# for each half doubling of the length that has enough texts, and interpolated.
MARGIN = 0.16
LEAST_TEXTS = 20
# (bytes of a chunk, bytes from one chunk's start to the next, lowest ratio, highest ratio).
# Small chunks find short bad parts, and overlap to find where these begin; large ones find
# repeats that lie further apart. Noise and prose of under 256 bytes compress alike.
CHUNKS = [(256, 64, 1.08, 2.5), (2048, 2048, 1.4, 3.0)]
MAX_BAD_CHUNKS = 0.25  # share of a text's bytes that may lie in chunks outside their band

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
NOT_NEWLINE = np.ones(256, dtype=bool)
NOT_NEWLINE[0x0A] = False


def _repeated(values: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Mark the values that stand twice or more in the same text."""
    keys = mix(values + texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def repeated_words(words: Words, length: int = REPEAT_WORDS) -> np.ndarray:
    """For each text the number of words in sequences of ``length`` words that it has twice."""
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    windows = sequence_hashes(words.hashes(), length)
    starts = np.flatnonzero(words.remaining()[:len(windows)] >= length)
    starts = starts[_repeated(windows[starts], words.texts()[starts])]
    covered[starts] += 1
    np.subtract.at(covered, starts + length, 1)
    total = np.concatenate(([0], np.cumsum(np.cumsum(covered[:-1]) > 0)))
    return np.diff(total[words.bounds])


def repeated_lines(texts: pa.Array, words: Words) -> np.ndarray:
    """For each text the number of lines with a word that equal an earlier line."""
    lines = split_words(texts, NOT_NEWLINE)
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    owner, hashes = lines.texts()[filled], lines.hashes()[filled]
    order = np.lexsort((hashes, owner))
    again = np.zeros(len(order), dtype=bool)
    again[1:] = (np.diff(owner[order]) == 0) & (hashes[order][1:] == hashes[order][:-1])
    return np.bincount(owner[order][again], minlength=len(texts))


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts of each text: words, characters in them, symbols, repeated lines and words."""
    words = split_words(texts)
    data, offsets = buffers(texts)
    leads = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)))
    letters = np.concatenate(([0], np.cumsum(leads[words.ends] - leads[words.starts], dtype=np.int64)))
    return {
        "n_words": words.counts(),
        "word_chars": np.diff(letters[words.bounds]),
        "n_symbols": np.diff(np.searchsorted(np.flatnonzero(SYMBOLS[data]), offsets)),
        "n_dup_lines": repeated_lines(texts, words),
        "n_repeat_words": repeated_words(words),
    }


def compression(texts: pa.Array, level: int = LEVEL) -> tuple[np.ndarray, np.ndarray]:
    """For each text the compression ratio (1 if empty) and the share of its bytes in chunks
    outside their band, for the chunk size that finds most. The last chunk ends with the text."""
    compress = zstandard.ZstdCompressor(level=level, write_content_size=False).compress
    data, offsets = buffers(texts)
    view = memoryview(np.ascontiguousarray(data))
    ratios, bad = np.ones(len(texts)), np.zeros(len(texts))
    for i, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        if end > start:
            ratios[i] = (end - start) / len(compress(view[start:end]))
        for size, step, low, high in CHUNKS:
            if end - start < size:
                continue
            outside, reached = 0, start
            for at in [*range(start, end - size, step), end - size]:
                if not low <= size / len(compress(view[at:at + size])) <= high:
                    outside += at + size - max(at, reached)
                    reached = at + size
            bad[i] = max(bad[i], outside / (end - start))
    return ratios, bad


def in_band(sizes: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Whether texts of so many bytes may have these compression ratios."""
    bounds, low, high = (np.array(column) for column in zip(*BANDS))
    band = np.searchsorted(bounds, sizes, "right") - 1
    return (band < 0) | ((low[band] <= ratios) & (ratios <= high[band]))


def usual_ratios(docs: DataFrame, text: str = "text", level: int = LEVEL) -> list[tuple[float, float]]:
    """The median compression ratio of the texts of each length, as (log2 of the bytes, ratio).

    All texts of at least ``BANDS[0][0]`` bytes count, copies once.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        compress = zstandard.ZstdCompressor(level=level, write_content_size=False).compress
        data, offsets = buffers(texts)
        view = memoryview(np.ascontiguousarray(data))
        return [pa.array([(end - start) / len(compress(view[start:end])) if end > start else 1.0
                          for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())], pa.float64())]

    texts = docs.select(F.col(text).alias("text")).where(F.octet_length("text") >= BANDS[0][0])
    step = F.floor(2 * F.log2(F.octet_length("text").cast("double")))
    ratios = (add_text_columns(texts, "ratio double", compute)
              .groupBy(F.xxhash64("text"), step.alias("step")).agg(F.min("ratio").alias("ratio")))
    medians = ratios.groupBy("step").agg(F.percentile_approx("ratio", 0.5, 1000).alias("usual"), F.count("*").alias("n"))
    return [((row["step"] + 0.5) / 2, row["usual"])
            for row in medians.where(F.col("n") >= LEAST_TEXTS).orderBy("step").collect()]


def not_repetitive(sizes: np.ndarray, ratios: np.ndarray, usual: list[tuple[float, float]]) -> np.ndarray:
    """Whether texts of so many bytes compress no better than most others of their length do.
    Lengths beyond those in ``usual`` are not judged."""
    if not usual:
        return np.ones(len(sizes), dtype=bool)
    at, known = (np.array(column) for column in zip(*usual))
    length = np.log2(np.maximum(sizes, 1))
    judged = (length >= at[0] - 0.25) & (length < at[-1] + 0.25)
    return ~judged | (ratios <= np.interp(length, at, known) + MARGIN)


def judge_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Judge each text by its word counts and its compression.

    Adds to ``docs``: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too few words, or too many of them
    in repeated phrases), ``compression_ratio``, ``bad_chunks`` (share of bytes in chunks
    outside their band) and ``kept``. The texts are read twice, first for their usual compression. A null text counts as empty and is not kept. Columns of
    ``docs`` with these names are replaced.
    """
    usual = usual_ratios(docs, text)

    def compute(texts: pa.Array) -> list[pa.Array]:
        counts = text_counts(texts)
        n = counts["n_words"]
        failed = (n < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * n)
        ratios, bad = compression(texts)
        sizes = np.diff(buffers(texts)[1])
        kept = ~failed & in_band(sizes, ratios) & not_repetitive(sizes, ratios, usual) & (bad <= MAX_BAD_CHUNKS)
        return [*(pa.array(v.astype(np.int64)) for v in counts.values()),
                pa.array(failed), pa.array(ratios), pa.array(bad), pa.array(kept)]

    return add_text_columns(docs, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                            "n_repeat_words long, base_failed boolean, compression_ratio double, "
                            "bad_chunks double, kept boolean", compute, text)


def drop_bad_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Keep the rows whose text passes all rules, with their columns as they are."""
    others = [name for name in docs.columns if name.lower() != text.lower()]
    judged = judge_quality(docs.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), F.col(text).alias("text")))
    return judged.where("kept").select(*[
        F.col("text").alias(name) if name.lower() == text.lower() else F.col("row")[name].alias(name)
        for name in docs.columns])
