"""Removal of passages that recur anywhere in a corpus.

A window is ``length`` consecutive words of one document. Each word inside a window whose
words also stand somewhere else is removed; windows are judged on the input texts.

1. *Anchors.* A window's anchor is the short phrase in it with the smallest hash. Equal
   windows have equal anchors, and neighbouring windows mostly share one, so counting the
   anchors, a small part of all positions, rules out nearly all text that does not recur.
   The recurring anchors set bits in a filter of fixed size. A full filter lets more
   windows through to the next step and never loses one.
2. *Confirmation.* Windows with a recurring anchor are counted over the whole corpus by
   hash. The recurring ones go back to the shards of documents that contain them.
3. *Location.* Each shard compiles its recurring passages into an Aho-Corasick automaton
   over word numbers and streams all of its documents through it.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertally.llm.frames import parts_of
from ordertally.llm.words import (Words, join_words, sequence_hashes, slices, split_words,
                                  text_array)

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
FILTER_BITS = 28  # the filter of recurring anchors takes 2**28 bits, 32 MB
SHARD_BYTES = 8 << 20
_BUCKET_BITS = 32768  # bits of one bitmap of bitmap_construct_agg


def _running(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` of each ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = best(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return best(values[:len(values) - rest], values[rest:]) if rest else values


def window_anchors(words: Words, hashes: np.ndarray, length: int,
                   anchor_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of all windows, the anchor of each, and the hash of each place in the text
    that is the anchor of some window."""
    phrases = sequence_hashes(hashes, anchor_words)
    width = length - anchor_words + 1
    if len(phrases) < width:
        none = np.empty(0, dtype=np.uint64)
        return np.empty(0, dtype=np.int64), none, none
    smallest = _running(np.minimum, phrases, width)
    inside = words.remaining()[:len(smallest)] >= length
    around = np.zeros(len(phrases) + width - 1, dtype=np.uint64)
    around[width - 1:width - 1 + len(smallest)] = np.where(inside, smallest, 0)
    chosen = (_running(np.maximum, around, width) == phrases) & (phrases > 0)
    positions = np.flatnonzero(inside)
    return positions, smallest[positions], phrases[chosen]


def _anchor_counts(length: int, anchor_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                places = window_anchors(words, words.hashes(), length, anchor_words)[2]
                values, counts = np.unique(places, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)],
                                                 names=["anchor", "n"])

    return run


def _filter_bit(anchors: np.ndarray, bits: int) -> np.ndarray:
    return (anchors >> np.uint64(64 - bits)).astype(np.int64)


def recurring_anchors(texts: DataFrame, length: int, anchor_words: int, bits: int) -> np.ndarray:
    """A filter of ``2**bits`` bits in which each anchor that stands in two or more places
    has its bit set. Its size is fixed, whatever the size of the corpus."""
    bit = F.shiftrightunsigned("anchor", 64 - bits)
    rows = (texts.mapInArrow(_anchor_counts(length, anchor_words), "anchor long, n long")
            .groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
            .select(F.floor(bit / _BUCKET_BITS).cast("int").alias("bucket"),
                    (bit % _BUCKET_BITS).alias("bit"))
            .groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bitmap")))
    out = np.zeros(max(1 << bits, _BUCKET_BITS) // 8, dtype=np.uint8)
    for row in rows.toLocalIterator():
        at = row["bucket"] * _BUCKET_BITS // 8
        out[at:at + _BUCKET_BITS // 8] = np.frombuffer(row["bitmap"], dtype=np.uint8)
    return out


def _candidate_windows(anchors, length: int, anchor_words: int, bits: int):
    """Count the windows with a recurring anchor in a task's rows, for each shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.asarray(anchors.value)
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                hashes = words.hashes()
                positions, anchor, _ = window_anchors(words, hashes, length, anchor_words)
                bit = _filter_bit(anchor, bits)
                found = positions[(known[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 > 0]
                shard = part.column("shard").to_numpy()[words.texts()[found]]
                windows = sequence_hashes(hashes, length)[found] if len(found) else found
                for at in np.unique(shard):
                    values, counts = np.unique(windows[shard == at], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(values), at, dtype=np.int32)),
                         pa.array(values.view(np.int64)), pa.array(counts.astype(np.int32))],
                        names=["shard", "window", "n"])

    return run


def _word_numbers(words: Words) -> np.ndarray:
    """A number from 1 on for each word, equal for equal words only."""
    data, _, starts = join_words(words)
    lengths = words.ends - words.starts
    inside = np.ones(len(data), dtype=bool)
    after = (starts + lengths)[:-1]
    inside[after[starts[1:] > after]] = False
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)
    column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words), [
        None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    return column.dictionary_encode().indices.to_numpy() + 1


def recurring_words(words: Words, recurring: np.ndarray, length: int) -> np.ndarray:
    """Mark the words covered by recurring windows; ``recurring`` holds the windows' hashes,
    sorted."""
    marked = np.zeros(len(words) + 1, dtype=np.int64)
    windows = sequence_hashes(words.hashes(), length)
    if not len(recurring) or not len(windows):
        return marked[:-1] > 0
    place = np.minimum(np.searchsorted(recurring, windows), len(recurring) - 1)
    hit = (recurring[place] == windows) & (words.remaining()[:len(windows)] >= length)
    # A run of recurring windows is covered by its first, its last and each ``length``-th one.
    starts = np.flatnonzero(hit)
    new_run = np.ones(len(starts), dtype=bool)
    new_run[1:] = np.diff(starts) > 1
    run_start = starts[new_run][np.cumsum(new_run) - 1]
    cover = starts[((starts - run_start) % length == 0) | np.append(new_run[1:], True)]
    if not len(cover):
        return marked[:-1] > 0

    numbers = _word_numbers(words)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    for start in cover.tolist():
        automaton.add_word(tuple(numbers[start:start + length].tolist()))
    automaton.make_automaton()
    for first, last in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if last - first >= length:
            for end, _ in automaton.iter(tuple(numbers[first:last].tolist())):
                marked[first + end - length + 1] += 1
                marked[first + end + 1] -= 1
    return np.cumsum(marked[:-1]) > 0


def _remove_in_shard(length: int, names: list[str]):
    def run(docs: pa.Table, windows: pa.Table) -> pa.Table:
        recurring = np.sort(windows.column("window").to_numpy().view(np.uint64))
        docs = docs.combine_chunks()
        texts = docs.column("text").combine_chunks()
        words = split_words(texts)
        marked = recurring_words(words, recurring, length)
        data, offsets, _ = join_words(words, ~marked)
        removed = np.concatenate(([0], np.cumsum(marked)))[words.bounds]
        return pa.table([docs.column(str(i)) for i in range(len(names))]
                        + [pa.array(words.counts()), pa.array(np.diff(removed)), text_array(data, offsets)],
                        names=[*names, "n_words", "n_removed", "kept_text"])

    return run


def remove_recurring_passages(docs: DataFrame, text: str = "text", length: int = WINDOW_WORDS,
                              anchor_words: int = ANCHOR_WORDS, filter_bits: int = FILTER_BITS,
                              shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Remove every word that lies in a window of ``length`` words which also starts elsewhere.

    Returns one row per row of ``docs`` with its other columns, ``n_words``, ``n_removed`` and
    ``kept_text``: the words that stay, joined by one space. Words are runs of characters
    other than ASCII white space. A null text has no words; repeated rows are copies of each
    other and lose all windows. Columns of ``docs`` with the names of new ones are replaced.
    """
    spark = docs.sparkSession
    rest = [c for c in docs.columns if c.lower() not in (text.lower(), "n_words", "n_removed", "kept_text")]
    texts = docs.select(F.col(text).alias("text"))
    anchors = spark.sparkContext.broadcast(recurring_anchors(texts, length, anchor_words, filter_bits))
    shards = parts_of(texts, shard_bytes)
    key = F.pmod(F.xxhash64(*rest, text), F.lit(shards)).cast("int")
    numbered = [F.col(name).alias(str(i)) for i, name in enumerate(rest)]  # names that clash with no other
    dealt = (docs.select(*numbered, F.col(text).alias("text"), key.alias("shard"))
             .repartition(shards, "shard"))
    # Both uses of the dealt texts read all of its columns, so that one exchange serves both.
    windows = (dealt
               .mapInArrow(_candidate_windows(anchors, length, anchor_words, filter_bits),
                           "shard int, window long, n int"))
    everywhere = F.sum("n").over(Window.partitionBy("window"))
    recurring = windows.select("shard", "window", everywhere.alias("n")).where("n > 1").select("shard", "window")
    kept = T.StructType([docs.schema[c] for c in rest]
                        + [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                           T.StructField("kept_text", T.StringType())])
    return dealt.groupBy("shard").cogroup(recurring.groupBy("shard")).applyInArrow(
        _remove_in_shard(length, rest), kept)
