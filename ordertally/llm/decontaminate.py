"""Benchmark passages in documents, found by a prefix-filtered join of word shingles.

Each benchmark item is cut into windows of ``window_words`` consecutive words, and each
window into shingles. A document contains a window exactly if it contains all of its
shingles at the right distances, so the window's rarest shingle is the one necessary
prefix: only places where it stands are candidates. The place of the shingle inside the
window fixes where the window would start, and both ends must lie in the document. What is
left is verified shingle by shingle.

The texts are read twice for each block of benchmark items: to count how often each shingle
stands in them, and to look up the prefixes. A block is small enough to be
sent to every task, however large the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.llm.frames import parts_of
from ordertally.llm.words import ALPHANUMERIC, LOWER_ASCII, Words, sequence_hashes, slices, split_words

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
BLOCK_BYTES = 8 << 20


@dataclass
class Windows:
    """The distinct shingles of a block of items and the windows made of them.

    Window ``w`` belongs to ``items[owner[w]]``, has ``words[w]`` words and the shingles
    ``parts[first[w]:first[w + 1]]``, which are places in ``shingles``. ``lengths`` gives
    the number of words of each shingle.
    """

    shingles: np.ndarray
    lengths: np.ndarray
    items: list
    owner: np.ndarray
    words: np.ndarray
    first: np.ndarray
    parts: np.ndarray


def item_windows(items: list, texts: pa.Array, window_words: int, shingle_words: int) -> Windows:
    """Cut items into windows; an item with fewer words is one window, one without words none."""
    found = split_words(texts, ALPHANUMERIC, LOWER_ASCII)
    hashes = found.hashes()
    owner, sizes, keys, spans = [], [], [], []
    for item, (start, end) in enumerate(zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist())):
        size = min(window_words, end - start)
        if not size:
            continue
        span = min(shingle_words, size)
        shingles = sequence_hashes(hashes[start:end], span)
        for at in range(end - start - size + 1):
            owner.append(item)
            sizes.append(size)
            keys.append(shingles[at:at + size - span + 1])
            spans.append(np.full(size - span + 1, span))
    counts = np.array([len(k) for k in keys], dtype=np.int64)
    keys = np.concatenate(keys) if keys else np.empty(0, dtype=np.uint64)
    spans = np.concatenate(spans) if spans else np.empty(0, dtype=np.int64)
    shingles, place, parts = np.unique(keys, return_index=True, return_inverse=True)
    return Windows(shingles, spans[place], items, np.array(owner, dtype=np.int64),
                   np.array(sizes, dtype=np.int64), np.concatenate(([0], np.cumsum(counts))).astype(np.int64),
                   parts.astype(np.int64))


class Places:
    """Finds where some of the shingles stand in the words of a slice of texts."""

    def __init__(self, known: Windows, numbers: np.ndarray):
        """``numbers`` are the places of these shingles in ``known.shingles``, in order."""
        self.numbers, self.keys, self.lengths = numbers, known.shingles[numbers], known.lengths[numbers]
        self.low = np.zeros(1 << 20, dtype=bool)  # rules out most words before the search
        self.low[self._low_bits(self.keys)] = True

    @staticmethod
    def _low_bits(hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64((1 << 20) - 1)).astype(np.int64)

    def find(self, here: np.ndarray, remaining: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Words at which shingles of ``length`` words start, with the number of each shingle.
        ``here`` has the hash of the words from each one on."""
        at = np.flatnonzero(self.low[self._low_bits(here)])
        at = at[remaining[at] >= length]
        number = np.minimum(np.searchsorted(self.keys, here[at]), len(self.keys) - 1)
        same = (self.keys[number] == here[at]) & (self.lengths[number] == length)
        return at[same], self.numbers[number[same]]


def _count_shingles(shared):
    """Count how often each benchmark shingle stands in a task's documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Windows = shared.value
        places = Places(known, np.arange(len(known.shingles)))
        counts = np.zeros(len(known.shingles), dtype=np.int64)
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"), ALPHANUMERIC, LOWER_ASCII)
                hashes, remaining = words.hashes(), words.remaining()
                for length in np.unique(known.lengths).tolist():
                    found = places.find(sequence_hashes(hashes, length), remaining, length)[1]
                    counts += np.bincount(found, minlength=len(counts))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(counts[some])], names=["s", "n"])

    return run


def _windows_in(words: Words, known: Windows, prefix: np.ndarray, by_shingle: np.ndarray, rarest: np.ndarray,
                places: Places) -> tuple[np.ndarray, np.ndarray]:
    """Windows that texts contain whole, and the word at which each starts.

    Only places of a window's prefix are candidates; its place in the window tells where the
    window would start. What lies within one text is compared shingle by shingle.
    """
    hashes, remaining = words.hashes(), words.remaining()
    found = [(np.empty(0, np.int64),) * 2]
    for length in np.unique(places.lengths).tolist():
        here = sequence_hashes(hashes, length)
        place, shingle = places.find(here, remaining, length)
        low, high = np.searchsorted(rarest, shingle), np.searchsorted(rarest, shingle, "right")
        times = high - low
        window = by_shingle[np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)]
        place = np.repeat(place, times)
        start = place - prefix[window]
        fits = (start >= 0) & (np.take(remaining, start, mode="clip") >= known.words[window])
        fits &= np.take(remaining, start, mode="clip") - remaining[place] == prefix[window]  # the same text
        window, start = window[fits], start[fits]
        for step in range(int(np.max(np.diff(known.first)[window], initial=0))):
            more = known.first[window] + step < known.first[window + 1]
            part = known.parts[np.where(more, known.first[window] + step, 0)]
            same = ~more | (np.take(here, start + step, mode="clip") == known.shingles[part])
            window, start = window[same], start[same]
        found.append((window, start))
    return tuple(np.concatenate(column) for column in zip(*found))


def _find_windows(shared):
    """List the words of each document that benchmark windows cover, and the items these are of."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, prefix = shared.value  # prefix: for each window the place of its rarest shingle
        rarest = known.parts[known.first[:-1] + prefix]
        by_shingle = np.argsort(rarest, kind="stable")
        rarest = rarest[by_shingle]
        places = Places(known, np.unique(rarest))
        names = pa.array(known.items, pa.string())
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"), ALPHANUMERIC, LOWER_ASCII)
                window, start = _windows_in(words, known, prefix, by_shingle, rarest, places)
                covered = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(covered, start, 1)
                np.add.at(covered, start + known.words[window], -1)
                hits = np.flatnonzero(np.cumsum(covered[:-1]) > 0)
                hit_bounds = np.searchsorted(hits, words.bounds)
                own = hits - np.repeat(words.bounds[:-1], np.diff(hit_bounds))
                text = np.searchsorted(words.bounds, start, "right") - 1
                pairs = np.unique(text * max(1, len(names)) + known.owner[window])
                item_bounds = np.searchsorted(pairs, np.arange(part.num_rows + 1) * max(1, len(names)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(words.counts()),
                     pa.ListArray.from_arrays(pa.array(hit_bounds, pa.int32()), pa.array(own, pa.int32())),
                     pa.ListArray.from_arrays(pa.array(item_bounds, pa.int32()), names.take(pa.array(pairs % max(1, len(names)))))],
                    names=["key", "n_words", "hits", "items"])

    return run


def _in_block(texts: DataFrame, known: Windows) -> DataFrame:
    """Documents with the words that windows of one block of items cover, and these items."""
    spark = texts.sparkSession
    counts = np.zeros(len(known.shingles), dtype=np.int64)
    counted = texts.mapInArrow(_count_shingles(spark.sparkContext.broadcast(known)), "s int, n long")
    for row in counted.groupBy("s").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row["s"]] = row["n"]
    often = counts[known.parts]
    prefix = np.array([int(np.argmin(often[a:b])) for a, b in zip(known.first[:-1], known.first[1:])],
                      dtype=np.int64)
    return texts.mapInArrow(
        _find_windows(spark.sparkContext.broadcast((known, prefix))),
        f"key {texts.schema['key'].dataType.simpleString()}, n_words long, hits array<int>, items array<string>")


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                      item: str = "item_id", item_text: str = "text",
                      window_words: int = WINDOW_WORDS, shingle_words: int = SHINGLE_WORDS,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find the words of documents that repeat ``window_words`` consecutive words of an item.

    Words are runs of ASCII letters, digits and non-ASCII characters, in lower case (A-Z
    only). Returns for each key ``n_words``, ``hits`` (the covered words' positions, from 0)
    and ``items`` (ids, as strings in order, of the items with a window there). Null texts
    have no words, items without id are left out, and rows that repeat a key count as one
    document. Other columns are not read.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    items = (benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text"))
             .where("item is not null and text is not null").distinct())
    blocks = parts_of(items, block_bytes)
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        known = item_windows([r["item"] for r in rows], pa.array([r["text"] for r in rows], type=pa.string()),
                             window_words, shingle_words)
        part = _in_block(texts, known)
        found = part if found is None else found.union(part)
    together = lambda column: F.array_sort(F.array_distinct(F.flatten(F.collect_list(column))))
    return found.groupBy(F.col("key").alias(key)).agg(
        F.max("n_words").alias("n_words"), together("hits").alias("hits"), together("items").alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """Drop the documents in which a benchmark passage stands; rows without a key stay."""
    found = benchmark_overlap(docs, benchmark, key, **options).where(F.size("hits") > 0).select(F.col(key).alias("_hit"))
    return docs.join(found, docs[key] == found["_hit"], "left_anti")
