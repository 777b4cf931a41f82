"""Near-duplicate groups by SimHash fingerprints and sharded BK-trees.

A fingerprint has one bit for each of 64 votes over the hashes of a text's word
shingles, so similar texts differ in few bits. Fingerprints within ``radius`` bits are
linked, and documents that links connect form a group.

Two fingerprints within ``radius`` bits that are cut into ``blocks`` blocks agree in at
least ``blocks - radius`` of them. Each combination of so many blocks is a shard key:
linked fingerprints meet in at least one shard. Every shard builds a BK-tree, whose
children are keyed by their distance to the parent, and looks its own members up in it,
following only edges within the radius. Shards travel by shuffle and are never
broadcast, since their size has no bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.llm.components import connected_components
from ordertally.llm.frames import add_text_columns, cut_lineage
from ordertally.llm.words import LOWER_ASCII, NOT_SPACE, join_words, split_words

SHINGLE_WORDS = 4
RADIUS = 4
BLOCKS = 7
HASH_SEED = 42


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text as unsigned 64-bit numbers; 0 for a text without words."""
    words = split_words(texts, NOT_SPACE, LOWER_ASCII)
    data, _, starts = join_words(words)
    ends = starts + (words.ends - words.starts)
    counts = words.counts()
    length = np.minimum(np.repeat(counts, counts), shingle_words)
    first = np.flatnonzero(words.remaining() >= length)
    last = first + length[first] - 1
    view, digest = memoryview(data), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(view[a:b], HASH_SEED) for a, b in
                          zip(starts[first].tolist(), ends[last].tolist())),
                         dtype=np.uint64, count=len(first))
    shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    bounds = np.concatenate(([0], np.cumsum(shingles)))
    out = np.zeros(len(texts), dtype=np.uint64)
    weights = np.uint64(1) << np.arange(64, dtype=np.uint64)
    for text in np.flatnonzero(shingles):
        votes = np.zeros(64, dtype=np.int64)
        for at in range(bounds[text], bounds[text + 1], 1 << 16):
            part = hashes[at:min(at + (1 << 16), bounds[text + 1])]
            bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            votes += bits.sum(axis=0, dtype=np.uint32)
        out[text] = weights[2 * votes > shingles[text]].sum()
    return out


def tree_groups(values: np.ndarray, radius: int) -> np.ndarray:
    """Label distinct fingerprints so that those joined by steps within ``radius`` bits agree.

    The values form a BK-tree: the first is the root, the rest hang below it by their
    distance to the root, and each such subtree is built alike. All values are looked up
    at once. At a node, a search goes on only below edges whose distance differs from its
    own distance by at most the radius. Where a subtree is one group already, its own group
    no longer searches it; so the time for many nearly equal values grows little faster than they.
    """
    above = np.arange(len(values))  # leads from each value, in steps, to its group's label

    def labels(members: np.ndarray) -> np.ndarray:
        found = above[members]
        while not np.array_equal(found, further := above[found]):
            found = further
        above[members] = found
        return found

    everyone = np.arange(len(values))
    todo = [(everyone, everyone)]
    while todo:
        members, seekers = todo.pop()
        groups = labels(members)
        if (groups == groups[0]).all():
            seekers = seekers[labels(seekers) != groups[0]]
        root, below = members[0], members[1:]
        away = np.bitwise_count(values[seekers] ^ values[root]).astype(np.int16)
        linked = np.append(labels(seekers[away <= radius]), groups[0])
        above[linked] = linked.min()
        edges = np.bitwise_count(values[below] ^ values[root]).astype(np.int16)
        for edge in np.unique(edges):
            follow = seekers[np.abs(away - edge) <= radius]
            if len(follow):
                todo.append((below[edges == edge], follow))
    return labels(everyone)


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _search_shards(radius: int):
    """Search the BK-tree of every shard in a task's rows, which come sorted by shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        for batch in _with_end(batches):
            shard, value = kept
            if batch is not None:
                shard = np.concatenate((shard, batch.column(0).to_numpy()))
                value = np.concatenate((value, batch.column(1).to_numpy()))
            cuts = np.flatnonzero(np.diff(shard)) + 1
            bounds = np.concatenate(([0], cuts, [len(shard)] if batch is None else []))
            bounds = bounds.astype(np.int64)
            kept = shard[bounds[-1]:], value[bounds[-1]:]
            left, right = [], []
            for i in np.flatnonzero(np.diff(bounds) > 1):
                members = value[bounds[i]:bounds[i + 1]]
                labels = tree_groups(members.view(np.uint64), radius)
                linked = labels != np.arange(len(members))
                left.append(members[labels[linked]])
                right.append(members[linked])
            if left:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)),
                                                  pa.array(np.concatenate(right))], names=["a", "b"])

    return run


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints (one long column) within ``radius``
    bits of each other. Groups are linked as stars, so there are fewer links than
    fingerprints in a shard."""
    value = F.col(prints.columns[0])
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
             for chosen in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = F.explode(F.array(*[F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(m)))
                                 for i, m in enumerate(signed)]))
    return (prints.where(value.isNotNull()).distinct().select(shards.alias("shard"), value.alias("value"))
            .repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(_search_shards(radius), "a long, b long"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS,
                    blocks: int = BLOCKS) -> DataFrame:
    """Find the group of near copies that each document belongs to.

    Returns one row per row of ``docs``: the key, ``fingerprint`` (long) and
    ``component_id``, the smallest key that links within ``radius`` bits reach, its own
    included. A null or empty text has fingerprint 0 and is linked like any other. A row
    whose key is null gets the group's smallest key, or null if the group has none.
    Other columns of ``docs`` are not read.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(fingerprints(texts, shingle_words).view(np.int64))]

    prints = cut_lineage(add_text_columns(docs.select(F.col(key).alias("key"), F.col(text).alias("text")),
                                          "fingerprint long", compute).drop("text"))
    labels = connected_components(fingerprint_links(prints.select("fingerprint"), radius, blocks))
    firsts = prints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    groups = (firsts.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("label", F.coalesce("label", "fingerprint")))
    smallest = groups.groupBy("label").agg(F.min("first").alias("component_id"))
    named = groups.join(smallest, "label").select("fingerprint", "component_id")
    return (prints.join(named, "fingerprint")
            .select(F.col("key").alias(key), "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         **options) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest key.

    Rows that repeat a key count as one document and stay or go together; rows without a
    key stay, as nothing names them.
    """
    groups = near_duplicates(docs, key, text, **options)
    copies = groups.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("_copy")).distinct()
    return docs.join(copies, docs[key] == copies["_copy"], "left_anti")
