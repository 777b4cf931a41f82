"""Hard negatives for contrastive training, found by rotated one-bit codes.

An anchor's positives are the rows of its own label most like it. Its hard negatives are rows
of other labels that are nearly, but not quite, as much like it as a positive.

Every vector o is rotated and reduced to the signs of its components. The signs, scaled to
length one, form the code vector x; stored with it is the alignment a = o·x. What x leaves of
o is orthogonal to x and has length (|o|² - a²)½. So for an anchor q

    o·q = a(x·q) ± (|o|² - a²)½ (|q|² - (x·q)²)½       (Cauchy-Schwarz)

and x·q is a few popcounts on the bits of q. These intervals never miss. Only rows whose
interval reaches the wanted scores are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertally.llm.frames import store
from ordertally.llm.vectors import SHARD_ROWS, filled, matrices, store_shards, visit_shards, width_of

SEED = 20
PLANES = 6  # bits of each component of a rotated anchor
ROUNDING = 1e-9  # share by which intervals are widened, so that rounding cuts nothing
BATCH = 256  # anchors whose intervals are computed at once

PAIR = ["anchor_id", "id", "score"]
TRIPLE = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]


def rotation(width: int) -> np.ndarray:
    """A random rotation, the same for every task."""
    turned, sizes = np.linalg.qr(np.random.default_rng(SEED).normal(size=(width, width)))
    return turned * np.sign(np.diag(sizes))


def pack(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    packed = np.packbits(bits, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One-bit code of each vector, and its inner product with its code vector."""
    turned = vectors @ turn
    return pack(turned > 0), np.abs(turned).sum(axis=1) / np.sqrt(max(1, len(turn)))


def intervals(anchors: np.ndarray, turn: np.ndarray, codes: np.ndarray, alignment: np.ndarray,
              length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest inner product that each anchor can have with each encoded vector."""
    width = max(1, len(turn))
    turned = anchors @ turn
    # Components become PLANES-bit numbers; what that changes is at most ``off`` long.
    low = turned.min(axis=1, initial=0)
    step = np.maximum(turned.max(axis=1, initial=0) - low, 1e-300) / (2 ** PLANES - 1)
    levels = np.rint((turned - low[:, None]) / step[:, None]).astype(np.uint8)
    near = low[:, None] + levels * step[:, None]
    off = np.linalg.norm(turned - near, axis=1)[:, None]
    ones = np.zeros((len(anchors), len(codes)))
    sizes = np.zeros(len(codes))
    for word in range(codes.shape[1]):
        sizes += np.bitwise_count(codes[:, word])
        for plane in range(PLANES):
            bits = pack((levels >> plane) & 1)[:, word]
            ones += np.bitwise_count(bits[:, None] & codes[:, word]) * float(1 << plane)
    # Components with a set bit count as positive, all others as negative.
    positive = low[:, None] * sizes + step[:, None] * ones
    along = (2 * positive - near.sum(axis=1)[:, None]) / np.sqrt(width)
    squares = (anchors.astype(float) ** 2).sum(axis=1)[:, None]
    left = np.sqrt(np.maximum(length ** 2 - alignment ** 2, 0))
    across = np.sqrt(np.maximum(squares - np.maximum(np.abs(along) - off, 0) ** 2, 0))
    spread = alignment * off + left * across + ROUNDING * (1 + np.sqrt(squares) * length)
    return alignment * along - spread, alignment * along + spread


def add_codes(rows: DataFrame, width: int) -> DataFrame:
    """Add the columns ``code``, ``alignment`` and ``length`` of each vector."""
    added = T.StructType([*rows.schema.fields, *T.StructType.fromDDL(
        "code binary, alignment double, length double").fields])
    names = added.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(width)
        for batch in batches:
            vectors = filled(pa.chunked_array([batch.column("vector")]), width)
            codes, alignment = encode(vectors, turn)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(alignment),
                 pa.array(np.linalg.norm(vectors.astype(float), axis=1))],
                names=names)

    return rows.mapInArrow(run, added)


class Meeting:
    """The anchors that visit one shard, and its rows."""

    def __init__(self, anchors: pa.Table, rows: pa.Table, width: int):
        self.turn = rotation(width)
        self.anchors, self.vectors = matrices(anchors["vector"], rows["vector"], width)
        self.anchor_ids, self.ids = anchors["id"].to_numpy(), rows["id"].to_numpy()
        labels = np.concatenate((anchors["label"].to_numpy(), rows["label"].to_numpy()))
        labels = np.unique(labels, return_inverse=True)[1]
        self.anchor_labels, self.labels = labels[:len(anchors)], labels[len(anchors):]
        self.codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint64).reshape(len(rows), -1)
        self.alignment, self.length = rows["alignment"].to_numpy(), rows["length"].to_numpy()

    def bounds(self, of_label: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Each anchor with the rows of its own label (itself left out), or of all others, and
        the lowest and highest score that each of these rows can have."""
        for label in np.unique(self.anchor_labels):
            rows = np.flatnonzero((self.labels == label) == of_label)
            anchors = np.flatnonzero(self.anchor_labels == label)
            for some in np.split(anchors, range(BATCH, len(anchors), BATCH)):
                low, high = intervals(self.anchors[some], self.turn, self.codes[rows], self.alignment[rows],
                                      self.length[rows])
                for at, anchor in enumerate(some):
                    others = self.ids[rows] != self.anchor_ids[anchor]
                    yield anchor, rows[others], low[at, others], high[at, others]

    def scores(self, anchor: int, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and their exact scores, the highest first, ties by id."""
        values = self.vectors[rows] @ self.anchors[anchor]
        order = np.argsort(-values, kind="stable")
        return rows[order], values[order].astype(np.int64)


def _table(names: list[str], found: list[tuple]) -> pa.Table:
    columns = zip(*found) if found else [()] * len(names)
    return pa.table([pa.array(column, pa.int64()) for column in columns], names)


def _longs(names: list[str]) -> str:
    return ", ".join(f"{name} long" for name in names)


def mine_hard_negatives(rows: DataFrame, is_anchor: F.Column, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Find the hard negatives of each positive of each anchor.

    ``rows`` has ``id``, ``vector`` (whole numbers) and ``label``, each id once, as
    :func:`~ordertally.llm.vectors.whole_vectors` returns them; ``is_anchor`` is a condition on
    ``id``. A score is the inner product with the anchor; higher ones come first, ties by id. An
    anchor's positives are the first ``positives`` other rows of its label. The hard negatives
    of a positive are the first ``negatives`` rows of other labels that score no more than it,
    and at least ``least_percent`` of its score; there may be none.

    Returns ``anchor_id, positive_id, rank`` (from 1), ``negative_id, positive_score,
    negative_score``. Scores must fit a long.
    """
    width = width_of(rows)
    stored, shards = store_shards(add_codes(rows, width), shard_rows)
    everywhere = F.sequence(F.lit(0), F.lit(shards - 1)).alias("shards")
    anchors = stored.where(is_anchor).select("id", "vector", "label", everywhere)

    def find_positives(some: pa.Table, shard: pa.Table) -> pa.Table:
        meeting, found = Meeting(some, shard, width), []
        for anchor, near, low, high in meeting.bounds(of_label=True):
            sure = np.partition(low, -positives)[-positives] if len(low) > positives else -np.inf
            best, values = meeting.scores(anchor, near[high >= sure])
            found += [(meeting.anchor_ids[anchor], meeting.ids[row], value)
                      for row, value in zip(best[:positives], values[:positives])]
        return _table(PAIR, found)

    def find_negatives(some: pa.Table, shard: pa.Table) -> pa.Table:
        meeting, found = Meeting(some, shard, width), []
        wanted = some["positives"].to_pylist()
        for anchor, near, low, high in meeting.bounds(of_label=False):
            limits = [p["score"] for p in wanted[anchor] if p["score"] >= 0]  # others have no negatives
            if not limits:
                continue
            best, values = meeting.scores(
                anchor, near[(high >= min(limits) * least_percent / 100) & (low <= max(limits))])
            for positive in wanted[anchor]:
                score = positive["score"]
                fits = np.flatnonzero((100 * values >= least_percent * score) & (values <= score))[:negatives]
                found += [(meeting.anchor_ids[anchor], positive["id"], score, meeting.ids[best[i]], values[i])
                          for i in fits]
        return _table(TRIPLE, found)

    def first(found: DataFrame, n: int, group: list[str], row: str, score: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc(score), row)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    pairs = first(visit_shards(anchors, stored, find_positives, _longs(PAIR)), positives, ["anchor_id"], "id", "score")
    pairs = store(pairs.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives")), "positives")
    triples = visit_shards(anchors.join(pairs.withColumnRenamed("anchor_id", "id"), "id"), stored, find_negatives, _longs(TRIPLE))
    return first(triples, negatives, ["anchor_id", "positive_id"], "negative_id", "negative_score").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
