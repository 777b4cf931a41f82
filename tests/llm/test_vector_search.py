"""Searches over vectors, compared with scoring every pair of rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordertally.llm import ball_tree, hard_negatives, vectors

ROWS = "vec_id long, embedding array<double>, label int, id string, shard string, score string"


def made_up(n: int = 400, width: int = 70) -> list[tuple]:
    """Vectors around a few centres, with nulls, copies, short ones and repeated ids."""
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    rows = [(i, [c + rng.gauss(0, 0.4) for c in centres[i % 6]], rng.randrange(3)) for i in range(n)]
    rows += [(n + i, rows[7][1], i % 3) for i in range(150)]  # many equal vectors
    rows += [(n + 200, None, 1), (n + 201, [1.0, None], 1), (n + 202, [math.nan] * width, 1), (None, [1.0], 1),
             (n + 203, [math.inf] * width, 2), (n + 204, [], 0), (n + 205, [0.5, -0.5], 1), (n + 206, [0.0] * width, None)]
    rows += rows[:5] + [(9, [-1.0] * width, 0)]
    return rows


def usable(rows: list[tuple], labelled: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    best = {}
    for key, vector, label in rows:
        if key is None or vector is None or (labelled and label is None) or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        whole = [math.floor(256 * x) for x in vector]
        best[key] = min(best.get(key, (whole, label)), (whole, label)) if labelled else (min(best.get(key, (whole,))[0], whole), 0)
    width = max(len(v) for v, _ in best.values())
    ids = sorted(best)
    return (np.array(ids), np.array([best[i][0] + [0] * (width - len(best[i][0])) for i in ids]),
            np.array([best[i][1] for i in ids]))


def ranked(matrix: np.ndarray, row: int) -> tuple[np.ndarray, np.ndarray]:
    scores = matrix @ matrix[row]
    order = np.argsort(-scores, kind="stable")
    return order[order != row], scores


def frame(spark, rows):
    return spark.createDataFrame([(*row, "x", "y", "z") for row in rows], ROWS).repartition(3)


@pytest.mark.parametrize("shard_rows,leaf_rows", [(8192, 16), (60, 8)])
def test_highest_inner_products_equal_those_of_all_pairs(spark, shard_rows, leaf_rows):
    rows = made_up()
    ids, matrix, _ = usable(rows, labelled=False)
    expected = set()
    for row in np.flatnonzero(ids % 3 == 0):
        order, scores = ranked(matrix, row)
        expected |= {(ids[row], k + 1, ids[other], scores[other]) for k, other in enumerate(order[:5])}
    got = ball_tree.highest_inner_products(vectors.whole_vectors(frame(spark, rows)), F.col("id") % 3 == 0, 5, shard_rows, leaf_rows)
    assert set(map(tuple, got.collect())) == expected


def test_search_among_fewer_rows_than_wanted_or_none(spark):
    search = lambda rows: ball_tree.highest_inner_products(vectors.whole_vectors(frame(spark, rows)), F.lit(True)).collect()
    assert search([]) == []
    assert search([(1, [1.0], 0)]) == []
    assert sorted(map(tuple, search([(1, [1.0], 0), (2, [2.0], 0)]))) == [(1, 1, 2, 131072), (2, 1, 1, 131072)]


def test_scores_beyond_floating_point_stay_exact(spark):
    big = float(2 ** 22)
    rows = [(i, [big, float(i) / 256, 1.0], 0) for i in range(8)]
    got = ball_tree.highest_inner_products(vectors.whole_vectors(frame(spark, rows)), F.col("id") == 1, 3)
    assert [(r["id"], r["score"]) for r in got.orderBy("rank").collect()] == [
        (i, (256 * 2 ** 22) ** 2 + i + 256 ** 2) for i in (7, 6, 5)]


@pytest.mark.parametrize("shard_rows", [8192, 60])
def test_hard_negatives_equal_those_of_all_pairs(spark, shard_rows):
    rows = made_up()
    ids, matrix, labels = usable(rows, labelled=True)
    expected = set()
    for row in np.flatnonzero(ids % 4 == 0):
        order, scores = ranked(matrix, row)
        negatives = order[labels[order] != labels[row]]
        for positive in order[labels[order] == labels[row]][:5]:
            fits = (80 * scores[positive] <= 100 * scores[negatives]) & (scores[negatives] <= scores[positive])
            expected |= {(ids[row], ids[positive], k + 1, ids[n], scores[positive], scores[n])
                         for k, n in enumerate(negatives[fits][:5])}
    got = hard_negatives.mine_hard_negatives(vectors.whole_vectors(frame(spark, rows), label="label"), F.col("id") % 4 == 0,
                                             shard_rows=shard_rows)
    assert len(expected) > 300 and set(map(tuple, got.collect())) == expected


def test_no_negatives_without_rows(spark):
    rows = vectors.whole_vectors(frame(spark, []), label="label")
    assert hard_negatives.mine_hard_negatives(rows, F.lit(True)).collect() == []


def test_intervals_hold_the_exact_score():
    rng = np.random.default_rng(3)
    rows, anchors = rng.normal(size=(300, 100)), rng.normal(size=(40, 100))
    rows[0], anchors[0] = 0, 0
    turn = hard_negatives.rotation(100)
    low, high = hard_negatives.intervals(anchors, turn, *hard_negatives.encode(rows, turn), np.linalg.norm(rows, axis=1))
    exact = anchors @ rows.T
    assert (low <= exact).all() and (exact <= high).all()
    assert (high - low).mean() < 2 * np.linalg.norm(anchors, axis=1).mean() * np.linalg.norm(rows, axis=1).mean()
