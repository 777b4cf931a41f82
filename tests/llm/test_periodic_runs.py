"""Runs of repeated words, compared with trying every period at every place."""

from __future__ import annotations

import random

from ordertally.llm import jobs, periodic_runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run."""
    periods = {}
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - q:
            end = at
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            if end + q - at >= max(12, 2 * q):
                periods.setdefault((at, end + q), q)
            at = end + 1
    return sorted(((start, end - start, q) for (start, end), q in periods.items()), key=lambda run: (run[0], run[2]))


def made_up_texts(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    texts: list[str] = []
    for _ in range(n):
        words = [str(rng.randrange(rng.choice([2, 3, 60]))) for _ in range(rng.choice([5, 12, 40, 150]))]
        for _ in range(rng.randint(0, 2)):
            start, period = rng.randrange(len(words)), rng.randint(1, 15)
            for i in range(start + period, min(len(words), start + period * rng.randint(2, 9))):
                words[i] = words[i - period]
        texts.append(" ".join(words + (texts[-1].split() if texts and rng.random() < 0.2 else [])))
    return texts


TEXTS = [None, "", " \n", "one", "a " * 11, "a " * 12, "a\tb\n" * 6, "x " + "a b c " * 5 + "a y", "ab " * 30_000,
         "é ü " * 9, *["a b c " * 40] * 3]


def test_runs_equal_those_found_by_trying_every_period(spark):
    texts = TEXTS + made_up_texts(250, 1)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(2)
    got = {r["doc_id"]: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        if len(words) > 10_000:
            assert [tuple(r) for r in got[i]["runs"]] == [(0, 30_000, 1)] and got[i]["collapsed_text"] == "ab"
            continue
        runs = plain_runs(words)
        assert [tuple(r) for r in got[i]["runs"]] == runs, text
        kept = [w for at, w in enumerate(words) if not any(s + q <= at < s + n for s, n, q in runs)]
        assert got[i]["collapsed_text"] == " ".join(kept)
    assert periodic_runs.collapse_runs(docs.where("doc_id < 0")).count() == 0


def test_report_names_the_longest_run(spark):
    text = "a " * 13 + "x " + "b c " * 6 + "y " + "d e " * 7
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in jobs.repeated_stretches(docs).collect()}
    assert tuple(rows[1])[1:6] == (3, 27, 14, 2, 7000)
    assert tuple(rows[2])[1:6] == (0, None, None, None, None) and rows[2]["runs_sha256"] == rows[2]["collapsed_sha256"]
