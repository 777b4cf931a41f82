"""The columns that the ready-to-run jobs report, against plain Python over made-up tables.

The tables repeat whole rows; a job may report such a row once or each time.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import Counter

import pytest

from ordertally.llm import jobs
from ordertally.llm.frames import new_folder
from tests.llm.test_corpus_operators import PERSONAL, TEXTS, plain_fingerprint, plain_groups, plain_spans, prose, words

DOCUMENTS = [*TEXTS, *PERSONAL[:4], prose(2, 12), prose(7, 50) + " end", "start " + prose(7, 50), prose(1, 119), "¿? 12"]
ITEMS = [("a1", prose(2, 12)), ("a2", prose(1, 30)), ("b", "One one"), ("c", None), ("d", "...")]
PAGES = [None, "", "<p>a</p>", "<p>a</p>", "é\n\n", "<p>a</p>"]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fold(key: int, folds: int) -> int:
    return zlib.crc32(str(key).encode()) % folds


@pytest.fixture(scope="module")
def folder(spark):
    path = new_folder(spark, "test_jobs")
    docs = [(i, t, ("en", "xx")[i % 2], "s") for i, t in enumerate(DOCUMENTS)]
    tables = {
        "documents": (docs + docs[5:7] + docs[:2], "doc_id long, text string, lang string, source string"),
        "benchmark": (ITEMS + ITEMS[:1], "item_id string, text string"),
        "pages": ([(i, f"http://x/{i}", t) for i, t in enumerate(PAGES)], "page_id long, url string, html string"),
        "labels": ([(i, i % 2, 0) for i in range(len(docs))], "doc_id long, quality int, toxic int")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{path}/{name}.parquet")
    return path


def reported(found, *columns: str) -> dict[int, tuple]:
    """The reported columns of each document; repeated rows must agree."""
    rows = {tuple(r) for r in found.select(found.columns[0], *columns).collect()}
    assert len(rows) == len({r[0] for r in rows})
    return {r[0]: r[1:] for r in rows}


def test_near_duplicate_groups(spark, folder):
    prints = {i: plain_fingerprint(t) for i, t in enumerate(DOCUMENTS)}
    groups = plain_groups(prints)
    assert reported(jobs.near_duplicate_groups(spark, folder), "fingerprint", "component_id") == {
        i: (f"{prints[i]:016x}", groups[i]) for i in prints}


def test_page_archives(spark, folder):
    expected = {}
    for i, html in enumerate(PAGES):
        data = (html or "").encode()
        last = max(j for j, other in enumerate(PAGES) if (other or "").encode() == data)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected[i] = (len(data), digest, "response" if last == i else "revisit", None if last == i else last)
    columns = ("payload_bytes", "payload_digest", "record_type", "refers_to")
    assert reported(jobs.page_archives(spark, folder), *columns) == expected


def test_quality_drops_what_fails_the_base_rule(spark, folder):
    rows = reported(jobs.document_quality(spark, folder), "n_words", "base_failed", "kept")
    assert {i: n for i, (n, _, _) in rows.items()} == {i: len(words(t)) for i, t in enumerate(DOCUMENTS)}
    assert all(failed or n >= 20 for n, failed, _ in rows.values())
    assert not any(failed and kept for _, failed, kept in rows.values())


def test_shards_are_even_and_without_gaps(spark, folder):
    rows = jobs.shuffled_shards(spark, folder).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert len(rows) == len(DOCUMENTS) + 4 and set(sizes) <= set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r["shard"], r["slot"]) for r in rows} == {(shard, slot) for shard, n in sizes.items() for slot in range(n)}
    for r in rows:
        data = (DOCUMENTS[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["grown_shard"]) == (len(data) + 1, zlib.crc32(data), None)


def test_languages_and_quality_scores(spark, folder):
    for i, (held_out, lang, score) in reported(jobs.document_languages(spark, folder), "held_out", "lang_pred", "score").items():
        letters = any(c.isalpha() for c in DOCUMENTS[i] or "")
        assert held_out == (fold(i, 4) == 2) and 0 <= score <= 1
        assert lang in ({"en", "xx"} if letters else {"und"})
    for i, (held_out, score, predicted) in reported(jobs.document_quality_scores(spark, folder), "held_out", "score", "predicted").items():
        assert held_out == (fold(i, 5) == 0) and 0 <= score <= 1 and predicted == (score >= 0.3)


def test_personal_data_digests(spark, folder):
    expected = {}
    for i, text in enumerate(DOCUMENTS):
        spans = plain_spans(text)
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        expected[i] = (*[sum(s[3] == kind for s in spans) for kind in ("email", "ip", "card", "phone")], sha256(listed))
    found = jobs.document_personal_data(spark, folder)
    assert reported(found, "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == expected


def test_benchmark_leaks(spark, folder):
    lower = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in ITEMS:
        want = lower(text)
        for at in range(max(1, len(want) - 9) if want else 0):
            windows.setdefault(tuple(want[at:at + 10]), set()).add(item)
    expected = {}
    for i, text in enumerate(DOCUMENTS):
        have, hits, items = lower(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(have) - size + 1):
                if found := windows.get(tuple(have[at:at + size])):
                    hits |= set(range(at, at + size))
                    items |= found
        expected[i] = (len(have), len(hits), len(items), sha256(",".join(sorted(items))), bool(hits))
    columns = ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert reported(jobs.benchmark_leaks(spark, folder), *columns) == expected


def test_recurring_passages(spark, folder):
    stored = [*DOCUMENTS, *DOCUMENTS[5:7], *DOCUMENTS[:2]]
    windows = Counter(tuple(w[i:i + 35]) for w in map(words, stored) for i in range(len(w) - 34))
    expected = {}
    for i, text in enumerate(DOCUMENTS):
        have = words(text)
        gone = {at + k for at in range(len(have) - 34) if windows[tuple(have[at:at + 35])] > 1 for k in range(35)}
        expected[i] = (len(have), len(gone), sha256(" ".join(w for at, w in enumerate(have) if at not in gone)))
    assert reported(jobs.recurring_passages(spark, folder), "n_words", "n_removed", "kept_sha256") == expected
