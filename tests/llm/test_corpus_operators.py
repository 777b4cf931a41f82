"""Corpus operators on small tables made up for the tests, compared with plain Python.

The tables hold nulls, empty and long texts, repeated rows and columns whose names clash with
those that the operators add.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ordertally.llm import (archives, decontaminate, language, passages, personal_data, pieces, quality,
                            quality_model, sharding, simhash)
from ordertally.llm.components import connected_components
from ordertally.llm.frames import new_folder

DOCS = "doc_id long, text string, shard string, score string, n_words string, component_id string, fingerprint string"


def prose(seed: int, n: int, vocabulary: int = 3000) -> str:
    """Words that carry no meaning, in a random but fixed order."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioulnrst", k=2 + rng.randrange(vocabulary) % 7)) for _ in range(n))


def table(spark, texts):
    """One document for each text, with ids from 0 and further columns of clashing names."""
    return spark.createDataFrame([(i, t, "s", None, "x", "y", None) for i, t in enumerate(texts)], DOCS).repartition(3)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


TEXTS = [None, "", " \n\t", "one", "One one", prose(1, 120), prose(1, 120), prose(1, 120) + " more",
         prose(2, 60) + "\n" + prose(1, 50), prose(3, 40000), "é ü " * 50, prose(4, 20).upper(), "a b " * 40]


# --- near duplicates ---------------------------------------------------------------------

def plain_fingerprint(text):
    found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i:i + 4]) for i in range(max(1, len(found) - 3))] if found else []
    votes = Counter(b for s in shingles for h in [xxhash.xxh64_intdigest(s.encode(), 42)] for b in range(64) if h >> b & 1)
    return sum(1 << b for b, n in votes.items() if 2 * n > len(shingles))


def plain_groups(prints, radius=4):
    """Smallest id reachable by links, by going through all pairs again and again."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_near_duplicates_are_grouped_as_by_all_pairs(spark):
    texts = TEXTS + [prose(9, 400)] + [prose(9, 400).replace(" ", f" x{i} ", i) for i in range(1, 6)]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(table(spark, texts)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r["fingerprint"] % 2 ** 64 for i, r in got.items()} == prints
    assert {i: r["component_id"] for i, r in got.items()} == plain_groups(prints)
    kept = simhash.drop_near_duplicates(table(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(plain_groups(prints).values()))


def test_tree_finds_every_close_fingerprint(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(60)}
    for value in list(values):
        for _ in range(3):
            for bit in rng.sample(range(64), rng.randrange(1, 6)):
                value ^= 1 << bit
            values.add(value)
    rows = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "p long")
    labels = {r["node"] % 2 ** 64: r["label"] for r in connected_components(simhash.fingerprint_links(rows)).collect()}
    groups = plain_groups({v: v for v in values})
    seen = Counter((labels.get(v, v), groups[v]) for v in values)
    assert len({a for a, _ in seen}) == len({b for _, b in seen}) == len(seen)


def test_dense_fingerprints_are_grouped_as_by_all_pairs():
    rng = np.random.default_rng(7)
    for bits, flips in ((14, 3), (37, 9), (37, 30)):
        values = np.full(1500, 0x0123456789ABCDEF, dtype=np.uint64)
        for _ in range(flips):
            values ^= np.uint64(1) << rng.integers(0, bits, len(values)).astype(np.uint64)
        values = rng.permutation(np.unique(values))
        expected, before = np.arange(len(values)), None
        near = np.bitwise_count(values[:, None] ^ values) <= 4
        while before is None or (before != expected).any():
            before, expected = expected, np.where(near, expected, len(values)).min(axis=1)
        labels = simhash.tree_groups(values, 4)
        assert len(set(zip(labels, expected))) == len(set(labels)) == len(set(expected))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, 1001 + i) for i in range(50)] + [(5000, 5000), (None, 3)]
    labels = {r["node"]: r["label"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({labels[i] for i in range(201)}) == 1
    assert len({labels[1000 + i] for i in range(51)}) == 1
    assert len(set(labels.values())) == 2 and 5000 not in labels


# --- archives ----------------------------------------------------------------------------

@pytest.mark.parametrize("min_bytes", [0, 5])
def test_archives_store_equal_pages_once(spark, min_bytes):
    html = [None, "", "<p>a</p>", "<p>a</p>", "<p>\r\n\r\nWARC/1.1\r\n</p>", "<p>a</p>", "é\n\n", "ab", "ab"]
    pages = spark.createDataFrame([(i, f"http://x/{i} y", h, "z") for i, h in enumerate(html)],
                                  "page_id long, url string, html string, digest string")
    path = new_folder(spark, "test_archives")
    archives.write_archives(pages, path, min_bytes=min_bytes)
    got = {r["page_id"]: r for r in archives.read_archives(spark, path).collect()}
    assert len(got) == len(html)
    for i, text in enumerate(html):
        last = max(j for j, other in enumerate(html) if (other or "") == (text or ""))
        original = None if last == i or len((text or "").encode()) < min_bytes else last
        data = (text or "").encode()
        assert got[i]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (got[i]["payload_bytes"], got[i]["refers_to"]) == (len(data), original)
        assert got[i]["record_type"] == ("response" if original is None else "revisit")


def test_each_record_is_a_gzip_member_with_an_http_response(spark):
    # Random letters, so that the long page stays over 16 MB; made up for the test.
    long = base64.b64encode(random.Random(4).randbytes(13 << 20)).decode()
    pages = spark.createDataFrame([(1, "http://x/1", "<p>a</p>"), (2, "http://x/2", long), (3, None, "<p>a</p>")],
                                  "page_id long, url string, html string").coalesce(1)
    path = new_folder(spark, "test_members")
    archives.write_archives(pages, path)
    members = []
    for row in spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).collect():
        rest = bytes(row["content"])
        while rest:
            member = zlib.decompressobj(wbits=31)
            members.append(member.decompress(rest))
            rest = member.unused_data
    records = {int(re.search(rb"WARC-Record-ID: <urn:page:(\d+)>", m)[1]): m for m in members if m}
    assert len(records) == 3 and all(m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in records.values())
    for page, body in ((1, b""), (2, long.encode()), (3, b"<p>a</p>")):
        head, http, block = records[page][:-4].split(b"\r\n\r\n", 2)
        assert http.startswith(b"HTTP/1.1 200 OK\r\n") and block == body
        assert int(re.search(rb"Content-Length: (\d+)", head)[1]) == len(http) + 4 + len(body)
    assert {r["page_id"]: r["payload_bytes"] for r in archives.read_archives(spark, path).collect()} == {1: 8, 2: len(long), 3: 8}


# --- quality rules -----------------------------------------------------------------------

def test_quality_counts_equal_a_plain_count(spark):
    texts = TEXTS + ["a # b\na # b\n\n\na # b", "x" * 5000, ("same line here\n" * 30), "k&l <m> | $5 % *"]
    for row in quality.judge_quality(table(spark, texts)).collect():
        text = row["text"] or ""
        found = words(text)
        windows = Counter(tuple(found[i:i + 8]) for i in range(len(found) - 7))
        covered = {i + k for i in range(len(found) - 7) if windows[tuple(found[i:i + 8])] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if words(line)]
        assert row["n_words"] == len(found)
        assert row["word_chars"] == sum(map(len, found))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(covered)
        assert row["base_failed"] == (len(found) < 20 or 100 * len(covered) > 30 * len(found))


def test_compression_bands_reject_repeats_and_noise(spark):
    rng = random.Random(3)
    noise = " ".join("".join(chr(rng.randrange(33, 0x2000)) for _ in range(9)) for _ in range(400))
    repeats = " ".join(f"item {i} costs less than item {i + 1}" for i in range(400))
    clean = "The council met on Tuesday to hear from residents about the new bridge. " + prose(8, 300)
    kept = {r["doc_id"]: r["kept"] for r in quality.judge_quality(table(spark, [clean, noise, repeats])).collect()}
    assert kept == {0: True, 1: False, 2: False}


def test_texts_of_any_length_go_if_a_third_is_encoded_data(spark):
    # Made-up words, with made-up encoded data at the end or in the middle.
    texts, expected = [], []
    for size in (1000, 2048, 3000, 4095, 6143, 20000):
        plain, n = prose(size, size)[:size], size // 3 + 1
        data = base64.b64encode(random.Random(size).randbytes(size)).decode()[:n]
        middle = (size - n) // 2
        texts += [plain, plain[:-n] + data, plain[:middle] + data + plain[middle + n:]]
        expected += [True, False, False]
    rows = sorted(quality.judge_quality(table(spark, texts)).collect(), key=lambda r: r["doc_id"])
    assert [r["kept"] for r in rows] == expected


# --- sharding ----------------------------------------------------------------------------

def test_shards_hold_every_row_once_in_a_repeatable_random_order(spark):
    texts = [prose(i, 30) for i in range(100)] + TEXTS
    docs = table(spark, texts).drop("shard")
    orders = []
    for _ in range(2):
        path = new_folder(spark, "test_shards")
        sharding.write_shards(docs, path, shards=8, bucket_bytes=4096)
        rows = spark.read.parquet(path).collect()
        assert Counter((r["doc_id"], r["text"]) for r in rows) == Counter(enumerate(texts))
        sizes = Counter(r["shard"] for r in rows)
        assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1
        assert all(sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(n)) for s, n in sizes.items())
        orders.append([r["doc_id"] for r in sorted(rows, key=lambda r: (r["shard"], r["slot"]))])
    assert orders[0] == orders[1] != sorted(orders[0])


# --- language ----------------------------------------------------------------------------

SENTENCES = {
    "en": "the old man walked with his dog along the river and thought about what they would say to the children "
          "when it was time for them to leave the house which he had built".split(),
    "de": "der alte mann ging mit seinem hund am fluss entlang und dachte darüber nach was sie den kindern sagen "
          "würden wenn es zeit wäre das haus zu verlassen das er gebaut hatte".split(),
}


def test_texts_more_repetitive_than_most_are_dropped(spark):
    """Prose of a few lengths, and as long texts in which a filler stands between the words."""
    usual = [" ".join(str(hash((i, j)) % 10 ** 7) for j in range(n)) for i in range(60) for n in (60, 90, 130, 200)]
    filled = [" ".join(f"{hash((i, j)) % 10 ** 4} and" for j in range(n)) for i in range(60, 64) for n in (60, 90, 130)]
    judged = {r["doc_id"]: r for r in quality.judge_quality(table(spark, usual + filled)).collect()}
    assert all(judged[i]["kept"] for i in range(len(usual)))
    assert not any(judged[i]["kept"] for i in range(len(usual), len(judged)))
    assert not any(judged[i]["base_failed"] for i in judged)


def test_language_of_held_out_texts(spark):
    rng = random.Random(7)
    rows = [(i, " ".join(rng.choices(SENTENCES[lang], k=40)), lang) for i in range(60) for lang in [("en", "de")[i % 2]]]
    rows += [(60, None, "en"), (61, "12 !?", "de"), (62, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = language.learn_dictionaries(docs, F.col("doc_id") < 30)
    assert sorted(row["lang"] for row in learned.collect()) == ["de", "en"]
    for row in language.identify_language(docs, learned).collect():
        assert row["lang_pred"] == (row["lang"] if row["doc_id"] < 60 else "und")
        assert 0 <= row["score"] <= 1 and row["certain"] == (row["doc_id"] < 60)


def test_every_language_is_learned_wherever_its_text_stands(spark):
    """More languages than one block holds, the rare ones too; all texts open with one notice."""
    rng = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyz"
    own = {f"x{i}": ["".join(rng.choices(letters, k=7)) for _ in range(40)] for i in range(9)}
    notice = "all rights are reserved by whoever wrote this down " * 20
    rows = [(i, notice + " ".join(rng.choices(own[f"x{i % 9}"], k=400)), f"x{i % 9}") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = language.learn_dictionaries(docs, F.col("doc_id") < 45, dictionary_bytes=32 << 10)
    found = {r["doc_id"]: r for r in language.identify_language(docs, learned, block=4).collect()}
    assert all(found[i]["lang_pred"] == f"x{i % 9}" for i in range(90))
    whole = {r["doc_id"]: r for r in language.identify_language(docs, learned).collect()}
    assert found == whole
    tied = spark.createDataFrame([(name, bytearray(b"same words")) for name in "cab"], "lang string, dictionary binary")
    for block in (1, 2, 9):
        assert {r["lang_pred"] for r in language.identify_language(docs, tied, block=block).collect()} == {"a"}


# --- pieces ------------------------------------------------------------------------------

def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    import sentencepiece
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    model = pieces.read_model()
    texts = TEXTS[:9] + ["  two  spaces   ", "tab\tand\nline", "中文 🙂 ﬁ", "don't {}();", "x" * 3000]
    encoded = pieces.encode_pieces(table(spark, texts), model)
    expected = sentencepiece.SentencePieceProcessor(model_proto=model).encode([t or "" for t in texts])
    for row in pieces.decode_pieces(encoded, model).collect():
        assert row["pieces"] == expected[row["doc_id"]]
        assert row["decoded"] == (row["text"] or "")


def test_the_cache_of_words_stays_small(monkeypatch):
    """Passages without spaces are single words; none of them is kept."""
    import sentencepiece
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    monkeypatch.setattr(pieces, "CACHED_LETTERS", 20_000)
    model = pieces.read_model()
    coder, plain = pieces.PieceCoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(2)
    for turn in range(6):
        texts = ["".join(chr(rng.randrange(0x4E00, 0x5E00)) for _ in range(700)) + " " + prose(turn * 9 + i, 60) for i in range(9)]
        ids, offsets = coder.encode(texts)
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == plain.encode(texts)
        assert sum(map(len, coder.words)) + pieces.WORD_COST * len(coder.words) <= 20_000


def test_unigram_model_takes_the_best_sum_of_scores():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2
    proto = sentencepiece_model_pb2.ModelProto()
    proto.trainer_spec.model_type = 1
    proto.normalizer_spec.name = "identity"
    proto.normalizer_spec.add_dummy_prefix = True
    proto.normalizer_spec.remove_extra_whitespaces = False
    scores = {"▁": -2.0, "a": -3.0, "b": -3.1, "ab": -4.0, "▁a": -3.5, "ba": -3.9, "▁ab": -6.6, "bab": -6.2}
    for name, kind, score in [("<unk>", 2, 0.0), *((p, 1, s) for p, s in scores.items())]:
        proto.pieces.add(piece=name, type=kind, score=score)
    model = proto.SerializeToString()
    texts = ["abab ba b", "bbab aab", "a", "ab abba babab"]
    ids, offsets = pieces.PieceCoder(model).encode(texts)
    expected = sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == expected


# --- quality model -----------------------------------------------------------------------

def test_quality_model_tells_held_out_junk_from_prose(spark):
    texts = [prose(i, 80) if i % 2 else " ".join(w + "&&&" for w in prose(i, 80).split()) for i in range(200)]
    docs = table(spark, texts + [None, ""])
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(0, None), (None, 1)], "doc_id long, quality int")
    model = quality_model.learn_quality(docs, labels, F.col("doc_id") < 100)
    scores = {r["doc_id"]: r["score"] for r in quality_model.score_quality(docs, model).collect()}
    assert len(scores) == 202 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(100, 200))
    empty = quality_model.learn_quality(docs, labels.where("false"), F.lit(True))
    assert {r["score"] for r in quality_model.score_quality(docs, empty).collect()} == {0.5}


def test_shuffled_order_depends_on_the_rows_alone(spark):
    docs, orders = table(spark, [prose(i, 30) for i in range(400)]).drop("shard"), []
    for partitions in (3, 7):
        path = new_folder(spark, "test-order")
        sharding.write_shards(docs.repartition(partitions), path, bucket_bytes=4096)
        orders.append({(r["shard"], r["slot"]): r["doc_id"] for r in spark.read.parquet(path).collect()})
    assert orders[0] == orders[1]


# --- personal data -----------------------------------------------------------------------

def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    """Spans of the always reported kinds, by Python's regular expressions."""
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 12 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 9 <= len(d) <= 15)}
    return sorted((m.start(), place, m.end(), kind) for place, (kind, (pattern, check)) in enumerate(checks.items())
                  for m in re.finditer(pattern, text or "") if check(m[0], re.sub("[^0-9]", "", m[0])))


# Made-up addresses, numbers and accounts.
PERSONAL = ["a@b.c_d@e.f a@b@c.d", "1.2.3.4.5.6.7.8 001.2.3.4 256.1.1.1", "4111 1111 1111 1111, 4111 1111 1111 1112",
            "🙂 me@home.example +31 (0)20 555-0199", "x" * 20000 + "@", "9" * 20000, "+1+2 (333) 444-5555)"]


def test_personal_data_spans_equal_a_plain_search(spark):
    for row in personal_data.find_personal_data(table(spark, TEXTS + PERSONAL)).collect():
        base = [(s["start"], s["place"], s["end"], s["kind"]) for s in row["personal_data"] if s["place"] < 4]
        assert base == plain_spans(row["text"])


def test_long_texts_full_of_personal_data(spark):
    # Made-up addresses; the text is far longer than the parts that are read at a time.
    text = "é 🙂 ".join(f"write to u{i}@mail.example or 10.0.0.{i % 300}, " for i in range(3000))
    docs = table(spark, [text]).withColumns({"_text": F.lit("own"), "personal_data": F.lit("own")})
    row = personal_data.find_personal_data(docs).first()
    assert [(s["start"], s["place"], s["end"], s["kind"]) for s in row["personal_data"]] == plain_spans(text)
    clean = personal_data.redact_personal_data(docs).first()
    expected, at = "", 0
    for start, _, end, kind in plain_spans(text):
        expected, at = f"{expected}{text[at:start]}<{kind.upper()}>", end
    assert clean["text"] == expected + text[at:]
    assert (clean["_text"], clean["personal_data"], row["_text"]) == ("own", "own", "own")


def test_checksums_and_context_decide_on_further_kinds(spark):
    texts = ["IBAN GB82 WEST 1234 5698 7654 32", "IBAN GB83 WEST 1234 5698 7654 32", "call 415 555 0134", "no 415 555 0134"]
    found = {r["doc_id"]: [s["kind"] for s in r["personal_data"]]
             for r in personal_data.find_personal_data(table(spark, texts)).collect()}
    assert found == {0: ["iban"], 1: [], 2: ["local_phone"], 3: []}
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact_personal_data(table(spark, [*texts, None, PERSONAL[3]])).collect()}
    assert clean == {0: "IBAN <IBAN>", 1: texts[1], 2: "call <LOCAL_PHONE>", 3: texts[3], 4: None, 5: "🙂 <EMAIL> <PHONE>"}


def test_account_numbers_end_where_their_country_says(spark):
    # Published example numbers, with made-up bank codes and words around them.
    numbers = ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "ES91 2100 0418 4502 0005 1332", "NO93 8601 1117 947",
               "SE45 5000 0000 0583 9825 7466", "PL61 1090 1014 0000 0712 1981 2874", "DE89 3704 0044 0532 0130 00",
               "RO49 AAAA 1B31 0075 9384 0000", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"]
    numbers += [number.replace(" ", "") for number in numbers]
    around = ["{}", "pay {} BIC GKCCBEBB", "{} GKCCBEBB", "{} 2024 EUR", "NR12 {} ABCD", "BE12 {}.", "{0} {0}"]
    texts = [form.format(number) for number in numbers for form in around]
    for row in personal_data.find_personal_data(table(spark, texts)).collect():
        found = [row["text"][s["start"]:s["end"]] for s in row["personal_data"] if s["kind"] == "iban"]
        number, form = divmod(row["doc_id"], len(around))
        assert found == [numbers[number]] * (2 if form == 6 else 1), row["text"]


# --- benchmark decontamination -----------------------------------------------------------

@pytest.mark.parametrize("block_bytes", [8 << 20, 200])
def test_benchmark_passages_are_found_word_for_word(spark, block_bytes):
    lower = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(1, prose(1, 30)), (2, "Two-words"), (3, None), (None, "one"), (10, prose(2, 12)), (11, "..."), (12, "a b " * 8)]
    texts = TEXTS + [prose(2, 12).replace(" ", " - "), "two WORDS two, words", prose(1, 30)[1:]]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.benchmark_overlap(table(spark, texts), benchmark, block_bytes=block_bytes)
    got = {r["doc_id"]: (r["n_words"], r["hits"], r["items"]) for r in found.collect()}
    for i, text in enumerate(texts):
        have, hits, named = lower(text), set(), set()
        for item, passage in items:
            want = lower(passage)
            size = min(10, len(want))
            for at in range(len(want) - size + 1 if want and item is not None else 0):
                for start in range(len(have) - size + 1):
                    if have[start:start + size] == want[at:at + size]:
                        hits |= set(range(start, start + size))
                        named.add(str(item))
        assert got[i] == (len(have), sorted(hits), sorted(named))


# --- recurring passages ------------------------------------------------------------------

def test_recurring_passages_go_and_all_else_stays(spark):
    texts = TEXTS + [prose(7, 50) + " end", "start " + prose(7, 50), " ".join(words(prose(7, 50))[:34]), prose(5, 34), prose(5, 34)]
    found = [words(t) for t in texts]
    windows = Counter(tuple(w[i:i + 35]) for w in found for i in range(len(w) - 34))
    for row in passages.remove_recurring_passages(table(spark, texts), filter_bits=16, shard_bytes=2000).collect():
        have = found[row["doc_id"]]
        gone = {i + k for i in range(len(have) - 34) if windows[tuple(have[i:i + 35])] > 1 for k in range(35)}
        assert (row["n_words"], row["n_removed"]) == (len(have), len(gone))
        assert row["kept_text"] == " ".join(w for i, w in enumerate(have) if i not in gone)


def test_columns_of_other_steps_keep_their_values(spark):
    """Tables may have columns that are named like those the operators work with inside."""
    names = ["bucket", "record", "order", "row", "key", "_hit", "_copy", "kept", "place", "window"]
    docs = table(spark, [prose(i, 60) for i in range(5)] + [None]).withColumns({n: F.lit(f"own {n}") for n in names})
    path = new_folder(spark, "test_names")
    sharding.write_shards(docs.drop("shard"), path, bucket_bytes=2000)
    none = spark.createDataFrame([(1, "not there")], "item_id long, text string")
    results = {
        "shards": spark.read.parquet(path), "passages": passages.remove_recurring_passages(docs, filter_bits=16),
        "quality": quality.drop_bad_texts(docs), "copies": simhash.drop_near_duplicates(docs),
        "benchmark": decontaminate.drop_contaminated(docs, none)}
    for name, result in results.items():
        rows = result.collect()
        assert len(rows) == (5 if name == "quality" else 6), name
        assert all(row[n] == f"own {n}" for row in rows for n in names), name
        assert name == "shards" or all(row["shard"] == "s" for row in rows), name


# --- empty tables ------------------------------------------------------------------------

def test_empty_tables_give_empty_results(spark):
    docs = table(spark, ["a"]).where("false")
    none = spark.createDataFrame([], "item_id long, text string")
    results = [
        simhash.near_duplicates(docs), quality.judge_quality(docs), language.identify_language(docs, language.learn_dictionaries(docs.withColumn("lang", F.lit("en")), F.lit(True))),
        decontaminate.benchmark_overlap(docs, none), personal_data.find_personal_data(docs),
        passages.remove_recurring_passages(docs, filter_bits=16)]
    assert [r.count() for r in results] == [0] * len(results)
    some = decontaminate.benchmark_overlap(table(spark, ["a b"]), none).collect()
    assert [(r["n_words"], r["hits"]) for r in some] == [(2, [])]
    path = new_folder(spark, "test_empty")
    archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert archives.read_archives(spark, path).count() == 0
    sharding.write_shards(docs, path + "-shards")
