"""Encoding, archives and patterns against the libraries and brute force, on small made-up rows."""

import base64
import hashlib
import os
import random
import re
import struct

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from salesmart.llm import byte_pairs, personal_data, token_files, web_archives

TEXTS = [
    (3, "Hello, world! It's 12 o'clock.\n\nNew  paragraph"),
    (1, None),
    (2, ""),
    (5, "ünï 😀 \x01 mark \t tabs\r\n"),
    (4, "word " * 3000),
    (6, "a" * 2500),
    (7, "Hello, world! It's 12 o'clock.\n\nNew  paragraph"),
    (8, "fields\x1fand\x1erecords \x1c\x1d, apart."),
    (9, "the last one"),
]


@pytest.fixture
def documents(spark):
    # "tokens" and "key" clash with names that the operators use themselves.
    rows = [(i, text, "x", 1) for i, text in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, tokens string, key int")


def _ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _reference():
    with open(_ranks(), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in file)}
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_byte_pairs_equal_the_library_and_decode_back(documents):
    encoded = byte_pairs.encode(documents, _ranks())
    found = {r.doc_id: r for r in byte_pairs.decode(encoded, _ranks()).collect()}
    encoding = _reference()
    for key, text in TEXTS:
        assert found[key].tokens == encoding.encode_ordinary(text or "")
        assert bytes(found[key].bytes).decode() == (text or "")


def test_long_pieces_merge_like_the_library():
    with open(_ranks(), "rb") as file:
        pairs = byte_pairs.BytePairs(file.read())
    draw = random.Random(1)
    texts = ["ab" * 700 + "a", "-" * 333, "".join(draw.choices("abcdefgh", k=2000)), "aaaab" * 99]
    flat, size = pairs.encode(pa.array(texts))
    encoding = _reference()
    for text, ids in zip(texts, np.split(flat, np.cumsum(size)[:-1]), strict=True):
        assert ids.tolist() == encoding.encode_ordinary(text)


def test_text_without_spaces_merges_together_not_piece_by_piece(monkeypatch):
    with open(_ranks(), "rb") as file:
        pairs = byte_pairs.BytePairs(file.read())
    draw, queries = random.Random(6), []
    monkeypatch.setattr(pairs, "_merge", lambda some, query, inner=pairs._merge: queries.append(len(some)) or inner(some, query))
    texts = ["".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(30)) for _ in range(700)]
    flat, _ = pairs.encode(pa.array(texts))
    assert flat.tolist() == [i for ids in _reference().encode_ordinary_batch(texts) for i in ids]
    assert sum(queries) == 700 and len(queries) <= 3


def test_every_character_before_symbols_has_the_librarys_ids():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    texts = [f"A{chr(c)}. {chr(c)}, b" for c in range(0x10000) if not 0xD800 <= c < 0xE000]
    flat, size = token_files.TextTokenizer(definition).encode(pa.array(texts))
    expected = Tokenizer.from_str(definition).encode_batch_fast(texts, add_special_tokens=False)
    assert size.tolist() == [len(e.ids) for e in expected]
    assert flat.tolist() == [i for e in expected for i in e.ids]


def test_token_files_hold_all_ids_in_key_order(spark, documents, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(documents, path, f"{scratch}/all", end_id=2)
    found = {r.doc_id: r for r in token_files.read_token_files(spark, f"{scratch}/all").collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    for key, text in sorted(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (found[key].start, bytes(found[key].ids)) == (start, struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)
    some = token_files.read_token_files(spark, f"{scratch}/all", keys=[5, 3]).collect()
    assert {r.doc_id: r.start for r in some} == {k: found[k].start for k in (5, 3)}


def test_a_damaged_frame_is_noticed(tmp_path):
    path = tmp_path / "ids.zst"
    with open(path, "wb") as sink:
        writer = token_files.FrameWriter(sink)
        writer.add(1, np.arange(100))
        writer.finish()
    damaged = bytearray(path.read_bytes())
    damaged[20] ^= 255
    with pytest.raises(Exception):
        token_files.FrameReader(pa.BufferReader(bytes(damaged))).ids(0)


def test_empty_tables_give_empty_results(spark, documents, scratch):
    none = documents.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(none, path, f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").isEmpty()
    assert byte_pairs.encode(none, _ranks(), decoded="bytes").isEmpty()
    assert personal_data.find_personal_data(none).isEmpty()


def test_archives_share_payloads_and_merge_in_order(spark, scratch):
    pages = [
        (1, "https://www.b.example/x", "same"), (2, "http://a.example/", "same"), (3, None, None),
        (4, "http://a.example/", "ü"), (5, "http://[broken", ""), (6, "http://a.example/ a\nb", "same"),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    web_archives.write_archives(table, scratch + "/archives")
    rows = web_archives.merged_index(spark, scratch + "/archives").collect()
    order = [(r.url_key, r.time, r.key) for r in rows]
    assert order == sorted(order) and len(rows) == len(pages)
    assert {r.key: r.refers_to for r in rows} == {1: 6, 2: 6, 3: 5, 4: None, 5: None, 6: None}
    for r in rows:
        payload = (pages[r.key - 1][2] or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), digest)


def test_archives_of_many_captures_merge_from_stored_runs(spark, scratch, monkeypatch):
    monkeypatch.setattr(web_archives, "RUN_ROWS", 7)
    pages = spark.range(1_500).selectExpr("id AS page_id", "concat('http://h', id % 37, '.example/', id % 11) AS url", "id % 5 AS html", "1 AS file")
    web_archives.write_archives(pages.withColumn("html", pages.html.cast("string")).repartition(6), scratch + "/many")
    rows = web_archives.merged_index(spark, scratch + "/many").collect()
    order = [(r.url_key, r.time, r.key) for r in rows]
    assert order == sorted(order) and sorted(r.key for r in rows) == list(range(1_500))
    empty = pages.limit(0).withColumn("html", pages.html.cast("string"))
    web_archives.write_archives(empty, scratch + "/none")
    assert web_archives.merged_index(spark, scratch + "/none").isEmpty()


def test_loser_tree_merges_any_number_of_runs():
    draw = random.Random(2)
    for count in (0, 1, 2, 3, 7):
        runs = [
            sorted(({"url_key": draw.choice("ab"), "time": "", "key": draw.randrange(50)} for _ in range(draw.randrange(9))), key=web_archives._order)
            for _ in range(count)
        ]
        merged = [web_archives._order(c) for c in web_archives.LoserTree(runs)]
        assert merged == sorted(web_archives._order(c) for run in runs for c in run)


def _luhn(digits):
    doubled = [int(d) * 2 - 9 * (d > "4") if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def test_checked_spans_equal_plain_patterns(spark):
    """All addresses and numbers here are made up for the test."""
    plain = {
        0: (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        1: (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m.split("."))),
        2: (r"[0-9]([ -]?[0-9])+", lambda m: 14 <= len(re.sub(r"\D", "", m)) <= 19 and _luhn(re.sub(r"\D", "", m))),
        3: (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15),
    }
    draw = random.Random(3)
    parts = ["1", "4", "0", "9", " ", "-", ".", "@", "a", "b.c", "+", "(", "é", "11"]
    texts = ["a@b.com_x@c.de", "4111 1111 1111 1111", "é +1 (706) 555-0138.", "1 " * 3000, "9" * 9000, None]
    texts += ["".join(draw.choices(parts, k=40)) for _ in range(300)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.find_personal_data(table).collect():
        text = texts[row.doc_id] or ""
        wanted = [(m.start(), k, m.end()) for k, (p, good) in plain.items() for m in re.finditer(p, text) if good(m[0])]
        assert [tuple(s) for s in row.checked] == sorted(wanted)


def test_rare_known_spans_still_teach_what_else_to_add(spark, monkeypatch):
    """All addresses and numbers here are made up for the test."""
    monkeypatch.setattr(personal_data, "SAMPLE_SPANS", 400)
    texts = [f"row 2024{i:06d} done" for i in range(6000)]
    texts += [f"write to user{i}@mail{i % 7}.example now" for i in range(120)]
    # Not an address by the strict pattern, but in its form and place.
    texts += [f"write to user{i}@mailhost{i} now" for i in range(4)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    added = {r.doc_id for r in personal_data.find_personal_data(table).collect() if r.added}
    assert added == set(range(6120, 6124))
