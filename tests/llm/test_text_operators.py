"""Line dedup, packing, token shards, leaks and personal data against plain Python on small tables made up here."""

import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ecograph.llm.decontaminate import ItemIndex, with_leaks
from ecograph.llm.line_dedup import drop_common_lines
from ecograph.llm.packing import pack_documents, plan_slots
from ecograph.llm.personal_data import find_personal_data, known_formats
from ecograph.llm.storage import open_folder, shared_folder
from ecograph.llm.token_shards import read_token_shards, with_starts, write_token_shards
from ecograph.llm.tokens import WordCachedEncoder, tokenizer_path

# Null and empty texts, repeated rows, odd spaces and control strings, all made up.
ODD = [(1, "Menu\n one \nText a"), (2, "menu\t\nText b"), (2, "menu\t\nText b"), (3, " MENU\n\nÀ b"), (4, None), (5, ""),
       (None, "menu\nlast"), (6, "<|endoftext|>  İ,  x's 12.5"), (7, "word " * 9000)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "mine") for i, t in ODD], "doc_id long, text string, n_lines string")


def test_common_lines_go_from_every_document(docs):
    got = {(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in drop_common_lines(docs, min_docs=4).collect()}
    assert (1, " one \nText a", 3, 1) in got
    assert (2, "Text b", 2, 1) in got
    assert (3, "\nÀ b", 3, 1) in got
    assert (None, "last", 2, 1) in got
    assert {r[2:] for r in got if r[0] in (4, 5)} == {(1, 0)}
    assert drop_common_lines(docs.limit(0)).count() == 0


def test_cached_encoder_equals_the_tokenizer():
    random.seed(3)
    parts = ["'s", "a", "É", "é", "ΑΣ", "İ", " ", "  ", "\n", "\t", "\xa0", ".", ",", ".)", "1", "½", "_",
             "<|endoftext|>", "　", "\x1c", "日本", "word", "😀", "\x85"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 14))) for _ in range(3000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder, plain = WordCachedEncoder(tokenizer_path(name), keep=50), Tokenizer.from_file(tokenizer_path(name))
        for at in range(0, len(texts), 100):
            part = texts[at:at + 100]
            for text, ids in zip(part, encoder.encode(part), strict=True):
                assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_plan_places_every_piece_once_and_wastes_little():
    random.seed(1)
    histogram = collections.Counter(random.choice([1, 3, 7, 50, 63, 64, 99, 100]) for _ in range(5000))
    used = collections.defaultdict(list)
    for s in plan_slots(dict(histogram), 100):
        for rank in range(s.count):
            sequence, place = divmod(rank, s.per_sequence)
            used[s.sequence + sequence].append((s.offset + place * s.length, s.length))
            histogram[s.length] -= 1
    assert not any(histogram.values())
    for parts in used.values():
        ends = 0
        for start, length in sorted(parts):
            assert start == ends
            ends += length
        assert ends <= 100
    assert plan_slots({}, 100) == []


def test_packing_cuts_only_long_documents(docs):
    rows = pack_documents(docs, tokenizer_path("word_bpe_49k.json"), capacity=4096, bucket_rows=2).collect()
    assert sorted((r.piece, r.length) for r in rows if r.doc_id == 7) == [(0, 4096), (1, 4096), (2, 809)]
    assert [r.length for r in rows if r.doc_id in (4, 5)] == [1, 1]
    assert len(rows) == len(ODD) + 2
    assert len({r.sequence_id for r in rows}) == 3
    assert pack_documents(docs.limit(0), tokenizer_path("word_bpe_49k.json")).count() == 0


def test_shards_give_back_all_or_single_documents(spark, docs):
    path, folder = tokenizer_path("byte_bpe_50k.json"), shared_folder(spark, "test-shards")
    index = write_token_shards(docs, folder, path, end_id=0, shard_bytes=64)
    plain = Tokenizer.from_file(path)
    ordered = sorted(ODD, key=lambda r: (r[0] is not None, r[0] or 0))
    whole = [plain.encode(t or "", add_special_tokens=False).ids + [0] for _, t in ordered]
    assert sorted(r.ids for r in read_token_shards(index, folder).collect()) == sorted(whole)
    starts = sorted(r.start for r in with_starts(index).collect())
    assert starts == np.cumsum([0] + [len(ids) for ids in whole])[:-1].tolist()
    one = read_token_shards(index.where("doc_id = 6"), folder).collect()
    assert [r.ids for r in one] == [whole[-2]]


def test_damaged_frame_is_refused(spark, docs):
    folder = shared_folder(spark, "test-damage")
    index = write_token_shards(docs.where("doc_id = 7"), folder, tokenizer_path("byte_bpe_50k.json"), end_id=0)
    system, path = open_folder(folder)
    name = f"{path}/{index.first().shard}"
    with system.open_input_file(name) as file:
        data = bytearray(file.read())
    data[20] ^= 255  # deliberately broken for this test
    with system.open_output_stream(name, compression=None) as out:
        out.write(bytes(data))
    with pytest.raises(Exception, match="checksum|ecompress|ZstdError"):
        read_token_shards(index, folder).collect()


def test_leaks_are_found_with_edits_and_clean_texts_are_left(spark):
    words = [f"w{i}" for i in range(200)]
    item = " ".join(words[:40])
    edited = " ".join([*words[:10], "new", *words[11:25], *words[26:40]])  # one word changed, one left out
    half = " ".join(words[:20])
    docs = spark.createDataFrame([(1, f"Before. {item.upper()}! After."), (2, f"x y {edited} z"), (3, half), (4, None),
                                  (5, f"{item} and {item}"), (6, "w1 " * 500)], "doc_id long, text string")
    bench = spark.createDataFrame([(9, item), (10, "too short"), (11, None), (12, " ".join(words[100:130]))],
                                  "item_id long, text string")
    got = {r.doc_id: r for r in with_leaks(docs, bench).collect()}
    assert {i: [(x.item_id, x.edits) for x in r.leaks] for i, r in got.items()} == {
        1: [(9, 0)], 2: [(9, 2)], 3: [], 4: [], 5: [(9, 0), (9, 0)], 6: []}
    assert got[1].text[got[1].leaks[0].start:got[1].leaks[0].end] == item.upper()
    assert {i: len(r.leaks) for i, r in ((r.doc_id, r) for r in with_leaks(docs, bench, block_items=1).collect())} == {
        1: 1, 2: 1, 3: 0, 4: 0, 5: 2, 6: 0}


def test_long_items_with_all_allowed_edits_are_found():
    rng = random.Random(2)
    items = [(i, " ".join(f"s{i}w{k}" for k in range(12))) for i in range(200)]
    words = [f"long{k}" for k in range(200)]
    texts = []
    for _ in range(60):
        edited = words[:]
        for _ in range(20):
            at = rng.randrange(len(edited))
            edited[at:at + 1] = rng.choice([[], ["new"], [edited[at], "new"]])
        texts.append(" ".join(["before", *edited, *["after"] * 40]))
    found = ItemIndex([*items, (999, " ".join(words))], 0.1, 8, 0.999).leaks(texts)
    assert [[leak["item_id"] for leak in leaks] for leaks in found] == [[999]] * 60
    with pytest.raises(ValueError, match="12 words"):
        ItemIndex(items, 0.1, 8, target_recall=1.1)


def _passes_luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _plain_formats(text):
    def digits(m):
        return re.sub("[^0-9]", "", m)

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and _passes_luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    return [(k, *m.span()) for k, (p, valid) in kinds.items() for m in re.finditer(p, text) if valid(m[0])]


def test_known_formats_equal_plain_expressions(spark):
    random.seed(1)
    # Invented pieces of addresses and numbers, in any order.
    parts = [*"a1.@_%+- 5:(", ".com", "4539578763621486", "+1 555", "10.0.0.1", "é", "😀", "\n", "@x.y", "300.1.1.1", ".5.5"]
    texts = ["".join(random.choices(parts, k=random.randint(1, 16))) for _ in range(4000)] + ["9" * 50_000, "a" * 50_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, s string").select("i", known_formats(F.col("s")).alias("p"))
    for row in rows.collect():
        if len(texts[row.i]) < 1000:
            assert [tuple(p) for p in row.p] == _plain_formats(texts[row.i]), texts[row.i]


def test_contexts_of_known_data_find_unknown_identifiers(spark):
    known = [(i, f"some text\nContact: user{i}@mail.example thanks {i}") for i in range(60)]  # invented addresses
    docs = spark.createDataFrame([*known, (100, "Contact: ZX-204817 please"), (101, "in 2024817 we"), (102, None)],
                                 "doc_id long, text string")
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert spans[100] == [("other", 9, 18)]
    assert spans[101] == [] and spans[102] == []
    assert [s[0] for s in spans[0]] == ["email"]
    assert find_personal_data(docs.limit(0)).count() == 0


def test_tokenizer_folder_can_be_given():
    assert tokenizer_path("x.json", "/some/where") == os.path.join("/some/where", "x.json")


def test_a_search_samples_the_positions_of_its_index(monkeypatch):
    item = "seven grey herons stood still beside the frozen mill pond"
    index = ItemIndex([(1, item)], 0.1, 8, 0.999)
    # Drawing them again for each block of text took longer than looking the samples up.
    monkeypatch.setattr("ecograph.llm.decontaminate._positions", None)
    assert index.leaks([f"At dawn {item}.", item.replace("herons", "geese"), "the mill pond"]) == [
        [{"item_id": 1, "start": 8, "end": 8 + len(item), "edits": 0}],
        [{"item_id": 1, "start": 0, "end": len(item) - 1, "edits": 1}], []]
