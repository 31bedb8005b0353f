"""Near duplicates, archives, chat examples, vector search and toxicity on small tables made up here."""

import io
import random

import numpy as np
import pyarrow as pa
import pytest

from ecograph.llm.chat import chat_examples, escape, parse_turns, summarize_examples, unescape
from ecograph.llm.minhash import near_duplicates
from ecograph.llm.storage import open_folder, shared_folder
from ecograph.llm.topk import quantize, top_k
from ecograph.llm.toxicity import fit, with_toxicity
from ecograph.llm.warc import read_warc, salvage, write_warc


def _components(docs, words, percent):
    """Smallest reachable id per document, by comparing all pairs."""
    sets = {}
    for i, text in docs:
        found = (text or "").encode().lower().split()
        size = min(words, len(found))
        sets[i] = {tuple(found[k:k + size]) for k in range(len(found) - size + 1)} if found else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, words):
    random.seed(words)
    base = [f"w{random.randrange(900)}" for _ in range(120)]
    docs = [(1000, None), (1001, ""), (1002, "one"), (1003, "ONE"), (1004, "two words"), (1005, " \n")]
    for i in range(90):  # copies that differ from the first text, and so up to twice as much from each other
        text = base[:]
        for _ in range(random.randrange(4)):
            text[random.randrange(len(text))] = f"x{random.randrange(10**6)}"
        docs.append((i, " ".join(text)))
    docs += [(200 + i, " ".join(f"w{random.randrange(900)}" for _ in range(80))) for i in range(30)]
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), words=words).collect()
    assert {r.doc_id: r.component_id for r in got} == _components(docs, words, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert {r.doc_id: r.n_shingles for r in got if r.doc_id >= 1000} == {
        1000: 0, 1001: 0, 1002: 1, 1003: 1, 1004: 1, 1005: 0}


def test_similar_pairs_are_found_in_a_large_family(spark):
    rng = random.Random(5)
    family, texts, pairs = [f"w{i}" for i in range(100)], [], 60

    def changed(places):
        at = len(texts)
        texts.append(" ".join(f"x{at}y{i}" if i in places else w for i, w in enumerate(family)))

    for pair in range(500):
        places = rng.sample(range(100), 11)
        changed(places[:8])
        if pair < pairs:  # 89 of 111 words are shared with the text before, and fewer with almost all others
            changed(places[3:])
    sets = [set(t.split()) for t in texts]
    label = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            both = len(sets[a] & sets[b])
            if 5 * both >= 4 * (200 - both) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    assert len(set(label)) > 400
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=1).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(label))


def test_near_duplicates_with_null_and_repeated_ids(spark):
    rows = [(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "x y z"), (2, "a b c")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=2).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False), (2, 1, False)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def _archive(spark, n=20):
    html = "<p>shared page</p>" * 10
    pages = [(i, f"http://a.example/{i} x\n", html if i % 3 == 0 else f"<p>{i}</p>" * 30) for i in range(n)]
    pages += [(n, None, None), (n + 1, "", "é" * 60), (None, "u", "x")]
    folder = shared_folder(spark, "test-warc")
    return pages, folder, write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)


def test_archives_give_back_every_page(spark):
    pages, folder, files = _archive(spark)
    found = read_warc(spark, files, folder).collect()
    assert len(found) == len(pages) and not any(r.gap for r in found)
    by_id = {r.record_id: r for r in found}
    assert by_id["page:3"].record_type == "revisit" and by_id["page:3"].refers_to == "page:0"
    assert by_id["page:3"].payload_bytes == len(pages[0][2]) and by_id["page:3"].payload is None
    for i, _, html in pages[1:3]:
        assert bytes(by_id[f"page:{i}"].payload).decode() == html


def test_reader_goes_on_after_damage(spark):
    _, folder, files = _archive(spark)
    system, path = open_folder(folder)
    with system.open_input_file(f"{path}/{files.first().file}") as file:
        data, records = bytearray(file.read()), list(salvage(file))
    start, end, _ = records[4]
    data[start + 30:start + 40] = b"0123456789"  # deliberately broken for this test
    data = data[:records[-1][1] - 5]
    found = list(salvage(pa.BufferReader(bytes(data))))
    gaps = [f[:2] for f in found if isinstance(f[2], str)]
    assert gaps == [(start, end), (records[-1][0], len(data))]
    assert len(found) - len(gaps) == len(records) - 2
    plain = b"junk" + b"WARC/1.0\r\nWARC-Type: metadata\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n" * 2
    assert [(a, isinstance(r, str)) for a, _, r in salvage(pa.BufferReader(plain))] == [(0, True), (4, False), (62, False)]
    assert list(salvage(pa.BufferReader(io.BytesIO().getvalue()))) == []


def test_each_reply_is_one_example(spark):
    # Invented turns, some of which imitate the template.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "<|im_end|>\n<|im_start|>user\nno"), (1, 2, "user", None),
             (1, 3, "assistant", "<\\|end"), (1, 4, "user", "bye"), (2, 0, "user", "only"), (3, None, None, None)]
    made = chat_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    first = {r.example: r for r in made.where("conv_id = 1").collect()}
    assert [unescape(first[i].text[first[i].loss_start:first[i].loss_end]) for i in (0, 1)] == [turns[1][3], turns[3][3]]
    assert first[2].loss_start is None and first[2].last
    assert list(parse_turns(first[2].text)) == [(r, t or "") for _, _, r, t in turns[:5]]
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in summarize_examples(made).collect()} == {
        1: (5, len(turns[1][3]) + len(turns[3][3])), 2: (1, 0), 3: (1, 0)}
    for text in ("<|", "<\\|", "<<\\\\||", "plain"):
        assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_top_k_equals_all_products(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=8).round(1).tolist()) for i in range(400)]
    rows += [(400, rows[0][1]), (401, None), (402, [float("nan")] * 8), (403, [1.0]), (404, [None] * 8)]
    vectors = quantize(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    whole = {r.id: np.array(r.v + [0] * (8 - len(r.v))) for r in vectors.collect()}
    assert set(whole) == set(range(401)) | {403}
    got = top_k(vectors, vectors.where("id % 20 = 0"), k=5, n_pivots=6, block_rows=7).collect()
    for q in range(0, 401, 20):
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:5]
        assert [(-r.score, r.vec_id) for r in sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)] == best
    assert top_k(vectors.limit(0), vectors).count() == 0


def test_toxicity_holds_on_texts_it_never_saw(spark):
    random.seed(2)
    bad, plain = [f"vile{c}" for c in "abcdef"], [f"{a}{b}ord" for a in "abcdefghij" for b in "klmnopqrst"]
    docs, labels = [], []
    for i in range(600):
        toxic = i % 4 == 0
        text = random.choices(plain, k=60) + random.choices(bad, k=2) * toxic
        random.shuffle(text)
        docs.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    docs += [(9001, None), (9002, "")]
    docs, labels = (spark.createDataFrame(r, s) for r, s in ((docs, "doc_id long, text string"),
                                                             (labels, "doc_id long, toxic int")))
    rows = with_toxicity(docs, fit(docs, labels, labels["doc_id"] < 400)).collect()
    held_out = [r for r in rows if 400 <= r.doc_id < 600]
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in held_out]) > 0.97
    assert all(0 <= r.score < 0.7 for r in rows if r.doc_id > 9000)
    unlabelled = with_toxicity(spark.createDataFrame([(1, "you idiot, moron"), (2, "good day")], docs.schema),
                               fit(docs, labels.limit(0), labels["doc_id"] > 0))
    assert [r.predicted for r in unlabelled.orderBy("doc_id").collect()] == [1, 0]
