"""Hard negatives, similar vectors and token alignment against plain Python on small tables made up here."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ecograph.llm import similar_vectors as similar
from ecograph.llm.hard_negatives import hard_negatives, labelled_vectors
from ecograph.llm.token_alignment import ByteLevelTokens, PieceTokens, align_tokens
from ecograph.llm.tokens import tokenizer_path

VECTORS = "vec_id long, embedding array<float>, label int"
ODD_VECTORS = [(900, None, 1), (901, [0.0] * 8, 1), (902, [1.0] * 8, None), (903, [None] + [1.0] * 7, 1),
               (904, [float("nan")] + [1.0] * 7, 1), (905, [float("inf")] + [1.0] * 7, 1), (906, [], 1)]


def _family(count, labels, spread, seed=3):
    """Vectors around a few centres, as floats that single precision holds."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(3, 8))
    found = (centres[rng.integers(0, 3, count)] + spread * rng.normal(size=(count, 8))).astype("f4")
    return [(i, v.tolist(), i % labels) for i, v in enumerate(found)]


def _negatives(rows, every):
    """All scores of every anchor, sorted."""
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows]
    out = []
    for a, va, la in rows:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, label) for i, v, label in rows if i != a)
        for p, i, _ in [s for s in scored if s[2] == la][:5]:
            fit = [s for s in scored if s[2] != la and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            out += [(a, i, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fit, 1)]
    return sorted(out)


def test_hard_negatives_equal_all_scores(spark):
    rows = _family(300, 4, 0.6)
    rows += [(i + 400, v, label + 1) for i, v, label in rows[:40]]  # equal vectors with other labels tie
    vectors = labelled_vectors(spark.createDataFrame(rows + ODD_VECTORS[:1] + ODD_VECTORS[2:6], VECTORS).repartition(3))
    got = hard_negatives(vectors, vectors.where("id % 20 = 0")).collect()
    assert sorted(map(tuple, got)) == _negatives(rows, 20)


def test_hard_negatives_without_rows_or_matches(spark):
    none = labelled_vectors(spark.createDataFrame([], VECTORS))
    assert hard_negatives(none, none).collect() == []
    one_label = labelled_vectors(spark.createDataFrame(_family(20, 1, 0.1), VECTORS))
    assert hard_negatives(one_label, one_label).collect() == []


def _links(rows, threshold):
    """Number of links and smallest reachable id of each vector, by comparing all pairs."""
    linked = {i: {i} for i, _, _ in rows}
    vectors = {i: np.array(v, "f8") for i, v, _ in rows}
    for i, _, a in rows:
        for j, _, b in rows:
            if i != j and a == b:
                x, y = vectors[i], vectors[j]
                if x @ y / (np.linalg.norm(x) * np.linalg.norm(y)) >= threshold:
                    linked[i].add(j)
    least = {i: min(near) for i, near in linked.items()}
    for _ in rows:
        least = {i: min(least[j] for j in near) for i, near in linked.items()}
    return {i: (len(linked[i]) - 1, least[i], least[i] == i) for i in linked}


@pytest.mark.parametrize("tile_bytes", [similar.TILE_BYTES, 4096])
def test_similar_vectors_equal_all_pairs(spark, monkeypatch, tile_bytes):
    monkeypatch.setattr(similar, "TILE_BYTES", tile_bytes)  # 4096 bytes: several tiles for each label
    rows = _family(400, 2, 0.35)
    rows += [(500 + i, rows[7][1], 1) for i in range(30)]  # copies of one vector
    rows += [(600, [1e-30 * x for x in rows[8][1]], 0), (601, [1e30 * x for x in rows[8][1]], 0)]
    table = spark.createDataFrame(rows + ODD_VECTORS + [(None, rows[0][1], 0)], VECTORS)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar.similar_vectors(table).collect()}
    assert got.pop(None) == (0, None, True)
    assert {i: got.pop(i) for i, _, _ in ODD_VECTORS} == {i: (0, i, True) for i, _, _ in ODD_VECTORS}
    assert got == _links(rows, 0.93)


def test_rounding_bound_holds():
    rows = np.random.default_rng(1).normal(size=(300, 1500)) ** 3  # more components than one exact sum takes
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    rounded = similar.RoundedVectors(rows)
    highest = rounded.highest_cosines(slice(None), rounded, slice(None))
    assert (highest >= unit @ unit.T).all() and (highest - unit @ unit.T).max() < 0.2


def test_similar_vectors_without_rows_and_with_repeated_ids(spark):
    assert similar.similar_vectors(spark.createDataFrame([], VECTORS)).collect() == []
    rows = [(5, [1.0, 0.0], 1), (5, [0.0, 1.0], 1), (6, [1.0, 0.0], 1), (4, [0.0, 2.0], 1)]
    got = similar.similar_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(4, 1, 4), (5, 1, 4), (5, 1, 4), (6, 1, 4)]


# Made up for this test: control strings, marks that stand for spaces, rare white space and characters of several bytes.
ODD_TEXTS = [None, "", " ", "   ", "  two  spaces ", "a▁b", "<|endoftext|> <s> </s> <unk> <0x0A>", "ﬁ é 😀 日本語 テキスト",
             "\n\n a\t \r\n.", "a b　c", "x" * 3000, "one", "one"]


def _cuts(text, ids, pieces):
    found, at = [], 0
    for i in ids:
        found.append((i, at, at + len(pieces[i])))
        at += len(pieces[i])
    whole = b"".join(pieces[i] for i in ids) == (" " + text).encode()
    return found if text and whole else []


def test_alignment_equals_all_overlaps(spark):
    a_path, b_path = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    a_model, b_model = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
    a_model.encode_special_tokens = True
    a_bytes, b_bytes = ByteLevelTokens(a_path).bytes_of, PieceTokens(b_path).bytes_of
    rng = random.Random(2)
    texts = ODD_TEXTS + [" ".join("".join(rng.choices("abeinorst,.é", k=rng.randrange(1, 9))) for _ in range(60))
                         for _ in range(30)]
    sides = []
    for text in texts:
        a = _cuts(text or "", a_model.encode(" " + (text or ""), add_special_tokens=False).ids, a_bytes)
        b = _cuts(text or "", b_model.encode(text or ""), b_bytes)
        sides.append((a, b) if a and b else ([], []))
    links = [[(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] for a, b in sides]
    count = Counter(pair for found in links for pair in found)
    highest = {}
    for (_, j), n in count.items():
        highest[j] = max(n, highest.get(j, 0))
    wanted = {}
    for k, ((a, b), found) in enumerate(zip(sides, links)):
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = ["|".join(",".join(str(i) for i, s, _ in side if start <= s < end) for side in (a, b))
                  for start, end in zip([0, *ends], ends)]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        wanted[k] = (len(a), len(b), len(groups), len(found), sum(count[p] == highest[p[1]] for p in found),
                     sum(count[p] for p in found), digest)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r[0]: tuple(r[1:]) for r in align_tokens(docs, a_path, b_path).collect()}
    assert got == wanted
    assert wanted[5][-1] == "" and wanted[6][0] > 10


def test_alignment_without_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokens(empty, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")).collect() == []
