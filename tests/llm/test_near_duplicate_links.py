"""Large families of edited copies, many of them at the border of similarity, are grouped as a comparison of all pairs does."""

import random

import numpy as np

from ecograph.llm import minhash


def test_kept_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(3)
    sets = [np.unique(np.concatenate([np.arange(40), rng.integers(100, 120, 8)])).astype("u8") for _ in range(60)]
    labels = np.arange(60) // 2
    one, other = np.triu_indices(60, 1)
    kept = minhash.joining_links(labels, sets, one, other, 0.8)
    assert len(kept) < 30
    similar = [(a, b) for a, b in zip(one, other, strict=True) if _similar(sets[a], sets[b])]
    assert set(zip(one[kept], other[kept], strict=True)) <= set(similar)
    pairs_of_labels = [(2 * i, 2 * i + 1) for i in range(30)]
    assert _smallest(60, pairs_of_labels + similar) == _smallest(
        60, pairs_of_labels + list(zip(one[kept], other[kept], strict=True)))


def _similar(x, y):
    both = len(np.intersect1d(x, y))
    return 100 * both >= 80 * (len(x) + len(y) - both)


def _smallest(count, links):
    """The smallest member of each one's component."""
    label = list(range(count))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_edited_copies_are_grouped_like_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(minhash, "SLICE_ROWS", 40)  # so that these few texts fill several slices
    rnd = random.Random(11)
    texts = []
    for family in range(3):
        base = [f"w{family}x{i}" for i in range(120)]
        for _ in range(90):
            words = list(base)
            for place in rnd.sample(range(120), rnd.choice([2, 5, 6, 7, 9])):
                words[place] = f"edit{rnd.random()}"
            texts.append(" ".join(words))
    texts += ["", None, "one", "one", texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in minhash.near_duplicates(docs, words=2).collect()}
    sets = [minhash.shingles(text, 2) for text in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a) if len(sets[a]) and len(sets[b]) and _similar(sets[a], sets[b])]
    assert got == dict(enumerate(_smallest(len(texts), links)))
    assert len(set(got.values())) > 6
