import random

import numpy as np
import pytest

from loomwork.llm.components import connected_components
from loomwork.llm.ngram_join import bands_for, comparison_groups, link_texts
from loomwork.llm.vector_join import link_vectors

from .conftest import components


def test_components_match_plain_search(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges += [(i, i + 1) for i in range(1000, 1040)] + [(2000, i) for i in range(2001, 2100)]
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    found = connected_components(spark.createDataFrame([*edges, (None, 3)], "a long, b long"))
    expected = components(nodes, [e for e in edges if e[0] != e[1]])
    assert {r.node: r.component for r in found.collect()} == expected


def shingles(text, words=5):
    for c in "\t\n\x0b\x0c\r":
        text = (text or "").replace(c, " ")
    tokens = [t for t in text.lower().split(" ") if t]
    n = max(1, len(tokens) - words + 1) if tokens else 0
    return {tuple(tokens[i : i + words]) for i in range(n)}


@pytest.mark.parametrize("block_texts", [2, 1024])
def test_text_links_match_all_pairs(docs, texts, block_texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    linked = {i: set() for i in texts}
    for a in texts:
        for b in texts:
            if a < b and (common := len(sets[a] & sets[b])):
                if common >= 0.8 * (len(sets[a]) + len(sets[b]) - common) - 1e-9:
                    linked[a].add(b)
                    linked[b].add(a)
    root = components(texts, [(a, b) for a in texts for b in linked[a]])
    clashing = docs.withColumnRenamed("lang", "class_id").withColumnRenamed("source", "block")
    found = link_texts(clashing, block_texts=block_texts).collect()
    assert {r.doc_id: tuple(r) for r in found} == {
        i: (i, len(linked[i]), root[i], root[i] == i) for i in texts
    }


def test_text_links_of_nothing_and_of_repeated_rows(spark, no_docs):
    assert link_texts(no_docs).count() == 0
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (4, None), (4, "")]
    found = link_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1, True), (1, 1, 1, True), (4, 0, 4, True), (4, 0, 4, True)]


def test_chained_texts_are_compared_apart_and_near_copies_together(spark):
    # A chain of 400 texts in which each meets the next in one band, and 30 that meet in 5 bands.
    rows = [(i + k, i % 7, i, i, 2) for i in range(400) for k in (0, 1)]
    rows += [(1000 + i, band, 5000, 1000, 30) for i in range(30) for band in range(5)]
    shared = spark.createDataFrame(rows, "class_id long, band int, key long, low long, n long")
    groups = {}
    for r in comparison_groups(shared, 10).collect():
        groups.setdefault((r.band, r.key, r.blocks), []).append(r.class_id)
    assert sorted(groups.pop((-1, 1000, 3))) == list(range(1000, 1030))
    assert sorted(map(sorted, groups.values())) == [[i, i + 1] for i in range(400)]


def test_text_links_over_long_chains(spark):
    # Made-up texts: each shares four fifths of its shingles or more with the next ones only.
    words = [f"w{i}" for i in range(900)]
    rows = [(i, " ".join(words[i * 6 : i * 6 + 84])) for i in range(120)]
    sets = [shingles(text) for _, text in rows]
    linked = [
        sum(j != i and len(a & b) >= 0.8 * len(a | b) - 1e-9 for j, b in enumerate(sets)) for i, a in enumerate(sets)
    ]
    found = link_texts(spark.createDataFrame(rows, "doc_id long, text string"), block_texts=4).collect()
    assert {r.doc_id: (r.n_links, r.component_id) for r in found} == {i: (n, 0) for i, n in enumerate(linked)}


def test_bands_reach_the_recall():
    bands = bands_for(0.8, 0.999, 6)
    assert 1 - (1 - 0.8**6) ** bands >= 0.999 > 1 - (1 - 0.8**6) ** (bands - 1)


@pytest.mark.parametrize("block_rows", [16, 2048])
def test_vector_links_match_all_pairs(spark, block_rows):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 12))
    points = centres[rng.integers(0, 30, 700)] + rng.normal(scale=0.25, size=(700, 12))
    points = points.astype(np.float32)
    points[100:130] = points[5]
    rows = [(i, p.tolist(), int(i % 3)) for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 12, [1.0] * 11 + [None], [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0]]
    rows += [(900 + i, v, 1) for i, v in enumerate(odd)] + [(990, points[5].tolist(), None)]
    frame = spark.createDataFrame(
        [(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, cells string"
    )
    unit = points.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(700)[:, None] % 3 == np.arange(700) % 3)
    np.fill_diagonal(near, False)
    root = components(range(700), np.argwhere(near).tolist())
    expected = {i: (i, int(near[i].sum()), root[i], root[i] == i) for i in range(700)}
    expected |= {i: (i, 0, i, True) for i, *_ in rows[700:]}
    found = link_vectors(frame, 0.93, block_rows=block_rows).collect()
    assert {r.vec_id: tuple(r) for r in found} == expected
    assert link_vectors(frame.limit(0)).count() == 0
