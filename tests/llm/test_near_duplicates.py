"""Signatures, groups of near copies and of near vectors, against all pairs."""

from __future__ import annotations

import math

import numpy as np

from ratebook.llm.components import connected_components
from ratebook.llm.embedding_dedup import cell_chunks, near_vectors
from ratebook.llm.near_dedup import dart_signature, near_duplicate_groups, shingles, similarity
from tests.llm.conftest import words


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    names = rng.integers(1, 1 << 62, 300).astype(np.uint64)
    names.sort()
    a = names[:220], rng.integers(1, 4, 220)
    b = names[60:], rng.integers(1, 4, 240)
    agree = np.mean(dart_signature(*a, 6000) == dart_signature(*b, 6000))
    assert abs(agree - similarity(a, b)) < 0.03


def edited(text: str, every: int, mark: str) -> str:
    return " ".join(mark + str(k) if k % every == every - 1 else w for k, w in enumerate(text.split()))


def test_groups_follow_similar_texts(documents):
    base, other = words(1, 400), words(2, 300)
    rows = [
        (1, base),
        (2, base),
        (3, base.upper()),
        (4, edited(base, 90, "x")),
        (5, other),
        (6, edited(other, 120, "y")),
        (7, edited(base, 12, "z")),  # shares too little
        (8, None),
        (9, ""),
        (10, "two words"),
        (11, "two words"),
        (12, words(5, 15_000)),
        (5, other),
    ]
    found = {r.doc_id: (r.component_id, r.kept) for r in near_duplicate_groups(documents(rows)).collect()}
    groups = {k: v[0] for k, v in found.items()}
    assert groups == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 5, 7: 7, 8: 8, 9: 9, 10: 10, 11: 10, 12: 12}
    assert all(kept == (k == component) for k, (component, kept) in found.items())


def test_groups_hold_every_similar_pair(documents):
    texts = [edited(words(k % 3, 200), 40 + k, f"e{k}x") for k in range(40)]
    sets = shingles(texts)
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(documents(texts)).collect()}
    pairs = [(a, b) for a in range(40) for b in range(a) if similarity(sets[a], sets[b]) >= 0.8]
    assert pairs and all(found[a] == found[b] for a, b in pairs)
    assert near_duplicate_groups(documents([(1, "x")]).limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert found == {**{k: 1 for k in range(1, 61)}, 100: 100, 101: 100}


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    rows = [(k, (centres[k % 12] + 0.18 * rng.normal(size=8)).tolist(), k % 2) for k in range(300)]
    rows += [(300 + k, rows[k][1], rows[k][2]) for k in range(5)]
    rows += [(400, None, 1), (401, [0.0] * 8, 1), (402, [math.nan] * 8, 1), (403, rows[0][1], None), (404, [None] * 8, 0)]
    rows += [rows[3]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = {k: np.array(v) / np.linalg.norm(v) for k, v, _ in rows[:305]}
    label = {k: lab for k, _, lab in rows[:305]}
    links = {k: {j for j in unit if j != k and label[j] == label[k] and unit[j] @ unit[k] >= 0.93} for k in unit}
    for cell_rows in (4096, 20):
        found = {r.vec_id: r for r in near_vectors(df, cell_rows=cell_rows).collect()}
        assert len(found) == 310
        for k, own in links.items():
            assert found[k].n_links == len(own)
            assert all(found[j].component_id == found[k].component_id for j in own)
        for k in range(400, 405):
            assert (found[k].n_links, found[k].component_id, found[k].kept) == (0, k, True)


def test_vectors_from_beyond_the_border_do_not_multiply_a_cell(spark):
    placed = spark.range(1010).selectExpr(
        "id", "1L as copies", "'x' as label", "array(1D) as vector", "0 as cell", "id < 10 as own")
    left, right = cell_chunks(placed, 50)
    assert (left.count(), right.count()) == (10 * 21, 1010)
    # Every own vector meets every vector of the cell once.
    assert left.join(right, ["label", "cell", "i", "j"]).count() == 10 * 1010
