"""Near copies by signatures, ranked search and whitening against plain Python on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from blotter.llm import clusters, components as graph, contour, hyperminhash, lexical_search, near_copies, similar_documents, whitening

DOCS = "doc_id long, text string, set_id string, component string, n int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def edited_texts(seed, families, copies):
    """Made-up families of texts with a few words changed in each."""
    pick = random.Random(seed)
    texts = []
    for _ in range(families):
        words = [f"w{pick.randrange(4000)}" for _ in range(pick.choice([3, 12, 60, 300]))]
        for _ in range(copies):
            changed = list(words)
            for _ in range(int(len(words) * pick.choice([0, 0.02, 0.05, 0.08, 0.15]))):
                changed[pick.randrange(len(words))] = f"w{pick.randrange(4000)}"
            texts.append(" ".join(changed))
    return texts


def shingles(text, length):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i:i + length]) for i in range(max(len(words) - length + 1, min(len(words), 1)))}


def components(rows, length, percent):
    """The smallest id that links reach, by comparing every pair."""
    sets = [(i, shingles(t, length)) for i, t in rows]
    name = {i: i for i, _ in rows}
    for a, (i, x) in enumerate(sets):
        for j, y in sets[:a]:
            if x and y and 100 * len(x & y) >= percent * len(x | y) and name[i] != name[j]:
                low, high = sorted((name[i], name[j]))
                name = {k: low if v == high else v for k, v in name.items()}
    return name


def test_connected_components_take_few_stages(spark):
    """Chains, a hub, a self-edge and repeated edges; many small stages would cost more than their work."""
    order = random.Random(2).sample(range(1000), 1000)
    chains = [(order[i], order[i + 1]) for i in range(300) if i % 50 != 49]
    edges = chains + [(order[400], order[i]) for i in range(401, 900)] + [(order[950], order[950])] + chains[:20]
    name = {node: node for edge in edges for node in edge}
    for a, b in edges:
        low, high = sorted((name[a], name[b]))
        name = {node: low if of == high else of for node, of in name.items()}
    spark.sparkContext.setJobGroup("components", "connected components")
    try:
        found = graph.components_in_few_stages(spark.createDataFrame(edges, "a long, b long"))
        tracker = spark.sparkContext.statusTracker()
        jobs = len(tracker.getJobIdsForGroup("components"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted((r.node, r.component) for r in found.collect()) == sorted(name.items())
    assert jobs <= 40


def test_near_copies_equal_all_pairs(spark):
    texts = edited_texts(3, 12, 25) + [None, "", " \t", "One", "one", "A b", "a  B"]
    rows = list(enumerate(texts, 5))
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in rows], DOCS).repartition(7)
    want = components(rows, 2, 80)
    for r in near_copies.near_copies(docs, shingle=2, percent=80).collect():
        assert (r.component_id, r.kept) == (want[r.doc_id], want[r.doc_id] == r.doc_id), r
        assert r.n_shingles == len(shingles(dict(rows)[r.doc_id], 2))


def test_near_copies_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(clusters, "BLOCK_SETS", 6)
    monkeypatch.setattr(clusters, "BLOCK_ELEMENTS", 900)
    monkeypatch.setattr(clusters, "FIRST_COMPARED", 2)
    rows = list(enumerate(edited_texts(8, 2, 60)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_copies.near_copies(docs, shingle=2).collect()}
    assert got == components(rows, 2, 80)


def test_prefix_tree_join_equals_all_pairs(spark):
    rows = list(enumerate(edited_texts(5, 12, 25) + [None, "", " \t", "One", "one", "A b", "a  B"], 5))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = similar_documents.similar_documents(docs, shingle=4, percent=85).collect()
    assert {r.doc_id: r.component_id for r in got} == components(rows, 4, 85)
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(shingles(t, 4)) for i, t in rows}


def test_prefix_tree_join_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(clusters, "BLOCK_SETS", 6)
    monkeypatch.setattr(clusters, "BLOCK_ELEMENTS", 900)
    monkeypatch.setattr(clusters, "FIRST_COMPARED", 2)
    rows = list(enumerate(edited_texts(9, 2, 60)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in similar_documents.similar_documents(docs).collect()}
    assert got == components(rows, 5, 80)


def test_near_copies_without_ids_and_without_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (4, "a b c"), (4, "a b c"), (None, "d e"), (None, None)],
                                 "doc_id long, text string")
    got = Counter((r.doc_id, r.component_id, r.kept) for r in near_copies.near_copies(docs).collect())
    assert got == Counter({(None, 4, False): 2, (4, 4, True): 2, (None, None, True): 2})
    assert near_copies.near_copies(docs.limit(0)).count() == 0


def test_signatures_estimate_similarity():
    pick = np.random.default_rng(5)
    for size, shared in ((40, 30), (400, 360), (20_000, 12_000)):
        estimates = []
        for _ in range(40):
            values = np.unique(pick.integers(0, 2**63, 2 * size - shared, dtype=np.uint64) * np.uint64(2))
            a, b = hyperminhash.signatures([values[:size], values[size - shared:]])
            estimates.append(hyperminhash.similarity(a, b, size, size))
        assert np.mean(estimates) == pytest.approx(shared / (2 * size - shared), abs=0.03)


def test_chance_agreement_of_disjoint_sets():
    pick = np.random.default_rng(9)
    sets = [np.unique(pick.integers(0, 2**63, 3_000, dtype=np.uint64) * np.uint64(2)) for _ in range(900)]
    registers = hyperminhash.signatures(sets)
    agree = np.mean([(registers[i] == registers[i + 1:]).mean() for i in range(899)])
    assert agree == pytest.approx(hyperminhash.chance_agreement(3_000, 3_000), rel=0.15)


def ranking(docs, items, best):
    counts = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    total = sum(n for _, _, n in counts)
    held = Counter(w for _, c, _ in counts for w in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c, n in counts:
            m = 25 + 75 * n * len(counts) // total
            scores.append((-sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[w] + 1)))
                                * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * m))
                                for w in TERM.findall((text or "").translate(LOWER))), i))
        rows += [(item, k, i, -s) for k, (s, i) in enumerate(sorted(s for s in scores if s[0])[:best], 1)]
    return Counter(rows)


@pytest.mark.parametrize("exact", [2**53, 1])
def test_search_equals_scoring_every_pair(spark, monkeypatch, exact):
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 12)
    monkeypatch.setattr(lexical_search, "TABLE_CELLS", 9_000)
    monkeypatch.setattr(lexical_search, "EXACT", exact)
    pick = random.Random(4)
    words = [f"{c}{n}" for n in range(60) for c in ("Th", "é", "x")]
    def text(n):
        return " ".join(words[int(len(words) * pick.random() ** 3)] for _ in range(n))
    docs = [(i, text(pick.choice([1, 5, 80]))) for i in range(300)] + [(900, None), (901, ""), (902, "-- !")]
    docs += [(i + 1000, t) for i, t in docs[:40]]  # ties
    items = [(i, text(pick.choice([1, 4, 30]))) for i in range(30)] + [(70, None), (71, "?"), (72, "unseen")]
    got = lexical_search.search(spark.createDataFrame([(i, t, "z") for i, t in docs], "doc_id long, text string, term string")
                                .repartition(5), spark.createDataFrame(items, "item_id long, text string"))
    assert Counter(map(tuple, got.collect())) == ranking(docs, items, 10)


def test_search_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert [(r.rank, r.doc_id) for r in lexical_search.search(docs, items).orderBy("rank").collect()] == [(1, None), (2, 1)]
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [3] * 9 + [2] * 9, [7, 7 - 1e-9, 1, 0, 0], [0, 0], [2]])
def test_contour_eigenvectors(values):
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((len(values), len(values))))[0]
    matrix = turn * np.array(values, float) @ turn.T
    found, vectors = contour.largest_eigenvectors(matrix, 12)
    assert found == pytest.approx([v for v in sorted(values, reverse=True) if v][:12], rel=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max(initial=0) < 1e-12
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max(initial=0) < 1e-12


def test_whitening_equals_numpy(spark):
    pick = np.random.default_rng(6)
    clean = (pick.standard_normal((400, 5)) * [5, 4, 3, 2, 1]).tolist()
    rows = [(i, v, "x") for i, v in enumerate(clean + clean[:50])]
    odd = [(900, None, "x"), (901, [None] + [1.0] * 4, "x"), (902, [math.nan] * 5, "x"), (903, [-math.inf] * 5, "x")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, x string").repartition(4)
    model = whitening.fit(vectors, 3)
    got = {r.vec_id: r for r in whitening.whiten(vectors, model).collect()}
    x = np.floor(64 * np.array(clean)).astype(int) + 1_000_000
    centred = x - x.mean(axis=0)
    values, turn = np.linalg.eigh(centred.T @ centred / 400)
    want = centred @ turn[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert sorted(got) == list(range(450)) and model.n == 400 and model.identity_error < 1e-9
    assert np.abs(np.abs([got[i].whitened for i in range(400)]) - np.abs(want)).max() < 1e-9
    assert got[449].whitened == got[49].whitened
    assert [got[i].deviation for i in range(400)] == ((400 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_whitening_without_usable_vectors_or_variance(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert whitening.fit(none) is None and whitening.whiten(none, None).count() == 0
    one = spark.createDataFrame([(1, [0.5, 2.0]), (2, [0.5, 2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in whitening.whiten(one, whitening.fit(one)).collect()] == [(1, 0, []), (2, 0, [])]
    with pytest.raises(ValueError):
        whitening.fit(one.union(spark.createDataFrame([(3, [1.0])], one.schema)))
