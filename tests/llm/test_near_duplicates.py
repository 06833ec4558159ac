"""Similarity joins against all pairs, on small rows built here."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelane.llm import grid_join, similar_sets
from farelane.llm.components import connected_components


def groups(ids, linked):
    """(id, links, smallest id reachable) from a function that says whether two ids link."""
    low, degree = {i: i for i in ids}, dict.fromkeys(ids, 0)

    def root(i):
        while low[i] != i:
            i = low[i]
        return i

    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if linked(a, b):
                degree[a] += 1
                degree[b] += 1
                x, y = root(a), root(b)
                low[max(x, y)] = min(x, y)
    return [(i, degree[i], root(i)) for i in sorted(ids)]


def shingles(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def edited_texts():
    """Made-up texts: bases of many lengths with copies that differ in a few words, and odd ones."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    texts = [None, "", " \n\t ", "one", "ONE", "one two", "é È", "é è", "a b c", "a b c", "a b c"]
    for size in (4, 9, 12, 25, 60, 200, 900):
        base = [word() for _ in range(size)]
        for edits in (0, 0, 1, 1, 2, 3, 5, 8, 12):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(size)] = word()
            texts.append(" ".join(copy))
    return list(enumerate(texts))


@pytest.mark.parametrize("chunk", [1024, 3])
@pytest.mark.parametrize("length, percent", [(3, 90), (5, 80)])
def test_documents_match_all_pairs(spark, monkeypatch, chunk, length, percent):
    monkeypatch.setattr(similar_sets, "CHUNK", chunk)
    rows = edited_texts()
    sets = {i: shingles(t, length) for i, t in rows}

    def linked(a, b):
        common = len(sets[a] & sets[b])
        return common > 0 and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common)

    # Columns named like the operator's own are ignored.
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, id string, size int").repartition(5)
    found = similar_sets.similar_documents(docs, length, percent).collect()
    assert sorted((r.doc_id, r.n_links, r.component_id) for r in found) == groups(list(sets), linked)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}


def test_signature_tree_misses_no_pair():
    draw = np.random.default_rng(3)
    bases = [draw.integers(0, 2**63, 80).astype(np.uint64) for _ in range(6)]
    sets = []
    for i in range(150):
        copy = bases[i % 6].copy()
        copy[: draw.integers(0, 12)] = draw.integers(0, 2**63)
        sets.append(np.unique(copy))
    want = set()
    for a in range(len(sets)):
        for b in range(a + 1, len(sets)):
            common = len(np.intersect1d(sets[a], sets[b]))
            if 100 * common >= 90 * (len(sets[a]) + len(sets[b]) - common):
                want.add((a, b))
    found = {(min(p), max(p)) for p in zip(*similar_sets.linked_pairs(sets, 90))}
    assert found == want and len(similar_sets.SignatureTree(sets, 90).levels) > 2


def test_documents_without_rows_or_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert similar_sets.similar_documents(empty).collect() == []
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b")], "doc_id long, text string")
    found = similar_sets.similar_documents(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (3, 3), (3, 3)]


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(1, 60)]
    star = [(500, i) for i in range(101, 140)]
    edges = spark.createDataFrame([*chain, *star, (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {i: 101 for i in [*range(101, 140), 500]}
    assert connected_components(edges.where("a = 7 AND b = 7")).count() == 0


@pytest.mark.parametrize("block, leaf", [(1 << 20, 512), (200, 4)])
def test_vectors_match_all_pairs(spark, monkeypatch, block, leaf):
    monkeypatch.setattr(grid_join, "BLOCK_VALUES", block)
    monkeypatch.setattr(grid_join, "LEAF", leaf)
    draw = np.random.default_rng(1)
    bases = draw.normal(size=(12, 8))
    vectors = [(bases[i % 12] + draw.normal(size=8) * 0.12).tolist() for i in range(150)]
    vectors += [vectors[0], vectors[0], [0.0] * 8, None, [], [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0], [2.0, 4.0]]
    rows = list(enumerate(vectors))

    def unit(v):
        good = v and None not in v and np.isfinite(v).all() and any(v)
        return np.array(v) / np.linalg.norm(v) if good else None

    units = {i: unit(v) for i, v in rows}
    same = lambda a, b: units[a] is not None and units[b] is not None and len(units[a]) == len(units[b])
    want = groups(list(units), lambda a, b: same(a, b) and units[a] @ units[b] >= 0.95)
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, id string")
    found = grid_join.similar_vectors(frame.repartition(4)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert max(n for _, n, _ in want) > 3
    assert grid_join.similar_vectors(frame.where(F.lit(False))).count() == 0
