"""Ranked search against scores of every document worked out one by one."""

import math
import re
from collections import Counter

import numpy as np

from farelane.llm import ranking


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def plain_ranking(docs, items, k):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(1 for _, b in bags if b), sum(b.total() for _, b in bags)
    holding = Counter(w for _, b in bags for w in b)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, bag in bags:
            m = 25 + 75 * bag.total() * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 8 * m)) for w in terms(text) if w in bag
            )
            scored += [(-score, doc_id)] if score else []
        out += [(item_id, r, d, -s) for r, (s, d) in enumerate(sorted(scored)[:k], 1)]
    return out


def made_up_tables(seed=4, n=400):
    rng = np.random.default_rng(seed)
    words = np.array([f"w{i}" for i in range(300)] + ["The", "É", "Straße", "x9"])
    text = lambda size: " ".join(words[np.minimum(rng.zipf(1.3, size) - 1, len(words) - 1)])
    docs = [(i * 3, text(int(rng.integers(0, 60)))) for i in range(n)]
    docs += [(5000, None), (5001, " .. "), (5002, docs[7][1]), (5003, docs[7][1]), (5004, "the " * 3000 + "É w1")]
    items = [(i, text(int(rng.integers(1, 30)))) for i in range(25)] + [(90, None), (91, "nowhere"), (92, docs[7][1])]
    return docs, items


def test_ranks_equal_those_of_all_scores(spark, monkeypatch):
    docs, items = made_up_tables()
    monkeypatch.setattr(ranking, "CHUNK_DOCUMENTS", 50)
    documents = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS score", "2 AS chunk")
    sought = spark.createDataFrame([*items, items[3], (None, "w1")], "item_id long, text string")
    want = sorted(plain_ranking(docs, items, 10))
    assert sorted(map(tuple, ranking.rank_documents(documents, sought).collect())) == want
    monkeypatch.setattr(ranking, "BLOCK_ITEMS", 9)
    assert sorted(map(tuple, ranking.rank_documents(documents, sought).collect())) == want


def test_tables_without_rows_or_words(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert [r.doc_id for r in ranking.rank_documents(docs, items).orderBy("rank").collect()] == [None, 1]
    for d, i in ((docs.limit(0), items), (docs, items.limit(0)), (docs.where("text IS NULL"), items)):
        assert ranking.rank_documents(d, i).count() == 0
