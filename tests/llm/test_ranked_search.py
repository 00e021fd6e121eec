import random
import re
from collections import Counter
from math import floor, log

import numpy as np

from sightline.llm import ranked_search


def terms(text):
    small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", small)


def brute_force(docs, items, limit):
    counted = [(key, Counter(terms(text))) for key, text in docs if terms(text)]
    number, total = len(counted), sum(sum(c.values()) for _, c in counted)
    asked, out = {}, []
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    for item, wanted in asked.items():
        scores = []
        for key, c in counted:
            m = 50 + 50 * sum(c.values()) * number // total
            weight = lambda t: floor(1000 * log((2 * number + 2) / (2 * sum(t in o for _, o in counted) + 1)))
            score = sum(weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted if c[t])
            if score > 0:
                scores.append((-score, key is None, key))
        out += [(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scores)[:limit], 1)]
    return sorted(out, key=str)


def found(docs, items, limit):
    return sorted((tuple(r) for r in ranked_search.ranked_search(docs, items, limit=limit).collect()), key=str)


def test_equals_brute_force(spark, monkeypatch):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(80)] + ["É", "É x", "A_b", "7-up", "ÀB"]
    text = lambda n: " ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(len(vocabulary))], k=n))
    docs = [(i, text(rng.randint(0, 40))) for i in range(400)]
    docs += [(500 + i, docs[7][1]) for i in range(30)] + [(9, docs[9][1]), (None, docs[7][1]), (600, None), (601, text(3000))]
    items = [(i, text(8)) for i in range(12)] + [(3, text(4)), (None, text(5)), (20, None), (21, "..."), (22, "unknown"), (1, None)]
    rows = spark.createDataFrame([(*d, 5, 6) for d in docs], "doc_id long, text string, item_id long, score long")
    asked = spark.createDataFrame(items, "item_id long, text string")
    want = brute_force(docs, items, 10)
    assert found(rows, asked, 10) == want
    # The same over several rounds of queries and many small trees.
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 60)
    monkeypatch.setattr(ranked_search, "TREE_TERMS", 300)
    monkeypatch.setattr(ranked_search, "LEAF", 2)
    assert found(rows, asked, 10) == want
    assert found(rows.limit(0), asked, 10) == found(rows, asked.limit(0), 10) == []


def test_balls_leave_out_far_documents(monkeypatch):
    """Documents in groups with words of their own: a query for one group opens few of the others."""
    rng = np.random.default_rng(3)
    groups, own = 20, 14
    chosen = [np.sort(rng.choice(own, 12, replace=False)) + own * (i % groups) for i in range(4000)]
    vectors = ranked_search.Vectors(np.arange(0, 12 * 4000 + 1, 12), np.concatenate(chosen), rng.integers(200_000, 400_000, 12 * 4000))
    scale = np.ones(groups * own)
    root = ranked_search.build_ball(vectors, np.arange(4000), scale)
    query = np.zeros(groups * own, np.int64)
    query[chosen[5]] = 1000
    scored = []
    products = ranked_search.Vectors.products
    monkeypatch.setattr(ranked_search.Vectors, "products", lambda self, dense: scored.append(len(self)) or products(self, dense))
    best = ranked_search.search_ball(root, query, scale, [], list(range(4000)), 10)
    want = sorted((-int(s), False, i) for i, s in enumerate(products(vectors, query)))[:10]
    assert best == want and sum(scored) < 1000
