"""Ranked search against exhaustive scoring, on small rows made up for the tests."""

import math
import random
import re
from collections import Counter

from titikcek.llm import search


def terms(text):
    return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, queries, best=20):
    bags = {i: Counter(terms(t)) for i, t in docs}
    n_docs, n_terms = sum(1 for b in bags.values() if b), sum(b.total() for b in bags.values())
    having = Counter(t for b in bags.values() for t in b)
    found = []
    for item, text in queries:
        scores = []
        for i, bag in bags.items():
            m = 100 - 25 + 25 * bag.total() * n_docs // n_terms if bag else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m)) for t in terms(text) if bag[t])
            if score > 0:
                scores.append((-score, i))
        found += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:best])]
    return sorted(found)


def test_ranking_matches_exhaustive_scoring(spark, monkeypatch):
    draw = random.Random(4)
    vocabulary = [f"{a}{b}" for a in ("ka", "Té", "mi", "9", "re") for b in range(60)]
    words = lambda n: draw.choice([" ", "-", "_.\n"]).join(draw.choices(vocabulary, [1 / (k + 1) for k in range(300)], k=n))
    docs = [(3 * i + 1, words(draw.randint(1, 90))) for i in range(1500)]
    docs += [(2, None), (5, ""), (8, " ?! "), (11, docs[7][1]), (14, docs[7][1]), (17, words(60_000)), (20, "rare"), (23, "Rare")]
    queries = [(k, words(draw.randint(1, 40))) for k in range(30)] + [(50, "rare RARE"), (51, "absent"), (52, docs[7][1])]
    odd = [(60, None), (61, ""), (None, "rare"), (50, "rare RARE")]
    frame = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, rank int, score string").repartition(4)
    asked = spark.createDataFrame([(i, t, 1) for i, t in queries + odd], "item_id long, text string, doc_id int")
    expected = plain_ranking(docs, queries)
    assert sorted(tuple(r) for r in search.rank_documents(frame, asked).collect()) == expected
    monkeypatch.setattr(search, "BLOCK_QUERIES", 9)
    assert sorted(tuple(r) for r in search.rank_documents(frame, asked).collect()) == expected
    assert search.rank_documents(frame.limit(0), asked).collect() == [] == search.rank_documents(frame, asked.limit(0)).collect()
