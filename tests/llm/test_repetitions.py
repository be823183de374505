"""Periodic runs against brute force, on small rows made up for the tests."""

import hashlib
import random
import re

from titikcek.llm import repetitions


def plain_runs(words):
    """All stretches with a smallest period q, of at least max(6, 4 q) words, that no neighbour extends."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = q
        while i < len(words):
            if words[i] != words[i - q]:
                i += 1
                continue
            start = i - q
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            if i - start >= max(6, 4 * q):
                found.setdefault((start, i - start), q)  # the smallest period comes first
    return sorted((s, n, q) for (s, n), q in found.items())


def plain_report(text):
    words = re.findall("[^\x20\x09-\x0D]+", text or "")
    runs = plain_runs(words)
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None, None, None))
    lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
    kept = " ".join(w for i, w in enumerate(words) if i not in gone)
    return (len(runs), *best, best[2] and 1000 * best[1] // best[2], *(hashlib.sha256(x.encode()).hexdigest() for x in (lines, kept)))


def test_runs_match_brute_force(spark):
    draw = random.Random(1)
    texts = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "é é  é\té\né é ende", "x y " * 4000, "x " * 5_000 + "end", " ".join(f"n{k % 999}" for k in range(5000))]
    for _ in range(400):
        words = []
        while len(words) < draw.choice([3, 20, 90, 400]):
            own = [draw.choice("abc") if draw.random() < 0.7 else f"w{draw.randrange(50)}" for _ in range(draw.randint(1, 24))]
            words += (own * draw.randint(1, 9))[:draw.randint(1, 150)]
        texts.append(draw.choice([" ", "\n", " \t "]).join(words))
    rows = [(i if i % 50 else i // 50, t, None, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed string").repartition(3)
    got = sorted((tuple(r) for r in repetitions.run_report(docs).collect()), key=repr)
    assert got == sorted(((i, *plain_report(t)) for i, t, *_ in rows), key=repr)
    assert sum(r[1] > 1 for r in got) > 50
    assert repetitions.run_report(docs.limit(0)).collect() == []


def test_collapsed_text_keeps_the_first_period(spark):
    docs = spark.createDataFrame([(1, "start ha ho ha ho ha ho ha ho end"), (1, "start ha ho ha ho ha ho ha ho end"), (None, "la la la la la la")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.collapsed, [tuple(x) for x in r.runs]) for r in repetitions.collapse_runs(docs).collect())
    assert got == [(0, "la", [(0, 6, 1)]), (1, "start ha ho end", [(1, 8, 2)]), (1, "start ha ho end", [(1, 8, 2)])]
