"""SimHash fingerprints and components against brute force, on small rows made up for the tests."""

import random
import re

import numpy as np
import xxhash

from titikcek.llm import simhash


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 4]) for k in range(max(len(words) - 3, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance=4):
    ids, seen, found = sorted(prints), set(), {}
    for start in ids:
        if start in seen:
            continue
        seen.add(start)
        chain = [start]
        while chain:
            x = chain.pop()
            found[x] = start
            near = [y for y in ids if y not in seen and (prints[x] ^ prints[y]).bit_count() <= distance]
            seen.update(near)
            chain += near
    return found


def test_components_match_brute_force(spark):
    draw = random.Random(2)
    texts = [None, "", " \n\t", "one", "One two", "one two three four", "É o", "x" * 9000]
    for _ in range(12):
        words = [f"w{draw.randrange(400)}" for _ in range(draw.choice([30, 300, 900]))]
        for edits in (0, 0, 1, 2, 4, 9):
            own = list(words)
            for _ in range(edits):
                own[draw.randrange(len(own))] = "Edit"
            texts.append("\r\n ".join(own))
    texts.append(" ".join(f"v{draw.randrange(99)}" for _ in range(70_000)))
    rows = [(7 * i % 1000 + 1, t, "x", i) for i, t in enumerate(texts)] + [(None, "no id", "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id int").repartition(5)
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows if i is not None}
    got = simhash.similar_components(docs).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == prints and len(got) == len(prints)
    expected = plain_components(prints)
    assert {r.doc_id: r.component_id for r in got} == expected and len(set(expected.values())) < len(texts) - 20
    assert {r.doc_id: r.component_id for r in simhash.similar_components(docs, part_members=2).collect()} == expected
    assert simhash.similar_components(docs.limit(0)).collect() == []
    repeated = {(r.doc_id, r.component_id) for r in simhash.similar_components(docs.unionByName(docs)).collect()}
    assert repeated == set(expected.items())


def test_every_close_pair_shares_a_bucket():
    draw = random.Random(5)
    for members in (1, 10**4, 10**6, 10**9, 10**12):
        masks = simhash.bucket_masks(members)
        for _ in range(300):
            x = draw.getrandbits(64)
            y = x
            for b in draw.sample(range(64), 4):
                y ^= 1 << b
            assert any(x & m == y & m for m in masks)


def test_links_connect_dense_and_chained_members():
    """One made-up bucket of a dense ball, one with a chain, one of strangers: few links, the same components as all pairs give."""
    draw = random.Random(9)
    flipped = lambda x, n: x ^ sum(1 << b for b in draw.sample(range(64), n))
    dense = list({flipped(1 << 40, draw.randrange(4)) for _ in range(300)})
    chain = [draw.getrandbits(64)]
    for _ in range(40):
        chain.append(flipped(chain[-1], 4))
    members = [dense, chain, [draw.getrandbits(64) for _ in range(50)], [5]]
    prints = np.array([p for own in members for p in own], np.uint64)
    bucket = np.repeat(np.arange(4), [len(own) for own in members])
    a, b = simhash.linked_members(prints, bucket)
    assert len(a) < len(prints) and (bucket[a] == bucket[b]).all()
    root = np.arange(len(prints))
    for x, y in zip(a, b, strict=True):
        root[root == max(root[x], root[y])] = min(root[x], root[y])
    for k in range(4):
        at = np.flatnonzero(bucket == k)
        assert dict(zip(at.tolist(), root[at].tolist(), strict=True)) == plain_components({int(i): int(prints[i]) for i in at})
