"""Text operators against brute force, exact round trips and held-out labels, on small rows made up for the tests."""

import hashlib
import math
import os
import random
import re
import tempfile
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from titikcek.llm import (
    boilerplate, decontamination, fingerprints, language_model, licenses, neardup, packing, paragraphs, quality, substrings,
)

WORDS = [a + b + c for a in ("ka", "to", "mi", "re", "su") for b in ("n", "l", "r", "") for c in ("a", "is", "ud", "ep", "ong")]
SCHEMA = "doc_id long, text string, source string, score string, sequence_id int"


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ".", ","]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Documents with copies, edited copies, repeated words, nulls, blanks and one very long text."""
    rng = random.Random(3)
    texts = [prose(rng, rng.randint(5, 200)) for _ in range(60)]
    texts += [texts[1], texts[2], texts[2].upper(), None, "", " \n ", "a", "ya ya " * 300, "ya ya " * 290, prose(rng, 60_000)]
    for k in range(12):
        words = texts[10 + k % 3].split(" ")
        for _ in range(1 + k // 4):
            words[rng.randrange(len(words))] = f"edit{k}"
        texts.append(" ".join(words))
    return [(i * 3, t, None if i % 7 == 0 else f"s{i % 2}", "x", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicate_classes_match_brute_force(docs, rows, empty):
    bags = {}
    for i, text, *_ in rows:
        w = re.findall("[^\x20\x09-\x0D]+", fold(text))
        bags[i] = Counter(tuple(w[k:k + 5]) for k in range(max(len(w) - 4, min(len(w), 1))))
    label = {i: i for i in bags}
    for a in bags:
        for b in bags:
            if a < b and (bags[a] == bags[b] or (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total() > 0):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if x == old else x for i, x in label.items()}
    assert {r.doc_id: r.class_id for r in neardup.duplicate_classes(docs).collect()} == label
    assert {r.doc_id for r in neardup.drop_near_duplicates(docs).collect()} == set(label.values())
    assert neardup.duplicate_classes(empty).collect() == []


def test_signatures_agree_as_often_as_multisets_overlap():
    rng = np.random.default_rng(1)
    elements = rng.integers(1, 1 << 60, 400).astype(np.uint64)
    x, y = rng.integers(1, 9, 400), rng.integers(1, 9, 400)
    both = neardup.bag_signatures(np.concatenate([elements, elements]), np.concatenate([x, y]), np.repeat([0, 1], 400), 2, 4000)
    assert abs((both[0] == both[1]).mean() - np.minimum(x, y).sum() / np.maximum(x, y).sum()) < 0.04


def test_cut_bytes_match_brute_force(docs, rows, empty):
    got = {r.doc_id: r for r in substrings.cut_repeats(docs).collect()}
    seen = set()
    for i, text, *_ in sorted(rows):
        raw = (text or "").encode()
        own = [raw[k:k + 50] for k in range(len(raw) - 49)]
        gone = np.zeros(len(raw), bool)
        for k, window in enumerate(own):
            if window in seen:
                gone[k:k + 50] = True
        seen.update(own)
        assert bytes(got[i].kept) == bytes(np.frombuffer(raw, np.uint8)[~gone])
        assert sum(s.end - s.start for s in got[i].removed) == gone.sum() and got[i].n_bytes == len(raw)
    assert len(got) == len(rows) and substrings.cut_repeats(empty).collect() == []


def test_packing_round_trip(docs, rows, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    got = packing.pack(packing.pieces(docs)).collect()
    by_doc, by_sequence = {}, {}
    for r in got:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces))) and sum(r.length for r in pieces) == len(ids)
        assert all(r.length == 2048 for r in pieces[1:])
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in pieces)
    for own in by_sequence.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) <= 2048
    assert len(by_sequence) <= 1.02 * sum(r.length for r in got) / 2048 + 1
    assert packing.pack(packing.pieces(empty)).collect() == []


def test_open_sequences_are_bounded():
    sequences, offsets = packing.best_fit(np.array([6, 5, 3, 4, 5]), size=10, max_open=2)
    assert sequences.tolist() == [0, 1, 0, 0 + 1, 2] and offsets.tolist() == [0, 0, 6, 5, 0]


def test_leaks_survive_replaced_words(spark, empty):
    rng = random.Random(8)
    items = [prose(rng, 30), prose(rng, 30), "kana tolis", None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    changed = items[1].split(" ")
    for k in (4, 11, 19, 26):
        changed[k] = "other"
    texts = [prose(rng, 80) + " " + items[0] + " " + prose(rng, 9), prose(rng, 40) + " " + " ".join(changed), items[2], prose(rng, 400), None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for block_words in (1 << 20, 20):
        got = {(r.doc_id, r.item_id): (r.first_word, r.n_same) for r in decontamination.find_leaks(docs, benchmark, block_words=block_words).collect()}
        assert {k: v for k, v in got.items() if k[1] != 2} == {(0, 0): (80, 30), (1, 1): (40, 26)} and (2, 2) in got
    kept = decontamination.drop_leaking(docs, benchmark.where("item_id < 2"))
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5]
    assert decontamination.find_leaks(docs, benchmark.limit(0)).collect() == [] == decontamination.find_leaks(empty, benchmark).collect()


def test_leaks_are_found_wherever_words_are_replaced():
    """Made-up items of every length, with a fifth of their words replaced at random or evenly spaced places."""
    rng = random.Random(11)
    for n in [*range(1, 17), 20, 25, 30, 59]:
        item = [f"i{n}x{k}" for k in range(n)]
        block = decontamination._block([Row(item_id=1, text=" ".join(item))], decontamination.MASKS)
        for gone in [range(4, n, 5), *(rng.sample(range(n), n // 5) for _ in range(60))]:
            text = " ".join(["before", *("other" if k in gone else w for k, w in enumerate(item)), "after"])
            assert decontamination._leaks(pa.array([text]), block, 13, 0.8) == [(0, 0, 1, n, n - len(gone))]
        gone = rng.sample(range(n), n // 5 + 1)
        text = " ".join("other" if k in gone else w for k, w in enumerate(item))
        assert n > 15 or decontamination._leaks(pa.array([text]), block, 13, 0.8) == []


def test_boilerplate_is_relative_to_the_host(spark, empty):
    rows = [(i, f"own {i}\n Menu \n\nrare" if i % 10 == 0 else f"own {i}\nMenu\n\nlast", "big") for i in range(60)]
    rows += [(100 + i, "Menu\nown", None) for i in range(3)] + [(200, None, "big"), (201, "", "none")]
    got = {r.doc_id: (r.text, r.n_dropped_lines) for r in boilerplate.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), ratio=0.2).collect()}
    assert got[0] == ("own 0\n\nrare", 1) and got[1] == ("own 1\n", 2)
    assert got[100] == ("Menu\nown", 0) and got[200] == (None, 0) and got[201] == ("", 0) and len(got) == len(rows)
    assert boilerplate.drop_boilerplate(empty).collect() == []


def test_copies_of_a_page_count_once(spark):
    """Made-up pages: 40 copies of one text among 60 others that share a menu."""
    rows = [(i, "first passage\nsecond passage" + " \n" * (i % 2), "big") for i in range(40)] + [(i, f"own {i}\nMenu", "big") for i in range(40, 100)]
    got = {r.doc_id: r.text for r in boilerplate.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {i: f"own {i}" if i >= 40 else text for i, text, _ in rows}
    few = [(i, "Menu", "small") for i in range(50)] + [(50 + i, f"Menu\nown {i}", "small") for i in range(3)]
    assert boilerplate.boilerplate_lines(spark.createDataFrame(few, "doc_id long, text string, source string")).collect() == []


def test_quality_of_held_out_documents(spark, data_root, empty):
    folder = os.path.join(data_root, "sf0.01")
    found = quality.document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    assert len(found) > 50 and np.mean([r.predicted == r.quality for r in found]) > 0.95
    blind = quality.train(empty, spark.createDataFrame([], "doc_id long, quality int"))
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "y")], "doc_id long, text string, score string")
    assert [r.score for r in quality.score(odd, blind).collect()] == [0.5, 0.5] and quality.score(empty, blind).collect() == []


def test_language_model_counts_and_held_out_scores(docs, rows, empty):
    got = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 5 != 0).collect()}
    tokens = {i: [*re.findall("[^\x20\x09-\x0D]+", fold(t)), None] for i, t, *_ in rows}
    counts = Counter(w for i, t in tokens.items() if i % 5 for w in t)
    total = counts.total()
    for i, own in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
    assert language_model.score_texts(empty, F.lit(True)).collect() == []


def test_copies_of_a_row_get_the_same_scores(spark, monkeypatch):
    """Made-up rows that are all given three times, in batches of a few texts."""
    monkeypatch.setattr(language_model, "_BATCH_BYTES", 2000)
    docs = spark.createDataFrame([(i % 40, prose(random.Random(i % 40), 60)) for i in range(120)], "doc_id long, text string").repartition(3)
    docs.write.parquet(path := tempfile.mkdtemp(prefix="titikcek-copies-") + "/docs")
    got = language_model.score_texts(spark.read.parquet(path), F.col("doc_id") % 2 == 0).collect()
    assert len(got) == 120 and len({(r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 3)) for r in got}) == 40


def test_every_previous_word_is_a_context_of_its_own(spark):
    """Made-up texts of two words, where the first one decides on the second."""
    texts = [(i, f"first{i % 2000} second{i % 2000}") for i in range(10_000)]
    got = language_model.score_texts(spark.createDataFrame(texts, "doc_id long, text string"), F.lit(True)).collect()
    assert len(got) == 10_000 and np.mean([r.score for r in got]) > -math.log10(2000) - 0.5


def test_number_of_tables_follows_the_exact_distribution():
    drawn = language_model.sample_tables(np.full(20_000, 3), np.full(20_000, 0.5), 0.4, np.random.default_rng(2))
    odds = np.array([0.5 * 0.6 * 1.6, 0.25 * 3 * 0.6, 0.125])
    assert np.abs(np.bincount(drawn.astype(int), minlength=4)[1:] / 20_000 - odds / odds.sum()).max() < 0.02


def test_fingerprints_recover_all_differences(docs, rows, empty):
    texts = fingerprints.with_next(docs)
    got = fingerprints.compare_versions(texts.withColumn("edited", F.upper("text")).withColumn("kept_text", F.col("text")).withColumn("kept_next", F.col("next_text"))).collect()
    ordered = [(i, t or "") for i, t, *_ in sorted(rows, key=lambda r: r[0])]
    following = {i: ordered[(k + 1) % len(ordered)][1] for k, (i, _) in enumerate(ordered)}
    passages = lambda t: {p for p in re.split(r"[.!?\n]", t) if p.strip(" ")}
    alike = lambda x, y: len(x & y) / len(x | y) if x | y else 1
    for r in got:
        x = passages(r.kept_text)
        assert r.kept_next == following[r.doc_id] and r.near_next == pytest.approx(alike(x, passages(r.kept_next)))
        assert r.near_edited == pytest.approx(alike(x, passages(r.kept_text.upper())))
        assert (r.fingerprint == r.edited_fingerprint) == (r.kept_text == r.kept_text.upper())
    assert len(got) == len(ordered) and len({r.fingerprint for r in got}) == len({r.kept_text for r in got})
    none = fingerprints.with_next(empty)
    assert fingerprints.compare_versions(none.withColumn("edited", F.col("text"))).collect() == []


def test_repeated_paragraphs(spark, empty):
    rng = random.Random(4)
    shared = prose(rng, 60)
    near = shared.replace(shared.split(" ")[30], "changed", 1)
    texts = [prose(rng, 50) + "\n" + shared, near + "\n" + prose(rng, 50), prose(rng, 90), None, "short\nshort", shared]
    got = paragraphs.repeated_paragraphs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.paragraph, r.first_doc_id, r.first_paragraph, r.removed) for r in got) == [
        (0, 1, 0, 1, False), (1, 0, 0, 1, True), (5, 0, 0, 1, True)]
    assert paragraphs.repeated_paragraphs(empty).collect() == []


def test_passages_inside_longer_lines_are_found(spark):
    """Made-up passages of 55 words in the middle of two different long lines each, among lines that share nothing."""
    rng = random.Random(21)
    own = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    texts = [own(150) for _ in range(60)]
    for k in range(60):
        passage = own(55)
        texts += [f"{own(90)} {passage} {own(70)}", f"title\n{own(60)} {passage.upper()} {own(90)}"]
    texts += ["ya ya " * 60, "oh ya ya " * 50, None, own(3)]
    got = paragraphs.repeated_paragraphs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id for r in got}
    assert len(found & set(range(60, 180))) >= 0.95 * 120 and not found & set(range(60))
    pairs = {(r.doc_id, r.first_doc_id, r.paragraph, r.first_paragraph) for r in got if r.removed and r.doc_id < 180}
    assert pairs == {(k, k - 1, 1, 0) for k in range(61, 180, 2) if k in found} and not any(r.whole for r in got if r.doc_id < 180)


def test_wrapped_paragraphs_are_compared_as_a_whole(spark):
    """A made-up passage on one line, and again in lines of seven words after a title."""
    words = prose(random.Random(6), 63).split(" ")
    wrapped = "\n".join(" ".join(words[k:k + 7]) for k in range(0, 63, 7))
    texts = [(0, " ".join(words)), (1, f"title\n\n{wrapped}\n\nend")]
    got = paragraphs.repeated_paragraphs(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.paragraph, r.removed) for r in got) == [(0, 0, False), (1, 2, True)]


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = [("LICENSE", "Licensed under the Apache License, Version 2.0."), ("a/b/COPYING.txt", "Notes\nReleased under the MIT License."),
             ("a/b/c/x.py", "code"), ("a/y.py", None), ("a/b/z.py", "# Licensed under CC BY-NC 4.0."), (None, "code")]
    got = {r.path: (r.licence, r.licensed_by) for r in licenses.scan(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"LICENSE": ("Apache-2.0", "LICENSE"), "a/b/COPYING.txt": ("MIT", "a/b/COPYING.txt"), "a/b/c/x.py": ("MIT", "a/b/COPYING.txt"),
                   "a/y.py": ("Apache-2.0", "LICENSE"), "a/b/z.py": ("CC-BY-NC-4.0", "a/b/z.py")}
    assert licenses.scan(spark.createDataFrame([], "path string, text string")).collect() == []


def test_usual_licence_notices_are_known(spark):
    """Usual headers, titles, tags and full texts, among made-up files that share ordinary words."""
    apache = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0"""
    texts = {
        "Apache-2.0": [apache.split("\n")[0], "# " + apache.replace("\n", "\n# ") + "\nimport os", "# This file is Licensed under the Apache License, Version 2.0."],
        "GPL-1.0-or-later": ["GNU GENERAL PUBLIC LICENSE"], "MIT": ["// SPDX-License-Identifier: MIT", "Released under the MIT License"],
        "MIT OR Zlib": ["/* SPDX-License-Identifier: MIT OR Zlib */"], None: ["this file is code of the program", "the license of the driver"],
        "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"]}
    for name in ("GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "ISC"):
        texts[name] = [max((t for n, t in licenses.TEMPLATES if n == name), key=len)]
    files = [(f"{name}/{k}", text) for name, own in texts.items() for k, text in enumerate(own)]
    files += [(f"plain/{k}", f"this file is number {k}") for k in range(300)]
    got = {r.path: r.licence for r in licenses.scan(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {path: None if path.startswith(("None", "plain")) else path.split("/")[0] for path, _ in files}


def test_ordinary_words_do_not_hide_a_notice(spark):
    """Made-up files that nearly all have the words around the notice."""
    files = [(f"{k}.txt", f"here come some plain words {k}") for k in range(500)] + [("x.py", "# here come some plain words Released under the MIT License.")]
    got = licenses.notices(spark.createDataFrame(files, "path string, text string")).collect()
    assert [(r.path, r.licence) for r in got] == [("x.py", "MIT")] and got[0].similarity > 0.9


def test_edited_copies_around_the_threshold_lose_no_link(spark):
    """Made-up copies of one text with many edits: most pairs are just too different, and every link still counts."""
    draw = random.Random(7)
    base = [f"w{k}" for k in range(120)]
    texts = []
    for k in range(150):
        words = list(base)
        for at in draw.sample(range(0, 120, 6), draw.choice([1, 2, 3, 4])):
            words[at] = f"e{draw.randrange(12)}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(116)} for t in texts]
    root = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if root[a] != root[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    got = neardup.duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in got.collect()} == dict(enumerate(root))
