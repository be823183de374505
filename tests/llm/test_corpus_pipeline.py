"""The corpus pipeline from documents to sequences, on rows made up for the tests."""

import random
import re

import pytest

import corpus_pipeline
from tests.conftest import write_parquet
from tests.llm.test_corpus_operators import prose
from titikcek.llm import decontamination, fingerprints

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string, class_id int, sequence_id string"
PASSAGE = "which river runs past the oldest of the seven mills and turns its great wheel by night"


@pytest.fixture
def folder(spark, tmp_path):
    """Writes the three tables that the pipeline reads."""
    def write(documents, labels, benchmark):
        write_parquet(spark, documents, DOCUMENTS, tmp_path, "documents")
        write_parquet(spark, labels, "doc_id long, quality int, toxic int", tmp_path, "labels")
        write_parquet(spark, benchmark, "item_id long, text string", tmp_path, "benchmark")
        return str(tmp_path)
    return write


def stages(spark, data_dir):
    docs, found = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, data_dir), name)
        found[name] = docs
    return found


def test_each_stage_drops_its_own_kind_only(spark, folder):
    rng = random.Random(8)
    junk = lambda: " ".join(rng.choice(["win", "cash", "$$$", "click", "now", "free"]) + str(rng.randrange(9)) for _ in range(60))
    texts = {k: prose(rng, 80) for k in range(120)} | {k: junk() for k in range(120, 240)}
    labels = [(k, int(k < 120), 0) for k in texts] + [(None, 1, 0), (5, None, None)]
    boilerplate = "all rights reserved by the owners of this site"
    texts |= {k: f"{texts[k]}\n{boilerplate}" for k in range(60)}
    texts |= {300: texts[100], 301: texts[100] + " end", 302: f"{texts[101]} {PASSAGE} {texts[102]}", 303: prose(rng, 50_000), 304: f"{texts[103]} yes {prose(rng, 80)}"}
    rows = [(k, t, "en", "a.example" if k < 60 else None, len(t), "x", k, "y") for k, t in texts.items()]
    rows += [rows[110], (None, None, None, None, None, None, None, None), (400, "", None, "a.example", 0, None, None, None), (401, None, "en", None, None, None, None, None)]
    found = stages(spark, folder(rows, labels, [(1, PASSAGE), (2, None), (None, "x"), (3, "yes")]))
    kept = {name: df.collect() for name, df in found.items()}
    columns = [c.split(" ")[0] for c in DOCUMENTS.split(", ")]
    assert all(found[name].columns == columns for name in list(found)[:-1])
    ids = {name: {r.doc_id for r in rows} for name, rows in kept.items()}
    good = set(range(120)) | {300, 301, 302, 303, 304}
    assert good <= ids["quality"] and not ids["quality"] & set(range(120, 240))
    assert ids["lines"] == ids["quality"] and not any(boilerplate in (r.text or "") for r in kept["lines"])
    assert all(r.n_chars == len(r.text) for r in kept["lines"] if r.doc_id in good)
    assert len({100, 300, 301} & ids["near_duplicates"]) == 1 and good - {100, 300, 301} <= ids["near_duplicates"]
    assert sum(r.doc_id == 110 for r in kept["near_duplicates"]) == 1
    assert ids["near_duplicates"] - ids["benchmark"] == {302}
    assert ids["packing"] == ids["benchmark"]


@pytest.mark.parametrize("labels", [[], [(1, 1, 0), (2, 0, 0)]])
def test_empty_documents(spark, folder, labels):
    assert all(df.isEmpty() for df in stages(spark, folder([], labels, [])).values())


def test_short_items_are_reported_but_drop_nothing(spark):
    benchmark = spark.createDataFrame([(1, "yes"), (2, " \n"), (3, None), (4, "one two three four five")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "oh yes it is"), (2, "one two three four five"), (3, None)], "doc_id long, text string")
    assert [r.item_id for r in decontamination.short_items(benchmark).collect()] == [1]
    assert sorted(r.doc_id for r in decontamination.drop_leaking(docs, benchmark).collect()) == [1, 3]
    assert sorted(r.doc_id for r in decontamination.drop_leaking(docs, benchmark, least_item_words=1).collect()) == [3]


def test_stored_fingerprints_tell_how_many_passages_differ(spark):
    rng = random.Random(9)
    base = [prose(rng, 6).replace(".", "") for _ in range(60)]
    texts = [". ".join(base), ". ".join(base[3:] + ["a new one"]), ". ".join(reversed(base)), "", ". ".join(prose(rng, 9) for _ in range(90)), "one. two"]
    rows = spark.createDataFrame(list(enumerate(texts)), "row long, text string").withColumn("text", fingerprints.passage_hashes(fingerprints.F.col("text")))
    found = {r.row: f"0 {r.text}" for r in fingerprints.fingerprints(rows, "text").collect()} | {3: "0"}
    pairs = [(a, b, found[a], found[b]) for a in found for b in found] + [(9, 9, None, found[0])]
    got = fingerprints.compare_fingerprints(spark.createDataFrame(pairs, "a int, b int, fingerprint string, other_fingerprint string")).collect()
    passages = [{p for p in re.split(r"[.!?\n]", t) if p.strip(" ")} for t in texts]
    assert len(got) == len(pairs)
    for r in got:
        assert r.n_differing in ((None,) if r.a == 9 else (None, len(passages[r.a] ^ passages[r.b])))
    told = {(r.a, r.b): r.n_differing for r in got}
    assert told[0, 0] == told[4, 4] == 0 and told[3, 5] == told[5, 3] == 2 and told[0, 4] is None and told[0, 1] is not None
