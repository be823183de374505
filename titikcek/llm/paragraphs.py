"""Paragraph dedup: find passages that repeat across documents, exactly or nearly.

Every long line of a text is a paragraph, and so are short lines that follow each other
without a blank line, as in hard-wrapped text. Paragraphs of enough words get MinHash signatures of
their five-word shingles, in more bands of fewer slots than documents do, so
that recall is high; colliding paragraphs are verified by their exact Jaccard
similarity, and verified links are followed to components. One paragraph
of each component stays, the first one of the smallest document; the others can
be removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from titikcek.llm.hashing import SpanHashes, mix, slices, text_bytes, word_spans
from titikcek.llm.neardup import SIMILARITY, duplicate_classes
from titikcek.llm.tables import written
from titikcek.session import read_table

#: Words from which on a paragraph is a passage; shorter ones are left to line dedup.
LEAST_WORDS = 20
#: With these, a pair at the threshold is missed once in 500 times.
BANDS = 12
BAND_SLOTS = 4
#: Words on each side of a mark that have larger hashes. With these, 51 equal words have a passage in common in nearly all cases.
MARK_REACH = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)


def _paragraphs(text: str, least_words: int) -> Iterator[tuple[int, str]]:
    """Number of the first line and text of every paragraph of enough words."""
    short, n_words = [], 0
    for number, line in enumerate([*text.split("\n"), ""]):
        own = len(line.encode().split())  # bytes are split at ASCII spaces only, as in all word counts here
        if 0 < own < least_words:
            short.append(line)
            n_words += own
            continue
        if n_words >= least_words:
            yield number - len(short), "\n".join(short)
        short, n_words = [], 0
        if own and own >= least_words:
            yield number, line


def _listed(batches: Iterator[pa.RecordBatch], least_words: int) -> Iterator[pa.RecordBatch]:
    """Document, line number and text of the paragraphs. A batch has thousands of texts; a few at a time keep the memory small, here and in the next step."""
    for batch in batches:
        for a, b in slices(batch["text"]):
            rows = [(k, *p) for k, text in enumerate(batch["text"].slice(a, b - a).to_pylist(), a) for p in _paragraphs(text or "", least_words)]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].take(pa.array([k for k, _, _ in rows], pa.int64())), pa.array([n for _, n, _ in rows], pa.int32()),
                pa.array([text for _, _, text in rows], pa.string())], ["doc", "paragraph", "text"])


def paragraphs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id`` (document and number of the first line, from 0) and ``text`` of every paragraph of enough words."""
    schema = T.StructType().add("doc", docs.schema["doc_id"].dataType).add("paragraph", T.IntegerType()).add("text", T.StringType())
    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(lambda batches: _listed(batches, least_words), schema).select(F.struct("doc", "paragraph").alias("doc_id"), "text")


def _marks(words: np.ndarray, reach: int) -> np.ndarray:
    """Places of the words whose hash is smaller than those of the words before it and not larger than those after it, within reach."""
    order = mix(words)
    padded = np.concatenate([np.full(reach, ~np.uint64(0)), order, np.full(reach, ~np.uint64(0))])
    chosen = np.ones(len(words), bool)
    for k in range(1, reach + 1):
        chosen &= (order < padded[reach - k:len(padded) - reach - k]) & (order <= padded[reach + k:len(padded) - reach + k])
    return np.flatnonzero(chosen)


def _first_lines(raw: np.ndarray, offsets: np.ndarray, starts: np.ndarray, counts: np.ndarray, least_words: int) -> np.ndarray:
    """For each word, the first line of its paragraph: its own line, or the first one of short lines that follow each other."""
    text = np.repeat(np.arange(len(counts) - 1), np.diff(counts))
    breaks = np.concatenate([[0], np.cumsum(raw == 10)])
    first = breaks[offsets[:-1]] + np.arange(len(offsets) - 1)  # of each text, with all lines numbered through
    line = breaks[starts] + text
    size = np.bincount(line, minlength=breaks[-1] + len(offsets))
    short = (size > 0) & (size < least_words)
    begins = np.ones(len(size), bool)
    begins[1:] = ~(short[1:] & short[:-1])
    begins[first] = True
    return np.maximum.accumulate(np.where(begins, np.arange(len(size)), 0))[line] - first[text]


def passages(docs: DataFrame, n_words: int = LEAST_WORDS, reach: int = MARK_REACH) -> DataFrame:
    """``doc_id, paragraph, passage``: the paragraph in which each marked passage begins, and a hash of its ``n_words`` words. Case is ignored."""
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                raw, offsets = text_bytes(batch["text"].slice(a, b - a))
                starts, ends, counts = word_spans(raw, offsets)
                words = SpanHashes(raw, fold_case=True)(starts, ends)
                at = _marks(words, reach)
                text = np.searchsorted(counts, at, "right") - 1
                whole = at + n_words <= counts[text + 1]
                at, text = at[whole], text[whole]
                found = np.zeros(len(at), np.uint64)
                for k in range(n_words):
                    found = found * _BASE + words[at + k]
                paragraph = _first_lines(raw, offsets, starts, counts, n_words)[at]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(a, b - a).take(pa.array(text)), pa.array(paragraph.astype(np.int32)),
                                                  pa.array(mix(found).view(np.int64))], ["doc_id", "paragraph", "passage"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(marked, f"doc_id {id_type}, paragraph int, passage long")


def repeated_passages(docs: DataFrame, n_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, paragraph, first_doc_id, first_paragraph``: paragraphs in which a passage of another document begins, and the first document that has it."""
    marked = passages(docs, n_words)
    shared = marked.groupBy("passage").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last")).where("first_doc_id < last").drop("last")
    found = written(marked.join(shared, "passage"), "passages")
    first = found.where("doc_id = first_doc_id").groupBy("passage").agg(F.min("paragraph").alias("first_paragraph"))
    found = found.select("passage", "doc_id", "paragraph", "first_doc_id").join(first, "passage")
    return found.groupBy("doc_id", "paragraph").agg(F.min(F.struct("first_doc_id", "first_paragraph")).alias("first")).select("doc_id", "paragraph", "first.*")


def repeated_paragraphs(docs: DataFrame, least_words: int = LEAST_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, paragraph, first_doc_id, first_paragraph, removed, whole`` for every paragraph that has a near copy or holds a repeated passage.

    A paragraph has the number of its first line, from 0. ``whole`` is false if only a passage
    of the paragraph is repeated, in another document. ``removed`` is false for what stays: the first one of each. Paragraphs without a
    near copy or repeated passage, blank texts and rows without a ``doc_id`` do not appear.
    """
    classes = written(duplicate_classes(paragraphs(docs, least_words), similarity, bands=BANDS, band_slots=BAND_SLOTS), "paragraph-classes")
    repeated = classes.where("doc_id <> class_id").select("class_id").distinct()
    whole = written(classes.join(repeated, "class_id").select(
        F.col("doc_id.doc").alias("doc_id"), F.col("doc_id.paragraph").alias("paragraph"),
        F.col("class_id.doc").alias("first_doc_id"), F.col("class_id.paragraph").alias("first_paragraph"),
        (F.col("doc_id") != F.col("class_id")).alias("removed"), F.lit(True).alias("whole")), "repeated-paragraphs")
    inside = repeated_passages(docs, least_words).join(whole.select("doc_id", "paragraph"), ["doc_id", "paragraph"], "left_anti")
    return whole.unionByName(inside.withColumns({"removed": F.col("doc_id") != F.col("first_doc_id"), "whole": F.lit(False)}))


def document_repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeated paragraphs of all documents."""
    return repeated_paragraphs(read_table(spark, data_dir, "documents"))
