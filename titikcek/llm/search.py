"""Ranked lexical search: the best documents for each query by weighted shared terms.

A term counts more the fewer documents have it, and more often in a short
document than in a long one; what it adds to a document's score is its impact there.

Queries are searched together, in blocks, in one pass over all documents. A document's impacts fold into
a small sketch: each term has one of a fixed number of slots by its hash, and a slot holds the largest impact in
it. Adding up the slots of a query's terms gives an upper bound of the score. Bounds of many
documents and queries come from one matrix product. Documents are then scored exactly from the highest bound down, until the bounds fall
below the best scores found so far. Each task returns its best documents for every query, and the best of those are the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titikcek.llm.hashing import SpanHashes, slices, text_bytes, word_spans
from titikcek.operators.ranking import top_k_per_group
from titikcek.session import read_table

BEST = 20
SLOTS = 512
#: Text and number of the queries in a block, on average: it lies in the memory of every task.
BLOCK_BYTES = 1 << 18
BLOCK_QUERIES = 1024

_ROWS = 512
_PAIRS = 1 << 13
_DOCUMENTS, _TERMS = -1, -2
#: Digits, letters and all bytes beyond ASCII form terms; A to Z become lower case and all others a separator.
_TERM_BYTES = np.full(256, 32, np.uint8)
for _low, _high in ((48, 58), (97, 123), (128, 256)):
    _TERM_BYTES[_low:_high] = np.arange(_low, _high)
_TERM_BYTES[65:91] = np.arange(97, 123)


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and the number of terms before each text."""
    raw, offsets = text_bytes(texts)
    raw = _TERM_BYTES[raw]
    starts, ends, counts = word_spans(raw, offsets)
    return SpanHashes(raw)(starts, ends), counts


def _numbered(terms: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the known terms are, and which ones they are."""
    place = np.searchsorted(known, terms)
    place[place == len(known)] = 0
    at = np.flatnonzero(known[place] == terms)
    return at, place[at]


class _Queries:
    """A block of queries: their terms, and how often each query has them."""

    def __init__(self, rows: list) -> None:
        self.ids = np.array([r.item_id for r in rows], np.int64)
        terms, counts = _terms(pa.array([r.text for r in rows], pa.large_string()))
        self.known, self.terms = np.unique(terms, return_inverse=True)
        self.starts = counts
        self.slots = (self.known >> np.uint64(20)).astype(np.int64) % SLOTS
        query = np.repeat(np.arange(len(rows)), np.diff(counts))
        self.lookup = np.zeros((SLOTS, len(rows)))
        np.add.at(self.lookup, (self.slots[self.terms], query), 1)


def _statistics(docs: DataFrame, queries: _Queries) -> tuple[int, int, np.ndarray]:
    """Documents with a term, their terms, and the documents that have each term of the queries."""
    known = queries.known

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_docs, n_terms, having = 0, 0, np.zeros(len(known), np.int64)
        for batch in batches:
            for a, b in slices(batch["text"]):
                terms, counts = _terms(batch["text"].slice(a, b - a))
                n_docs += int((np.diff(counts) > 0).sum())
                n_terms += len(terms)
                at, term = _numbered(terms, known)
                text = np.searchsorted(counts, at, "right") - 1
                having += np.bincount(np.unique(text * len(known) + term) % len(known), minlength=len(known))
        seen = np.flatnonzero(having)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, [_DOCUMENTS, _TERMS])), pa.array(np.append(having[seen], [n_docs, n_terms]))], ["term", "n"])

    found = docs.select("text").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    found = {r.term: r.n for r in found}
    return found.pop(_DOCUMENTS, 0), found.pop(_TERMS, 0), np.array([found.get(k, 0) for k in range(len(known))], np.int64)


class _Best:
    """The best documents so far for each query: higher scores first, then smaller ids."""

    def __init__(self, number: int, best: int) -> None:
        self.best = best
        self.found = np.zeros((3, 0), np.int64)  # query, negative score, document
        self.least = np.ones(number, np.int64)  # the score from which on a document may still enter

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        enough = score >= self.least[query]
        if not enough.any():
            return
        all_found = np.concatenate([self.found, np.stack([query, -score, doc])[:, enough]], axis=1)
        all_found = all_found[:, np.lexsort(all_found[::-1])]
        first = np.searchsorted(all_found[0], all_found[0])
        rank = np.arange(all_found.shape[1]) - first
        self.found = all_found[:, rank < self.best]
        full = all_found[:, rank == self.best - 1]
        self.least[full[0]] = -full[1]


def _search(batch: pa.RecordBatch, queries: _Queries, weights: np.ndarray, n_docs: int, n_terms: int, best: _Best) -> None:
    """Add the documents of a batch to the best ones."""
    terms, counts = _terms(batch["text"])
    at, term = _numbered(terms, queries.known)
    if not len(at):
        return
    docs, width = batch["doc_id"].to_numpy(), len(queries.known)
    text = np.searchsorted(counts, at, "right") - 1
    cells, often = np.unique(text * width + term, return_counts=True)
    length = 75 + 25 * np.diff(counts) * n_docs // n_terms
    impacts = weights[cells % width] * (1_000_000_000 * often // (1000 * often + 12 * length[cells // width]))

    sketch = np.zeros(batch.num_rows * SLOTS)
    np.maximum.at(sketch, cells // width * SLOTS + queries.slots[cells % width], impacts)
    bounds = sketch.reshape(-1, SLOTS) @ queries.lookup  # whole numbers below 2^53 throughout, so the sums are exact
    text, query = np.nonzero(bounds >= best.least)
    bounds = bounds[text, query]
    order = np.argsort(-bounds, kind="stable")
    while len(order):
        now, order = order[:_PAIRS], order[_PAIRS:]
        t, q = text[now], query[now]
        sizes = queries.starts[q + 1] - queries.starts[q]
        pair = np.repeat(np.arange(len(now)), sizes)
        place = np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + queries.starts[q][pair]
        wanted = t[pair] * width + queries.terms[place]
        cell = np.minimum(np.searchsorted(cells, wanted), len(cells) - 1)
        # Cut where each pair begins: every query here has a term, as its bound is above 0.
        scores = np.add.reduceat(np.where(cells[cell] == wanted, impacts[cell], 0), np.cumsum(sizes) - sizes)
        best.add(q, scores, docs[t])
        order = order[bounds[order] >= best.least[query[order]]]


def _blocks(queries: DataFrame) -> Iterator[_Queries]:
    items = queries.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    items = items.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text"))
    size, number = items.agg(F.sum(F.octet_length("text")), F.count(F.lit(1))).first()
    blocks = max(-(-(size or 0) // BLOCK_BYTES), -(-number // BLOCK_QUERIES))
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).collect()
        block = _Queries(rows)
        if len(block.known):
            yield block


def rank_documents(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` documents of each query with a score above 0, equal scores by ``doc_id``.

    Terms are runs of digits, letters and characters beyond ASCII, with A to Z in lower case; a query's repeated
    terms count as often as it has them. A term in df of N documents weighs floor(1000 ln((2N + 2) / (2df + 1))).
    Texts of queries with the same ``item_id`` count as one query, equal ones once.
    Null texts have no terms. Documents and queries without an id are left out, but the documents count for N.
    """
    schema = "item_id long, doc_id long, score long"

    def search(block: _Queries) -> DataFrame:
        n_docs, n_terms, having = _statistics(docs, block)
        weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * having + 1))).astype(np.int64)

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            top = _Best(len(block.ids), best)
            for batch in batches:
                for k in range(0, batch.num_rows, _ROWS):
                    part = batch.slice(k, _ROWS)
                    for a, b in slices(part["text"]):
                        _search(part.slice(a, b - a), block, weights, n_docs, n_terms, top)
            yield pa.RecordBatch.from_arrays([pa.array(block.ids[top.found[0]]), pa.array(top.found[2]), pa.array(-top.found[1])], ["item_id", "doc_id", "score"])

        return docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(found, schema)

    parts = [search(block) for block in _blocks(queries)]
    found = reduce(DataFrame.unionByName, parts) if parts else docs.sparkSession.createDataFrame([], schema)
    return top_k_per_group(found, ["item_id"], [F.desc("score"), F.asc("doc_id")], best).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
