"""Language-model scores from a hierarchical Pitman-Yor model.

Every word is predicted from the word before it. Each previous word is a
restaurant of the Chinese-restaurant process whose customers are the words
seen in that context; its tables order their dishes from one shared parent, the
restaurant of single words, whose own tables draw from all words alike. How many
tables serve a word is sampled by Gibbs steps that reseat all customers of a
word in a restaurant at once, and predictive probabilities are averaged over several samples.

The model is as large as the corpus, so no task holds it all. Texts are read in
batches that list their distinct pairs of word and context. Pairs meet in buckets by word:
a bucket has all contexts of its words. What it needs to know of the others are the customers and
tables of each restaurant; between the passes, these are summed by context and return to the
buckets that have the context. Probabilities then return to the batches that asked for them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from titikcek.llm.hashing import slices, word_hashes
from titikcek.llm.tables import written
from titikcek.session import read_table

#: Discount and strength of the context restaurants, then of their parent.
CONTEXT = (0.8, 1.0)
PARENT = (0.6, 10.0)
#: Passes that settle the totals of all restaurants, and samples that are averaged afterwards.
PASSES = 2
SAMPLES = 3
#: Smoothing of the base score.
BASE_COUNT = 0.1
BUCKET_BYTES = 8 << 20

_BATCH_BYTES = 8 << 20
_END = np.uint64(0xE5D0F7E47A3C19B5)
_EXACT = 48  # customers up to which the number of tables is sampled from its exact distribution


def _pack(values: np.ndarray, kind: str) -> bytes:
    """Compressed numbers: first the lowest byte of all of them, then the next one, since high bytes hardly differ."""
    return zstandard.compress(values.astype(kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T.tobytes(), 1)


def _unpack(data: bytes | pa.Scalar, kind: str) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(data.as_buffer() if isinstance(data, pa.Scalar) else data), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind)[:, 0]


def _pack_sorted(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=np.uint64(0)), "<u8")


def _unpack_sorted(data: bytes | pa.Scalar) -> np.ndarray:
    return np.cumsum(_unpack(data, "<u8"), dtype=np.uint64)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All tokens, where each text ends with a token of its own, and the tokens before each text."""
    found, lengths = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for a, b in slices(texts):  # hashing takes many times the room of the text
        words, counts = word_hashes(texts.slice(a, b - a), fold_case=True)
        tokens = np.full(len(words) + b - a, _END)
        tokens[np.arange(len(words)) + np.repeat(np.arange(b - a), np.diff(counts))] = words
        found.append(tokens)
        lengths.append(np.diff(counts) + 1)
    return np.concatenate(found), np.cumsum(np.concatenate(lengths))


def _ranges(hashes: np.ndarray, number: int) -> np.ndarray:
    """Where each of some equal ranges of hashes begins in a sorted array, and its end."""
    return np.searchsorted((hashes >> np.uint64(32)) * np.uint64(number) >> np.uint64(32), np.arange(number + 1))


def _log_partitions(discount: float) -> np.ndarray:
    """Logarithm of the weight of all ways to seat c customers at t tables, for c and t up to the exact limit."""
    table = np.full((_EXACT + 1, _EXACT + 1), -np.inf)
    table[1, 1] = 0.0
    for c in range(1, _EXACT):
        t = np.arange(1, c + 1)
        table[c + 1, 1:c + 1] = table[c, 1:c + 1] + np.log(c - t * discount)
        table[c + 1, 1:c + 2] = np.logaddexp(table[c + 1, 1:c + 2], table[c, :c + 1])
    return table


def sample_tables(customers: np.ndarray, appeal: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Number of tables for each group of customers who eat the same, given the weight of opening a table.

    Small groups are drawn from the exact distribution. In larger ones, the
    customers beyond the exact limit follow in blocks of a tenth of those seated.
    """
    weights = _log_partitions(discount)
    tables = np.minimum(customers, 1).astype(np.float64)
    seated = np.minimum(customers, _EXACT)
    for c in range(2, _EXACT + 1):
        own = np.flatnonzero(seated == c)
        for part in np.array_split(own, 1 + len(own) // 50_000) if len(own) else []:
            odds = weights[c, 1:c + 1] + np.log(appeal[part])[:, None] * np.arange(1, c + 1)
            odds = np.cumsum(np.exp(odds - odds.max(axis=1, keepdims=True)), axis=1)
            tables[part] = 1 + (odds < rng.random(len(part))[:, None] * odds[:, -1:]).sum(axis=1)
    large, done = np.flatnonzero(customers > _EXACT), _EXACT
    while len(large):
        block = np.minimum(customers[large] - done, done // 10)
        share = appeal[large] / (appeal[large] + done + block / 2 - discount * tables[large])
        tables[large] += rng.binomial(block.astype(np.int64), np.clip(share, 0, 1))
        done += done // 10
        large = large[customers[large] > done]
    return tables


def _merged(bucket: int, parts: list) -> dict:
    """A bucket: all pairs of some words, merged from the batches."""
    keys = [_unpack_sorted(p["keys"]) for p in parts]
    words = np.concatenate(keys)
    contexts, context = np.unique(np.concatenate([_unpack_sorted(p["contexts"])[_unpack(p["context"], "<u4")] for p in parts]), return_inverse=True)
    _, word = np.unique(words, return_inverse=True)
    pairs, place = np.unique(word.astype(np.uint64) << np.uint64(32) | context.astype(np.uint64), return_inverse=True)
    customers = np.bincount(place, np.concatenate([_unpack(p["counts"], "<u4") for p in parts]), len(pairs))
    return {"bucket": bucket, "words": _pack(pairs >> np.uint64(32), "<u4"), "pairs": _pack(pairs & np.uint64(0xFFFFFFFF), "<u4"), "customers": _pack(customers, "<u8"),
            "contexts": _pack_sorted(contexts), "place": _pack(np.diff(place, prepend=0), "<u4"), "batches": [p["batch"] for p in parts], "sizes": [len(k) for k in keys]}


class _Bucket:
    """The pairs of some words, with the word and the context of each by number."""

    def __init__(self, row: dict) -> None:
        self.customers = _unpack(row["customers"], "<u8").astype(np.int64)
        self.context = _unpack(row["pairs"], "<u4").astype(np.int64)
        self.word = _unpack(row["words"], "<u4").astype(np.int64)
        self.seen = np.bincount(self.word, self.customers)

    def samples(self, totals: dict, number: int, seed: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Tables of each pair, customers and tables of each word in the parent, and each word's parent probability."""
        rng = np.random.default_rng(seed)
        (d, strength), (d1, strength1) = CONTEXT, PARENT
        tables = np.minimum(self.customers, 1).astype(np.float64)
        known = totals["words"] + 1
        for k in range(number + 1):
            ordered = np.bincount(self.word, tables)
            served = sample_tables(ordered.astype(np.int64), np.full(len(ordered), (strength1 + d1 * totals["parent_tables"]) / known), d1, rng)
            parent = (ordered - d1 * served + (strength1 + d1 * totals["parent_tables"]) / known) / (strength1 + totals["all_tables"])
            if k:
                yield tables, ordered, served, parent
            tables = sample_tables(self.customers, (strength + d * totals["tables"][self.context]) * parent[self.word], d, rng)

    def probabilities(self, totals: dict, seed: int) -> np.ndarray:
        """Predictive probability of each pair, averaged over samples."""
        (d, strength), total = CONTEXT, 0
        for tables, _, _, parent in self.samples(totals, SAMPLES, seed):
            new = (strength + d * totals["tables"][self.context]) * parent[self.word]
            total = total + (self.customers - d * tables + new) / (strength + totals["customers"][self.context])
        return total / SAMPLES


_STATE = "bucket int, words binary, pairs binary, customers binary, contexts binary, place binary, batches array<long>, sizes array<long>"
_SEATED = pa.schema([("range", pa.int32()), ("bucket", pa.int32()), ("contexts", pa.binary()), ("customers", pa.binary()), ("tables", pa.binary()),
                     ("words", pa.int64()), ("parent_tables", pa.int64()), ("all_tables", pa.int64()), ("all_customers", pa.int64())])


def _restaurants(row: dict, sums: dict) -> dict:
    """Totals of all restaurants together, and customers and tables of those that a bucket has."""
    known = sorted(row["known"], key=lambda k: k["range"])
    return sums | {name: np.concatenate([_unpack(k[name], "<u8") for k in known]).astype(np.float64) for name in ("customers", "tables")}


def _totals(state: DataFrame, number: int, before: tuple[DataFrame, dict] | None) -> tuple[DataFrame, dict]:
    """Customers and tables of the restaurants that each bucket has, and the sums over all; at first with one table for each word."""
    def seated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                own, contexts = _Bucket(row), _unpack_sorted(row["contexts"])
                if sums is None:
                    tables, served = np.minimum(own.customers, 1), np.minimum(own.seen, 1)
                else:
                    tables, _, served, _ = list(own.samples(_restaurants(row, sums), 1, row["bucket"]))[-1]
                customers, seats = (np.bincount(own.context, v, len(contexts)) for v in (own.customers, tables))
                cuts, every = _ranges(contexts, number), [int((own.seen > 0).sum()), int(served.sum()), int(tables.sum()), int(own.customers.sum())]
                rows = []
                for j in np.flatnonzero(np.diff(cuts)).tolist():
                    part = slice(cuts[j], cuts[j + 1])
                    rows.append(dict(zip(_SEATED.names, [j, row["bucket"], _pack_sorted(contexts[part]), _pack(customers[part], "<u8"), _pack(seats[part], "<u8"), *every], strict=True)))
                    every = [0] * 4
                yield pa.RecordBatch.from_pylist(rows, _SEATED)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for j, parts in zip(batch["range"], batch["parts"], strict=True):
                parts = parts.as_py()
                contexts = [_unpack_sorted(p["contexts"]) for p in parts]
                _, place = np.unique(np.concatenate(contexts), return_inverse=True)
                customers, tables = (np.bincount(place, np.concatenate([_unpack(p[name], "<u8") for p in parts]))[place] for name in ("customers", "tables"))
                ends = np.cumsum([len(c) for c in contexts])
                for p, a, b in zip(parts, [0, *ends[:-1]], ends, strict=True):
                    yield pa.RecordBatch.from_arrays([pa.array([p["bucket"]], pa.int32()), pa.array([j.as_py()], pa.int32()), pa.array([_pack(customers[a:b], "<u8")]),
                                                      pa.array([_pack(tables[a:b], "<u8")])], ["bucket", "range", "customers", "tables"])

    own, sums = state.drop("place", "batches", "sizes"), None
    if before:
        own, sums = own.join(before[0], "bucket"), before[1]
    found = written(own.mapInArrow(
        seated, "range int, bucket int, contexts binary, customers binary, tables binary, words long, parent_tables long, all_tables long, all_customers long"), "seating")
    names = _SEATED.names[5:]
    sums = {k: v or 0 for k, v in found.agg(*(F.sum(c).alias(c) for c in names)).first().asDict().items()}
    known = found.groupBy("range").agg(F.collect_list(F.struct("bucket", "contexts", "customers", "tables")).alias("parts"))
    known = known.mapInArrow(summed, "bucket int, range int, customers binary, tables binary")
    return known.groupBy("bucket").agg(F.collect_list(F.struct("range", "customers", "tables")).alias("known")), sums


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for each text, learning from rows where ``training`` holds.

    Tokens are the words of a text, with A to Z in lower case, and one end.
    ``score`` is the base-10 logarithm of the model's probability of the text and
    ``base_score`` that of single words with smoothed frequencies. A null or empty text is its
    end alone. Without training texts all words are equally likely. Repeated rows are scored
    each, with the same result. Rows without a ``doc_id`` are left out.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("_training"))
    buckets = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Texts in batches: number, rows, words, distinct pairs of word and previous word, which pair each token is, and where each text starts."""
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for a, b in slices(batch["text"], _BATCH_BYTES):
                part = batch.slice(a, b - a)
                tokens, starts = _tokens(part["text"])
                words, word = np.unique(tokens, return_inverse=True)
                word = word.astype(np.uint64)
                pairs, place = np.unique(word << np.uint64(32) | np.roll(word, 1), return_inverse=True)  # the first text follows an end, as all do
                yield number, part, words, pairs, place, starts
                number += 1

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part, words, pairs, place, starts in read(batches):
            keys, contexts = words[pairs >> np.uint64(32)], words[pairs & np.uint64(0xFFFFFFFF)]
            learned = np.repeat(part["_training"].to_numpy(zero_copy_only=False), np.diff(starts))
            counts = np.bincount(place, learned, len(keys))
            cuts = _ranges(keys, buckets)
            filled = np.flatnonzero(np.diff(cuts))
            before = [np.unique(contexts[cuts[k]:cuts[k + 1]], return_inverse=True) for k in filled]
            yield pa.RecordBatch.from_arrays([
                pa.array([number] * len(filled), pa.int64()), pa.array(filled, pa.int32()),
                pa.array([_pack_sorted(keys[cuts[k]:cuts[k + 1]]) for k in filled], pa.binary()),
                pa.array([_pack_sorted(c) for c, _ in before], pa.binary()), pa.array([_pack(c, "<u4") for _, c in before], pa.binary()),
                pa.array([_pack(counts[cuts[k]:cuts[k + 1]], "<u4") for k in filled], pa.binary())], ["batch", "bucket", "keys", "contexts", "context", "counts"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, parts in zip(batch["bucket"], batch["parts"], strict=True):
                yield pa.RecordBatch.from_pylist([_merged(number.as_py(), parts.as_py())], schema)

    schema = pa.schema([("bucket", pa.int32()), *((c, pa.binary()) for c in ("words", "pairs", "customers", "contexts", "place")),
                        ("batches", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64()))])
    lists = docs.mapInArrow(listed, "batch long, bucket int, keys binary, contexts binary, context binary, counts binary")
    state = lists.groupBy("bucket").agg(F.collect_list(F.struct("batch", "keys", "contexts", "context", "counts")).alias("parts"))
    state = written(state.mapInArrow(merged, _STATE), "restaurants")
    totals = None
    for _ in range(PASSES + 1):
        totals = _totals(state, buckets, totals)
    known, totals = totals

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                own, place = _Bucket(row), np.cumsum(_unpack(row["place"], "<u4"), dtype=np.uint32)
                scores, seen = np.log10(own.probabilities(_restaurants(row, totals), row["bucket"]))[place], own.seen[own.word][place]
                cuts = np.cumsum([0, *row["sizes"]])
                for name, a, b in zip(row["batches"], cuts[:-1], cuts[1:], strict=True):
                    yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([row["bucket"]], pa.int32()),
                                                      pa.array([_pack(scores[a:b], "<f4")]), pa.array([_pack(seen[a:b], "<u8")])], ["batch", "bucket", "scores", "seen"])

    answers = state.join(known, "bucket").mapInArrow(answered, "batch long, bucket int, scores binary, seen binary")
    answers = answers.groupBy("batch").agg(F.array_sort(F.collect_list(F.struct("bucket", "scores", "seen"))).alias("answers"))
    n_training = totals["all_customers"]
    smallest = n_training + BASE_COUNT * (totals["words"] + 1)

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part, _, _, place, starts in read(batches):
            yield pa.RecordBatch.from_arrays([
                pa.array([number]), pa.array([part["doc_id"].to_numpy().astype("<i8").tobytes()], pa.binary()), pa.array([starts.astype("<i8").tobytes()], pa.binary()),
                pa.array([_pack(place, "<u4")], pa.binary())], ["batch", "docs", "starts", "place"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                place, starts = _unpack(batch["place"][k], "<u4"), np.frombuffer(batch["starts"][k].as_buffer(), "<i8")[:-1]
                parts = batch["answers"][k].values if batch["answers"][k].is_valid else []
                scores = np.concatenate([_unpack(p["scores"], "<f4") for p in parts] or [np.zeros(0)]).astype(np.float64)
                if len(scores) != place.max() + 1:
                    raise RuntimeError("the documents came in another order when they were read again; write them to a table first")
                scores, seen = scores[place], np.concatenate([_unpack(p["seen"], "<u8") for p in parts])[place]
                lengths = np.diff(np.append(starts, len(place)))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.frombuffer(batch["docs"][k].as_buffer(), "<i8")), pa.array(lengths), pa.array(np.add.reduceat((seen > 0).astype(np.int64), starts)),
                    pa.array(np.full(len(starts), n_training, np.int64)), pa.array(np.add.reduceat(np.log10((seen + BASE_COUNT) / smallest), starts)),
                    pa.array(np.add.reduceat(scores, starts))], ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    # The texts are read once more: which pair each token is takes more room than the texts themselves.
    places = docs.mapInArrow(asked, "batch long, docs binary, starts binary, place binary")
    return places.join(answers, "batch", "left").mapInArrow(summed, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model that has not seen a tenth of them: those whose CRC-32 of the id is divisible by 10."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scored = score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
