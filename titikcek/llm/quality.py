"""Quality classifier: logistic regression on hashed word n-grams.

The features of a text are the shares of its words, word pairs, word shapes
and runs of shapes, hashed into a fixed number of columns. A shape says which
kinds of characters a word has, how it ends and whether it repeats one of the
two words before, so that junk is recognised in words never seen before. The
weights are learned with follow-the-regularised-leader updates, one document
at a time, on a bounded sample of the labelled documents; scoring is a sparse
dot product for each text and runs wherever the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from titikcek.llm.hashing import SpanHashes, mix, slices, text_bytes, word_spans
from titikcek.session import read_table

#: Labelled documents that a model is fitted on, at most.
TRAINING_DOCUMENTS = 8192
FEATURE_BITS = 18
EPOCHS = 3
#: Score from which a document counts as good.
GOOD = 0.3

_KINDS = np.full(256, 16, np.uint8)  # other marks
_KINDS[[9, 10, 11, 12, 13, 32]] = 0
_KINDS[97:123] = 1
_KINDS[65:91] = 2
_KINDS[48:58] = 4
_KINDS[128:] = 8
_KINDS[list(b".,;:'\"-()?")] = 32
_FAMILIES = 5


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float


def _shifted(values: np.ndarray, by: int, place: np.ndarray) -> np.ndarray:
    """The value ``by`` words before in the same text, else 0."""
    out = np.zeros_like(values)
    out[by:] = values[:-by] if len(values) > by else 0
    out[place < by] = 0
    return out


def features(texts: pa.Array, bits: int = FEATURE_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Feature columns of every word (one row of columns for each word), and the words before each text."""
    raw, offsets = text_bytes(texts)
    first, last, counts = word_spans(raw, offsets)
    if not len(first):
        return np.zeros((0, _FAMILIES), np.int64), counts
    place = np.arange(len(first)) - np.repeat(counts[:-1], np.diff(counts))
    word = SpanHashes(raw, fold_case=True)(first, last)
    before, before2 = _shifted(word, 1, place), _shifted(word, 2, place)
    shape = np.bitwise_or.reduceat(_KINDS[raw], first).astype(np.uint64) << np.uint64(8) | _KINDS[raw[last - 1]]
    shape = shape << np.uint64(2) | ((word == before) | (word == before2)) * np.uint64(1) | np.uint64(1 << 20)
    shape = mix(shape)
    shape1, shape2 = _shifted(shape, 1, place), _shifted(shape, 2, place)
    three = np.uint64(3)
    families = (word, mix(word + three * before), shape, mix(shape + three * shape1), mix(shape + three * (shape1 + three * shape2)))
    return np.stack([h >> np.uint64(64 - bits) for h in families], axis=1).astype(np.int64), counts


def fit(texts: pa.Array, labels: np.ndarray, bits: int = FEATURE_BITS, epochs: int = EPOCHS,
        alpha: float = 2.0, beta: float = 1.0, l1: float = 1e-4, l2: float = 1e-3) -> QualityModel:
    """Fit weights by follow-the-regularised-leader updates in the given order of texts."""
    size = (1 << bits) + 1  # the last column is the bias
    z, n, w = np.zeros(size), np.zeros(size), np.zeros(size)
    rows = []
    for a, b in slices(texts):
        columns, counts = features(texts.slice(a, b - a), bits)
        for i in range(b - a):
            own, k = np.unique(columns[counts[i]:counts[i + 1]], return_counts=True)
            rows.append((np.append(own, size - 1), np.append(k / max(1, counts[i + 1] - counts[i]), 1.0).astype(np.float32)))
    for _ in range(epochs):
        for (own, x), label in zip(rows, labels, strict=True):
            zi, ni = z[own], n[own]
            wi = np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(ni)) / alpha + l2))
            g = (1 / (1 + np.exp(-np.clip(wi @ x, -35, 35))) - label) * x
            z[own] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * wi
            n[own] = ni + g * g
    w = np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))
    return QualityModel(w[:-1].astype(np.float32), float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", max_documents: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit a model on labelled documents: at most ``max_documents``, spread over all by a hash of ``doc_id``.

    ``labels`` holds ``doc_id`` and the 0/1 column ``label``; rows with a null
    in either are ignored. Without any labelled document, every weight is 0
    and every text scores 0.5.
    """
    chosen = (labels.select("doc_id", F.col(label).cast("double").alias("_label")).dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text")).join(F.broadcast(chosen), "doc_id")

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        if rows.num_rows:
            model = fit(rows["_text"].combine_chunks(), rows["_label"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()], pa.binary()), pa.array([model.bias])], ["weights", "bias"])

    found = sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id").mapInArrow(fitted, "weights binary, bias double").collect()
    if not found:
        return QualityModel(np.zeros(1 << FEATURE_BITS, np.float32), 0.0)
    return QualityModel(np.frombuffer(bytes(found[0].weights), np.float32), found[0].bias)


def scores(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """Probability of label 1 for each text."""
    out = []
    for a, b in slices(texts):
        columns, counts = features(texts.slice(a, b - a), int(np.log2(len(model.weights))))
        sums = np.concatenate([[0.0], np.cumsum(model.weights[columns].sum(axis=1, dtype=np.float64))])
        out.append((sums[counts[1:]] - sums[counts[:-1]]) / np.maximum(1, np.diff(counts)) + model.bias)
    return 1 / (1 + np.exp(-np.clip(np.concatenate(out or [np.zeros(0)]), -35, 35)))


def score(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """Every row of ``docs`` with the quality of its text, from 0 to 1, in ``column`` (replaced if it exists).

    A text without words gets the score of the bias alone.
    """
    docs = docs.drop(column)
    schema = T.StructType([*docs.schema.fields, T.StructField(column, T.DoubleType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(scores(batch.column(batch.schema.get_field_index("text")), model))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, column])

    return docs.mapInArrow(scored, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model that has not seen a fifth of them.

    Documents whose CRC-32 of the id is divisible by 5 are held out of the
    training; ``predicted`` is 1 from a score of 0.3 on.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
