"""Near-duplicate documents by BagMinHash signatures.

A text is a multiset of five-word shingles. Two texts are near duplicates if
the weighted Jaccard similarity of their multisets (shared occurrences over
all occurrences) is at least 0.8, and near duplicates of near duplicates share a
class.

The signature draws points from Poisson processes over time and weight. Each shingle
has one process for each of the weight ranges (0, 1], (1, 2], (2, 4], ...,
and a text sees the points below its own count of the shingle. Each slot of
the signature holds the earliest point that falls into it, so two texts
agree in a slot with a probability equal to their similarity. All points up to a
time at which every slot is filled are enough, a number that does not depend on
the length of the text.

Texts with equal multisets are joined first. Bands of slots then name
buckets. Within a bucket, members are compared with its leaders; members
that still belong to another class are compared with all of it, so that no
link is lost, while the copies in a large group need one comparison each.
Multisets are fetched only for pairs whose signatures agree nearly as often as
similar texts do, and that can reach the threshold at all: a shingle that only one
text has is shared with no other, and of the rest two texts share at most the smaller number in each
range of hashes, which bounds the similarity of edited copies closely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titikcek.llm.hashing import mix, shingle_hashes, slices, word_hashes
from titikcek.llm.tables import written
from titikcek.operators.graph import connected_components
from titikcek.session import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: With these, a pair at the threshold is missed once in 3,000 times.
BANDS = 20
BAND_SLOTS = 5

#: Standard deviations by which a pair's signatures may agree less than expected at the threshold.
SCREEN_DEVIATIONS = 4

_GOLD = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 1 << 20
_MEMBER_BITS = 1 << 23
_RANGES = 64
_RANGE_SHIFT = 26


def bag_signatures(elements: np.ndarray, weights: np.ndarray, texts: np.ndarray, n_texts: int, slots: int) -> np.ndarray:
    """BagMinHash signatures, one row of ``slots`` values for each text; 0 throughout for a text without elements.

    ``elements`` are hashes, distinct within a text, with whole ``weights`` from
    1; ``texts`` says which text each belongs to, in ascending order.
    """
    earliest = np.full(n_texts * slots, np.inf)
    values = np.zeros(n_texts * slots, np.uint64)
    total = np.bincount(texts, weights, n_texts)
    todo = total > 0
    patience = np.log(slots) + 1.5
    while todo.any():
        chosen = todo[texts]
        limit = np.divide(slots * patience, total, out=np.zeros(n_texts), where=total > 0)
        rest, rest_weights, rest_texts = elements[chosen], weights[chosen], texts[chosen]
        low = 0  # the weight range (low, low + width]
        while len(rest):
            width = max(1, low)
            _draw(mix(rest ^ np.uint64(low)), rest_weights, rest_texts, low, width, limit, slots, earliest, values)
            low += width
            more = rest_weights > low
            rest, rest_weights, rest_texts = rest[more], rest_weights[more], rest_texts[more]
        todo &= np.isinf(earliest.reshape(n_texts, slots)).any(axis=1)
        patience *= 2
    return values.reshape(n_texts, slots)


def _draw(seeds, weights, texts, low, width, limit, slots, earliest, values) -> None:
    """Draw the points of one weight range up to the time limit of each text and keep the earliest of each slot."""
    time = np.zeros(len(seeds))
    while len(seeds):
        seeds = seeds + _GOLD
        point = mix(seeds)
        time = time - np.log(((point >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / width
        going = time <= limit[texts]
        seeds, weights, texts, time, point = seeds[going], weights[going], texts[going], time[going], point[going]
        place = mix(point)
        seen = low + (place >> np.uint64(32)) % np.uint64(width) < weights
        slot = texts[seen] * slots + (place[seen] & np.uint64(0xFFFFFFFF)).astype(np.int64) % slots
        np.minimum.at(earliest, slot, time[seen])
        first = earliest[slot] == time[seen]
        values[slot[first]] = point[seen][first]


def _multisets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, their counts, and the text they belong to."""
    parts, first = [], 0
    for a, b in slices(texts):
        shingles, owner = shingle_hashes(*word_hashes(texts.slice(a, b - a), fold_case=True), size)
        order = np.lexsort((shingles, owner))
        shingles, owner = shingles[order], owner[order]
        new = np.ones(len(shingles), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
        at = np.flatnonzero(new)
        parts.append((shingles[at], np.diff(np.append(at, len(shingles))), owner[at] + a))
    return tuple(np.concatenate(c) for c in zip(*parts, strict=True)) if parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))


def _occurrences(shingles: np.ndarray, counts: np.ndarray, owner: np.ndarray, n_texts: int) -> list[bytes]:
    """Each text's shingle occurrences as sorted 32-bit hashes: the second occurrence of a shingle differs from the first."""
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    marks = mix(np.repeat(shingles, counts) + number.astype(np.uint64) * _GOLD) >> np.uint64(32)
    owners = np.repeat(owner, counts)
    keys = np.sort(owners.astype(np.uint64) << np.uint64(32) | marks)
    cuts = np.searchsorted(keys, np.arange(n_texts + 1, dtype=np.uint64) << np.uint64(32))
    marks = keys.astype("<u4")
    return [marks[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _packed_slots(signature: np.ndarray) -> np.ndarray:
    """Four bits of each slot, sixteen slots in a number."""
    n, slots = signature.shape
    padded = np.zeros((n, -(-slots // 16) * 16), np.uint64)
    padded[:, :slots] = signature & np.uint64(15)
    return np.bitwise_or.reduce(padded.reshape(n, -1, 16) << np.arange(0, 64, 4, dtype=np.uint64), axis=2)


def _may_be_similar(x: str, y: str, slots: int, similarity: float):
    """Whether two columns of packed slots differ no more than similar texts do."""
    agree = similarity + (1 - similarity) / 16
    most = int(slots * (1 - agree) + SCREEN_DEVIATIONS * (slots * agree * (1 - agree)) ** 0.5)
    differing = F.lit(0)
    for k in range(-(-slots // 16)):
        d = F.col(x)[k].bitwiseXOR(F.col(y)[k])
        d = d.bitwiseOR(F.shiftrightunsigned(d, 1))
        d = d.bitwiseOR(F.shiftrightunsigned(d, 2))
        differing += F.bit_count(d.bitwiseAND(F.lit(0x1111111111111111)))
    return differing <= most


def sketches(docs: DataFrame, size: int = SHINGLE_WORDS, bands: int = BANDS, band_slots: int = BAND_SLOTS) -> DataFrame:
    """``doc_id, content, bands, slots``: a key equal for equal multisets, band keys, and the packed signature."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"]
            for a, b in slices(texts, _SLICE_BYTES):
                n = b - a
                shingles, counts, owner = _multisets(texts.slice(a, n), size)
                signature = bag_signatures(shingles, counts, owner, n, bands * band_slots)
                packed = _packed_slots(signature)
                signature = signature.reshape(n, bands, band_slots)
                key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (n, bands))
                for k in range(band_slots):
                    key = mix(key * _GOLD + signature[:, :, k])
                filled = np.bincount(owner, minlength=n) > 0
                content = np.zeros((n, 2), np.uint64)
                np.add.at(content, owner, np.stack([mix(shingles) * counts.astype(np.uint64), mix(shingles ^ _GOLD) * counts.astype(np.uint64)], axis=1))
                offsets = np.concatenate([[0], np.cumsum(np.where(filled, bands, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(a, n),
                    pa.array([row.tobytes() for row in content], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(key[filled].ravel().view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * packed.shape[1]), pa.array(packed.ravel().view(np.int64))),
                ], ["doc_id", "content", "bands", "slots"])

    return docs.select("doc_id", "text").mapInArrow(sketched, f"doc_id {id_type}, content binary, bands array<long>, slots array<long>")


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose multisets reach the similarity."""

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                x, y = np.frombuffer(x.as_buffer(), "<u4"), np.frombuffer(y.as_buffer(), "<u4")
                both = np.sort(np.concatenate([x, y]), kind="stable")
                shared = np.count_nonzero(both[1:] == both[:-1])
                keep.append(shared >= similarity * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    id_type = sets.schema["doc_id"].dataType.simpleString()
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    # Multisets are long: they are sorted and merged at every size, never broadcast.
    return pairs.join(left.hint("merge"), "a").join(right.hint("merge"), "b").select("a", "b", "x", "y").mapInArrow(checked, f"a {id_type}, b {id_type}")


def _of_members(docs: DataFrame, members: DataFrame, size: int) -> DataFrame:
    """``doc_id, shingles`` (the packed multiset) of the members alone.

    Multisets are as long as the texts, so they are not kept for all texts but made for the members. A
    bitmap of fixed size holds the members' hashes and drops most other rows before.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(_MEMBER_BITS)) + 1
    parts = members.select(place.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")).collect()
    bits = {row.part: bytes(row.bits) for row in parts}
    part_bytes = 4096
    bitmap = np.frombuffer(b"".join(bits.get(k + 1, bytes(part_bytes)) for k in range(_MEMBER_BITS // (8 * part_bytes))), np.uint8)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["at"].to_numpy() - 1
            batch = batch.filter(pa.array((bitmap[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)))
            for a, b in slices(batch["text"], _SLICE_BYTES):
                shingles, counts, owner = _multisets(batch["text"].slice(a, b - a), size)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(a, b - a), pa.array(_occurrences(shingles, counts, owner, b - a), pa.binary())], ["doc_id", "shingles"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text", place.alias("at")).mapInArrow(packed, f"doc_id {id_type}, shingles binary")
    return found.join(members, "doc_id", "left_semi")


def _cores(sets: DataFrame) -> DataFrame:
    """``doc_id, n, core``: the occurrences in each multiset, and how many of them another multiset has as well.

    ``core`` counts them by ranges of their hashes. Two texts share at most the smaller count of each range.
    """
    id_type = sets.schema["doc_id"].dataType.simpleString()

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                marks = [np.frombuffer(x.as_buffer(), "<i4") for x in part["shingles"]]
                rows = np.repeat(np.arange(len(marks)), [len(m) for m in marks])
                yield pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array(rows)), pa.array(np.concatenate(marks))], ["doc_id", "mark"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cores = []
            for marks, lone in zip(batch["shingles"], batch["lone"], strict=True):
                lone = lone.values.to_numpy().view(np.uint32) if lone.is_valid else np.zeros(0, np.uint32)
                ranges = [np.bincount(m >> _RANGE_SHIFT, minlength=_RANGES) for m in (np.frombuffer(marks.as_buffer(), "<u4"), lone)]
                cores.append((ranges[0] - ranges[1]).astype(np.int32))
            n = pa.array([len(x.as_buffer()) // 4 for x in batch["shingles"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], n, pa.array(cores, pa.list_(pa.int32()))], ["doc_id", "n", "core"])

    marks = sets.select("doc_id", "shingles").mapInArrow(listed, f"doc_id {id_type}, mark int")
    lone = marks.groupBy("mark").agg(F.count(F.lit(1)).alias("texts"), F.min("doc_id").alias("doc_id")).where("texts = 1")
    lone = lone.groupBy("doc_id").agg(F.collect_list("mark").alias("lone"))
    return sets.join(lone, "doc_id", "left").select("doc_id", "shingles", "lone").mapInArrow(
        counted, f"doc_id {id_type}, n long, core array<int>")


def duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, size: int = SHINGLE_WORDS,
                      bands: int = BANDS, band_slots: int = BAND_SLOTS) -> DataFrame:
    """``doc_id, class_id``: the class of each document, named by its smallest ``doc_id``.

    A document without near duplicates is a class of its own. Case is ignored.
    Texts of fewer words than a shingle are equal only as a whole, and all
    texts without words are copies of each other. Rows without a ``doc_id`` are
    left out.
    """
    docs = docs.where("doc_id IS NOT NULL")
    sketch = written(sketches(docs, size, bands, band_slots), "sketches")
    distinct = written(sketch.groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("slots").alias("slots")), "texts")
    members = distinct.select("doc_id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    buckets = written(members.join(shared, "bucket"), "buckets")
    slots = written(distinct.select("doc_id", "slots", "bands").join(buckets.select("doc_id").distinct(), "doc_id", "left_semi"), "slots")
    alike = _may_be_similar("_slots", "slots", bands * band_slots, similarity)
    sets = written(_of_members(docs, buckets.select("doc_id").distinct(), size), "multisets")

    led = buckets.select(F.col("doc_id").alias("a"), F.explode(F.array("low", "high")).alias("b")).where("a <> b")
    led = led.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    led = led.join(slots.select(F.col("doc_id").alias("a"), F.col("slots").alias("_slots")), "a").join(slots.withColumnRenamed("doc_id", "b"), "b")
    led = led.where(alike).select("a", "b")
    links = written(_similar(led, sets, similarity), "links")
    classes = written(connected_components(links, "a", "b"), "classes")

    placed = buckets.join(classes, F.col("doc_id") == F.col("node"), "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("class"))
    split = placed.groupBy("bucket").agg(F.mode("class").alias("main"), F.min("class").alias("low"), F.max("class").alias("high"))
    placed = placed.join(split.where("low < high").select("bucket", "main"), "bucket")
    placed = written(placed, "split-buckets")
    cores = written(_cores(sets.join(placed.select("doc_id").distinct(), "doc_id", "left_semi")), "cores")
    placed = placed.join(slots, "doc_id").join(cores, "doc_id")
    apart = placed.where("class <> main").select(
        F.col("bucket").alias("_bucket"), F.col("doc_id").alias("a"), F.col("class").alias("_class"), F.col("slots").alias("_slots"),
        F.col("bands").alias("_bands"), F.col("n").alias("_n"), F.col("core").alias("_core"))
    shared = F.aggregate(F.zip_with("core", "_core", lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)
    reachable = shared >= similarity * (F.col("n") + F.col("_n") - shared)
    # Two texts may meet in many buckets; the first one that they share brings the pair.
    first = F.get(F.array_intersect("bands", "_bands"), 0) == F.col("_bucket")
    pairs = apart.join(placed, (F.col("bucket") == F.col("_bucket")) & (F.col("class") != F.col("_class")) & alike & first & reachable).select(
        F.least("a", "doc_id").alias("a"), F.greatest("a", "doc_id").alias("b")).distinct()
    late = written(_similar(pairs, sets, similarity), "late-links")
    if not late.isEmpty():
        classes = connected_components(links.unionByName(late), "a", "b")

    named = distinct.join(classes, F.col("doc_id") == F.col("node"), "left").select(
        "content", F.coalesce("component", "doc_id").alias("class_id"))
    return sketch.select("doc_id", "content").join(named, "content").select("doc_id", "class_id")


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest ``doc_id``.

    Of rows with equal ``doc_id`` and text, one stays. Rows without a ``doc_id`` all stay.
    """
    dropped = duplicate_classes(docs, similarity).where("doc_id <> class_id").select(F.col("doc_id").alias("_dropped"))
    kept = docs.join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti")
    repeated = written(docs.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("_repeated")).count().where("count > 1").select("_repeated"), "repeated")
    if repeated.isEmpty():
        return kept
    same = F.col("doc_id") == F.col("_repeated")
    return kept.join(repeated, same, "left_anti").unionByName(kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def document_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(read_table(spark, data_dir, "documents"))
