"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A text's fingerprint has 64 bits; each is the majority vote of the hashes of its four-word shingles.
Fingerprints that differ in few bits are linked, and links are followed to components.

Equal fingerprints are joined first, so that a large group of copies is one member from there
on. Two linked fingerprints differ in few of some blocks of bits, so they agree in all the others: every choice of
that many blocks names buckets, and linked fingerprints share one at least. Within a
bucket, a table holds the distance of each member to many reference fingerprints. Distances of linked
members to any reference differ no more than they do themselves, so the largest difference in the table
discards most pairs, and only the survivors are compared. Members are visited from one to the next, and
each is compared only with those not reached yet: a bucket of n members gives less than n links,
and one in which all are alike costs n comparisons, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titikcek.llm.tables import written
from titikcek.operators.graph import connected_components
from titikcek.session import read_table

SHINGLE_WORDS = 4
DISTANCE = 4
SEED = 42
PIVOTS = 16
#: Members of one bucket that meet in a task; a larger bucket is dealt out as pairs of parts.
PART_MEMBERS = 1 << 16
#: Unrelated fingerprints that may share a bucket, on average; more of them ask for finer buckets.
CROWD = 8

_REFERENCES = np.random.default_rng(SEED).integers(0, 1 << 64, PIVOTS, np.uint64, endpoint=False)
_VOTES = 1 << 16


def fingerprint(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text; 0 for a text without words."""
    words = (text or b"").lower().split()  # of bytes, both heed ASCII alone
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[min(size, len(words)) - 1:].tolist()
    votes = np.zeros(64, np.int64)
    for k in range(0, len(last), _VOTES):
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b], SEED) for a, b in zip(starts[k:k + _VOTES], last[k:k + _VOTES], strict=False)])
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(last)).tobytes(), "big")


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` as a long for each text; a null text has no words. Rows without a ``doc_id`` are left out."""
    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            found = np.array([fingerprint(t.as_py(), size) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(voted, "doc_id long, fingerprint long")


def bucket_masks(members: int, distance: int = DISTANCE) -> list[int]:
    """Masks of bits, at least one of which two fingerprints at this distance agree in.

    The bits form blocks, and a mask leaves out as many blocks as bits may
    differ. More blocks make masks of more bits, and so finer buckets.
    """
    blocks = distance + 1
    while blocks < 2 * distance + 2 and 64 * (blocks - distance) // blocks < np.log2(max(members, 1) / CROWD):
        blocks += 1
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    bits = [(1 << b) - (1 << a) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return [sum(kept) for kept in combinations(bits, blocks - distance)]


def linked_members(prints: np.ndarray, bucket: np.ndarray, distance: int = DISTANCE) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all members of a bucket which a chain of small distances connects.

    ``bucket`` is ascending. Returns the places of both ends of each link.
    """
    table = np.bitwise_count(prints[:, None] ^ _REFERENCES).astype(np.int8)
    place, reached = np.arange(len(prints)), np.zeros(len(prints), bool)
    links = [(place[:0], place[:0])]
    while len(place):
        own = bucket[place]
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        sizes = np.diff(np.append(first, len(place)))
        # The next member to visit: one that has been reached, if any, so that a chain ends before another begins.
        order = np.where(reached[place], 0, len(prints)) + place
        visited = np.minimum.reduceat(order, first) % len(prints)
        lead = np.repeat(visited, sizes)
        reached[visited] = True
        other = np.flatnonzero(~reached[place])
        near = other
        for k in range(table.shape[1]):
            near = near[np.abs(table[place[near], k] - table[lead[near], k]) <= distance]
        near = near[np.bitwise_count(prints[place[near]] ^ prints[lead[near]]) <= distance]
        links.append((lead[near], place[near]))
        reached[place[near]] = True
        left = np.add.reduceat(~reached[place], first) > 0
        place = place[np.repeat(left, sizes) & (place != lead)]
    return tuple(np.concatenate(ends) for ends in zip(*links, strict=True))


def _links(distinct: DataFrame, distance: int, part_members: int) -> DataFrame:
    """``a, b``: enough links between the smallest documents of fingerprints to connect every component."""
    masks = bucket_masks(distinct.count(), distance)
    keys = F.array(*(F.struct(F.lit(k).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m - (m >> 63 << 64))).alias("bits")) for k, m in enumerate(masks)))
    members = distinct.select("doc_id", "fingerprint", F.explode(keys).alias("key"))
    sizes = members.groupBy("key").count().where("count > 1")
    parts = F.ceil(F.col("count") / part_members).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.struct(F.least(own, k), F.greatest(own, k)))
    members = members.join(sizes.select("key", parts.alias("parts")), "key").select("key", F.explode(pairs).alias("part"), F.struct("doc_id", "fingerprint").alias("member"))
    buckets = members.groupBy("key", "part").agg(F.collect_list("member").alias("members")).select("members")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["members"]
            flat, bucket = lists.flatten(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            docs, prints = flat.field("doc_id").to_numpy(), flat.field("fingerprint").to_numpy().view(np.uint64)
            a, b = linked_members(prints, bucket, distance)
            ends = np.unique(np.stack([np.minimum(docs[a], docs[b]), np.maximum(docs[a], docs[b])]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(ends[0]), pa.array(ends[1])], ["a", "b"])

    return buckets.mapInArrow(linked, "a long, b long")


def similar_components(docs: DataFrame, distance: int = DISTANCE, size: int = SHINGLE_WORDS, part_members: int = PART_MEMBERS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each document, the component named by its smallest ``doc_id``.

    A to Z count as lower case. A text with fewer words than a shingle is one
    shingle; all texts without words have fingerprint 0, which is linked like
    any other. Rows without a ``doc_id`` are left out.
    """
    prints = written(fingerprints(docs, size), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    links = written(_links(distinct, distance, part_members), "fingerprint-links")
    components = connected_components(links, "a", "b")
    named = distinct.join(components, F.col("doc_id") == F.col("node"), "left").select("fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint, as 16 hexadecimal digits, and component of every document."""
    found = similar_components(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
