"""Substring dedup: cut every byte that a long string of an earlier document covers.

Windows of the threshold length are matched by 64-bit hashes of their bytes; windows with
equal hashes are repeated strings.

To keep the first pass small, the windows share anchors: the
short string with the least hash inside a window. Equal windows have equal
anchors, and neighbouring windows mostly the same one, so a run of windows
is matched as one:

1. by the anchor, then by the hash of the whole run. A run that an earlier document has as a
   whole is settled; a run whose anchor no other run has is unique;
2. runs that share an anchor but differ are opened, and their windows matched one by one.

Positions travel as packed arrays, in buckets by hash. Each task first settles
what it can by itself and sends a string only for the earliest document that has it, so
that a string in a third of all documents stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titikcek.llm.hashing import SpanHashes, mix, slices, text_bytes
from titikcek.llm.tables import written
from titikcek.session import read_table

LENGTH = 50
ANCHOR = 20
#: Bytes of text whose positions meet in one bucket, on average.
BUCKET_BYTES = 16 << 20
_SLICE_BYTES = 1 << 20
#: Runs that a task gathers over several slices before it sends them on.
_SENT_RUNS = 1 << 19

_SETTLED, _OPEN, _SENT = 0, 1, 2
_FOUND = "doc_id long, kind int, starts binary, counts binary"


def _runs(raw: np.ndarray, offsets: np.ndarray, spans: SpanHashes, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: first window, number of windows, anchor hash, key, and text.

    The upper half of the key is a part of the anchor's hash, the lower half comes from all bytes of the run.
    """
    window = length - ANCHOR + 1
    if len(raw) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    at = np.arange(len(raw) - ANCHOR + 1)
    value = spans(at, at + ANCHOR)
    least, reach = at, 1
    while reach < window:
        step = min(reach, window - reach)
        left, right = least[:-step], least[step:]
        least = np.where(value[right] < value[left], right, left)
        reach += step
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
    first = np.flatnonzero(at[:len(least)] + length <= offsets[text + 1])
    new = np.ones(len(first), bool)
    new[1:] = (least[first[1:]] != least[first[:-1]]) | (text[first[1:]] != text[first[:-1]])
    start = np.flatnonzero(new)
    counts = np.diff(np.append(start, len(first)))
    start = first[start]
    anchor = least[start]
    whole = mix(spans(start, start + counts + length - 1) + (anchor - start).astype(np.uint64) * np.uint64(64) + counts.astype(np.uint64))
    return start, counts, value[anchor], value[anchor] << np.uint64(32) | whole >> np.uint64(32), text[start]


def _earlier(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether a smaller document has the same key."""
    order = np.lexsort((docs, keys))
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    first = docs[order][np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
    out = np.empty(len(keys), bool)
    out[order] = docs[order] > first
    return out


def _packed(values: np.ndarray, kind: str) -> bytes:
    return zstandard.compress(values.astype(kind).tobytes(), 1)


def _unpacked(column, kind: str) -> np.ndarray:
    """All values of the rows of a column."""
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(zstandard.decompress(x.as_buffer()), kind) for x in column)])


def _parts(rows: np.ndarray, group: np.ndarray, kind: int, docs, starts, counts, keys=None) -> pa.RecordBatch:
    """One row for each group with its packed runs."""
    order = np.argsort(group[rows], kind="stable")
    rows, group = rows[order], group[rows][order]
    cuts = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(rows) else np.zeros(0, np.int64)
    own = [rows[a:b] for a, b in zip(cuts, np.append(cuts[1:], len(rows)), strict=False)]
    step = lambda k: np.diff(docs[k], prepend=0)  # documents follow each other, so their differences are small
    return pa.RecordBatch.from_arrays([
        pa.array(group[cuts].astype(np.int32)), pa.array(np.full(len(cuts), kind, np.int32)),
        pa.array([_packed(step(k), "<i8") for k in own], pa.binary()), pa.array([_packed(starts[k], "<i4") for k in own], pa.binary()),
        pa.array([_packed(counts[k], "u1") for k in own], pa.binary()),
        pa.nulls(len(cuts), pa.binary()) if keys is None else pa.array([_packed(keys[k], "<u8") for k in own], pa.binary())], _PART_NAMES)


_PART = "part int, kind int, docs binary, starts binary, counts binary, keys binary"
_PART_NAMES = [c.split()[0] for c in _PART.split(", ")]


def _runs_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    docs = np.concatenate([np.zeros(0, np.int64), *(np.cumsum(_unpacked([x], "<i8")) for x in table["docs"])])
    return docs, _unpacked(table["starts"], "<i4"), _unpacked(table["counts"], "u1")


def _sent(buckets: int, docs, starts, counts, spread, keys) -> Iterator[pa.RecordBatch]:
    """Rows for the next pass: what this task settles itself, by document, and the rest by bucket of ``spread``."""
    settled = _earlier(keys, docs)
    yield _parts(np.flatnonzero(settled), docs % buckets, _SETTLED, docs, starts, counts)
    yield _parts(np.flatnonzero(~settled), ((spread >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64), _SENT, docs, starts, counts, keys)


def _gathered(runs: Iterator[tuple[np.ndarray, ...]], buckets: int) -> Iterator[pa.RecordBatch]:
    """Send the runs of several slices (documents, starts, counts, spread, keys) together."""
    waiting, n = [], 0
    for run in runs:
        waiting.append(run)
        n += len(run[0])
        if n >= _SENT_RUNS:
            yield from _sent(buckets, *(np.concatenate(c) for c in zip(*waiting, strict=True)))
            waiting, n = [], 0
    if n:
        yield from _sent(buckets, *(np.concatenate(c) for c in zip(*waiting, strict=True)))


def _sorted(table: pa.Table, buckets: int, opens: bool) -> pa.Table:
    """One bucket of a pass: runs of earlier documents settle equal ones. If the pass ``opens`` runs, different ones with one anchor stay open."""
    sent = table.filter(pc.equal(table["kind"], _SENT))
    done = [table.filter(pc.not_equal(table["kind"], _SENT))]
    if sent.num_rows:
        (docs, starts, counts), keys = _runs_of(sent), _unpacked(sent["keys"], "<u8")
        settled = _earlier(keys, docs)
        kinds = [(_SETTLED, settled)]
        if opens:
            order = np.argsort(keys)
            anchors = keys[order] >> np.uint64(32)
            new = np.append(True, anchors[1:] != anchors[:-1])
            group = np.cumsum(new) - 1
            several = np.empty(len(keys), bool)
            several[order] = np.bincount(group, np.append(True, keys[order][1:] != keys[order][:-1]))[group] > 1
            kinds.append((_OPEN, several & ~settled))
        done += [pa.Table.from_batches([_parts(np.flatnonzero(chosen), docs % buckets, kind, docs, starts, counts)]) for kind, chosen in kinds]
    return pa.concat_tables(done)


def _by_document(table: pa.Table) -> pa.Table:
    """``doc_id, kind, starts, counts`` of the documents of one part: their runs from all buckets."""
    found = []
    for kind in (_SETTLED, _OPEN):
        docs, starts, counts = _runs_of(table.filter(pc.equal(table["kind"], kind)))
        order = np.lexsort((starts, docs))
        docs, starts, counts = docs[order], starts[order].astype("<i4"), counts[order]
        cuts = np.flatnonzero(np.append(True, docs[1:] != docs[:-1])) if len(docs) else np.zeros(0, np.int64)
        ends = np.append(cuts[1:], len(docs))
        found.append(pa.table([
            pa.array(docs[cuts], pa.int64()), pa.array(np.full(len(cuts), kind, np.int32)),
            pa.array([starts[a:b].tobytes() for a, b in zip(cuts, ends, strict=False)], pa.binary()),
            pa.array([counts[a:b].tobytes() for a, b in zip(cuts, ends, strict=False)], pa.binary())], ["doc_id", "kind", "starts", "counts"]))
    return pa.concat_tables(found)


def _pass(sent: DataFrame, name: str, buckets: int, opens: bool) -> DataFrame:
    """Sort what a pass has sent and return ``doc_id, kind, starts, counts``, one row for each document and kind."""
    found = sent.groupBy("part").applyInArrow(lambda table: _sorted(table, buckets, opens), _PART)
    return written(found.groupBy("part").applyInArrow(_by_document, _FOUND), name)


def repeated_windows(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, starts, counts``: runs of positions at which a string of ``length`` bytes begins that a smaller document has too.

    A document has a row for each of two passes, if they found some.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def runs() -> Iterator[tuple[np.ndarray, ...]]:
            for batch in batches:
                for a, b in slices(batch["text"], _SLICE_BYTES):
                    raw, offsets = text_bytes(batch["text"].slice(a, b - a))
                    starts, counts, anchors, keys, text = _runs(raw, offsets, SpanHashes(raw), length)
                    yield batch["doc_id"].to_numpy()[a:b][text], starts - offsets[text], counts, anchors.astype(np.uint64), keys.astype(np.uint64)

        return _gathered(runs(), buckets)

    first = _pass(docs.mapInArrow(anchored, _PART), "anchors", buckets, opens=True)
    opened = first.where(F.col("kind") == _OPEN).select("doc_id", F.array("starts").alias("starts"), F.array("counts").alias("counts"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def runs() -> Iterator[tuple[np.ndarray, ...]]:
            for batch in batches:
                for a, b in slices(batch["text"], _SLICE_BYTES):
                    part = batch.slice(a, b - a)
                    raw, offsets = text_bytes(part["text"])
                    at = [_positions(s, c) + o for s, c, o in zip(part["starts"], part["counts"], offsets, strict=False)]
                    docs = np.repeat(part["doc_id"].to_numpy(), [len(x) for x in at])
                    begins = np.repeat(offsets[:-1], [len(x) for x in at])
                    at = np.concatenate(at)
                    hashes = SpanHashes(raw)(at, at + length)
                    yield docs, at - begins, np.ones(len(at), np.int64), hashes, hashes

        return _gathered(runs(), buckets)

    second = _pass(docs.join(opened, "doc_id").mapInArrow(windows, _PART), "windows", buckets, opens=False)
    return first.unionByName(second).where(F.col("kind") == _SETTLED).select("doc_id", "starts", "counts")


def _positions(starts: pa.Scalar, counts: pa.Scalar) -> np.ndarray:
    """All positions of packed runs."""
    if not starts.is_valid or not len(starts):
        return np.zeros(0, np.int64)
    first = np.concatenate([np.frombuffer(x.as_buffer(), "<i4") for x in starts.values]).astype(np.int64)
    n = np.concatenate([np.frombuffer(x.as_buffer(), "u1") for x in counts.values]).astype(np.int64)
    return np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, removed, kept``: the byte spans that earlier documents cover, and the bytes that remain.

    ``removed`` lists maximal spans (``start``, ``end``) of the UTF-8 text; a
    null text counts as empty. Matches never cross documents, and strings are
    judged on the texts as given. Rows without a ``doc_id`` are left out.
    """
    found = repeated_windows(docs, length).groupBy("doc_id").agg(F.collect_list("starts").alias("starts"), F.collect_list("counts").alias("counts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                raw, offsets = text_bytes(part["text"])
                sizes, spans, kept = np.diff(offsets), [], []
                for i, (s, c) in enumerate(zip(part["starts"], part["counts"], strict=True)):
                    at = _positions(s, c)
                    edges = np.bincount(at, minlength=sizes[i] + 1) - np.bincount(at + length, minlength=sizes[i] + 1)
                    covered = np.cumsum(edges)[:sizes[i]] > 0
                    turns = np.flatnonzero(np.diff(np.concatenate([[0], covered.view(np.int8), [0]])))
                    spans.append([{"start": int(a), "end": int(b)} for a, b in zip(turns[::2], turns[1::2], strict=True)])
                    kept.append(raw[offsets[i]:offsets[i + 1]][~covered].tobytes())
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sizes), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                                                  pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").join(found, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without the 50-byte strings of earlier ones, as sizes and a digest."""
    cut = cut_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
