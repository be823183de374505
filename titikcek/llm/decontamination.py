"""Benchmark decontamination by spaced-seed hashing.

A seed is a mask over a window of words that looks only at some positions and ignores the
others, so it still hits where a copied passage had words replaced. Every
document window is hashed under each mask and looked up among the benchmark's
hashes. Around each hit, the document and the benchmark item are laid side by
side and compared word by word: the longest stretch of which at least four fifths
agree counts as a leak if enough words agree. No such stretch goes without a hit:
items of few words have seeds for every choice of replaced words that the others miss.

The benchmark is a stated query set. It goes to the tasks in blocks of
bounded size, each with one pass over the documents, so its size is not limited.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from titikcek.llm.hashing import mix, slices, word_hashes
from titikcek.session import read_table

#: Word positions that each seed looks at. One of them hits wherever 13 or more words agree in a stretch with at most a fifth replaced.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 6, 7), (0, 2, 5, 7, 8), (0, 3, 4, 8, 10))
#: Words that must agree in a leak; of a short item, the share below is enough.
LEAST_WORDS = 13
#: Share of words that must agree.
SIMILARITY = 0.8
#: Words of the shortest benchmark item that a document is dropped for. Shorter ones, such as "yes", are in many clean documents.
LEAST_ITEM_WORDS = 5
#: Words of the benchmark that one pass over the documents looks for, on average.
BLOCK_WORDS = 1 << 20

_GOLD = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 24


@dataclass(frozen=True)
class _Block:
    """One block of the benchmark: its words, where items begin, and its sorted seed hashes with their word positions."""

    ids: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    masks: tuple[tuple[int, ...], ...]
    hashes: np.ndarray
    places: np.ndarray
    filter: np.ndarray


def _seeds(words: np.ndarray, starts: np.ndarray, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows under a mask that lie within one text, and the positions of their first words."""
    room = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(words)) > mask[-1]
    at = np.flatnonzero(room)
    total = np.full(len(at), np.uint64(mask[-1] + 1))
    for k in mask:
        total = total * _GOLD + words[at + k] + np.uint64(k)
    return mix(total), at


def _needed(n_words: int, least: int, similarity: float) -> int:
    """Words of an item that must agree."""
    return min(least, ceil(round(similarity * n_words, 6)))


def _short_seeds(n_words: int) -> list[tuple[int, tuple[int, ...]]]:
    """First word and mask of further seeds for items of a length: the words that agree, wherever ``MASKS`` miss a leak."""
    found = []
    for same in combinations(range(n_words), _needed(n_words, LEAST_WORDS, SIMILARITY)):
        if not any({first + k for k in mask} <= set(same) for mask in MASKS for first in same):
            found.append((same[0], tuple(k - same[0] for k in same)))
    return found


def _block(rows: list, masks: tuple[tuple[int, ...], ...]) -> _Block:
    words, starts = word_hashes(pa.array([r.text for r in rows], pa.string()), fold_case=True)
    lengths = np.diff(starts)
    found = [_seeds(words, starts, mask) for mask in masks]
    for n in np.unique(lengths[(lengths > 0) & (lengths * SIMILARITY < LEAST_WORDS)]).tolist():
        for first, mask in _short_seeds(n):
            hashes, at = _seeds(words, starts, mask)
            own = np.isin(at, starts[:-1][lengths == n] + first)
            found.append((hashes[own], at[own]))
            masks = masks if mask in masks else (*masks, mask)
    hashes, places = (np.concatenate(c) for c in zip(*found, strict=True))
    order = np.argsort(hashes, kind="stable")
    table = np.zeros(1 << _FILTER_BITS, bool)
    table[hashes >> np.uint64(64 - _FILTER_BITS)] = True
    return _Block(np.array([r.item_id for r in rows], np.int64), words, starts, masks, hashes[order], places[order], np.packbits(table))


def _longest_stretch(agree: np.ndarray, needed: int, similarity: float) -> tuple[int, int]:
    """The longest stretch with enough agreeing words and a large enough share of them; an empty one if there is none."""
    if agree.sum() >= max(needed, round(similarity * len(agree), 6)):
        return 0, len(agree)
    # Agreeing words count for a stretch and others against it, so that the share holds where the sum does not fall.
    sums = np.round(np.concatenate([[0.0], np.cumsum(np.where(agree, 1 - similarity, -similarity))]), 6)
    first = np.searchsorted(-np.minimum.accumulate(sums), -sums)
    same = np.concatenate([[0], np.cumsum(agree)])
    lengths = np.where(same - same[first] >= needed, np.arange(len(sums)) - first, 0)
    end = int(np.argmax(lengths))
    return end - int(lengths[end]), end


def _leaks(texts: pa.Array, block: _Block, least: int, similarity: float) -> list[tuple[int, int, int, int, int]]:
    """Text number, item number, first word, words and agreeing words of the best leak of each item in each text."""
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for a, b in slices(texts):
        words, starts = word_hashes(texts.slice(a, b - a), fold_case=True)
        hits = []
        for mask in block.masks:
            hashes, at = _seeds(words, starts, mask)
            top = hashes >> np.uint64(64 - _FILTER_BITS)
            likely = np.flatnonzero(block.filter[top >> np.uint64(3)] >> (np.uint64(7) - (top & np.uint64(7))).astype(np.uint8) & 1)
            low, high = np.searchsorted(block.hashes, hashes[likely], "left"), np.searchsorted(block.hashes, hashes[likely], "right")
            number = high - low
            place = np.repeat(low - np.cumsum(number) + number, number) + np.arange(number.sum())
            hits.append(np.stack([np.repeat(at[likely], number), block.places[place]], axis=1))
        hits = np.concatenate(hits)
        if not len(hits):
            continue
        text = np.searchsorted(starts, hits[:, 0], "right") - 1
        item = np.searchsorted(block.starts, hits[:, 1], "right") - 1
        shift = hits[:, 0] - (hits[:, 1] - block.starts[item])  # where the item's first word would lie
        for t, i, s in np.unique(np.stack([text, item, shift], axis=1), axis=0).tolist():
            own = block.words[block.starts[i]:block.starts[i + 1]]
            first, last = max(s, int(starts[t])), min(s + len(own), int(starts[t + 1]))
            agree = words[first:last] == own[first - s:last - s]
            low, high = _longest_stretch(agree, _needed(len(own), least, similarity), similarity)
            same = int(agree[low:high].sum())
            if same > best.get((t + a, i), (0, 0, 0))[2]:
                best[t + a, i] = (first + low - int(starts[t]), high - low, same)
    return [(t, i, *found) for (t, i), found in sorted(best.items())]


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[_Block]:
    items = benchmark.where("item_id IS NOT NULL AND trim(text) <> ''").select("item_id", "text")
    words = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    number = -(-words // block_words)
    for k in range(number):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(number)) == k).collect()
        if rows:
            yield _block(rows, MASKS)


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS, similarity: float = SIMILARITY,
               block_words: int = BLOCK_WORDS) -> DataFrame:
    """``doc_id, item_id, first_word, n_words, n_same``: the longest stretch of each benchmark item in each document.

    Case is ignored. Documents that hold no item do not appear; blank texts
    and items never match. An item with several texts counts once for each.
    """
    schema = "doc_id long, item_id long, first_word long, n_words long, n_same long"

    def search(block: _Block) -> DataFrame:
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = np.array(_leaks(batch["text"], block, least_words, similarity), np.int64).reshape(-1, 5)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(rows[:, 0])), pa.array(block.ids[rows[:, 1]]), *(pa.array(c) for c in rows[:, 2:].T)],
                    ["doc_id", "item_id", "first_word", "n_words", "n_same"])

        return docs.select("doc_id", "text").mapInArrow(found, schema)

    parts = [search(block) for block in _blocks(benchmark, block_words)]
    return reduce(DataFrame.unionByName, parts) if parts else docs.sparkSession.createDataFrame([], schema)


def short_items(benchmark: DataFrame, least_item_words: int = LEAST_ITEM_WORDS) -> DataFrame:
    """Benchmark items with text, but too few words to tell a leak from chance."""
    return benchmark.where(_n_words().between(1, least_item_words - 1))


def _n_words() -> Column:
    return F.size(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), 0))


def drop_leaking(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS, similarity: float = SIMILARITY,
                 block_words: int = BLOCK_WORDS, least_item_words: int = LEAST_ITEM_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a passage of the benchmark.

    No document is dropped for items of fewer than ``least_item_words`` words; :func:`short_items` lists them, and
    :func:`find_leaks` tells where they occur.
    """
    schema = T.StructType(docs.schema.fields)

    def clean(frame: DataFrame, block: _Block) -> DataFrame:
        def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[row[0] for row in _leaks(batch["text"], block, least_words, similarity)]] = False
                yield batch.filter(pa.array(keep))

        return frame.mapInArrow(kept, schema)

    return reduce(clean, _blocks(benchmark.where(_n_words() >= least_item_words), block_words), docs)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All passages of the benchmark in all documents."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
