"""Periodic runs: stretches of a text in which the same few words come again and again.

A run is a stretch of words with a smallest period q (words q apart are
identical) that lasts for several periods and that no neighbouring word extends.

Words are followed along diagonals: a word that repeats an earlier one continues the match at that lag, and a
diagonal that ends after enough words is a run. Frequent words have many earlier occurrences, so
only a sparse set of lags is active: those at which the last k words agree as well, for k = 1, 2, 4, ...,
and of these the smallest lag. For periods from k/2 to k that loses nothing: within a run, k words recur at no lag below the
period, so the active lag stays the period from one word to the next until the run ends.
Words whose last k words never recur in their text take no part in longer matches, and few are left after some steps.

A task holds one text as a whole, or many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titikcek.llm.hashing import SpanHashes, mix, slices, text_bytes, word_spans

#: A run has at least this many periods, and this many words.
PERIODS = 4
LEAST_WORDS = 6

_GOLD = np.uint64(0x9E3779B97F4A7C15)


def periodic_runs(words: np.ndarray, counts: np.ndarray, periods: int = PERIODS, least_words: int = LEAST_WORDS) -> np.ndarray:
    """First word, length and period of all runs, sorted by first word and period.

    ``words`` are the word hashes of several texts and ``counts`` the number of
    words before each text. ``periods`` is 3 at least.
    """
    text = np.repeat(np.arange(len(counts) - 1), np.diff(counts))
    begin = counts[text]
    last = mix(words ^ mix(text.astype(np.uint64) + _GOLD))  # of the last k words; texts never match each other
    at, k, found = np.arange(len(words)), 1, [np.zeros((0, 3), np.int64)]
    while len(at):
        order = np.argsort(last[at], kind="stable")
        again = last[at][order]
        again = again[1:] == again[:-1]
        later, earlier = at[order[1:][again]], at[order[:-1][again]]
        lag = later - earlier
        active = np.flatnonzero((2 * lag > k) & (lag <= k))
        active = active[np.argsort(later[active])]
        word, lag = later[active], lag[active]
        new = np.ones(len(word), bool)
        new[1:] = (word[1:] != word[:-1] + 1) | (lag[1:] != lag[:-1])
        first = np.flatnonzero(new)
        period = lag[first]
        start = word[first] - period - k + 1
        length = word[np.append(first[1:], len(word)) - 1] + 1 - start if len(first) else start
        run = length >= np.maximum(least_words, periods * period)
        found.append(np.stack([start, length, period], axis=1)[run])
        recurs = np.zeros(len(words), bool)
        recurs[later] = recurs[earlier] = True
        at = at[recurs[at] & (at - begin[at] >= 2 * k - 1)]
        at = at[recurs[at - k]]
        longer = np.zeros(len(words), np.uint64)
        longer[at] = mix(last[at - k] * _GOLD + last[at])
        last, k = longer, 2 * k
    found = np.concatenate(found)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _without(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray, dropped: np.ndarray) -> list[bytes]:
    """Each text's other words, joined by single spaces."""
    kept = np.flatnonzero(~dropped)
    text = np.searchsorted(counts, kept, "right") - 1
    inner = kept[:-1][text[1:] == text[:-1]]  # another kept word follows in the same text, so a separator does too
    edges = np.zeros(len(raw) + 1, np.int8)
    edges[starts[kept]] = 1
    edges[ends[kept]] -= 1
    keep = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    raw = raw.copy()
    raw[ends[inner]] = 32
    keep[ends[inner]] = True
    sizes = np.bincount(text, ends[kept] - starts[kept], len(counts) - 1) + np.bincount(text[:-1][text[1:] == text[:-1]], minlength=len(counts) - 1)
    cuts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    left = raw[keep].tobytes()
    return [left[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def collapse_runs(docs: DataFrame, periods: int = PERIODS, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, runs, collapsed``: the runs of each text, and its words without those that only repeat a run's first period.

    ``runs`` lists ``start`` (word number, from 0), ``length`` and ``period`` by
    start and period; runs may overlap. ``collapsed`` has the other words,
    joined by single spaces. Case counts. A null or blank text has no runs and an empty
    ``collapsed``. Repeated rows are reported once each; a null ``doc_id`` stays null.
    """
    runs_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                raw, offsets = text_bytes(batch["text"].slice(a, b - a))
                starts, ends, counts = word_spans(raw, offsets)
                runs = periodic_runs(SpanHashes(raw)(starts, ends), counts, periods, least_words)
                repeated = np.zeros(len(starts) + 1, np.int64)
                np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
                np.add.at(repeated, runs[:, 0] + runs[:, 1], -1)
                cuts = np.searchsorted(runs[:, 0], counts).astype(np.int32)
                text = np.searchsorted(counts, runs[:, 0], "right") - 1
                rows = pa.StructArray.from_arrays([pa.array(runs[:, 0] - counts[text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(runs_type.value_type))
                left = _without(raw, starts, ends, counts, np.cumsum(repeated[:-1]) > 0)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(a, b - a), pa.ListArray.from_arrays(pa.array(cuts), rows), pa.array(left, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(found, f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """One row for each text: its number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of runs with equal length, the one that starts first is reported, and of these the
    one with the smallest period. Without runs, its columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    found = collapse_runs(docs).withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), length.alias("length"), period.alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
