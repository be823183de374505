"""Best-fit packing of tokenised documents into training sequences.

Each document becomes its token ids and one separator id; only a document
longer than a sequence is cut, so that all its pieces but the first fill a
sequence each. Pieces are dealt at random into parts of bounded size, and each part
is packed by an online best-fit over a fixed number of open sequences: a
bitset over the free space finds the fullest sequence that still has room,
and when too many are open, the fullest closes first. Pieces come longest
first, so that small ones fill the gaps.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titikcek.llm.tables import written
from titikcek.session import read_table

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
#: Sequences that one part keeps open at most.
OPEN_SEQUENCES = 32_768
#: Pieces that are packed together, on average.
PART_PIECES = 50_000

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's byte-pair encoding splits a text into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encodings: dict[bytes, object] = {}


def encoding(ranks: bytes):
    """The byte-pair encoding of a rank file's content, built once in each process."""
    import tiktoken

    key = zlib.crc32(ranks).to_bytes(4, "little")
    if key not in _encodings:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        _encodings[key] = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})
    return _encodings[key]


def pieces(docs: DataFrame, tokenizer_dir: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` for every piece of every document.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR and
    is read once, where the job starts. A null or empty text is one piece that
    holds the separator alone.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        ranks = f.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks).encode_to_numpy
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(encode(text.as_py() or "", disallowed_special=()), SEPARATOR_ID).astype("<u4")
                start, end = 0, len(ids) % size or min(size, len(ids))
                while start < len(ids):
                    rows.append((doc_id.as_py(), start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start, end = end, end + size
            if rows:
                doc, start, length, crc = zip(*rows, strict=True)
                place = np.arange(len(doc))
                piece = place - np.maximum.accumulate(np.where(np.array(start) == 0, place, 0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, pa.int64()), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, size: int = SEQUENCE_TOKENS, max_open: int = OPEN_SEQUENCES) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length, in the given order."""
    by_free: list[list[int]] = [[] for _ in range(size + 1)]
    free_bits = count = opened = 0
    sequences, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        fitting = free_bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = by_free[free].pop()
            if not by_free[free]:
                free_bits ^= 1 << free
            opened -= 1
        else:
            if opened >= max_open:
                fullest = (free_bits & -free_bits).bit_length() - 1
                by_free[fullest].pop()
                if not by_free[fullest]:
                    free_bits ^= 1 << fullest
                opened -= 1
            free, sequence = size, count
            count += 1
        sequences[i], offsets[i] = sequence, size - free
        left = free - length
        if left:
            by_free[left].append(sequence)
            free_bits |= 1 << left
            opened += 1
    return sequences, offsets


def pack(cut: DataFrame, size: int = SEQUENCE_TOKENS, max_open: int = OPEN_SEQUENCES, part_pieces: int = PART_PIECES) -> DataFrame:
    """``cut`` with ``sequence_id`` and ``offset``: the place of each piece in a sequence of at most ``size`` tokens.

    ``cut`` needs ``doc_id``, ``piece`` and ``length``; ``length`` is from 1 to
    ``size``. An empty table gives no rows.
    """
    cut = written(cut, "pieces")
    parts = max(1, -(-cut.count() // part_pieces))
    cut = cut.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"

    def packed(table: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(table, [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]))
        sequences, offsets = best_fit(table["length"].to_numpy(), size, max_open)
        part = table["_part"][0].as_py() if table.num_rows else 0
        return table.drop_columns("_part").append_column("sequence_id", pa.array(sequences * parts + part)).append_column("offset", pa.array(offsets))

    return cut.groupBy("_part").applyInArrow(packed, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack(pieces(read_table(spark, data_dir, "documents")))
