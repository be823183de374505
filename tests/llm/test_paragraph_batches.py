"""Paragraphs of many long texts, made up for the test."""

import pyarrow as pa

from titikcek.llm.hashing import SLICE_BYTES
from titikcek.llm.paragraphs import _listed


def test_large_batches_are_taken_in_small_parts():
    line = "word " * 40
    texts = [None, *(f"{k} {line}\n\nshort\n" * 100 for k in range(200))]
    batch = pa.RecordBatch.from_arrays([pa.array(range(1000, 1201)), pa.array(texts)], ["doc_id", "text"])
    parts = list(_listed(iter([batch]), 20))
    assert len(parts) > 3 and max(p["text"].nbytes for p in parts) < 2 * SLICE_BYTES
    rows = pa.Table.from_batches(parts)
    assert rows["doc"].to_pylist() == [1001 + k for k in range(200) for _ in range(100)]
    assert rows["paragraph"].to_pylist() == [3 * n for _ in range(200) for n in range(100)]
    assert rows["text"][150].as_py() == f"1 {line}"
