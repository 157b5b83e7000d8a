"""Tests for processing text batches in slices and releasing memory afterwards."""

import pyarrow as pa
import pyarrow.compute as pc

from swellmark.llm import batches


def test_map_slices_aligns_columns_and_releases_memory_after_batch(monkeypatch):
    calls = []
    monkeypatch.setattr(batches, "SLICE_BYTES", 4)
    monkeypatch.setattr(batches, "release_memory", lambda: calls.append("released"))

    def repeat_texts(texts, repeat_counts):
        calls.append(len(texts))
        return pc.binary_repeat(texts, repeat_counts)

    result = batches.map_slices(
        repeat_texts, pa.string(), pa.array(["ab", "cd", "e"]), pa.array([1, 2, 3])
    )
    assert result.to_pylist() == ["ab", "cdcd", "eee"]
    assert calls == [2, 1, "released"]
