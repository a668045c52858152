"""Tests for running array operations in bounded memory."""

import numpy as np
import pyarrow as pa

from kerbside.llm import frames


def test_releases_memory_only_after_large_groups(monkeypatch):
    def take_first_row(group):
        calls.append(len(group))
        return group[:1]

    calls = []
    monkeypatch.setattr(frames, "return_freed_memory", lambda: calls.append("freed"))
    for num_rows in (10, frames.MEGABYTE):
        result = frames.frugal(take_first_row)(pa.table({"value": np.arange(num_rows)}))
        assert result.to_pylist() == [{"value": 0}]
    assert calls == [10, frames.MEGABYTE, "freed"]
