"""Which items are found together: counting in sorted arrays against a plain count of pairs."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa

from stockyard.operators import companions


def test_companions_are_counted_over_several_merges(monkeypatch):
    monkeypatch.setattr(companions, "PAIRS_PER_TASK", 20)
    sets = [sorted({(i * k) % 23 for k in range(1, 9)}) for i in range(60)]
    batches = [pa.RecordBatch.from_pydict({"item": s, "others": pa.array([s] * len(s), pa.list_(pa.int32()))},
                                          pa.schema({"item": pa.int32(), "others": pa.list_(pa.int32())})) for s in sets]
    together = Counter((a, b) for s in sets for a in s for b in s if a != b)
    expected = [(a, rank, b, n) for a in range(23) for rank, (n, b) in enumerate(
        sorted(((n, b) for (x, b), n in together.items() if x == a), key=lambda p: (-p[0], p[1]))[:4], 1)]
    found = [tuple(row.values()) for batch in companions._count_companions(iter(batches), 4) for row in batch.to_pylist()]
    assert found == expected
    assert [b.num_rows for b in companions._count_companions(iter([]), 4)] == [0]
