"""Lines that repeat verbatim. All rows are made up."""

from __future__ import annotations

from collections import Counter

from momoflow.operators import dedup


def test_more_lines_are_grouped_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 10)
    rows = [(f"t{i}", None if i % 3 else "x") for i in range(60)] + [("t0", "x")] * 30 + [(None, None)] * 10
    found = dedup.exact_duplicate_lines(spark.createDataFrame(rows, "id string, note string"))
    assert {(row.id, row.note): row.nb_copies for row in found.collect()} == Counter(rows)
    assert found.rdd.getNumPartitions() == 10
