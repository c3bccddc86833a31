"""The stored cell table. All cells are made up for the tests."""

import datetime as dt
from pathlib import Path

from prizeflow.operators.cells import CELL_COLUMNS
from prizeflow.sources.cellstore import CellStore


def test_a_first_batch_is_stored_once_and_later_ones_are_merged(spark, tmp_path):
    store, checkpoints = CellStore(spark, str(tmp_path / "cells"), 4), Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))

    def apply(*cells):
        rows = [("t", row, "f", "q", value, dt.datetime(2024, 1, day)) for row, value, day in cells]
        store.apply(spark.createDataFrame(rows, ", ".join(f"{c} {'timestamp_ntz' if c == 'written_at' else 'string'}" for c in CELL_COLUMNS)))
        return {r.row_key: r.value for r in store.read().collect()}

    before = set(checkpoints.glob("rdd-*"))
    assert apply(("a", "1", 1), ("a", "2", 2), ("b", "3", 1)) == {"a": "2", "b": "3"}
    assert set(checkpoints.glob("rdd-*")) == before
    assert apply(("a", "0", 1), ("b", "4", 3), ("c", "5", 1)) == {"a": "2", "b": "4", "c": "5"}
    store.delete_rows(spark.createDataFrame([("a",), ("b",), ("c",)], "row_key string"), "t")
    assert store.read().count() == 0
