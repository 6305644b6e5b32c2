"""Many small numbers in few rows: what a task sends to another task travels as one binary value per column."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def packed(part: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each value of ``part``, with the values of every column that belong to it as raw bytes."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    first = np.flatnonzero(np.diff(part, prepend=part[:1] + 1)) if len(part) else np.zeros(0, dtype=np.int64)
    edges = [*first.tolist(), len(part)]
    rows = {"part": pa.array(part[first].astype(np.int64))}
    for name, values in columns.items():
        values = values[order]
        rows[name] = pa.array([values[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())
    return pa.record_batch(rows)


def unpacked(table: pa.Table, name: str, kind: type) -> np.ndarray:
    """The packed numbers of a binary column, row after row."""
    return np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind)
