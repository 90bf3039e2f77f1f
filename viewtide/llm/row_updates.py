"""Merge sparse, row-level parameter updates from parallel training tasks.

Each task emits only the rows it changed. A row is updated by the mean delta across the tasks that changed it, weighted
by each task's squared gradient for that row. A rare word seen by a single task therefore keeps its full update,
whereas model averaging would divide it by the number of tasks.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from viewtide.llm.window_network import ParameterTable

UPDATES_SCHEMA = "copy long, table long, first_row long, changes binary"

_BLOCK_ROWS = 1 << 12
_FAN_IN = 64


def iter_row_updates(
    replica_id: int, before: Sequence[ParameterTable], after: Sequence[ParameterTable]
) -> Iterator[pa.RecordBatch]:
    """Yield one trained replica's updates as ``UPDATES_SCHEMA`` batches, one per changed block of rows."""
    for table_index, (old, new) in enumerate(zip(before, after)):
        for first_row in range(0, len(old.weights), _BLOCK_ROWS):
            block = slice(first_row, first_row + _BLOCK_ROWS)
            deltas = new.weights[block] - old.weights[block]
            squared_grads = new.squares[block] - old.squares[block]
            if packed_updates := _pack_updates(deltas, squared_grads):
                yield _build_update_batch(
                    replica_id, table_index, first_row, packed_updates
                )


def merge_updates(
    updates: DataFrame, n_replicas: int, tables: Sequence[ParameterTable]
) -> None:
    """Merge the updates from replicas 0 to ``n_replicas`` - 1 and apply them to ``tables`` in place.

    Uses tree aggregation: a task merges one block from at most ``_FAN_IN`` replicas, and the driver receives each row once.
    """
    widths = [weights.shape[1] for weights, _ in tables]

    def average_block_updates(key: tuple, block_updates: pa.Table) -> pa.Table:
        replica_id, table_index, first_row = (part.as_py() for part in key)
        weighted_sums = np.zeros((_BLOCK_ROWS, widths[table_index]))
        squared_grads = np.zeros(_BLOCK_ROWS)
        for packed_updates in block_updates["changes"].to_pylist():
            row_updates = np.frombuffer(
                packed_updates, _update_dtype(widths[table_index])
            )
            weight = row_updates["squares"] + np.float64(1e-12)
            weighted_sums[row_updates["row"]] += weight[:, None] * row_updates["step"]
            squared_grads[row_updates["row"]] += weight
        deltas = weighted_sums / np.where(squared_grads > 0, squared_grads, 1)[:, None]
        return pa.table(
            _build_update_batch(
                replica_id, table_index, first_row, _pack_updates(deltas, squared_grads)
            )
        )

    while n_replicas > 1:
        groups = updates.withColumn("copy", expr(f"copy DIV {_FAN_IN}")).groupBy(
            "copy", "table", "first_row"
        )
        updates = groups.applyInArrow(average_block_updates, UPDATES_SCHEMA)
        n_replicas = math.ceil(n_replicas / _FAN_IN)
    for update in updates.collect():
        weights, squared_grads = tables[update.table]
        row_updates = np.frombuffer(update.changes, _update_dtype(weights.shape[1]))
        row_indices = update.first_row + row_updates["row"].astype(np.int64)
        weights[row_indices] += row_updates["step"]
        squared_grads[row_indices] += row_updates["squares"]


def _build_update_batch(
    replica_id: int, table_index: int, first_row: int, packed_updates: bytes
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "copy": [replica_id],
            "table": [table_index],
            "first_row": [first_row],
            "changes": [packed_updates],
        }
    )


def _update_dtype(width: int) -> np.dtype:
    return np.dtype([("row", "<u2"), ("squares", "<f4"), ("step", "<f2", (width,))])


def _pack_updates(deltas: np.ndarray, squared_grads: np.ndarray) -> bytes:
    changed_rows = np.flatnonzero(deltas.any(axis=1))
    row_updates = np.empty(len(changed_rows), _update_dtype(deltas.shape[1]))
    row_updates["row"], row_updates["squares"], row_updates["step"] = (
        changed_rows,
        squared_grads[changed_rows],
        deltas[changed_rows],
    )
    return row_updates.tobytes()
