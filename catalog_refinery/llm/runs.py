"""Helpers for tasks that read rows sorted by a key, and for links found inside one task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def whole_runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup sorted batches so that rows with one key never fall into two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if held and held[-1].column(key)[-1].as_py() == keys[-1]:
            held.append(batch)
            continue
        cut = int(np.searchsorted(keys, keys[-1]))
        yield from ([pa.Table.from_batches([*held, batch.slice(0, cut)])] if held or cut else [])
        held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)


def joined_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For items 0..n-1 linked by the pairs (a, b): the smallest item that each one reaches."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while not np.array_equal(label, label[label]):
            label = label[label]
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
        if np.array_equal(before, label):
            break
    return label
