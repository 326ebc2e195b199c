"""First-fit decreasing bin packing, run per group with ``applyInPandas``.

Packing is sequential by nature, so each group (one table's small files, a metadata listing,
not table data) is packed in one task. A segment tree over the bins' free space finds the
lowest-numbered bin that still fits in O(log bins), so large listings stay fast.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin number (1-based, in order of opening) for each size, taking sizes in the given
    order (callers sort them first)."""
    n = len(sizes)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    size = 1
    while size < n:
        size *= 2
    free = [-1] * (2 * size)  # max free space in each subtree; -1 for bins not yet opened
    opened = 0
    out = np.empty(n, dtype=np.int64)
    for i, s in enumerate(sizes.tolist()):
        if free[1] >= s:
            node = 1
            while node < size:
                node = 2 * node if free[2 * node] >= s else 2 * node + 1
            b = node - size
        else:
            b = opened
            opened += 1
            node = b + size
            free[node] = capacity
        node = b + size
        free[node] -= s
        node //= 2
        while node:
            free[node] = max(free[2 * node], free[2 * node + 1])
            node //= 2
        out[i] = b + 1
    return out


def pack_group(pdf: pd.DataFrame, capacity: int, size_col: str = "size_bytes", key_col: str = "file_path") -> pd.DataFrame:
    """Pack one group: sizes descending, then key ascending; adds a ``bin`` column and drops
    bins holding a single item."""
    pdf = pdf.sort_values([size_col, key_col], ascending=[False, True], kind="mergesort").reset_index(drop=True)
    pdf["bin"] = first_fit_decreasing(pdf[size_col].to_numpy(dtype=np.int64), capacity).astype("int32")
    counts = pdf["bin"].map(pdf["bin"].value_counts())
    return pdf[counts > 1]
