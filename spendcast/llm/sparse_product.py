"""NumPy kernels for one tile of a similarity join: sparse binary matrix product and connected components."""

from __future__ import annotations

import numpy as np

from spendcast.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)

# Dense multiplication is cheaper for a column that updates more than this many output cells per nonzero entry.
_DENSE_THRESHOLD = 8
_PANEL_COLUMNS = 2048

SparseRows = tuple[np.ndarray, np.ndarray]


def overlap_counts(left: SparseRows, right: SparseRows | None = None) -> np.ndarray:
    """Count the columns shared by each pair of left and right rows. Without ``right``, compare ``left`` to itself.

    Inputs are in CSR form: column ids and row offsets. Rare columns are accumulated pair by pair; frequent ones
    are multiplied as dense panels. Memory is bounded by the number of nonzero entries and the size of the result.
    """
    matrices = [left] if right is None else [left, right]
    column_ids, codes = np.unique(
        np.concatenate([columns for columns, _ in matrices]), return_inverse=True
    )
    codes = np.split(codes, [len(left[0])])[: len(matrices)]
    row_indices = [offsets_to_row_indices(offsets) for _, offsets in matrices]
    row_counts = [len(offsets) - 1 for _, offsets in matrices]
    column_nnz = [
        np.bincount(matrix_codes, minlength=len(column_ids)) for matrix_codes in codes
    ]
    is_dense = column_nnz[0] * column_nnz[-1] > _DENSE_THRESHOLD * (
        column_nnz[0] + column_nnz[-1]
    )

    match_counts = np.where(is_dense, 0, column_nnz[-1])[codes[0]]
    right_rows_by_column = row_indices[-1][np.argsort(codes[-1])]
    flat_indices = (
        np.repeat(row_indices[0] * row_counts[-1], match_counts)
        + right_rows_by_column[
            concat_ranges(sizes_to_offsets(column_nnz[-1])[codes[0]], match_counts)
        ]
    )
    overlaps = np.bincount(
        flat_indices, minlength=row_counts[0] * row_counts[-1]
    ).reshape(row_counts[0], row_counts[-1])

    panel_ids, panel_columns = np.divmod(
        np.where(is_dense, np.cumsum(is_dense) - 1, -1), _PANEL_COLUMNS
    )
    for panel_id in range(panel_ids.max(initial=-1) + 1):
        panels = [
            np.zeros((num_rows, np.count_nonzero(panel_ids == panel_id)), np.float32)
            for num_rows in row_counts
        ]
        for panel, matrix_rows, matrix_codes in zip(panels, row_indices, codes):
            in_panel = panel_ids[matrix_codes] == panel_id
            panel[matrix_rows[in_panel], panel_columns[matrix_codes[in_panel]]] = 1
        overlaps += (panels[0] @ panels[-1].T).astype(np.int64)
    return overlaps


def connected_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node id in each node's connected component, given undirected ``src``-``dst`` edges."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
