"""Small NumPy and Arrow helpers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def find_runs(
    mask: np.ndarray, is_singleton: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values in ``mask``.

    A true value flagged in ``is_singleton`` always forms its own run.
    """
    mergeable = mask & ~is_singleton
    is_boundary = ~np.pad(mergeable[1:] & mergeable[:-1], 1)
    return (
        np.flatnonzero(mask & is_boundary[:-1]),
        np.flatnonzero(mask & is_boundary[1:]) + 1,
    )


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - lengths.cumsum() + lengths, lengths
    )


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return batch slices whose total size, excluding the last element, is below ``limit``."""
    _, starts = np.unique((sizes.cumsum() - sizes) // limit, return_index=True)
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(sizes)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a flattened array, given the row offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each bit depends on all input bits."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow or underflow. All-zero rows are left unchanged."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    scaled = matrix / np.where(max_abs, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)
