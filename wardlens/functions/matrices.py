"""Arrow list columns as NumPy matrices, for use inside tasks."""

import numpy as np
import pyarrow as pa

_PACKED_TYPES = [np.dtype(name) for name in ("f8", "i4", "i2", "i1")]


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long lists as a read-only matrix, one row per list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a list column."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def squared_distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The squared Euclidean distance from each of ``rows`` to each of ``others``."""
    # Centring keeps the precision of points that lie close together far from the origin.
    centre = others.mean(axis=0)
    rows, others = rows - centre, others - centre
    distances = rows @ (-2 * others.T)
    distances += np.einsum("ij,ij->i", rows, rows)[:, None]
    distances += np.einsum("ij,ij->i", others, others)
    return distances


def pack_columns(matrix: np.ndarray) -> bytes:
    """A matrix of doubles, column by column, each in the narrowest type that holds all of its values exactly."""
    columns = np.ascontiguousarray(matrix.T, np.float64)
    kinds = np.zeros(matrix.shape[1], np.uint8)
    with np.errstate(invalid="ignore"):
        for kind in range(1, len(_PACKED_TYPES)):
            kinds[(columns.astype(_PACKED_TYPES[kind]) == columns).all(axis=1)] = kind
    return b"".join(
        [
            kinds,
            *(
                column.astype(_PACKED_TYPES[kind])
                for column, kind in zip(columns, kinds)
            ),
        ]
    )


def unpack_columns(packed: pa.BinaryScalar, width: int) -> np.ndarray:
    """The matrix of ``width`` columns that ``pack_columns`` was given."""
    data = packed.as_py()
    types = [_PACKED_TYPES[kind] for kind in data[:width]]
    columns = np.empty(
        (width, (len(data) - width) // sum(kind.itemsize for kind in types))
    )
    offset = width
    for column, kind in zip(columns, types):
        column[:] = np.frombuffer(data, kind, len(column), offset)
        offset += len(column) * kind.itemsize
    return columns.T
