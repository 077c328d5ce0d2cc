"""Helpers for unit vectors serialised as packed 32-bit floats, and their bounding balls."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from nightload.llm.arrays import byte_lengths, split_bytes, concat_bytes

# Maximum angular error from single-precision rounding, in radians.
TOLERANCE = 0.005


def pack_directions(directions: np.ndarray) -> pa.Array:
    """Pack each row of a matrix into one binary value of 32-bit floats."""
    count, dimension = directions.shape
    return split_bytes(
        directions.astype(np.float32).ravel(), np.arange(count + 1) * dimension
    )


def unpack_directions(directions: pa.Array) -> np.ndarray:
    """Unpack one or more packed vectors of the same dimension into a matrix."""
    return concat_bytes(directions).view(np.float32).reshape(len(directions), -1)


def group_by_dimension(
    rows: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group rows by vector dimension and yield each group with its ``direction`` matrix."""
    sizes = byte_lengths(rows["direction"])
    for size in np.unique(sizes):
        group = rows.filter(sizes == size)
        yield group, unpack_directions(group["direction"])


def hyperplane_hash(directions: np.ndarray, plane_count: int, *seed: int) -> np.ndarray:
    """Compute a locality-sensitive hash of each vector, with one sign bit per random hyperplane."""
    normals = np.random.default_rng(seed).standard_normal(
        (directions.shape[1], plane_count)
    )
    return (directions @ normals > 0) @ (1 << np.arange(plane_count))


def within_angle(
    cosines: np.ndarray, radii: np.ndarray, other_radii: np.ndarray, angle: float
) -> np.ndarray:
    """Return a mask of the ball pairs within ``angle``, prefiltering with the largest radii."""
    is_close = cosines >= math.cos(
        min(angle + radii.max() + other_radii.max(), math.pi)
    )
    rows, columns = np.nonzero(is_close)
    is_close[is_close] = cosines[is_close] >= np.cos(
        (radii[rows] + other_radii[columns] + angle).clip(max=math.pi)
    )
    return is_close
