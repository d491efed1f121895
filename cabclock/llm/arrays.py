"""NumPy helpers for ragged arrays and hashes, used inside tasks.

A ragged array is a flat array with *bounds*: row ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers: the golden ratio, and the two of the SplitMix64 finaliser.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of every element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``arange(start, start + size)`` for every start and size, concatenated."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs of consecutive rows that agree in all columns."""
    edge = np.ones(len(columns[0]) + 1, bool)
    edge[1:-1] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(edge)


def to_lists(bounds: np.ndarray, flat: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)


def to_struct_lists(bounds: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    return to_lists(
        bounds, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The flat numbers and bounds of an Arrow list array. A null list is empty."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def from_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The flat bytes and bounds of an Arrow string or binary array. A null string is empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binaries(bounds: np.ndarray, data: np.ndarray | bytes) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def unaligned_view(data: np.ndarray, kind: str) -> np.ndarray:
    """A view whose element ``i`` is the value of NumPy type ``kind`` that starts at byte ``i``.

    Zeros follow the data, and there is one more element, which starts at its end.
    """
    padded = np.concatenate([data, np.zeros(np.dtype(kind).itemsize, np.uint8)])
    return np.ndarray(len(data) + 1, kind, padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def span_hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, read eight at a time."""
    loads = np.maximum((sizes + 7) >> 3, 1)
    offset = concat_ranges(0, loads) << 3
    left = np.repeat(sizes, loads) - offset
    parts = unaligned_view(data, "<u8")[np.repeat(starts, loads) + offset]
    parts <<= (np.maximum(8 - left, 0) << 3).view(np.uint64)
    return np.add.reduceat(
        mix64(parts ^ (left.view(np.uint64) * GOLDEN_GAMMA)),
        sizes_to_offsets(loads)[:-1],
    )


def rolling_hashes(
    values: np.ndarray, width: int, base: int = GOLDEN_GAMMA
) -> np.ndarray:
    """The Rabin-Karp hash of every window: the sum of ``values[i + j] * base ** (width - j)``.

    An odd base has an inverse modulo 2**64, which turns the rolling update into a prefix sum.
    """
    if len(values) < width:
        return np.zeros(0, np.uint64)

    def powers(factor: int) -> np.ndarray:
        return np.cumprod(np.full(len(values) + 1, factor, np.uint64))

    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(pow(base, -1, 2**64))[:-1], out=sums[1:])
    return (sums[width:] - sums[:-width]) * powers(base)[width:]


def rolling_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every window, by doubling the width."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The row and flat position of every window that lies within one row."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(bounds[:-1], counts)
