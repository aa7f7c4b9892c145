"""NumPy utilities for ragged arrays, stored as flat values plus row offsets."""

import numpy as np
import pyarrow as pa

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 ``values``."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def top_bits(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Return each hash's high bits as an index into a table of ``2 ** num_bits`` entries."""
    return (hashes >> np.uint64(64 - num_bits)).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row's integer ``values``, returning 0 for empty rows."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct ``values``. Much faster than ``np.unique`` for hashes."""
    values = np.sort(values)
    return values[run_starts(values)]


def stable_sort(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort uint64 ``hashes`` and return the sorted values and their original indices.

    Sorting with the index packed into the low bits is much faster than ``np.argsort``. Only hashes
    with identical high bits can end up out of order, and a fallback sort fixes those.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    hashes = hashes[order]
    if (hashes[1:] < hashes[:-1]).any():
        fallback_order = np.argsort(hashes, kind="stable")
        return hashes[fallback_order], order[fallback_order]
    return hashes, order


def sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each window of ``width`` values by doubling; ``combine`` must tolerate overlaps."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` symbols starting at each position, zero-padding the end."""
    padded = np.concatenate((symbols, np.zeros(width - 1, np.uint64)))
    return sliding_reduce(
        padded, width, lambda left, right: mix64(left * GOLDEN_RATIO_64 + right)
    )


def window_hashes_at(
    symbols: np.ndarray, width: int, positions: np.ndarray
) -> np.ndarray:
    """Compute ``window_hashes`` for the full windows at ``positions``, skipping the gaps."""
    starts = sorted_unique(positions)
    lengths = np.minimum(np.diff(starts, append=len(symbols)), width)
    hashes = window_hashes(symbols[concat_ranges(starts, lengths)], width)
    return hashes[lengths_to_offsets(lengths)[np.searchsorted(starts, positions)]]


def unpack_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray]:
    """Return an Arrow list column's flat values and row offsets, treating null rows as empty."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return list_array.flatten(), lengths_to_offsets(
        list_array.value_lengths().fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets; the inverse of ``unpack_list_array``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
