"""HyperMinHash sketches: MinHash in 16 bits per bucket (Yu and Weber, "HyperMinHash", 2017).

The top bits of a hash select a bucket. Each bucket's register encodes its minimum hash as the number of leading zeros
plus one, followed by the ten bits after the leading one. A value of 0 marks an empty bucket.
"""

from collections.abc import Sequence

import numpy as np

from agrilake.llm.blocks import run_start_mask, expand_run_lengths
from agrilake.llm.words import mix64

_BUCKET_BITS = 8
_MANTISSA_BITS = 10
REGISTERS = 1 << _BUCKET_BITS
# Multiplied by 2**-_MANTISSA_BITS, this is the register collision probability for unrelated sets of equal size.
_COLLISION_RATE = 0.169919487159739
# Maximum false negative rate of LSH banding for pairs exactly at the threshold.
_MISS_RATE = 1e-5
_STANDARD_ERRORS = 5


def sketch(hash_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute one row of registers for each set of sorted 64-bit hashes."""
    hashes = np.concatenate([np.empty(0, np.uint64), *hash_sets])
    set_idx, _ = expand_run_lengths(
        np.array([len(hash_set) for hash_set in hash_sets], np.int64)
    )
    slot = set_idx * REGISTERS + (hashes >> (64 - _BUCKET_BITS)).astype(np.int64)
    is_min = run_start_mask(slot)
    # A double represents 53 bits exactly, and its exponent gives the position of the leading one.
    fraction, exponent = np.frexp(
        (hashes[is_min] << _BUCKET_BITS >> 11 | 1).astype(np.float64)
    )
    registers = np.zeros(len(hash_sets) * REGISTERS, np.uint16)
    registers[slot[is_min]] = (54 - exponent) << _MANTISSA_BITS | (
        (2 * fraction - 1) * 2**_MANTISSA_BITS
    ).astype(int)
    return registers.reshape(-1, REGISTERS)


def band_width(threshold: float) -> int:
    """Return the largest band width whose false negative rate at `threshold` is within `_MISS_RATE`, or 1 if none."""
    widths = range(1, REGISTERS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - threshold**width) ** (REGISTERS // width) <= _MISS_RATE
        ),
        default=1,
    )


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute each sketch's LSH keys by hashing each band of `width` registers."""
    num_bands = REGISTERS // width
    dense = _densify(registers)[:, : num_bands * width].reshape(
        len(registers), num_bands, width
    )
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for offset in range(width):
        keys = mix64(keys + dense[:, :, offset])
    return keys.view(np.int64)


def estimate_jaccard(
    registers: np.ndarray,
    sizes: np.ndarray,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate for non-empty sets and the number of registers used."""
    filled = registers != 0
    other_filled = other_registers != 0
    num_either = np.count_nonzero(filled | other_filled, axis=-1)
    num_both = np.count_nonzero(filled & other_filled, axis=-1)
    num_matches = np.count_nonzero((registers == other_registers) & filled, axis=-1)
    size_factor = 4.0 * sizes * other_sizes / (sizes + other_sizes) ** 2
    return (
        num_matches - num_both * size_factor * _COLLISION_RATE / 2**_MANTISSA_BITS
    ) / num_either, num_either


def may_reach_threshold(
    threshold: float, estimate: np.ndarray, registers_used: np.ndarray
) -> np.ndarray:
    """Return whether the true similarity could meet `threshold`, allowing for estimation error."""
    return (
        estimate
        >= threshold
        - _STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / registers_used)
        - 1e-3
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty register from the first non-empty register in its pseudorandom probe sequence.

    All sketches use the same probe sequences. Without densification, short texts would collide on their empty bands.
    """
    probe_order = np.argsort(
        mix64(np.arange(REGISTERS**2, dtype=np.uint64)).reshape(REGISTERS, REGISTERS)
    )
    dense = registers.copy()
    row, column = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for attempt in range(REGISTERS):
        dense[row, column] = fill_values = registers[row, probe_order[column, attempt]]
        row = row[fill_values == 0]
        column = column[fill_values == 0]
    return dense
