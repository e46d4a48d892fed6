"""SetSketch (Ertl, 2021): minima of exponential hash values, stored on a logarithmic scale.

Register i of a set is ``floor(1 - log_BASE(x))``, clipped to two bytes, where x is the minimum of
the i-th exponentially distributed hash over the set. The probability that two sets match in a
register is approximately their Jaccard similarity. A union's registers are the element-wise maxima.
"""

import numpy as np

from tarnhouse.llm.batches import chunk_by_size, lengths_to_offsets
from tarnhouse.llm.words import splitmix64

BASE = 1.001
RATE = 20
REGISTER_DTYPE = np.dtype("<u2")

_HASH_BATCH_SIZE = 1 << 16
_BISECTION_STEPS = 10


def sketch(hashes: np.ndarray, sizes: np.ndarray, n_registers: int) -> np.ndarray:
    """Compute one row of ``n_registers`` per set from the sets' concatenated 64-bit ``hashes``."""
    multipliers = (
        splitmix64(np.arange(1, n_registers + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    keys = (hashes >> 32).astype(np.uint32) | 1
    nonzero_sizes = sizes[sizes > 0]
    offsets = lengths_to_offsets(nonzero_sizes)
    min_hashes = np.empty((n_registers, len(nonzero_sizes)), np.uint32)
    for chunk in chunk_by_size(nonzero_sizes, _HASH_BATCH_SIZE):
        chunk_offset = offsets[chunk.start]
        chunk_keys = keys[chunk_offset : offsets[chunk.stop]]
        starts = offsets[chunk] - chunk_offset
        for register, multiplier in enumerate(multipliers):
            min_hashes[register, chunk] = np.minimum.reduceat(
                chunk_keys * multiplier, starts
            )

    # The uniform-to-exponential transform is monotonic, so only the minima need transforming.
    exponential = -np.log1p(-(min_hashes.T / 2**32)) / RATE
    levels = np.floor(1 - np.log(exponential) / np.log(BASE))
    result = np.zeros((len(sizes), n_registers), REGISTER_DTYPE)
    result[sizes > 0] = levels.clip(0, np.iinfo(REGISTER_DTYPE).max)
    return result


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of each pair of non-empty sets from registers and sizes.

    The counts of greater, smaller and equal registers are multinomial. Their log-likelihood is
    concave in the similarity, so bisecting on its slope finds the maximum likelihood estimate.
    """
    n_greater = (left > right).sum(axis=1)
    n_smaller = (left < right).sum(axis=1)
    n_equal = left.shape[1] - n_greater - n_smaller
    left_frac = left_size / (left_size + right_size)
    right_frac = 1 - left_frac
    low = np.zeros(len(left_frac))
    high = np.minimum(left_frac / right_frac, right_frac / left_frac)
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        p_greater, greater_slope = _greater_register_probability(
            left_frac - right_frac * middle
        )
        p_smaller, smaller_slope = _greater_register_probability(
            right_frac - left_frac * middle
        )
        equal_term = n_equal / (1 - p_greater - p_smaller)
        slope = right_frac * greater_slope * (equal_term - n_greater / p_greater)
        slope += left_frac * smaller_slope * (equal_term - n_smaller / p_smaller)
        low = np.where(slope > 0, middle, low)
        high = np.where(slope > 0, high, middle)
    return (low + high) / 2


def _greater_register_probability(
    exclusive_frac: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probability that one set's register exceeds the other's, and its derivative.

    ``exclusive_frac`` is the fraction of the union that belongs only to that set.
    """
    step = (BASE - 1) / BASE
    remainder = 1 - exclusive_frac * step
    return -np.log(remainder) / np.log(BASE), step / (remainder * np.log(BASE))
