"""Vectorised tokenisation and word shingling for batches of texts, using flat arrays."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tarnhouse.llm.batches import lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts.

    ``ids`` and ``owners`` hold each word's ``vocabulary`` index and text index. ``counts`` holds
    each text's word count.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split ``texts`` into words on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        return cls.select(tokens, pc.not_equal(tokens.flatten(), ""))

    @classmethod
    def select(cls, tokens: pa.ListArray, mask: pa.Array) -> "Words":
        """Filter the flattened ``tokens`` by ``mask`` and dictionary-encode the result."""
        encoded = tokens.flatten().filter(mask).dictionary_encode()
        text_indices = pc.list_parent_indices(tokens).filter(mask).to_numpy()
        counts = np.bincount(text_indices, minlength=len(tokens))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_indices, counts)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integers or booleans for each text."""
        return np.diff(lengths_to_offsets(word_values)[lengths_to_offsets(self.counts)])

    def lookup(self, vocabulary_values: pa.Array) -> np.ndarray:
        """Map each word to the value for its vocabulary entry."""
        return vocabulary_values.to_numpy(zero_copy_only=False)[self.ids]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer that decorrelates similar inputs."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, concatenated, and per-text counts.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words produces one shingle,
    and a text with no words produces none.
    """
    words = Words.split(pc.ascii_lower(texts))
    padded_offsets = lengths_to_offsets(words.counts + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = hash_strings(
        words.vocabulary
    )[words.ids]
    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        window_hashes = splitmix64(
            window_hashes + padded[shift : shift + len(window_hashes)]
        )

    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = window_hashes[concat_ranges(padded_offsets[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = hashes != np.roll(hashes, 1)
    is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], np.diff(lengths_to_offsets(is_first)[offsets])
