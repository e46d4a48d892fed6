"""Normalise the case, punctuation and whitespace of texts and pack them into one array."""

from dataclasses import dataclass

import numpy as np

from tarnhouse.llm.batches import lengths_to_offsets, concat_ranges

GAP = 0
SPACE = ord(" ")


@dataclass(frozen=True)
class Folded:
    """Normalised texts: lower-case ``chars`` with each non-alphanumeric run collapsed to a space.

    ``GAP`` padding is inserted before, between and after the texts. ``sources`` holds the offset of
    each character before normalisation, and ``starts`` the offset of each text.
    """

    chars: np.ndarray
    sources: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: list[str], gap: int) -> "Folded":
        """Normalise and concatenate ``texts``, separated by ``gap`` padding characters."""
        lengths = np.array([len(text) for text in texts], np.int64)
        gap_starts = lengths_to_offsets(lengths + gap)
        raw = np.frombuffer(
            (" " * gap).join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        distinct_codes = np.flatnonzero(np.bincount(raw))
        lookup = np.zeros(distinct_codes[-1] + 1, np.uint32)
        lookup[distinct_codes] = [_fold_char(chr(code)) for code in distinct_codes]
        chars = lookup.take(raw)
        chars[concat_ranges(gap_starts, np.full(len(gap_starts), gap))] = GAP
        source_offsets = np.flatnonzero((chars != SPACE) | (np.roll(chars, 1) > SPACE))
        return cls(
            chars.take(source_offsets), source_offsets, gap_starts[:-1] + gap, lengths
        )

    def texts(self) -> list[np.ndarray]:
        """Return the normalised characters of each text, without a trailing space."""
        bounds = np.searchsorted(
            self.sources, [self.starts, self.starts + self.lengths]
        )
        return [
            self.chars[start : end - (self.chars[end - 1] == SPACE)]
            for start, end in bounds.T
        ]

    def unfold(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        """Map each normalised span to its text index and its original start and end offsets."""
        text_idx = (
            np.searchsorted(self.starts, self.sources[(first + last) // 2], "right") - 1
        )
        start = self.sources[first]
        end = self.sources[last] + 1
        return text_idx, *(
            (pos - self.starts[text_idx]).clip(0, self.lengths[text_idx])
            for pos in (start, end)
        )


def _fold_char(char: str) -> int:
    """Return the lower-case code point of ``char``, or ``SPACE`` if it is not alphanumeric.

    Upper-casing first also maps both forms of sigma to the same character.
    """
    upper = char.upper() if len(char.upper()) == 1 else char
    return ord(upper.lower()[0]) if char.isalnum() else SPACE
