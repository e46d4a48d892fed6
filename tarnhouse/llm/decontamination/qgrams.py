"""Approximate multi-pattern search using q-gram filtering and banded alignment.

A passage of n characters that matches with at most k edits retains at least ``n + 1 - (k + 1) q``
of its q-grams, on at most k + 1 adjacent diagonals (Jokinen and Ukkonen, 1991). Shared q-grams are
counted in bands that overlap by at least k diagonals, so one band contains them all. The filter
therefore has no false negatives, and only bands that reach this lower bound are aligned.

A passage may start anywhere in an item. If it is at least twice the minimum length, one of its
halves is also within the edit budget, so only shorter passages need to be searched. Long items are
indexed in segments that overlap by that length, so each such passage fits entirely in one segment.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tarnhouse.llm.batches import chunk_by_size, lengths_to_offsets, concat_ranges
from tarnhouse.llm.decontamination.folding import Folded

_HITS_AT_ONCE = 1 << 19
_BANDS_AT_ONCE = 16


@dataclass(frozen=True)
class Tolerance:
    """Match thresholds: a leak is a passage of an item with at most ``edit_percent`` percent edits.

    A passage is any substring of at least ``passage_chars``, about 13 words by default; a shorter
    item is a single passage. Items shorter than ``min_chars`` would match by chance and are
    skipped. Lengths are measured after normalising case, punctuation and whitespace.
    """

    passage_chars: int = 70
    min_chars: int = 30
    edit_percent: int = 10
    q: int = 7

    def __post_init__(self):
        lengths = np.arange(self.min_chars, 2 * self.passage_chars)
        if self.min_chars > self.passage_chars or self.least_shared(lengths).min() < 1:
            raise ValueError(
                "an edited passage might keep no q-gram: lower q or edit_percent"
            )

    def edits(self, length: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum edit distance allowed for a passage of ``length`` characters."""
        return length * self.edit_percent // 100

    def least_shared(self, length: np.ndarray) -> np.ndarray:
        """Return the q-gram lemma's lower bound on the number of q-grams a match must share."""
        return length + 1 - (self.edits(length) + 1) * self.q


class PassageIndex:
    """An inverted index from q-gram hashes to positions in segments of benchmark items."""

    def __init__(self, items: list[str], tolerance: Tolerance):
        passage_lengths = np.arange(
            tolerance.passage_chars, 2 * tolerance.passage_chars
        )
        max_edits = int(tolerance.edits(passage_lengths[-1]))
        self._tolerance = tolerance
        self._gap = max_edits + tolerance.q
        self._step = max_edits + 1
        self._width = 4 * tolerance.passage_chars
        segments = list(
            _pieces(
                Folded.of(items, self._gap).texts(), self._width, tolerance.min_chars
            )
        )
        self._items = np.array([item_idx for item_idx, _ in segments], np.int64)
        self._lengths = np.array([len(chars) for _, chars in segments], np.int64)
        self._bounds = np.where(
            self._lengths > tolerance.passage_chars,
            tolerance.least_shared(passage_lengths).min(),
            tolerance.least_shared(self._lengths),
        )
        self._pieces = np.zeros((len(segments), self._width), np.uint32)
        for row, (_, chars) in zip(self._pieces, segments, strict=True):
            row[: len(chars)] = chars

        positions = concat_ranges(
            np.arange(len(segments)) * self._width, self._lengths - tolerance.q + 1
        )
        self._bits = min(len(positions).bit_length() + 4, 23)
        slots = self._slots(self._pieces.ravel())[positions]
        self._postings = positions[np.argsort(slots, kind="stable")].astype(np.int32)
        self._firsts = lengths_to_offsets(
            np.bincount(slots, minlength=1 << self._bits)
        ).astype(np.int32)
        self._is_used = np.diff(self._firsts) > 0

    def search(self, texts: list[str]) -> dict[str, np.ndarray]:
        """Return each matching ``text`` and ``item`` pair with its minimum ``edits`` and its span.

        ``start`` and ``end`` are code point offsets that enclose all matched passages of the item.
        """
        folded = Folded.of(texts, self._gap)
        matches = [np.zeros((5, 0), np.int64)]
        for segment_ids, diagonals in self._bands(folded.chars):
            segment_id, edits, first, last = self._align(
                folded.chars, segment_ids, diagonals
            )
            text_idx, start, end = folded.unfold(first, last)
            matches.append(
                _min_by_key(
                    np.stack([text_idx, self._items[segment_id], edits, start, -end])
                )
            )
        text_idx, item_idx, edits, start, negated_end = _min_by_key(
            np.concatenate(matches, axis=1)
        )
        return {
            "text": text_idx,
            "item": item_idx,
            "edits": edits,
            "start": start,
            "end": -negated_end,
        }

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position to a table slot. Collisions can only increase counts."""
        hashes = np.zeros(max(len(chars) - self._tolerance.q + 1, 0), np.uint32)
        for shift in range(self._tolerance.q):
            hashes += chars[shift : shift + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        return hashes >> (32 - self._bits)

    def _bands(self, chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the segment id and first diagonal of each two-step band that passes the filter."""
        width = self._width
        slots = self._slots(chars)
        positions = np.flatnonzero(self._is_used.take(slots))
        posting_starts = self._firsts.take(slots[positions])
        hit_counts = self._firsts.take(slots[positions] + 1) - posting_starts
        for chunk in chunk_by_size(hit_counts, _HITS_AT_ONCE):
            chunk = slice(chunk.start, chunk.stop + width + self._step)
            segment_id, offset = np.divmod(
                self._postings.take(
                    concat_ranges(posting_starts[chunk], hit_counts[chunk])
                ),
                width,
            )
            band = (
                np.repeat(positions[chunk], hit_counts[chunk]) - offset + width
            ) // self._step
            keys = self._full_bands(segment_id.astype(np.int64) << 32 | band, offset)
            for start in range(0, len(keys), _BANDS_AT_ONCE):
                batch_keys = keys[start : start + _BANDS_AT_ONCE]
                yield batch_keys >> 32, (batch_keys & 0xFFFFFFFF) * self._step - width

    def _full_bands(self, band_keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the ``band_keys`` with hits at enough distinct segment ``offsets``.

        A band covers the hits of its own key and the next. Repetitive text hits the same few
        q-grams many times, so each offset is counted only once.
        """
        offset_bits = self._width.bit_length()
        hits = np.sort(band_keys << offset_bits | offsets)
        group_starts = np.flatnonzero(np.diff(hits >> offset_bits, prepend=-1) > 0)
        keys = hits[group_starts] >> offset_bits
        counts = np.diff(group_starts, append=len(hits))
        counts[:-1] += counts[1:] * (np.diff(keys) == 1)
        candidates = np.flatnonzero(counts >= self._bounds[keys >> 32])
        keys = keys[candidates]
        group_starts = group_starts[candidates]
        counts = counts[candidates]
        bands = np.repeat(np.arange(len(keys)), counts)
        distinct_hits = np.unique(
            bands << offset_bits
            | hits[concat_ranges(group_starts, counts)] % (1 << offset_bits)
        )
        return keys[
            np.bincount(distinct_hits >> offset_bits) >= self._bounds[keys >> 32]
        ]

    def _align(
        self, chars: np.ndarray, segment_ids: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the segment id, edits, first and last position of the best match per end row.

        A band starts at a step with shared q-grams, so it is widened to include the previous step.
        The dynamic programming table (band, column, row) is filled once per edit count. Each cell
        encodes the earliest start row of an alignment that reaches it, times ``n_cols``, plus the
        distance from that alignment's start column to the last column.
        """
        n_cols = 3 * self._step
        origins = diagonals - self._step
        lengths = self._lengths[segment_ids, None]
        n_rows = int(lengths.max())
        window = chars.take(
            origins[:, None] + np.arange(n_rows + n_cols - 1), mode="clip"
        )
        is_mismatch = np.ones((len(segment_ids), n_cols, n_rows + 1), bool)
        is_mismatch[..., 1:] = (
            sliding_window_view(window, n_rows, 1)
            != self._pieces[segment_ids, None, :n_rows]
        )
        # Matching characters cost no edits, so each run of matches copies the preceding cell.
        match_idx = np.flatnonzero(~is_mismatch)
        source_idx = np.maximum.accumulate(
            (match_idx - 1) * (np.diff(match_idx, prepend=-1) > 1)
        )

        row = np.arange(n_rows + 1)
        cells = np.empty(is_mismatch.shape, np.min_scalar_type((n_rows + 1) * n_cols))
        cells[:] = row * n_cols + np.arange(n_cols)[::-1, None]
        min_length = lengths.clip(max=self._tolerance.passage_chars)
        is_unmatched = row <= lengths
        matches = []
        for edits in range(self._step):
            if edits:
                _apply_edit_step(cells)
            cells.put(match_idx, cells.take(source_idx))
            best = cells.min(axis=1)
            length = row - best // n_cols
            is_accepted = (
                is_unmatched
                & (length >= min_length)
                & (self._tolerance.edits(length) >= edits)
            )
            is_unmatched &= ~is_accepted
            band, end = np.nonzero(is_accepted)
            start, cols_from_end = np.divmod(best[band, end], n_cols)
            first = origins[band] + start + n_cols - 1 - cols_from_end
            last = origins[band] + end + cells[band, :, end].argmin(axis=1) - 1
            matches.append(
                np.stack([segment_ids[band], np.full(len(band), edits), first, last])
            )
        segment_id, edits, *endpoints = np.concatenate(matches, axis=1)
        return segment_id, edits, *(pos.clip(0, len(chars) - 1) for pos in endpoints)


def _apply_edit_step(cells: np.ndarray) -> None:
    """Extend every alignment by a substitution, a deletion or an insertion."""
    previous = cells.copy()
    np.minimum(cells[:, :, 1:], previous[:, :, :-1], out=cells[:, :, 1:])
    np.minimum(cells[:, :-1, 1:], previous[:, 1:, :-1], out=cells[:, :-1, 1:])
    np.minimum(cells[:, 1:], previous[:, :-1], out=cells[:, 1:])


def _pieces(
    items: list[np.ndarray], width: int, least: int
) -> Iterator[tuple[int, np.ndarray]]:
    for item_idx, chars in enumerate(items):
        if len(chars) >= least:
            max_start = max(len(chars) - width, 0)
            for start in np.linspace(
                0, max_start, -(-2 * max_start // width) + 1
            ).astype(int):
                yield item_idx, chars[start : start + width]


def _min_by_key(matches: np.ndarray) -> np.ndarray:
    """Group columns by their first two rows and return the per-group minimum of each row."""
    keys = matches[0] << 32 | matches[1]
    order = np.argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return np.minimum.reduceat(matches[:, order], group_starts, axis=1)
