"""Byte-level BPE decoding, and merging of token ids from separately encoded adjacent texts."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.decoders import ByteLevel

from tarnhouse.llm.batches import to_list_array
from tarnhouse.llm.tokens.encoder import Encoder

# Tokens initially re-encoded on each side of a boundary; must exceed the span of a special token.
_INITIAL_WINDOW_SIZE = 32
# Tokens that must be unchanged at each end of a window; must exceed the pre-tokenizer's lookaround.
_AGREEMENT = 8

# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class ByteCodec(Encoder):
    """An ``Encoder`` for lossless byte-level tokenizers."""

    def is_supported(self) -> bool:
        """Check that the tokenizer is byte-level, has no normalizer and passes the base check."""
        lossless = (
            isinstance(self.tokenizer.decoder, ByteLevel)
            and not self.tokenizer.normalizer
        )
        return lossless and super().is_supported()

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        unknown_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._spellings.take(
            np.minimum(flat_ids.view(np.uint32), unknown_id)
        )
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        joined = pc.binary_join(to_list_array(token_bytes, lengths), b"")
        return pa.array(
            [raw.decode(errors="replace") for raw in joined.to_pylist()], pa.string()
        )

    def concatenate(self, leaves: Sequence[np.ndarray]) -> np.ndarray:
        """Recursively merge the token ids of consecutive leaves into those of the full text."""
        if len(leaves) == 1:
            return leaves[0]
        middle = len(leaves) // 2
        return self._join(
            self.concatenate(leaves[:middle]), self.concatenate(leaves[middle:])
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Re-encode a window around the boundary, doubling each side until its end is unchanged.

        A sequence is a canonical BPE encoding if and only if every adjacent token pair is. If both
        ends of the window are unchanged, no token outside it would change either.
        """
        lookbehind = lookahead = _INITIAL_WINDOW_SIZE
        while True:
            start = max(len(left) - lookbehind, 0)
            stop = min(lookahead, len(right))
            while self._continues_character[left[start]]:
                start -= 1
            while stop < len(right) and self._continues_character[right[stop]]:
                stop += 1
            old_ids = np.concatenate([left[start:], right[:stop]])
            text = self.decode(to_list_array(old_ids, np.array([len(old_ids)])))[
                0
            ].as_py()
            new_ids = np.array(self.encode_whole(text), np.int32)
            left_matches = start == 0 or np.array_equal(
                new_ids[:_AGREEMENT], old_ids[:_AGREEMENT]
            )
            right_matches = stop == len(right) or np.array_equal(
                new_ids[-_AGREEMENT:], old_ids[-_AGREEMENT:]
            )
            if left_matches and right_matches:
                return np.concatenate([left[:start], new_ids, right[stop:]])
            lookbehind *= 1 if left_matches else 2
            lookahead *= 1 if right_matches else 2

    @cached_property
    def _spellings(self) -> pa.BinaryArray:
        """Lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {0x100 + i: byte for i, byte in enumerate(non_printable)}
        special_tokens = self.tokenizer.get_added_tokens_decoder()
        id_to_bytes = {
            id_: (
                token.encode()
                if id_ in special_tokens
                else token.translate(char_to_byte).encode("latin-1")
            )
            for token, id_ in self.tokenizer.get_vocab().items()
        }
        return pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)]
        )

    @cached_property
    def _continues_character(self) -> list[bool]:
        return [
            b"\x80" <= token_bytes < b"\xc0"
            for token_bytes in self._spellings.to_pylist()
        ]
