"""A tokenizer for Arrow arrays that caches the token ids of previously seen words."""

import os
from collections.abc import Sequence
from functools import cached_property
from itertools import batched
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

IDS = pa.list_(pa.int32())

# Larger batches have a higher share of duplicate words, which are encoded only once.
ENCODED_BYTES_AT_ONCE = 4 * 1024 * 1024
_MEMORY_BYTES = 48 * 1024 * 1024
_PARTS_PER_CALL = 256

# The UTF-8 lead bytes of all non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)
_TRIAL_TEXT = "It's  one of the 12 345 trials,\n\n in New York ( naïve? ) etc. "


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Produces the same ids as the ``tokenizers`` library, adding no padding or special tokens.

    Texts are split at boundaries that no token can span: before a space that starts a word, and
    between a letter and a comma or full stop. Each part is looked up in a size-bounded cache, and
    only cache misses are passed to the library.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], IDS)

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a tokenizer from a JSON file, which only needs to exist on the driver."""
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        if not cls(tokenizer_json).is_supported():
            raise ValueError(
                f"{path} is not a tokenizer that {cls.__name__} can reproduce"
            )
        return cls(tokenizer_json)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, single-threaded since Spark already runs one task per core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def is_supported(self) -> bool:
        """Check that a sample text encodes to the same ids with and without splitting."""
        split_ids = self.encode(pa.array([_TRIAL_TEXT]))
        return split_ids.to_pylist() == [self.encode_whole(_TRIAL_TEXT)]

    def encode_whole(self, text: str) -> list[int]:
        """Encode one text with the underlying tokenizer, without splitting or caching."""
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each text."""
        _, offset_buffer, data_buffer = texts.buffers()
        text_offsets = np.frombuffer(offset_buffer, np.int32)[texts.offset :][
            : len(texts) + 1
        ]
        content = np.frombuffer(data_buffer, np.uint8)[
            text_offsets[0] : text_offsets[-1]
        ]
        is_boundary = np.zeros(len(content) + 1, bool)
        space_idx = np.flatnonzero(content[:-1] == ord(" "))
        is_boundary[space_idx] = self._begins_word[content[space_idx + 1]]
        punct_idx = np.flatnonzero((content == ord(",")) | (content == ord(".")))
        is_boundary[punct_idx] = (content[punct_idx - 1] >= ord("a")) & (
            content[punct_idx - 1] <= ord("z")
        )
        is_boundary[text_offsets - text_offsets[0]] = True
        part_offsets = np.flatnonzero(is_boundary).astype(np.int32) + text_offsets[0]

        parts = pa.StringArray.from_buffers(
            len(part_offsets) - 1, pa.py_buffer(part_offsets), data_buffer
        )
        dict_encoded = parts.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(part_offsets, text_offsets)), ids.values
        )

    @cached_property
    def _begins_word(self) -> np.ndarray:
        """Mask of the byte values that cannot start whitespace or a special token."""
        special_tokens = self.tokenizer.get_added_tokens_decoder().values()
        mask = np.arange(256) > ord(" ")
        mask[
            [
                *_WIDE_SPACE_LEADS,
                *(token.content.encode()[0] for token in special_tokens),
            ]
        ] = False
        return mask

    def _recall(self, parts: pa.StringArray) -> pa.ListArray:
        """Look up the token ids of distinct ``parts``, encoding and caching any misses."""
        # Frequent words tend to be cached early, so evict the newer half of the cache.
        while self._known.nbytes + self._known_ids.nbytes > _MEMORY_BYTES:
            n_retained = len(self._known) // 2
            self._known, self._known_ids = (
                self._known[:n_retained],
                self._known_ids[:n_retained],
            )
        part_idx = pc.index_in(self._known, parts).fill_null(-1).to_numpy()
        cache_idx = np.full(len(parts), -1)
        cache_idx[part_idx[part_idx >= 0]] = np.flatnonzero(part_idx >= 0)

        misses = parts.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(misses))
        new_ids = map(self._ask_library, batched(misses.to_pylist(), _PARTS_PER_CALL))
        self._known, self._known_ids = (
            pa.concat_arrays([self._known, misses]),
            pa.concat_arrays([self._known_ids, *new_ids]),
        )
        return self._known_ids.take(cache_idx)

    def _ask_library(self, parts: Sequence[str]) -> pa.ListArray:
        encodings = self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], IDS)
