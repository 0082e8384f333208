"""Vectorized word tokenization for batches of texts, without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from playmill.llm.arrays import SpanHasher, to_byte_buffer, mix64

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Hashing uses 32 bytes of memory per input byte, so very long texts are hashed in batches.
_WORD_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of concatenated texts.

    ``content`` holds the text bytes with A-Z lowercased and every separator replaced by a space. ``starts`` and
    ``ends`` are the byte offsets of the words, and ``offsets`` those of the texts. Text ``i`` contains the words
    from index ``bounds[i]`` up to, but not including, ``bounds[i + 1]``.
    """

    content: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        content = np.frombuffer(self.content, np.uint8)
        hashes = np.empty(len(self.starts), np.uint64)
        for batch_start in range(0, len(hashes), _WORD_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WORD_BATCH_SIZE)
            offset = self.starts[batch_start]
            starts = self.starts[batch] - offset
            ends = self.ends[batch] - offset
            hashes[batch] = SpanHasher(content[offset : offset + ends[-1]]).spans(
                starts, ends
            )
        return mix64(hashes)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Map each word index to the index of the text that contains it."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split non-null UTF-8 texts on the given ASCII separators, which must include the space character."""
    raw_bytes, offsets = to_byte_buffer(texts)
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    content = raw_bytes.tobytes().translate(translation_table)
    is_word_byte = np.frombuffer(content, np.uint8) != ord(" ")
    continues_word = np.zeros(len(content) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return Words(content, starts, ends, offsets, np.searchsorted(starts, offsets))
