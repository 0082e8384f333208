"""Tokenization with a ``tokenizers`` file, encoding each distinct word only once when the tokenizer allows it."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from playmill.errors import MissingSettingError
from playmill.llm.arrays import to_byte_buffer
from playmill.sources import files

WORD_TOKENIZER = "word_bpe_49k.json"

# Larger chunks have a lower proportion of distinct words to tokenize.
TOKENIZING_BYTES = 4 * 1024 * 1024

_CACHED_WORDS, _CACHED_LETTERS = 600_000, 13
_LATIN_LETTERS = [chr(code) for code in range(0x250) if chr(code).isalpha()]
_TRAILING_PUNCTUATION = ".,;:!?*#$%&"

# Per-word encoding is enabled only if it produces the same ids as whole-text encoding on this sample.
_PROBE_TEXT = "The  Straße, café.\nNext\tline!! it's 12 (x)\r\n\v\f end?" + "".join(
    f" ab{mark}" for mark in _TRAILING_PUNCTUATION
)


def tokenizer_path(name: str = WORD_TOKENIZER) -> str:
    """Return the URI of a file in the local directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise MissingSettingError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return "file://" + os.path.abspath(os.path.join(os.environ["TOKENIZER_DIR"], name))


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Read a tokenizer definition and broadcast it to the executors."""
    return spark.sparkContext.broadcast(files.read_text(spark, path))


def _encode_with_dedup(
    words: pa.Array, encode: Callable[[np.ndarray], list[bytes]]
) -> pa.Array:
    distinct = words.dictionary_encode()
    return pa.array(
        encode(distinct.dictionary.to_numpy(zero_copy_only=False)), pa.binary()
    ).take(distinct.indices)


class Encoder:
    """Produce the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    If the tokenizer discards whitespace, text can be encoded word by word, and normalizing rare words then dominates
    the runtime. Words of only Latin letters therefore take a fast path: they are split from trailing punctuation,
    normalized with a lookup table built from the tokenizer's normalizer, passed directly to the model, and cached.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        )
        self._cache: dict[str, bytes] = {}
        self._spellings = self._letter_spellings()
        probe = pa.array([_PROBE_TEXT])
        self._by_word = ascii_letters.translate(
            self._spellings
        ) == ascii_letters.lower() and np.array_equal(
            self._encode_words(probe)[0], self._encode_whole(probe)[0]
        )

    def _letter_spellings(self) -> dict[int, str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if pre_tokenizer is None or any(
            set(token) <= {*_LATIN_LETTERS, *_TRAILING_PUNCTUATION}
            for token in added_tokens
        ):
            return {}
        translation_table = {}
        for letter in _LATIN_LETTERS:
            pieces = pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(f"a{letter}a") if normalizer else f"a{letter}a"
            )
            if len(pieces) == 1 and pieces[0][0][0] == pieces[0][0][-1] == "a":
                translation_table[ord(letter)] = pieces[0][0][1:-1]
        return translation_table

    def _stem_ids(self, stems: np.ndarray) -> list[bytes]:
        tokenize = self._tokenizer.model.tokenize
        typecode = self.id_type.char
        encoded = list(map(self._cache.get, stems))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, stem in zip(cache_misses, stems[cache_misses], strict=True):
            tokens = tokenize(
                stem if stem.isascii() else stem.translate(self._spellings)
            )
            encoded[i] = array(typecode, [token.id for token in tokens]).tobytes()
        if len(self._cache) < _CACHED_WORDS:
            self._cache.update(
                (stems[i], encoded[i])
                for i in cache_misses
                if len(stems[i]) <= _CACHED_LETTERS
            )
        return encoded

    def _any_ids(self, words: np.ndarray) -> list[bytes]:
        encode = self._tokenizer.encode
        return [
            array(
                self.id_type.char, encode(word, add_special_tokens=False).ids
            ).tobytes()
            for word in words
        ]

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        letters = "".join(map(chr, self._spellings))
        occurrences = word_lists.flatten().dictionary_encode()
        words = occurrences.dictionary
        is_latin_word = pc.match_substring_regex(
            words, f"^[{letters}]+[{_TRAILING_PUNCTUATION}]*$"
        )
        stem_ids = _encode_with_dedup(
            pc.if_else(
                is_latin_word,
                pc.ascii_lower(pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)),
                "",
            ),
            self._stem_ids,
        )
        remainder_ids = _encode_with_dedup(
            pc.if_else(is_latin_word, pc.utf8_ltrim(words, letters), words),
            self._any_ids,
        )
        buffer, offsets = to_byte_buffer(
            pc.binary_join_element_wise(stem_ids, remainder_ids, b"").take(
                occurrences.indices
            )
        )
        return (
            buffer.view(self.id_type),
            np.diff(offsets[word_lists.offsets.to_numpy()]) // self.id_type.itemsize,
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode
        token_ids = [
            np.array(encode(text, add_special_tokens=False).ids, self.id_type)
            for text in texts.to_pylist()
        ]
        return np.concatenate(token_ids), np.array([len(ids) for ids in token_ids])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and lengths for one or more non-null texts, appending ``end_id`` to each."""
        token_ids, lengths = (
            self._encode_words(texts) if self._by_word else self._encode_whole(texts)
        )
        return np.insert(token_ids, np.cumsum(lengths), end_id), lengths + 1


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the per-process encoder, so that tasks on the same worker share its cache."""
    return Encoder(definition)
