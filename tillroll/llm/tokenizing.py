"""Tokenize full texts with a ``tokenizers`` vocabulary file, encoding each distinct word once.

A byte-level tokenizer never merges across word boundaries, so a text's token ids are the concatenated ids of its
words. Caching ids per word is several times faster than encoding the text directly, and gives the same result.
"""

from __future__ import annotations

import os
import re
from array import array
from codecs import charmap_decode
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from tillroll.llm.batches import to_binary, utf8_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
END_ID = 0

# Together these limit each worker's word cache to about 120 MB.
MAX_CACHED_WORDS = 690_000
MAX_CACHED_WORD_LENGTH = 40


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_DELIMITERS = _build_byte_mask(b" \n.,;:!?")
_WHITESPACE = _build_byte_mask(b" \n")
_LETTERS = _build_byte_mask(ascii_letters.encode())
_VISIBLE_ASCII = _build_byte_mask(bytes(range(0x21, 0x7F)))
# Lead bytes of the two-byte UTF-8 characters from U+00C0 onwards, none of which is whitespace.
_VISIBLE_UTF8_LEAD_BYTES = _build_byte_mask(bytes(range(0xC3, 0xE0)))

# ASCII and Latin-1 letters with an optional leading space. The pre-tokenizer would not split such a word.
_PLAIN_WORD_PATTERN = re.compile(
    rb" ?[A-Za-z]*(?:\xc3[\x80-\x96\x98-\xb6\xb8-\xbf][A-Za-z]*)*"
)
# A byte-level vocabulary maps printable bytes to Latin-1, and the rest to consecutive code points from U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def resolve_vocabulary_path(path: str | None = None) -> str:
    """Return ``path``, or the default vocabulary in ``TOKENIZER_DIR``. The file must exist on every worker."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class Encoder:
    """Encodes batches of texts without special tokens, truncation or padding."""

    def __init__(self, path: str) -> None:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._by_words = _can_split_at_word_boundaries(self._tokenizer)
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of non-null ``texts`` and their offsets, appending ``end_id`` to each if given."""
        data, text_offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_words:
            is_boundary[_find_word_boundaries(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary(data, boundaries).dictionary_encode()

        packed, word_offsets = utf8_bytes(
            self._packed_ids(words.dictionary).take(words.indices)
        )
        token_ids = packed.view(np.uint32)
        offsets = word_offsets[np.searchsorted(boundaries, text_offsets)] // 4
        if end_id is None:
            return token_ids, offsets
        return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def _packed_ids(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's token ids as 32-bit integers packed into bytes."""
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        # Evict the newest entries first, since the words seen earliest tend to be the most frequent.
        for _ in range(
            min(
                len(self._known),
                len(self._known) + len(cache_misses) - MAX_CACHED_WORDS,
            )
        ):
            self._known.popitem()
        for i in cache_misses:
            packed[i] = array("I", self._ids(words[i])).tobytes()
            if len(words[i]) <= MAX_CACHED_WORD_LENGTH:
                self._known[words[i]] = packed[i]
        return pa.array(packed, pa.large_binary())

    def _ids(self, word: bytes) -> list[int]:
        if self._by_words and _PLAIN_WORD_PATTERN.fullmatch(word):
            return [
                token.id
                for token in self._model.tokenize(
                    charmap_decode(word, "strict", _BYTE_TO_UNICODE)[0]
                )
            ]
        return self._tokenizer.encode_batch_fast(
            [word.decode(errors="replace")], add_special_tokens=False
        )[0].ids


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """Return this worker's encoder for the vocabulary at ``path``. Its word cache is reused across tasks."""
    return Encoder(path)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets where whitespace follows a visible character, or punctuation follows a letter."""
    offsets = np.flatnonzero(_DELIMITERS.take(data[2:])) + 2
    previous_bytes = data[offsets - 1]
    follows_visible = _VISIBLE_ASCII.take(
        previous_bytes
    ) | _VISIBLE_UTF8_LEAD_BYTES.take(data[offsets - 2])
    return offsets[
        np.where(
            _WHITESPACE.take(data[offsets]),
            follows_visible,
            _LETTERS.take(previous_bytes),
        )
    ]


def _can_split_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether splitting a text at word boundaries is guaranteed to leave its token ids unchanged."""
    pre_tokenizer = tokenizer.pre_tokenizer
    if tokenizer.normalizer is not None or not isinstance(
        pre_tokenizer, pre_tokenizers.ByteLevel
    ):
        return False
    for token in tokenizer.get_added_tokens_decoder().values():
        content = token.content.encode()
        is_context_sensitive = token.lstrip or token.rstrip or token.single_word
        if (
            is_context_sensitive
            or _DELIMITERS[list(content)].any()
            or _PLAIN_WORD_PATTERN.fullmatch(content)
        ):
            return False
    return pre_tokenizer.use_regex and not pre_tokenizer.add_prefix_space
