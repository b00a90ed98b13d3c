"""Split batches of full texts into line and word arrays for feature extraction."""

from __future__ import annotations

from functools import cached_property
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillroll.llm.batches import sizes_to_offsets, segment_sums, to_binary, utf8_bytes

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts:
    """A batch of texts split into lines on ``\\n``, and then into words on ASCII whitespace.

    ``ids`` lists the words in order as indices into ``vocabulary``. ``line_bounds`` and ``text_bounds`` are the
    offsets of each line and text in ``ids``, and ``text_lines`` holds the offsets of each text in ``lines``.
    """

    def __init__(self, texts: pa.Array) -> None:
        lines = pc.split_pattern(texts, "\n")
        self.lines = lines.flatten()
        self.text_lines = sizes_to_offsets(pc.list_value_length(lines).to_numpy())
        tokens = pc.ascii_split_whitespace(self.lines)
        encoded = tokens.flatten().dictionary_encode()
        self.vocabulary = encoded.dictionary
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        self.ids = encoded.indices.to_numpy()[is_word].astype(np.int64)
        self.line_bounds = sizes_to_offsets(is_word)[
            sizes_to_offsets(pc.list_value_length(tokens).to_numpy())
        ]
        self.text_bounds = self.line_bounds[self.text_lines]
        self.text_of_word = np.repeat(np.arange(len(texts)), np.diff(self.text_bounds))

    def each(self, vocabulary_values: pa.Array | np.ndarray) -> np.ndarray:
        """Expand one value per vocabulary entry to one value per word occurrence."""
        return np.asarray(vocabulary_values).take(self.ids)

    def count_of(self, characters: str) -> np.ndarray:
        """Count the occurrences of the ASCII ``characters`` in each word."""
        data, offsets = utf8_bytes(self.vocabulary)
        return self.each(
            segment_sums(
                np.isin(np.arange(256), list(characters.encode())).take(data), offsets
            )
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each word in code points."""
        return self.each(pc.utf8_length(self.vocabulary))

    @cached_property
    def symbols(self) -> np.ndarray:
        return self.count_of(SYMBOLS)

    @cached_property
    def plain_vocabulary(self) -> pa.Array:
        """The lowercased vocabulary, with leading and trailing punctuation stripped."""
        return pc.utf8_lower(pc.ascii_trim(self.vocabulary, punctuation))

    @cached_property
    def repeated(self) -> np.ndarray:
        """Whether each word is part of an n-gram of ``REPEAT_WINDOW`` words that occurs more than once in its text."""
        text_ids = self.text_of_word
        last_offset = REPEAT_WINDOW - 1
        starts = np.flatnonzero(text_ids[last_offset:] == text_ids[:-last_offset])
        hashes = text_ids[last_offset:].astype(np.uint64) << np.uint64(32)
        for offset in range(REPEAT_WINDOW):
            hashes += self.ids[offset : offset + len(hashes)].view(np.uint64)
            hashes *= _HASH_MULTIPLIER

        # Hashes can collide, so they only select candidate n-grams for exact comparison.
        index_bits = len(text_ids).bit_length()
        packed = np.sort(
            hashes.view(np.int64)[starts] >> index_bits << index_bits | starts
        )
        hash_matches = np.flatnonzero(np.diff(packed >> index_bits) == 0)
        candidates = (
            packed[np.union1d(hash_matches, hash_matches + 1)] & (1 << index_bits) - 1
        )
        ngrams = np.column_stack(
            [
                text_ids[candidates],
                *(self.ids[candidates + offset] for offset in range(REPEAT_WINDOW)),
            ]
        )
        ngram_bytes = to_binary(
            ngrams.ravel(),
            np.arange(len(ngrams) + 1) * ngrams.shape[1] * ngrams.itemsize,
        )
        ngram_ids = ngram_bytes.dictionary_encode().indices.to_numpy()

        is_repeated = np.zeros(len(text_ids), bool)
        is_repeated[
            candidates[np.bincount(ngram_ids)[ngram_ids] > 1, None]
            + np.arange(REPEAT_WINDOW)
        ] = True
        return is_repeated

    def traits(self) -> dict[str, np.ndarray]:
        """Return per-word boolean features that distinguish low-quality text from prose."""
        repeats_previous = np.zeros(len(self.ids), bool)
        repeats_previous[1:] = (self.ids[1:] == self.ids[:-1]) & (
            self.text_of_word[1:] == self.text_of_word[:-1]
        )
        return {
            "symbols": self.symbols > 0,
            "capitals": self.each(pc.utf8_is_upper(self.vocabulary))
            & (self.lengths > 2),
            "titled": self.each(pc.utf8_is_title(self.vocabulary)),
            "not_alphabetic": ~self.each(
                pc.utf8_is_alpha(pc.utf8_slice_codeunits(self.plain_vocabulary, 0, 1))
            ),
            "stutters": repeats_previous,
            "repeated": self.repeated,
        }

    def hashed_vectors(self, dimensions: int, min_length: int = 1) -> np.ndarray:
        """Return one vector of word counts per text, using signed feature hashing.

        Only normalized words of at least ``min_length`` characters are counted. Each vector has unit length or is zero.
        """
        normalized_words = self.plain_vocabulary
        num_texts = len(self.text_bounds) - 1
        word_bytes = normalized_words.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(map(xxhash.xxh32_intdigest, word_bytes), np.int64)
        signs = np.where(
            pc.utf8_length(normalized_words).to_numpy() >= min_length,
            1.0 - 2 * (hashes >> 31),
            0,
        )
        flat_indices = self.text_of_word * dimensions + self.each(hashes % dimensions)
        vectors = np.bincount(
            flat_indices, self.each(signs), num_texts * dimensions
        ).reshape(num_texts, dimensions)
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
