"""Extract classifier terms from a batch of texts: lowercased words and their prefixes.

Prefixes act as approximate stems, letting inflected forms of a word share learned weights.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedclean.llm.arrays import (
    BYTE_MASKS,
    from_byte_buffer,
    distinct,
    sliding_uint64,
    to_byte_buffer,
    hash_words,
    lookup_indices,
    find_word_bounds,
)

_PREFIX_LENGTHS = np.arange(4, 9)

# UTF-8 lead bytes of punctuation, symbols and emoji, mapped to their sequence lengths.
_SYMBOL_LENGTH_BY_LEAD_BYTE = {0xC2: 2, 0xE2: 3, 0xF0: 4}


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    lowercased = data | 0x20
    in_word = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    in_word |= (data >= 0x80) | ((data >= ord("0")) & (data <= ord("9")))
    for lead_byte, length in _SYMBOL_LENGTH_BY_LEAD_BYTE.items():
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    return in_word


class Terms:
    """Terms encoded as 64-bit integers, computed once per distinct word in the batch."""

    def __init__(self, texts: pa.Array):
        data, offsets = to_byte_buffer(texts)
        starts, ends = find_word_bounds(_word_byte_mask(data), offsets)
        self._word_counts = np.diff(np.searchsorted(starts, offsets))

        bounds = np.append(np.stack([starts, ends], axis=1), len(data))
        raw_words = (
            from_byte_buffer(data, bounds)
            .take(2 * np.arange(len(starts)))
            .dictionary_encode()
        )
        words = pc.utf8_lower(
            raw_words.dictionary.cast(pa.large_string())
        ).dictionary_encode()
        self._words = words.indices.take(raw_words.indices).to_numpy()

        # One row per distinct word, with 0 where the word is shorter than the prefix length.
        word_bytes, word_offsets = to_byte_buffer(words.dictionary)
        prefixes = (
            sliding_uint64(word_bytes)[word_offsets[:-1], None]
            & BYTE_MASKS[_PREFIX_LENGTHS]
        )
        prefixes[np.diff(word_offsets)[:, None] < _PREFIX_LENGTHS] = 0
        self._terms = np.column_stack(
            [hash_words(word_bytes, word_offsets[:-1], word_offsets[1:]), prefixes]
        )

    def vocabulary(self) -> np.ndarray:
        """Return the distinct terms in the batch."""
        return distinct(self._terms[self._terms != 0])

    def counts(
        self, vocabulary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse COO arrays: text index, ``vocabulary`` index and distinct word count."""
        term_indices = lookup_indices(vocabulary, self._terms.ravel()).reshape(
            self._terms.shape
        )
        word_positions = np.flatnonzero((term_indices >= 0).any(axis=1)[self._words])
        text_indices = np.searchsorted(
            np.cumsum(self._word_counts), word_positions, "right"
        )
        text_word_pairs = distinct(text_indices << 32 | self._words[word_positions])
        term_indices = term_indices[text_word_pairs.astype(np.uint32)]
        coords = (text_word_pairs[:, None] >> 32 << 32 | term_indices)[
            term_indices >= 0
        ]
        coords, counts = np.unique(coords, return_counts=True)
        return coords >> 32, coords.astype(np.int32), counts
