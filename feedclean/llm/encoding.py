"""Encode batches of texts as token ids using the ``tokenizers`` library."""

from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from feedclean.llm.arrays import (
    lengths_to_offsets,
    from_byte_buffer,
    distinct,
    to_byte_buffer,
)

# The cache of encoded pieces is cleared once it exceeds this many entries, about 130 MB.
_MAX_CACHED_PIECES = 750_000
_PIECES_PER_CALL = 256

# Lookup tables: whether a byte can end a UTF-8 whitespace character, or is ASCII alphanumeric.
_SPACES = filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
_IS_WHITESPACE_LAST_BYTE = np.isin(
    np.arange(256), [space.encode()[-1] for space in _SPACES]
)
_IS_ALPHANUMERIC = np.isin(np.arange(256), list((ascii_letters + digits).encode()))


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    """Check for a plain byte-level BPE, whose tokens never cross ``_find_split_points`` offsets."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and set(" \n.,").isdisjoint("".join(token.content for token in added_tokens))
    )


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Return offsets where whitespace follows non-whitespace, or punctuation follows a word."""
    whitespace_idx = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    punctuation_idx = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    return np.append(
        whitespace_idx[~_IS_WHITESPACE_LAST_BYTE[data[whitespace_idx - 1]]],
        punctuation_idx[_IS_ALPHANUMERIC[data[punctuation_idx - 1]]],
    )


class Encoder:
    """A caching encoder equivalent to tokenizing each full text without adding special tokens.

    If the tokenizer allows it, texts are split into words and each distinct piece is encoded once,
    which avoids most of the work. ``cache`` stores the token ids of those pieces and can be reused
    across encoders of the same tokenizer. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer: Tokenizer, cache: dict[str, bytes]):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer, self._known = tokenizer, cache
        self._in_pieces = _splits_at_words(tokenizer)
        # A byte-level vocabulary represents each byte as one character.
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._in_pieces:
            ids = list(map(self._ids_of, texts.to_pylist()))
            return np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))

        data, text_offsets = to_byte_buffer(texts)
        split_points = distinct(np.append(_find_split_points(data), text_offsets))
        pieces = from_byte_buffer(data, split_points).dictionary_encode()
        unique_pieces = pieces.dictionary.cast(pa.large_string()).to_numpy(
            zero_copy_only=False
        )
        packed, packed_offsets = to_byte_buffer(
            self._packed_ids(unique_pieces.tolist()).take(pieces.indices)
        )
        return (
            packed.view(np.uint32),
            packed_offsets[np.searchsorted(split_points, text_offsets)] // 4,
        )

    def _ids_of(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    def _packed_ids(self, pieces: list[str]) -> pa.Array:
        cache, words = self._known, []
        if len(cache) > _MAX_CACHED_PIECES:
            cache.clear()
        for piece in [piece for piece in pieces if piece not in cache]:
            if piece[0] in " \n" and not piece[-1].isspace():
                words.append(piece)
            else:
                cache[piece] = self._ids_of(piece).tobytes()
        # Words with leading whitespace keep their split points when joined, so encode in batches.
        for start in range(0, len(words), _PIECES_PER_CALL):
            batch = words[start : start + _PIECES_PER_CALL]
            ids = self._ids_of("".join(batch))
            split_points = lengths_to_offsets([len(word.encode()) for word in batch])
            packed = from_byte_buffer(
                ids,
                4
                * np.searchsorted(
                    lengths_to_offsets(self._token_bytes[ids]), split_points
                ),
            )
            cache.update(zip(batch, packed.to_numpy(zero_copy_only=False), strict=True))
        return pa.array(list(map(cache.get, pieces)), pa.large_binary())
