"""Batch-encode texts to token ids with a ``tokenizers`` vocabulary."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sirenlake.llm.arrays import to_binary_array, to_bytes_and_offsets, sizes_to_offsets

MAX_REMEMBERED_WORDS = 500_000

_MAX_WORDS_PER_RUN = 256
_TEXT_BATCH_SIZE = 256
_SPACE_BYTE = 0x20


def id_type(tokenizer: Tokenizer) -> np.dtype:
    """Return the little-endian dtype for storing token ids: uint16 if the vocabulary fits, otherwise uint32."""
    return np.dtype("<u2" if tokenizer.get_vocab_size() <= 2**16 else "<u4")


class TextEncoder:
    """Encode texts to the same ids as the tokenizer, without special tokens, padding or truncation.

    Byte-level tokenizers never merge across the space before a word, so with those each distinct word is
    encoded once and cached. This is several times faster than encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = id_type(self._tokenizer)
        self._by_word = _encodes_words_independently(self._tokenizer)
        self._words = self._ids = pa.array([], pa.binary())
        self._token_bytes = _token_bytes(self._tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets. Nulls are treated as empty."""
        data, offsets = to_bytes_and_offsets(texts.fill_null(""))
        if not self._by_word:
            ids, byte_offsets = to_bytes_and_offsets(
                self._encode_each(to_binary_array(data, offsets))
            )
            return ids.view(self.id_type), byte_offsets // self.id_type.itemsize

        # The pre-tokenizer always starts a new pre-token at a space followed by a non-whitespace character, and
        # at a period or comma that follows a letter.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == _SPACE_BYTE) & _starts_with_non_whitespace(
            data[1:]
        )
        is_letter = (data[:-1] | 0x20) - np.uint8(ord("a")) < 26
        is_boundary[1:-1] |= is_letter & (
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(to_binary_array(data, boundaries))
        ids, byte_offsets = to_bytes_and_offsets(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view(self.id_type),
            byte_offsets[np.searchsorted(boundaries, offsets)] // self.id_type.itemsize,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words. The earliest words seen are cached, as they include the common ones."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        ids = pa.concat_arrays([self._ids, self._encode_words(uncached_words)])
        if len(self._words) < MAX_REMEMBERED_WORDS:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word. For speed, words that always start a new pre-token are concatenated and encoded in bulk."""
        data, offsets = to_bytes_and_offsets(words)
        starts = offsets[:-1]
        can_concat = (data[starts] == _SPACE_BYTE) & _starts_with_non_whitespace(
            data[np.minimum(starts + 1, offsets[1:] - 1)]
        )
        data, offsets = to_bytes_and_offsets(words.filter(can_concat))
        concatenated = to_binary_array(
            data, np.append(offsets[::_MAX_WORDS_PER_RUN], offsets[-1])
        )
        ids = to_bytes_and_offsets(self._encode_each(concatenated))[0].view(
            self.id_type
        )
        bulk_encoded = to_binary_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )
        indices = (
            np.where(
                can_concat,
                np.cumsum(can_concat),
                len(bulk_encoded) + np.cumsum(~can_concat),
            )
            - 1
        )
        return pa.concat_arrays(
            [bulk_encoded, self._encode_each(words.filter(~can_concat))]
        ).take(indices)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encoded = [pa.array([], pa.binary())]
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            strings = (
                texts[start : start + _TEXT_BATCH_SIZE]
                .view(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            flat_ids = np.fromiter(chain.from_iterable(ids), self.id_type)
            encoded.append(
                to_binary_array(flat_ids, sizes_to_offsets(list(map(len, ids))))
            )
        return pa.concat_arrays(encoded)


def _starts_with_non_whitespace(first_bytes: np.ndarray) -> np.ndarray:
    """Flag UTF-8 lead bytes that cannot start whitespace. Non-ASCII whitespace always starts with C2 or E1 to E3."""
    return (
        (first_bytes > _SPACE_BYTE)
        & (first_bytes != 0xC2)
        & ((first_bytes < 0xE1) | (first_bytes > 0xE3))
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's length in bytes, by id. A byte-level vocabulary represents each byte as one character."""
    sizes = np.array(
        [
            len(tokenizer.id_to_token(token_id) or "")
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(token.content.encode())
    return sizes


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(
            delimiter in token.content for token in added_tokens for delimiter in " .,"
        )
    )
