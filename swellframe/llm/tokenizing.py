"""Text tokenization with a word-level cache, calling the ``tokenizers`` library only on cache misses."""

from __future__ import annotations

import json
import re
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer, pre_tokenizers

from swellframe.llm.arrays import (
    to_byte_buffer,
    dictionary_encode_slices,
    lengths_to_offsets,
    concat_ranges,
)
from swellframe.session import register_pickle_by_value

register_pickle_by_value(__name__)

ID_TYPE = np.dtype("<u4")

# Non-ASCII code points that a regex engine may treat as whitespace.
_MULTIBYTE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(space).encode()[-2:]) for space in _MULTIBYTE_SPACES
]

_SPACE = ord(" ")
_SEPARATORS, _PUNCTUATION = b" \n", b".,;:!?"
_WORDS_PER_CALL = 64

# Matches a word that the pre-tokenizer regex would not split.
_PLAIN_WORD = "^ [A-Za-zÀ-ÖØ-öø-ɏ]+$"

# Matches a token that could span two plain words. In the vocabulary, Ġ is a space and Â a byte no plain word contains.
_CROSS_WORD_PATTERN = re.compile("[^Â]*[^ÂĠ]Ġ[^Â]*")

# A cache key is three uint64 values: the word's zero-padded bytes, with its length in the last byte.
_KEY_BYTES = 24
_KEY_MASKS = np.tril(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8), -1).view(
    "<u8"
)
_KEY_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class Encoder:
    """Produces the same ids as running the JSON ``definition``'s tokenizer on full texts, adding no special tokens.

    Standard byte-level BPE never merges across the start of whitespace or between a letter and punctuation. For these
    tokenizers, texts are split into words at those boundaries and the token ids of up to 2 ** ``memory_bits`` words
    are cached. Other tokenizers bypass the cache and encode full texts.
    """

    def __init__(self, definition: str, memory_bits: int = 21):
        self._tokenizer = Tokenizer.from_str(definition)
        config = json.loads(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._memory = _WordCache(memory_bits) if _never_merges_words(config) else None
        added_token_bytes = set(
            "".join(token["content"] for token in config["added_tokens"]).encode()
        )
        self._may_start_word = np.isin(
            np.arange(256), list({*_SEPARATORS, *_PUNCTUATION} - added_token_bytes)
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        # The pre-tokenizer regex takes half of the encoding time, so skip it if no token can span plain words.
        self._for_plain_words = Tokenizer(self._tokenizer.model)
        needs_regex = any(
            _CROSS_WORD_PATTERN.fullmatch(token)
            for token in vocabulary
            if "Ġ" in token[1:]
        )
        self._for_plain_words.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=needs_regex
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-text offsets into them (see `lengths_to_offsets`)."""
        if self._memory is None:
            encoded = [_ids(self._tokenizer, text) for text in texts.to_pylist()]
            return np.fromiter(
                chain.from_iterable(encoded), ID_TYPE
            ), lengths_to_offsets(np.array(list(map(len, encoded))))
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.append(self._may_start_word[data], True)
        candidates = np.flatnonzero(is_boundary[:-1])
        is_boundary[candidates] = _follows_word(data, candidates)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)

        keys = _keys(data, starts, lengths)
        id_starts, n_ids = self._memory.recall(keys)
        misses = np.flatnonzero((n_ids == 0) | (lengths >= _KEY_BYTES))
        if len(misses):
            words, word_indices = dictionary_encode_slices(
                data[concat_ranges(starts[misses], lengths[misses])],
                lengths_to_offsets(lengths[misses]),
            )
            ids, word_id_starts, word_id_counts = self._encode_words(words)
            n_ids[misses] = word_id_counts[word_indices]
            id_starts[misses] = self._memory.remember(
                keys[misses], ids, word_id_starts[word_indices], n_ids[misses]
            )
        return (
            self._memory.ids[concat_ranges(id_starts, n_ids)],
            lengths_to_offsets(n_ids)[np.searchsorted(boundaries, offsets)],
        )

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token ids, plus each word's start offset and token count.

        Words are batched into one tokenizer call where concatenation is safe. The resulting ids are mapped back to
        words using the byte length of each token.
        """
        is_plain = np.asarray(
            pc.match_substring_regex(words.cast(pa.large_string()), _PLAIN_WORD)
        )
        order = np.argsort(is_plain, kind="stable")
        data, offsets = to_byte_buffer(words.take(order))
        boundaries = offsets[1:-1]
        joined = data.tobytes()
        plain_start = offsets[np.count_nonzero(~is_plain)]
        can_join = (
            self._may_start_word[data[boundaries]]
            & _follows_word(data, boundaries)
            & (boundaries != plain_start)
        )
        can_join[_WORDS_PER_CALL::_WORDS_PER_CALL] = False
        encoded = (
            _ids(
                self._tokenizer if start < plain_start else self._for_plain_words,
                joined[start:end].decode(),
            )
            for start, end in pairwise(
                [0, *boundaries[~can_join].tolist(), len(joined)]
            )
        )
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        inverse_order = np.argsort(order)
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return ids, id_offsets[inverse_order], np.diff(id_offsets)[inverse_order]


class _WordCache:
    """A direct-mapped cache from words to ranges in ``ids``. A slot collision evicts the existing entry."""

    def __init__(self, bits: int):
        self._bits, self._n_ids = bits, 0
        self._slots = np.zeros((2**bits, len(_KEY_HASH_MULTIPLIERS) + 1), np.uint64)
        self.ids = np.empty(0, ID_TYPE)

    def recall(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up each word's start offset in ``ids`` and its token count. The count is 0 on a cache miss."""
        if self._n_ids > 4 * len(self._slots):
            self._slots[:], self._n_ids = 0, 0
        *cached_keys, packed_ranges = self._slots.take(self._slot_of(keys), axis=0).T
        is_hit = np.logical_and.reduce(
            [part == cached_part for part, cached_part in zip(keys.T, cached_keys)]
        )
        packed_ranges = packed_ranges.astype(np.int64) * is_hit
        return packed_ranges >> 32, packed_ranges & 0xFFFFFFFF

    def remember(
        self,
        keys: np.ndarray,
        ids: np.ndarray,
        id_starts: np.ndarray,
        n_ids: np.ndarray,
    ) -> np.ndarray:
        """Cache words given their ranges in ``ids``, and return their start offsets in ``self.ids``."""
        start, self._n_ids = self._n_ids, self._n_ids + len(ids)
        if self._n_ids > len(self.ids):
            self.ids = np.concatenate(
                [self.ids[:start], np.empty(self._n_ids, ID_TYPE)]
            )
        self.ids[start : self._n_ids] = ids
        slots, key_indices = np.unique(self._slot_of(keys), return_index=True)
        self._slots[slots] = np.column_stack(
            [keys, ((start + id_starts) << 32 | n_ids).astype(np.uint64)]
        )[key_indices]
        return start + id_starts

    def _slot_of(self, keys: np.ndarray) -> np.ndarray:
        hashes = sum(
            part * multiplier for part, multiplier in zip(keys.T, _KEY_HASH_MULTIPLIERS)
        )
        return (
            (hashes ^ hashes >> 32) * _KEY_HASH_MULTIPLIERS[0] >> (64 - self._bits)
        ).view(np.int64)


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _keys(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build a cache key for each word. Words too long to fit get a sentinel length that no shorter word has."""
    lengths = np.minimum(lengths, _KEY_BYTES)
    keys = sliding_window_view(
        np.append(data, np.zeros(_KEY_BYTES, np.uint8)), _KEY_BYTES
    )[starts]
    keys.view("<u8")[:] &= _KEY_MASKS.take(lengths, axis=0)
    keys[:, -1] = lengths
    return keys.view("<u8")


def _never_merges_words(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    required_options = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    added_tokens_are_plain = all(
        all("!" <= character <= "~" for character in token["content"])
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in definition["added_tokens"]
    )
    return (
        definition.get("normalizer") is None
        and required_options.items() <= pre_tokenizer.items()
        and added_tokens_are_plain
        and "merges" in model
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
    )


def _follows_word(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Flag guaranteed word boundaries. A separator must follow non-whitespace; any other byte must follow a letter."""
    prev_bytes = data[positions - 1]
    is_end = np.where(
        data[positions] <= _SPACE,
        prev_bytes > _SPACE,
        (prev_bytes | 0x20) - np.uint8(ord("a")) < 26,
    )
    multibyte = np.flatnonzero(is_end & (prev_bytes > 127))
    is_end[multibyte] = ~np.isin(
        data[positions[multibyte] - 2].astype(np.int32) << 8 | prev_bytes[multibyte],
        _MULTIBYTE_SPACE_SUFFIXES,
    )
    return is_end
