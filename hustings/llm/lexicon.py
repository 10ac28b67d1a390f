"""Word-level encoding cache, so each distinct word is tokenized only once.

The byte-level BPE split pattern never joins a visible character to following whitespace, a letter to following
punctuation, or a single newline to anything. Text can therefore be split at these boundaries into words that include
their leading whitespace, without changing its token ids.
"""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hustings.llm.arrays import (
    binary_column,
    flatten_binary_column,
    flatten_list_column,
    list_column,
)
from hustings.llm.words import hash_strings, is_space

WordEncoder = Callable[[list[str]], list[list[int]] | pa.ListArray]

IDS = pa.list_(pa.int32())
# Limit the length of cached words to bound memory use. Longer words bypass the cache and are re-encoded.
MAX_WORD_BYTES = 48
_SLOTS_PER_WORD = 6

# Character classes by UTF-8 bytes. Omitting a letter or misclassifying a character as whitespace only skips a split.
_MULTIBYTE_SPACES = [
    char.encode() for char in map(chr, range(0x80, 0x3001)) if char.isspace()
]
_MULTIBYTE_LETTERS = [
    char.encode() for char in map(chr, range(0x80, 0x530)) if char.isalpha()
]
_BYTES = np.arange(1 << 8)
_PAIRS = np.arange(1 << 16)
_IS_PUNCTUATION = np.isin(_BYTES, list(string.punctuation.encode()))
_STARTS_VISIBLE = (_BYTES > 0x20) & ~np.isin(
    _BYTES, [space[0] for space in _MULTIBYTE_SPACES]
)
_ENDS_VISIBLE = ((_PAIRS & 0xFF) > 0x20) & ~np.isin(
    _PAIRS, [int.from_bytes(space[-2:]) for space in _MULTIBYTE_SPACES]
)
_ENDS_LETTER = np.isin(_PAIRS & 0xFF, list(string.ascii_letters.encode()))
_ENDS_LETTER[[int.from_bytes(letter) for letter in _MULTIBYTE_LETTERS]] = True


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` losslessly, returning a flat binary array of words and each text's offsets into it."""
    data, text_offsets = flatten_binary_column(texts)

    def find_boundaries(prev_char_table: np.ndarray, mask: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(mask[1:]) + 1
        return positions[
            prev_char_table.take(
                data.take(positions - 2).astype(np.intp) << 8 | data.take(positions - 1)
            )
        ]

    space_starts = find_boundaries(_ENDS_VISIBLE, is_space(data))
    line_starts = space_starts[data.take(space_starts) == ord("\n")] + 1
    is_split = np.zeros(len(data) + 1, bool)
    is_split[line_starts] = _STARTS_VISIBLE[data.take(line_starts, mode="clip")]
    is_split[space_starts] = is_split[text_offsets] = is_split[
        find_boundaries(_ENDS_LETTER, _IS_PUNCTUATION[data])
    ] = True
    word_offsets = np.flatnonzero(is_split)
    return binary_column(data, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )


def encode_words(words: pa.Array, encoder: WordEncoder) -> pa.ListArray:
    """Return the token ids of each word. Invalid UTF-8 is decoded as the replacement character."""
    return pa.array(
        encoder([word.decode(errors="replace") for word in words.to_pylist()]), IDS
    )


class Lexicon:
    """Cache of token ids for up to ``capacity`` words.

    Words are looked up by hash and verified by comparing bytes. On a rare slot collision, the new word is not cached.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._entries = np.zeros(_SLOTS_PER_WORD * capacity + 1, np.int32)
        # Free slots point to entry 0, an empty sentinel that never matches a real word.
        self._words = pa.array([b""])
        self._ids = pa.array([[]], IDS)

    def add(self, words: pa.Array, ids: pa.ListArray) -> None:
        """Cache the distinct ``words``, up to capacity. If two hash to the same slot, the first takes precedence."""
        slots, first_indices = np.unique(self._slots(words), return_index=True)
        is_cacheable = (self._entries[slots] == 0) & (
            pc.binary_length(words).to_numpy()[first_indices] <= MAX_WORD_BYTES
        )
        selected = np.flatnonzero(is_cacheable)[: self._capacity + 1 - len(self._words)]
        self._entries[slots[selected]] = len(self._words) + np.arange(len(selected))
        self._words = pa.concat_arrays(
            [self._words, words.take(first_indices[selected])]
        )
        self._ids = pa.concat_arrays(
            [self._ids, ids.take(first_indices[selected]).cast(IDS)]
        )

    def encode(
        self, texts: pa.Array, encoder: WordEncoder, learn: bool = False
    ) -> pa.ListArray:
        """Return the token ids of each text. Cache misses go through ``encoder`` and are cached if ``learn`` is set."""
        words, offsets = split_words(texts)
        dict_array = words.dictionary_encode()
        entries = self._entries[self._slots(dict_array.dictionary)]
        misses = pc.indices_nonzero(
            pc.not_equal(self._words.take(entries), dict_array.dictionary)
        ).to_numpy()
        new_words = dict_array.dictionary.take(misses)
        new_ids = encode_words(new_words, encoder)
        rows = np.arange(len(entries))
        rows[misses] = len(entries) + np.arange(len(misses))
        ids, id_offsets = flatten_list_column(
            pa.concat_arrays([self._ids.take(entries), new_ids]).take(
                rows[dict_array.indices]
            )
        )
        if learn:
            self.add(new_words, new_ids)
        return list_column(ids, id_offsets[offsets])

    def _slots(self, words: pa.Array) -> np.ndarray:
        data, offsets = flatten_binary_column(words)
        return (
            hash_strings(data, offsets[:-1], offsets[1:]) % len(self._entries)
        ).astype(np.intp)
