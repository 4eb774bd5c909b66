"""Encode texts as token IDs using a tokenizer file from the ``tokenizers`` library."""

from collections.abc import Iterable
from dataclasses import replace
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.normalizers import Sequence

from wardlens.llm.words import Words, split_words

TOKEN_ID_DTYPE = np.dtype("<u4")
_LATIN_CODE_POINTS = range(0x250)
_PROBE_TEXT = "It's  one\ttext,\n\nin ÉlanVital 42 lines... (a-b) etc./c! "


class TextEncoder:
    """Encodes texts as little-endian uint32 token IDs, without special tokens.

    The tokenizer file is loaded on construction, so executors do not need a copy. Set ``by_word`` only for
    tokenizers that discard whitespace, never merge across it, and split punctuation from letters. Each worker
    then caches token IDs per word, which is many times faster.
    """

    def __init__(self, path: str | Path, by_word: bool = False):
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        if by_word and WordCache(self._tokenizer, 1).encode(
            pa.array([_PROBE_TEXT])
        ) != [self._encode_whole(_PROBE_TEXT)]:
            raise ValueError(
                f"{path} looks across white space or punctuation, so it cannot encode by word."
            )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token IDs of each text. A null text yields empty bytes."""
        if self._by_word:
            return self._cache.encode(texts)
        return [self._encode_whole(text or "") for text in texts.to_pylist()]

    @cached_property
    def _cache(self) -> "WordCache":
        return WordCache(self._tokenizer)

    def _encode_whole(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        ).tobytes()


class WordCache:
    """An array-backed cache of token IDs for up to ``slots`` words, with vectorized batch lookups.

    Each word has two hashes: one selects its slot and the other is its cache key. Entries are never evicted,
    since frequent words tend to appear early.
    """

    def __init__(self, tokenizer: Tokenizer, slots: int = 1 << 21):
        self._tokenizer = tokenizer
        self._letters = _get_normalized_letters(tokenizer)
        self._slots = np.zeros(
            slots, [("key", np.uint64), ("start", np.int32), ("length", np.int32)]
        )
        self._ids = np.zeros(0, TOKEN_ID_DTYPE)
        self._used = 0

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Encode each text by concatenating the token IDs of its words."""
        words = _split_off_punctuation(split_words(texts))
        keys, slot_hashes = words.hashes(halves=2)
        slot_indices = (slot_hashes % np.uint64(len(self._slots))).view(np.int64)
        entries = self._slots.take(slot_indices)

        misses = np.flatnonzero(entries["key"] != keys)
        _, first_indices, inverse_indices = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        new_words = misses[first_indices]
        new_ids, lengths = self._tokenize(words.spell(new_words))
        required_size = self._used + len(new_ids)
        if required_size > len(self._ids):
            self._ids = np.pad(
                self._ids[: self._used], (0, len(new_ids) + required_size // 8)
            )
        self._ids[self._used : required_size] = new_ids
        is_free = entries["length"][new_words] == 0
        entries[new_words] = np.rec.fromarrays(
            [keys[new_words], self._used + np.cumsum(lengths) - lengths, lengths]
        )
        entries[misses] = entries[new_words][inverse_indices]
        if required_size <= 2 * len(self._slots):
            self._used, self._slots[slot_indices[new_words[is_free]]] = (
                required_size,
                entries[new_words[is_free]],
            )

        offsets = np.cumulative_sum(entries["length"], include_initial=True)
        token_ids = self._ids[
            np.repeat(entries["start"] - offsets[:-1], entries["length"])
            + np.arange(offsets[-1])
        ]
        return [
            token_ids[start:end].tobytes()
            for start, end in pairwise(offsets[words.first].tolist())
        ]

    def _tokenize(self, words: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of the words and the token count of each word.

        A word of only Latin letters is a single pre-token, so it can bypass the slow normalizer and pre-tokenizer.
        """
        model = self._tokenizer.model
        letters = set(map(chr, self._letters))
        token_ids, offsets = [], [0]
        for word in words:
            if letters.issuperset(word):
                token_ids += [
                    token.id for token in model.tokenize(word.translate(self._letters))
                ]
            else:
                token_ids += self._tokenizer.encode(word, add_special_tokens=False).ids
            offsets.append(len(token_ids))
        return np.array(token_ids, TOKEN_ID_DTYPE), np.diff(offsets)


def _get_normalized_letters(tokenizer: Tokenizer) -> dict[int, str]:
    """Map the code point of each Latin letter that never splits a word to its normalized form.

    The mapping is empty if there is no pre-tokenizer or an added token could match inside a word.
    """
    normalizer = tokenizer.normalizer or Sequence([])
    pre_tokenizer = tokenizer.pre_tokenizer
    if pre_tokenizer is None or any(
        token.content.isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return {}

    def pre_tokenize(text: str) -> list[str]:
        return [
            pre_token
            for pre_token, _ in pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(text)
            )
        ]

    letters = filter(str.isalpha, map(chr, _LATIN_CODE_POINTS))
    return {
        ord(ch): pre_tokenize(ch)[0]
        for ch in letters
        if len(pre_tokenize(ch) + pre_tokenize(f"a{ch}a")) == 2
    }


def _split_off_punctuation(words: Words) -> Words:
    """Split common punctuation from a preceding ASCII letter, so "end," and "end." reuse the entry for "end"."""
    data = words.data
    punct_offsets = np.flatnonzero(
        (data >= ord("!")) & (data <= ord("/")) & (data != ord("'"))
    )
    prev_chars = data[punct_offsets - 1] | 0x20
    split_offsets = punct_offsets[(prev_chars >= ord("a")) & (prev_chars <= ord("z"))]
    starts, ends = (
        np.sort(np.append(offsets, split_offsets), kind="stable")
        for offsets in (words.starts, words.ends)
    )
    return replace(
        words,
        first=np.searchsorted(starts, words.text_starts),
        starts=starts,
        ends=ends,
    )
