"""Wrapper for a pretrained ``tokenizers`` tokenizer that encodes distinct words instead of whole texts."""

from __future__ import annotations

import os
import string
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from modelframe.llm.ragged import lengths_to_offsets, from_binary, to_binary

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORDS_PER_CALL = 256
_MAX_CACHE_BYTES = 64 << 20
_WHITESPACE_BYTES = b" \t\n\r"
_PUNCTUATION_BYTES = b".,;:!?"
# UTF-8 lead bytes of all non-ASCII whitespace characters, which are two or three bytes long.
_TWO_BYTE_SPACE_LEADS = b"\xc2"
_THREE_BYTE_SPACE_LEADS = b"\xe1\xe2\xe3"
_PROBE_TEXT = "It's  a test, isn't it?\n\nÜber 12,5 m².  Σ́\t'll  end. "


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer definition. It is serialized with the tasks, so only the driver needs access to the file."""

    definition: str = field(repr=False)

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> Tokenizer:
        """Load a JSON file from an absolute path or from ``folder`` (default: the ``TOKENIZER_DIR`` env variable).

        Tokens must not cross the boundaries produced by ``split_words``, which holds for common byte-level and
        end-of-word vocabularies. Raises ``ValueError`` if the tokenizer violates this on a sample text.
        """
        path = (
            Path(name)
            if Path(name).is_absolute()
            else Path(folder or os.environ["TOKENIZER_DIR"], name)
        )
        tokenizer = cls(path.read_text(encoding="utf-8"))
        wordwise_ids, _ = tokenizer.encode_texts(pa.array([_PROBE_TEXT]))
        if (
            wordwise_ids.tolist()
            != tokenizer.model.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(f"{name} does not encode a text word by word.")
        return tokenizer

    @property
    def model(self) -> tokenizers.Tokenizer:
        return _get_tokenizer_state(self.definition).model

    @property
    def narrow_id(self) -> np.dtype:
        """The smallest dtype, uint16 or uint32, that fits every token id."""
        return _get_tokenizer_state(self.definition).narrow_id

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, packed as a byte string of ``narrow_id`` values."""
        model, id_dtype = self.model, self.narrow_id
        ids = [np.empty(0, id_dtype)]
        counts = [np.empty(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            word_batch = (
                words[start : start + _WORDS_PER_CALL]
                .view(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = model.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, id_dtype))
            counts.append(
                np.bincount(
                    np.array(encoding.word_ids, np.int64), minlength=len(word_batch)
                )
            )
        return to_binary(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(counts))
        )

    def encode_texts(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending ``end_id`` to each text if given.

        Each worker process caches the words it has encoded and resets the cache when it is full.
        """
        words, word_bounds = split_words(texts)
        state = _get_tokenizer_state(self.definition)
        cached_words, cached_ids = (
            state.known
            if sum(array.nbytes for array in state.known) < _MAX_CACHE_BYTES
            else _EMPTY_CACHE
        )
        matches = (
            pc.index_in(cached_words, value_set=words.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(words.dictionary), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))
        cached_ids = pa.concat_arrays([cached_ids, self.encode_words(new_words)])
        state.known = pa.concat_arrays([cached_words, new_words]), cached_ids
        ids, bounds = self.ids_by_position(
            cached_ids.take(cache_indices), words, word_bounds
        )
        if end_id is None:
            return ids, bounds
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def ids_by_position(
        self, word_ids: pa.Array, words: pa.DictionaryArray, word_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map dictionary-encoded words to their token ids and return the concatenated ids and per-text offsets."""
        ids, id_bounds = from_binary(word_ids.take(words.indices), self.narrow_id)
        return ids.astype(TOKEN_ID_DTYPE), id_bounds[word_bounds]


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Losslessly split texts into independently encodable words, and return the words and per-text offsets.

    Each word includes its leading whitespace. Texts are split where ASCII whitespace follows a character known not to
    be whitespace, and where punctuation follows an ASCII letter.
    """
    data, bounds = from_binary(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data <= max(_WHITESPACE_BYTES + _PUNCTUATION_BYTES))
    current, *preceding = (data.take(candidates - lag, mode="clip") for lag in range(4))
    may_follow_space = _byte_isin(preceding[1], _TWO_BYTE_SPACE_LEADS) | _byte_isin(
        preceding[2], _THREE_BYTE_SPACE_LEADS
    )
    is_word_end = (
        _byte_isin(current, _WHITESPACE_BYTES)
        & (preceding[0] > ord(" "))
        & ~may_follow_space
    )
    is_boundary[candidates] = is_word_end | (
        _byte_isin(current, _PUNCTUATION_BYTES)
        & _byte_isin(preceding[0], string.ascii_letters.encode())
    )
    is_boundary[bounds] = True
    starts = np.flatnonzero(is_boundary)
    return to_binary(data, starts).dictionary_encode(), np.searchsorted(starts, bounds)


_EMPTY_CACHE = (pa.array([], pa.binary()),) * 2


class _TokenizerState:
    """Per-process tokenizer state: the parsed model and a cache of words and their token ids (``known``)."""

    def __init__(self, definition: str):
        self.model = tokenizers.Tokenizer.from_str(definition)
        self.model.no_truncation()
        self.model.no_padding()
        self.narrow_id = (
            np.dtype("<u2")
            if max(self.model.get_vocab().values()) < 1 << 16
            else TOKEN_ID_DTYPE
        )
        self.known = _EMPTY_CACHE


_get_tokenizer_state = lru_cache(maxsize=2)(_TokenizerState)


def _byte_isin(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values)).take(data)
