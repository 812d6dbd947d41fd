"""Encode text as token IDs using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from daypanel.errors import SettingsError
from daypanel.llm.batches import lengths_to_offsets, slice_texts
from daypanel.llm.expressions import WHITESPACE_CHARS

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Each ``encode`` call scans the whole word cache once; batches of this size amortize that cost.
ENCODE_BYTES = 6 * 2**20

_REMEMBERED_BYTES = 64 * 2**20
_ID_LIST_TYPE = pa.list_(pa.int32())

# Most words are Latin letters with optional trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(128), *range(192, 256)])))
_PUNCTUATION = ".,:;!?#$%&*"
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]*)")


def resolve_vocabulary_path(path: str | None = None) -> str:
    """Return ``path`` if given, otherwise the default vocabulary under ``TOKENIZER_DIR``.

    The file must be readable from every executor.
    """
    if path:
        return path
    if "TOKENIZER_DIR" not in os.environ:
        raise SettingsError("name a vocabulary file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def _build_id_lists(
    texts: pa.Array, encode_fn: Callable[[str], Sequence[int]]
) -> pa.ListArray:
    id_chunks = [pa.array([], _ID_LIST_TYPE)]
    for chunk in slice_texts(texts):
        id_chunks.append(pa.array(map(encode_fn, chunk.to_pylist()), _ID_LIST_TYPE))
    return pa.concat_arrays(id_chunks)


class Encoder:
    """Caching encoder that returns the same IDs as ``tokenizers``, without adding special tokens.

    If the vocabulary discards whitespace, a text can be encoded word by word. The library is then
    called only on cache misses, and plain words go directly to its subword model. This fast path is
    many times faster, and is enabled only if it matches the library's output on a probe text.
    """

    def __init__(self, path: str, markers_as_text: bool = False):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = markers_as_text
        tokenize = self._tokenizer.model.tokenize
        self._subword_ids = lru_cache(2**16)(
            lambda piece: tuple([t.id for t in tokenize(piece)])
        )
        self._spelling = {
            ord(char): self._as_prepared(char) for char in _LETTERS + _PUNCTUATION
        }
        self._by_word = self._words_give_the_same_ids()
        self._remembered: list[pa.RecordBatch] = []

    def _as_prepared(self, char: str) -> str:
        """Normalize and pre-tokenize a character into the form the subword model receives."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            char = normalizer.normalize_str(char)
        return (
            char
            if pre_tokenizer is None
            else "".join(p for p, _ in pre_tokenizer.pre_tokenize_str(char))
        )

    def _words_give_the_same_ids(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        words = [
            _LETTERS + _PUNCTUATION,
            "It's",
            "a",
            "12",
            ".",
            *(f"Éa{m}" for m in _PUNCTUATION),
            *added_tokens,
        ]
        probe = "".join(f" {sep}{sep.join(words)}" for sep in WHITESPACE_CHARS)
        return self._text_ids(probe) == list(chain(*map(self._word_ids, probe.split())))

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, word: str) -> Sequence[int]:
        if not (match := _PLAIN_WORD_PATTERN.fullmatch(word)):
            return self._text_ids(word)
        letters = match[1].translate(self._spelling)
        punctuation = match[2].translate(self._spelling)
        return self._subword_ids(letters) + self._subword_ids(punctuation)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return token IDs for distinct words, without copying the cache or hash-indexing it."""
        cached_words = pa.chunked_array(
            [batch["word"] for batch in self._remembered], pa.string()
        )
        positions = pc.index_in(cached_words, words)
        cached_ids = pa.chunked_array(
            [batch["ids"] for batch in self._remembered], _ID_LIST_TYPE
        )
        cached_ids = cached_ids.filter(positions.is_valid())
        hit_indices = positions.drop_null().to_numpy()

        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = _build_id_lists(new_words, self._word_ids)
        self._remember(pa.record_batch({"word": new_words, "ids": new_ids}))
        order = np.empty(len(words), np.int64)
        order[np.concatenate([hit_indices, miss_indices])] = np.arange(len(words))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(order)

    def _remember(self, entries: pa.RecordBatch) -> None:
        """Cache entries. Eviction keeps the oldest batches, since frequent words appear early."""
        if self._remembered and self._remembered[-1].nbytes < _REMEMBERED_BYTES // 64:
            entries = pa.concat_batches([self._remembered.pop(), entries])
        self._remembered.append(entries)
        while sum(batch.nbytes for batch in self._remembered) > _REMEMBERED_BYTES:
            del self._remembered[len(self._remembered) // 2]

    def marker_id(self, token: str) -> int:
        """Return the ID of a special token."""
        if (token_id := self._tokenizer.token_to_id(token)) is None:
            raise SettingsError(f"the vocabulary has no token {token}")
        return token_id

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text. ``texts`` must not contain nulls."""
        if not self._by_word:
            return _build_id_lists(texts, self._text_ids)
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.values.dictionary_encode()
        ids_per_word = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )

    def encode_documents(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat uint32 token IDs, with ``end_id`` after each text, and per-text counts."""
        token_ids = self.encode(texts)
        # Python workers outlive their tasks, so Arrow's pool would otherwise hold on to freed
        # memory that the executor could use.
        pa.default_memory_pool().release_unused()
        lengths = token_ids.value_lengths().to_numpy().astype(np.int64)
        terminated_ids = np.insert(
            token_ids.flatten().to_numpy().view("<u4"),
            lengths_to_offsets(lengths)[1:],
            end_id,
        )
        return terminated_ids, lengths + 1


@lru_cache(maxsize=2)
def shared_encoder(path: str, markers_as_text: bool = False) -> Encoder:
    """Return a per-process encoder, so that later tasks reuse its word cache."""
    return Encoder(path, markers_as_text)
