"""Encode texts to token ids with a `tokenizers` file, caching each distinct word per worker."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Container
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.arrays import to_binary_array, to_byte_buffer, sizes_to_offsets

TOKEN_DTYPE = np.dtype("<u4")

# Size limit for each worker's cache of words and their token ids.
_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 256


def _build_flag_table(chars: Container[str]) -> bytes:
    return bytes(chr(code) in chars for code in range(256))


def _byte_mask(data: np.ndarray, flag_table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(flag_table), bool)


_IS_LETTER = _build_flag_table(string.ascii_letters)


def tokenizer_file(name: str) -> str:
    """Return the path of `name` in the folder given by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _BinaryColumnBuffer:
    """A growable binary column that appends in place to avoid copying on every append."""

    def __init__(self):
        self._data = np.empty(0, np.uint8)
        self._offsets = np.zeros(1, np.int64)
        self.count = 0

    @property
    def values(self) -> pa.Array:
        return to_binary_array(self._data, self._offsets[: self.count + 1])

    @property
    def nbytes(self) -> int:
        return self._offsets[self.count] + self._offsets.itemsize * self.count

    def extend(self, values: pa.Array) -> None:
        data, offsets = to_byte_buffer(values)
        used_bytes = self._offsets[self.count]
        self._data = _write_to_buffer(self._data, used_bytes, data)
        self._offsets = _write_to_buffer(
            self._offsets, self.count, offsets + used_bytes
        )
        self.count += len(values)


def _write_to_buffer(buffer: np.ndarray, offset: int, values: np.ndarray) -> np.ndarray:
    """Write `values` at `offset` and return the buffer, reallocating it if it is too small."""
    if len(buffer) < offset + len(values):
        buffer = np.concatenate(
            [buffer[:offset], np.empty(offset + len(values), buffer.dtype)]
        )
    buffer[offset : offset + len(values)] = values
    return buffer


class Encoder:
    """A faster, cached equivalent of `Tokenizer.encode(text, add_special_tokens=False)`.

    A byte-level tokenizer never merges a visible character with following whitespace, or a letter
    with punctuation. Texts are split into words at those boundaries, and each word's ids are looked
    up in a cache. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self._definition = file.read()
        definition = json.loads(self._definition)
        self._by_word = _is_plain_byte_level(definition)
        added_token_chars = "".join(
            token["content"] for token in definition.get("added_tokens", [])
        )
        self._is_mark = _build_flag_table(
            set(string.punctuation) - set(added_token_chars)
        )
        self._words = _BinaryColumnBuffer()
        self._ids = _BinaryColumnBuffer()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts have no tokens."""
        texts = _sanitise_utf8(texts)
        if not self._by_word:
            ids_per_text = [self._ids_of(text or "") for text in texts.to_pylist()]
            return np.fromiter(chain(*ids_per_text), TOKEN_DTYPE), sizes_to_offsets(
                [len(ids) for ids in ids_per_text]
            )
        data, text_offsets = to_byte_buffer(texts)
        # Only treat known-visible characters as such: ASCII, and two-byte characters from U+00C0.
        is_visible = (data > 0x20) & (data < 0x7F)
        is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_visible[:-1] & (
            (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
        )
        is_boundary[1:-1] |= _byte_mask(data[:-1], _IS_LETTER) & _byte_mask(
            data[1:], self._is_mark
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = to_byte_buffer(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view(TOKEN_DTYPE),
            id_offsets[np.searchsorted(word_offsets, text_offsets)]
            // TOKEN_DTYPE.itemsize,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, caching any misses. `words` must be distinct."""
        while self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Evict the newer half of the cache, since common words tend to be seen first.
            self._words.count = self._ids.count = self._words.count // 2
        # Building a hash table of the few requested words is cheaper than one of the whole cache.
        request_indices = (
            pc.index_in(self._words.values, words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )
        is_miss = cache_indices < 0
        cache_indices[is_miss] = self._words.count + np.arange(is_miss.sum())
        new_words = words.filter(is_miss)
        encoded = self._encode_words(new_words)
        self._words.extend(new_words)
        self._ids.extend(encoded)
        return self._ids.values.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, recovering word boundaries from the tokens' byte lengths."""
        texts = words.cast(pa.large_string()).to_pylist()
        word_batches = (
            texts[start : start + _WORDS_PER_CALL]
            for start in range(0, len(texts), _WORDS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(map(self._ids_of, word_batches)), TOKEN_DTYPE
        )
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), to_byte_buffer(words)[1]
        )
        return to_binary_array(ids, TOKEN_DTYPE.itemsize * token_offsets)

    def _ids_of(self, text: str | list[str]) -> list[int]:
        options = {
            "is_pretokenized": isinstance(text, list),
            "add_special_tokens": False,
        }
        return self._tokenizer.encode_batch_fast([text], **options)[0].ids

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. Byte-level tokens use one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return sizes

    @cached_property
    def _tokenizer(self):
        # Disable tokenizer parallelism by default, since Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _sanitise_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 bytes, which Spark strings may contain, with U+FFFD."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.large_string()
        )
    return texts


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer splits before whitespace and its tokens preserve every byte."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens = definition.get("added_tokens", [])
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or definition.get("normalizer"))
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and sum(isinstance(token, str) and len(token) == 1 for token in model["vocab"])
        == 256
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        and all(
            "!" <= char <= "~" for token in added_tokens for char in token["content"]
        )
    )
