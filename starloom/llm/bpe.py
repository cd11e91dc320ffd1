"""Byte-pair encoding (BPE) and decoding of documents using a `tokenizers` JSON file.

Texts are split into chunks at boundaries no token can span, and chunks are deduplicated per batch
before encoding. The file's own normalizer and pre-tokenizer split chunks into words, so Unicode
edge cases are handled as they were when the vocabulary was trained. Merging is implemented in
`merges.py`.
"""

from __future__ import annotations

import json
import re
import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_byte_buffer,
    flatten_lists,
    sizes_to_offsets,
    segment_sums,
)
from starloom.llm.merges import BpeMerges
from starloom.llm.sharing import share, use_small_batches
from starloom.llm.words import iter_text_chunks

_BATCH_BYTES = 4 << 20

# Fast path: with the pre-tokenizers and normalizers below, a chunk of these Latin and Cyrillic
# letters is a single word in which only the case can change. Most chunks match and need no call
# into `tokenizers`.
_PLAIN_CHUNK_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ÿЀ-џ]+\z"

# Like the ByteLevel pre-tokenizer's regex, this one never joins a letter with a following
# non-letter, or a visible character with following whitespace.
_WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# These normalizers do not depend on context across those boundaries either.
_LOCAL_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]

# A byte-level vocabulary maps printable bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize `text` into an `ids` column, matching `Tokenizer.encode` without adding special tokens.

    The file's truncation and padding settings are ignored, and a special token's string in the
    text is encoded as that token. Null text is treated as empty and yields no ids; invalid UTF-8 is
    replaced with U+FFFD. Texts and words may be any length. Equal-rank merges apply left to right,
    and duplicate rows get identical ids. Empty input gives empty output. Other columns pass through,
    except that an existing `ids` is replaced. There is no shuffle; only the tokenizer is broadcast.
    """
    use_small_batches(docs.sparkSession)
    broadcast_tokenizer = share(docs.sparkSession, BpeTokenizer(tokenizer_path))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        batches = [
            broadcast_tokenizer.value.encode(texts[batch])
            for batch in iter_text_chunks(texts, _BATCH_BYTES)
        ]
        return pa.chunked_array(batches, pa.list_(pa.int32())).combine_chunks()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each downstream use of `ids`.
    return docs.withColumn(
        "ids", encode.asNondeterministic()(F.make_valid_utf8("text"))
    )


def decode_ids(
    df: DataFrame, tokenizer_path: str, skip_special_tokens: bool = False
) -> DataFrame:
    """Decode `ids` into a `decoded` text column, matching `Tokenizer.decode`.

    Without a decoder in the file, tokens are joined with spaces; a byte-level decoder restores the
    bytes. Null or empty lists decode to the empty string, and null or unknown ids are skipped.
    Lists may be any length, and duplicate rows get identical text. Empty input gives empty output.
    Other columns pass through, except that an existing `decoded` is replaced.
    """
    use_small_batches(df.sparkSession)
    tokenizer = BpeTokenizer(tokenizer_path)
    broadcast_token_bytes = share(
        df.sparkSession, tokenizer.spellings(skip_special_tokens)
    )
    separator = b"" if tokenizer.decodes_bytes else b" "

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        token_bytes, (ids, offsets) = broadcast_token_bytes.value, flatten_lists(
            id_lists
        )
        indices = ids.fill_null(-1).to_numpy()
        tokens = token_bytes.take(
            pa.array(indices, mask=(indices < 0) | (indices >= len(token_bytes)))
        )
        counts = segment_sums(tokens.is_valid().to_numpy(zero_copy_only=False), offsets)
        return pc.binary_join(
            to_list_array(tokens.drop_null(), sizes_to_offsets(counts)), separator
        )

    return df.withColumn("decoded", F.make_valid_utf8(decode("ids").cast("string")))


class BpeTokenizer:
    """A byte-level BPE tokenizer loaded from a JSON file. Its size is independent of the corpus."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        _require_supported(config)
        model = config["model"]
        added_tokens = config["added_tokens"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = BpeMerges(
            {
                (vocab[a], vocab[b]): (rank, vocab[a + b])
                for rank, (a, b) in enumerate(pairs)
            }
        )
        # Token id of each byte: row 0 within a word, row 1 at the end of a word.
        self._symbols = np.zeros((2, 256), np.int32)
        for char, byte in _CHAR_TO_BYTE.items():
            self._symbols[:, byte] = vocab[char], vocab[char + suffix]
        self._added = {token["content"]: token["id"] for token in added_tokens}
        self._special = {token["id"] for token in added_tokens if token["special"]}
        full_vocab = vocab | self._added
        self._tokens = pa.table(
            {"token": list(full_vocab), "id": list(full_vocab.values())}
        )
        self._splitting = {
            name: config[name] for name in ("normalizer", "pre_tokenizer")
        }
        self.decodes_bytes = config["decoder"] is not None

    def spellings(self, skip_special_tokens: bool) -> pa.Array:
        """Return the decoded bytes of each token, indexed by id, with null for skipped ids."""
        id_to_token = dict(
            zip(self._tokens["id"].to_pylist(), self._tokens["token"].to_pylist())
        )

        def decode_token(token_id: int) -> bytes | None:
            token = id_to_token.get(token_id)
            if token is None or (skip_special_tokens and token_id in self._special):
                return None
            is_byte_level = self.decodes_bytes and _CHAR_TO_BYTE.keys() >= set(token)
            return (
                bytes(map(_CHAR_TO_BYTE.get, token))
                if is_byte_level
                else token.encode()
            )

        return pa.array(map(decode_token, range(max(id_to_token) + 1)), pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        data, bounds = to_byte_buffer(texts)
        chunk_offsets = self._cuts(data, bounds)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        unique_chunk_ids = self._encode_chunks(
            chunks.dictionary.cast(pa.large_string())
        )
        ids, offsets = flatten_lists(unique_chunk_ids.take(chunks.indices))
        return to_list_array(ids, offsets[np.searchsorted(chunk_offsets, bounds)])

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return chunk boundaries: between texts, around added tokens and at guaranteed word ends."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if _splits_into_words(self._splitting):
            # Only printable ASCII and two-byte characters from U+00C0 are known to be visible.
            is_visible = (data > 0x20) & (data < 0x7F)
            is_letter = _IS_LETTER[data]
            is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
            is_boundary[1:-1] = is_visible[:-1] & (
                (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
            )
            is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        is_boundary[bounds] = True
        added_tokens = sorted(
            (token.encode() for token in self._added), key=len, reverse=True
        )
        pattern = re.compile(b"|".join(map(re.escape, added_tokens)))
        raw = data.tobytes()
        for start, end in (
            zip(bounds, bounds[1:]) if any(t in raw for t in added_tokens) else ()
        ):
            for match in pattern.finditer(raw, start, end):
                is_boundary[match.start() : match.end()] = False
                is_boundary[list(match.span())] = True
        return np.flatnonzero(is_boundary)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each chunk."""
        is_plain = np.zeros(len(chunks), bool)
        if _splits_into_words(self._splitting):
            is_plain = pc.match_substring_regex(chunks, _PLAIN_CHUNK_PATTERN).to_numpy(
                zero_copy_only=False
            )
        plain_words = self._plain_words(chunks.filter(is_plain)).cast(pa.large_binary())
        plain_lists = to_list_array(plain_words, np.arange(len(plain_words) + 1))
        fallback_lists = pa.array(
            map(self._words, chunks.filter(~is_plain).to_pylist()), plain_lists.type
        )
        chunk_order = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        words, word_offsets = flatten_lists(
            pa.concat_arrays([plain_lists, fallback_lists]).take(chunk_order)
        )
        dict_words = words.dictionary_encode()
        data, offsets = to_byte_buffer(dict_words.dictionary)
        symbols = self._symbols[0, data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._symbols[1, data[last_indices]]
        ids, id_offsets = flatten_lists(
            to_list_array(*self._merges.apply(symbols, offsets)).take(
                dict_words.indices
            )
        )
        return self._with_added_tokens(
            to_list_array(ids, id_offsets[word_offsets]), chunks
        )

    def _with_added_tokens(self, ids: pa.Array, chunks: pa.Array) -> pa.Array:
        indices = pc.index_in(chunks, pa.array(list(self._added), chunks.type))
        return pc.coalesce(
            pa.array([[token_id] for token_id in self._added.values()], ids.type).take(
                indices
            ),
            ids,
        )

    def _plain_words(self, chunks: pa.Array) -> pa.Array:
        if {"type": "Lowercase"} in _flatten_steps(
            self._splitting["normalizer"], "normalizers"
        ):
            chunks = pc.utf8_lower(chunks)
        drops_spaces = _WORD_PRE_TOKENIZER in _flatten_steps(
            self._splitting["pre_tokenizer"], "pretokenizers"
        )
        return pc.ascii_ltrim_whitespace(chunks) if drops_spaces else chunks

    def _words(self, chunk: str) -> list[bytes]:
        normalizer, pre_tokenizer = self._steps
        pre_tokens = pre_tokenizer.pre_tokenize_str(
            normalizer.normalize_str(chunk) if normalizer else chunk
        )
        return [bytes(map(_CHAR_TO_BYTE.get, word)) for word, _ in pre_tokens]

    @cached_property
    def _steps(self) -> tuple:
        from tokenizers import Tokenizer

        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(
            json.dumps({**self._splitting, "model": empty_model})
        )
        return tokenizer.normalizer, tokenizer.pre_tokenizer


def _flatten_steps(step: dict | None, sequence_key: str) -> list[dict]:
    return step.get(sequence_key, [step]) if step else []


def _splits_into_words(config: dict) -> bool:
    """Return whether the chunks from `BpeTokenizer._cuts` yield the same words as the whole text."""
    *leading_steps, last_step = _flatten_steps(config["pre_tokenizer"], "pretokenizers")
    normalizers = _flatten_steps(config["normalizer"], "normalizers")
    if last_step["add_prefix_space"] or any(
        step not in _LOCAL_NORMALISERS for step in normalizers
    ):
        return False
    return leading_steps == [_WORD_PRE_TOKENIZER] or (
        not leading_steps and last_step.get("use_regex", True)
    )


def _require_supported(config: dict) -> None:
    model, added_tokens, decoder = (
        config[key] for key in ("model", "added_tokens", "decoder")
    )
    pre_tokenizer_types = [
        step["type"]
        for step in _flatten_steps(config["pre_tokenizer"], "pretokenizers")
    ]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = ["single_word", "lstrip", "rstrip"] + ["normalized"] * bool(
        config["normalizer"]
    )
    checks = {
        "it is no byte-level BPE": "merges" not in model
        or pre_tokenizer_types[-1:] != ["ByteLevel"],
        f"it sets one of {unsupported_options}": any(
            map(model.get, unsupported_options)
        ),
        "an added token is not literal": any(
            token[flag] for token in added_tokens for flag in unsupported_flags
        ),
        "its decoder is not byte-level": decoder and decoder["type"] != "ByteLevel",
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"this tokenizer is not supported: {'; '.join(errors)}")
