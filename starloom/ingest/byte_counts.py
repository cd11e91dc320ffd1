"""Byte frequency counts for encoding detection. Per-block counts sum to the file's totals.

Each count has a `kind` and a `code`:

- `BESIDE_LATIN`, `APART`: the byte `code` (128 or above), adjacent to an ASCII letter or not;
- `CHARACTER`: the non-ASCII code point `code`, encoded as a valid UTF-8 sequence;
- `INVALID`: a byte that is not part of a valid UTF-8 sequence;
- `ZERO`: a zero byte at an even (0) or odd (1) file offset.
"""

from __future__ import annotations

import codecs

import numpy as np
import pyarrow as pa

from starloom.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

BESIDE_LATIN, APART = "beside_latin", "apart"
CHARACTER = "character"
INVALID = "invalid"
ZERO = "zero"

BYTE_COUNTS_TYPE = "array<struct<kind: string, code: int, count: bigint>>"
BYTE_COUNTS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "code": pa.int32(), "count": pa.int64()})
)

# Code points from here up share one bucket: no single-byte charset has letters or text symbols there.
OTHER_CHARACTERS = 0x2123


def count_bytes(data: bytes, offset: int = 0, is_cut_off: bool = False) -> list[tuple]:
    """Count the bytes of a block at file `offset`. If `is_cut_off`, skip a truncated last character."""
    counts = []

    def add_counts(kind: str, codes: np.ndarray) -> None:
        histogram = np.bincount(codes)
        counts.extend(
            (kind, int(code), int(histogram[code]))
            for code in np.flatnonzero(histogram)
        )

    if b"\0" in data:
        zero_counts = (data[(parity - offset) % 2 :: 2].count(0) for parity in (0, 1))
        counts += [(ZERO, parity, count) for parity, count in enumerate(zero_counts)]
    if data.isascii():
        return counts
    text, consumed = codecs.utf_8_decode(data, "ignore", not is_cut_off)
    valid_bytes = np.frombuffer(text.encode(), np.uint8)
    non_ascii_utf32 = (
        valid_bytes[valid_bytes > 127].tobytes().decode().encode("utf-32le")
    )
    add_counts(
        CHARACTER, np.minimum(np.frombuffer(non_ascii_utf32, "<u4"), OTHER_CHARACTERS)
    )
    counts.append((INVALID, 0, consumed - len(valid_bytes)))

    padded = np.frombuffer(b" " + data[:consumed] + b" ", np.uint8)
    is_letter = (padded | 0x20) - ord("a") < 26
    codes = padded[1:-1]
    has_adjacent_letter = is_letter[:-2] | is_letter[2:]
    add_counts(BESIDE_LATIN, codes[(codes > 127) & has_adjacent_letter])
    add_counts(APART, codes[(codes > 127) & ~has_adjacent_letter])
    return counts
