"""Direct file I/O for tasks. Spark's readers skip some file names and cannot seek to an offset."""

from __future__ import annotations

import codecs
import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyarrow import fs

from starloom.ingest.byte_counts import BYTE_COUNTS_ARROW_TYPE, count_bytes
from starloom.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

Batches = Iterator[pa.RecordBatch]

# Only a leading quote starts a quoted field, so the inch mark in `26" wheel` is a literal.
_FIELD_PATTERN = rb'(?:"[^"]*+(?:""[^"]*+)*+"|(?!"))[^,\n]*+'
_RECORD_PATTERN = re.compile(rb"%s(?:,%s)*+" % (_FIELD_PATTERN, _FIELD_PATTERN))
_BLANK_LINES_PATTERN = re.compile(rb"(?:\r?\n|\r\Z)*+")

_CHUNK_BYTES = 8 << 20
_BATCH_BYTES = 1 << 20
# Memory overhead of a record batch, excluding its values.
_BATCH_OVERHEAD_BYTES = 4 << 10
_PEEK_BYTES = 16 << 10
_RECORDS_PER_ROW = 2_000
_ENTRIES_PER_BATCH = 10_000

# NumPy code unit dtypes for encodings in which a line feed spans multiple bytes.
WIDE_ENCODING_DTYPES = {
    "utf-16le": "<u2",
    "utf-16be": ">u2",
    "utf-32le": "<u4",
    "utf-32be": ">u4",
}


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and the folder's path within it."""
    filesystem, root = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return filesystem, root.rstrip("/")


def list_entries(batches: Batches, folder_uri: str) -> Batches:
    """Expand each folder into its `.csv` files and subfolders, as (`file_path`, `is_folder`)."""
    filesystem, root = open_folder(folder_uri)

    def expand(file_path: str, is_folder: bool) -> Iterator[tuple[str, bool]]:
        if not is_folder:
            yield file_path, False
            return
        selector = fs.FileSelector(
            f"{root}/{file_path}", allow_not_found=bool(file_path)
        )
        for entry in filesystem.get_file_info(selector):
            is_folder = entry.type == fs.FileType.Directory
            if is_folder or entry.path.endswith(".csv"):
                yield entry.path[len(root) :].lstrip("/"), is_folder

    entries = (
        entry
        for batch in batches
        for row in batch.to_pylist()
        for entry in expand(**row)
    )
    while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*chunk)], ["file_path", "is_folder"]
        )


def probe_files(batches: Batches, folder_uri: str) -> Batches:
    """Read the `size`, `modified_ns` and first four bytes (`head`) of each `file_path`.

    Missing files and permission errors are reported in `problem`. Other errors may be transient,
    so they fail the task and let Spark retry it.
    """
    filesystem, root = open_folder(folder_uri)
    fields = {"file_path": pa.string(), "size": pa.int64(), "modified_ns": pa.int64()}
    schema = pa.schema({**fields, "head": pa.binary(), "problem": pa.string()})
    for batch in batches:
        rows = batch.select(["file_path"]).to_pylist()
        for row in rows:
            path = f"{root}/{row['file_path']}"
            try:
                mtime_ns = filesystem.get_file_info(path).mtime_ns
                with filesystem.open_input_file(path) as file:
                    row.update(
                        size=file.size(), modified_ns=mtime_ns, head=file.read(4)
                    )
            except (FileNotFoundError, PermissionError) as error:
                cause = (
                    "it is gone"
                    if isinstance(error, FileNotFoundError)
                    else "no permission"
                )
                row["problem"] = f"cannot be opened: {cause}"
        yield pa.RecordBatch.from_pylist(rows, schema)


def count_heads(batches: Batches, folder_uri: str, limit: int) -> Batches:
    """Add the `byte_counts` of the first `limit` bytes of each `file_path`."""

    def iter_rows() -> Batches:
        for row_batch, _, file in _iter_open_files(batches, folder_uri):
            counts = count_bytes(file.read(limit), is_cut_off=file.size() > limit)
            yield row_batch.append_column(
                "byte_counts", pa.array([counts], BYTE_COUNTS_ARROW_TYPE)
            )

    return _coalesce_batches(iter_rows())


def digest_ranges(batches: Batches, folder_uri: str) -> Batches:
    """Add the SHA-256 `digest` of each byte range `[start, end)`."""

    def iter_rows() -> Batches:
        for row_batch, row, file in _iter_open_files(batches, folder_uri):
            digest = hashlib.sha256(
                _read_range(file, row["start"], row["end"])
            ).digest()
            yield row_batch.append_column("digest", pa.array([digest]))

    return _coalesce_batches(iter_rows())


def read_lines(batches: Batches, folder_uri: str, count: bool) -> Batches:
    """Read the lines that start in each byte range `[start, end)` and need inspection.

    `origin` is the offset of the file's first line. See `CsvFolder.lines` for the line filter and
    the output columns.
    """
    blocks = _iter_open_files(batches, folder_uri)
    return _coalesce_batches(
        _build_line_batch(row, _CodeUnitReader(file, row["encoding"]), count)
        for _, row, file in blocks
    )


def read_headers(batches: Batches, folder_uri: str) -> Batches:
    """Add each file's first record from `origin` as `raw_header`, and the `body` offset after it.

    `undecodable_bytes` counts the header bytes that are invalid in the file's `encoding`. Files
    with a `problem` are not read.
    """
    filesystem, root = open_folder(folder_uri)
    new_fields = {
        "raw_header": pa.string(),
        "undecodable_bytes": pa.int64(),
        "body": pa.int64(),
    }

    def read_header(
        file_path: str, origin: int, encoding: str, problem: str | None
    ) -> tuple:
        if problem:
            return None, 0, None
        with filesystem.open_input_file(f"{root}/{file_path}") as file:
            start, end, body_offset = _locate_first_record(
                _CodeUnitReader(file, encoding), origin
            )
            header, undecodable = _transcode_to_utf8(
                _read_range(file, start, end), encoding
            )
        return header.removesuffix(b"\r") or None, undecodable, body_offset

    for batch in batches:
        rows = batch.select(["file_path", "origin", "encoding", "problem"]).to_pylist()
        results = [read_header(**row) for row in rows]
        for index, (name, dtype) in enumerate(new_fields.items()):
            batch = batch.append_column(
                name, pa.array([result[index] for result in results], dtype)
            )
        yield batch


def read_records(batches: Batches, folder_uri: str) -> Batches:
    """Add the `records` in each byte range `[start, end)`, which must align to record boundaries.

    Records are transcoded from the range's `encoding` to UTF-8, and `undecodable` counts the
    range's invalid bytes. A range with many records is split across several output rows, where
    `skipped` is the number of records in its preceding rows.
    """

    def iter_rows() -> Batches:
        for row_batch, row, file in _iter_open_files(batches, folder_uri):
            data, undecodable = _transcode_to_utf8(
                _read_range(file, row["start"], row["end"]), row["encoding"]
            )
            base_batch = row_batch.append_column("undecodable", pa.array([undecodable]))
            raw_records = (
                _RECORD_PATTERN.findall(data)
                if row["is_tangled"]
                else data.split(b"\n")
            )
            records = [
                record for raw in raw_records if (record := raw.removesuffix(b"\r"))
            ]
            for offset in range(0, len(records), _RECORDS_PER_ROW):
                chunk = records[offset : offset + _RECORDS_PER_ROW]
                with_offset = base_batch.append_column("skipped", pa.array([offset]))
                yield with_offset.append_column(
                    "records", pa.array([chunk], pa.list_(pa.binary()))
                )

    return _coalesce_batches(iter_rows())


class _CodeUnitReader:
    """Read a file as one byte per code unit, preserving quotes, commas and line endings."""

    def __init__(self, file: pa.NativeFile, encoding: str):
        self._file = file
        self._unit = np.dtype(WIDE_ENCODING_DTYPES.get(encoding, "u1"))
        self.width = self._unit.itemsize
        self.size = file.size()

    def read(self, start: int, end: int) -> bytes:
        """Return the code units in a byte range, including a truncated final unit."""
        data = _read_range(self._file, start, end)
        if self.width == 1:
            return data
        code_units = np.frombuffer(
            data + b"\xff" * (-len(data) % self.width), self._unit
        )
        return np.minimum(code_units, 0x7F).astype(np.uint8).tobytes()


def _iter_open_files(
    batches: Batches, folder_uri: str
) -> Iterator[tuple[pa.RecordBatch, dict, pa.NativeFile]]:
    """Yield each row as a single-row batch and as a dict, with an open handle to its file."""
    filesystem, root = open_folder(folder_uri)
    for batch in batches:
        for index, row in enumerate(batch.to_pylist()):
            with filesystem.open_input_file(f"{root}/{row['file_path']}") as file:
                yield batch[index : index + 1], row, file


def _coalesce_batches(batches: Batches) -> Batches:
    """Concatenate small batches to amortize the fixed per-batch overhead."""
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        pending_bytes += batch.nbytes + _BATCH_OVERHEAD_BYTES
        if pending_bytes >= _BATCH_BYTES:
            yield pa.concat_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def _read_range(file: pa.NativeFile, start: int, end: int) -> bytes:
    data = file.read_at(end - start, start) if end > start else b""
    if len(data) < end - start:
        raise OSError("a file became shorter while it was being loaded")
    return data


def _transcode_to_utf8(data: bytes, encoding: str) -> tuple[bytes, int]:
    """Return the data as UTF-8 and the number of undecodable bytes replaced with U+FFFD."""
    try:
        return data.decode(encoding).encode(), 0
    except UnicodeDecodeError:
        valid_bytes = data.decode(encoding, "ignore").encode(encoding)
        return data.decode(encoding, "replace").encode(), len(data) - len(valid_bytes)


def _read_whole_lines(block: dict, reader: _CodeUnitReader) -> tuple[int, bytes]:
    """Return the offset of the first line starting in a block, and all such lines in full."""
    start = block["start"]
    end = block["end"]
    size = block["size"]
    if start > block["origin"]:
        partial_line, _, data = reader.read(start - reader.width, end).partition(b"\n")
        start += reader.width * len(partial_line)
    else:
        data = reader.read(start, end)
    parts = [data]
    while parts[-1] and not parts[-1].endswith(b"\n") and end < size:
        lookahead = reader.read(end, min(end + _PEEK_BYTES, size))
        parts.append(lookahead[: lookahead.find(b"\n") + 1] or lookahead)
        end += _PEEK_BYTES
    return start, b"".join(parts)


def _build_line_batch(
    block: dict, reader: _CodeUnitReader, count: bool
) -> pa.RecordBatch:
    start, data = _read_whole_lines(block, reader)
    code_units = np.frombuffer(data, np.uint8)
    is_line_end = code_units == ord("\n")
    is_line_end[-1:] = True
    offsets = np.append(0, np.flatnonzero(is_line_end) + 1)
    is_selected = np.logical_or.reduceat(
        (code_units == ord('"')) | (code_units > 0x7F), offsets[:-1]
    )
    is_selected[-1:] = True
    line_numbers = np.flatnonzero(is_selected) + 1
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    lines = pa.Array.from_buffers(pa.large_binary(), len(is_selected), buffers)
    counts = pa.array(
        [count_bytes(data, start) if count else None], BYTE_COUNTS_ARROW_TYPE
    )
    take_indices = pa.array(np.zeros_like(line_numbers), mask=line_numbers < len(lines))
    return pa.record_batch(
        {
            **{
                name: np.full(len(line_numbers), block[name])
                for name in ("file_id", "start")
            },
            "position": np.minimum(
                start + reader.width * offsets[line_numbers], block["size"]
            ),
            "number": line_numbers,
            "line": lines.filter(is_selected).cast(pa.binary()),
            "byte_counts": counts.take(take_indices),
        }
    )


def _locate_first_record(reader: _CodeUnitReader, origin: int) -> tuple[int, ...]:
    """Return the byte offsets of the first record's start, its end and the following line.

    The read size grows until it covers the whole record or reaches the end of the file.
    """
    read_size = _PEEK_BYTES
    while True:
        data = reader.read(origin, min(origin + read_size, reader.size))
        match = _RECORD_PATTERN.match(data, _BLANK_LINES_PATTERN.match(data).end())
        terminator = data[match.end() : match.end() + 1] if match else b","
        if terminator == b"\n" or origin + read_size >= reader.size:
            offsets = (
                [len(data)] * 3
                if terminator == b","
                else [*match.span(), match.end() + 1]
            )
            return tuple(
                min(origin + reader.width * offset, reader.size) for offset in offsets
            )
        read_size *= 4


def convert_files(batches: Batches, source_uri: str, target_uri: str) -> Batches:
    """Transcode each `file_path` from its `source_encoding` to UTF-8 and add output statistics."""
    (source_fs, source_root), (target_fs, target_root) = map(
        open_folder, (source_uri, target_uri)
    )
    result_fields = [("byte_count", pa.int64()), ("char_count", pa.int64())]
    result_fields += [("sha256", pa.string()), ("problem", pa.string())]
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            path = row["file_path"]
            try:
                with source_fs.open_input_stream(
                    f"{source_root}/{path}", compression=None
                ) as file:
                    chunks = _iter_decoded_chunks(file, row["source_encoding"])
                    row.update(_write_utf8(chunks, target_fs, f"{target_root}/{path}"))
            except OSError as error:
                row["problem"] = str(error)
        yield pa.RecordBatch.from_pylist(
            rows, pa.schema([*batch.schema, *result_fields])
        )


def _iter_decoded_chunks(file: pa.NativeFile, encoding: str | None) -> Iterator[str]:
    raw_chunks = iter(lambda: file.read(_CHUNK_BYTES), b"")
    chunks = codecs.iterdecode(raw_chunks, encoding or "ascii", errors="replace")
    # No single-byte encoding contains U+FEFF, so it can only be a byte-order mark.
    yield next(chunks, "").removeprefix("\ufeff")
    yield from chunks


def _write_utf8(chunks: Iterator[str], filesystem: fs.FileSystem, path: str) -> dict:
    """Write to a hidden temp file and rename it, so a failed task leaves no partial output."""
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    digest = hashlib.sha256()
    byte_count = 0
    char_count = 0
    file = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with file:
            for chunk in chunks:
                encoded = chunk.encode()
                digest.update(encoded)
                byte_count += file.write(encoded)
                char_count += len(chunk)
        filesystem.move(temp_path, path)
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    return {
        "byte_count": byte_count,
        "char_count": char_count,
        "sha256": digest.hexdigest(),
    }
