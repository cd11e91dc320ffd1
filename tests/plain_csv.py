"""Expected results for the CSV jobs, computed file by file with the standard library `csv` module."""

from __future__ import annotations

import csv
import io
import re
from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import PurePosixPath

from starloom.ingest.names import MISSING_MARKERS
from starloom.sources.schemas import Columns, camel_case

csv.field_size_limit(2**30)


def normalize_column_name(name: str) -> str:
    return re.sub(r"[ \-/\\.]", "_", re.sub("[()]", "", name.strip()))


def is_utf8(content: bytes) -> bool:
    return content.decode("utf-8", "ignore").encode() == content


def parse_field(text: str | None, dtype: str):
    """Parse a field as `dtype`, returning None if it is missing or invalid."""
    if text is None or text in MISSING_MARKERS:
        return None
    if dtype == "bigint":
        is_bigint = (
            re.fullmatch(r" *[+-]?[0-9]+ *", text) and -(2**63) <= int(text) < 2**63
        )
        return int(text) if is_bigint else None
    if dtype == "double":
        is_number = re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
        )
        return float(text) if is_number else None
    return (
        {"true": True, "false": False}.get(text.lower()) if dtype == "boolean" else text
    )


@dataclass
class CsvFile:
    path: str
    content: bytes

    def __post_init__(self):
        self.encoding = "utf-8" if is_utf8(self.content) else "iso-8859-1"
        self.text = self.content.decode(
            "utf-8-sig" if self.encoding == "utf-8" else "latin-1"
        )
        self.table = normalize_column_name(
            PurePosixPath(self.path).name[:-4].removeprefix("Shop_")
        )
        rows = [row for row in csv.reader(io.StringIO(self.text, newline="")) if row]
        self.header, self.records = (rows[0], rows[1:]) if rows else ([], [])
        self.columns = [normalize_column_name(name) for name in self.header]
        has_valid_header = rows and len({name.lower() for name in self.columns}) == len(
            self.columns
        )
        valid_rows = [row for row in self.records if len(row) <= len(self.columns)]
        self.kept = (
            [dict(zip(self.columns, row)) for row in valid_rows]
            if has_valid_header
            else []
        )
        self.status = (
            "loaded" if self.kept else "skipped" if has_valid_header else "failed"
        )


def read_csv_files(contents: Mapping[str, bytes]) -> list[CsvFile]:
    return [
        CsvFile(path, content)
        for path, content in contents.items()
        if path.endswith(".csv")
    ]


def load_report(files: list[CsvFile]) -> list[tuple]:
    return [(f.path, f.table, f.status, f.encoding, len(f.kept)) for f in files]


def declared_rows(files: list[CsvFile], tables, columns: Columns) -> list[tuple]:
    return [
        (
            f.path,
            *(
                parse_field(row.get(camel_case(name)), dtype)
                for name, dtype in columns.items()
            ),
        )
        for f in files
        if f.table in tables
        for row in f.kept
    ]


def expected_column_types(files: list[CsvFile]) -> list[tuple]:
    column_values = defaultdict(list)
    row_counts = Counter()
    for f in files:
        row_counts[f.table] += len(f.kept)
        for name in f.columns if f.kept else []:
            column_values[f.table, name] += filter(
                None, (parse_field(r.get(name), "string") for r in f.kept)
            )

    def infer_type(texts: list[str]) -> str:
        candidate_types = (
            ("bigint", "double", "boolean", "string") if texts else ("double",)
        )
        return next(
            dtype
            for dtype in candidate_types
            if all(parse_field(text, dtype) is not None for text in texts)
        )

    return [
        (t, c, infer_type(v), len(v), row_counts[t] - len(v))
        for (t, c), v in column_values.items()
    ]


def expected_bad_lines(files: list[CsvFile]) -> list[tuple]:
    return [
        (
            f.path,
            n,
            len(row),
            len(f.header),
            "dropped" if len(row) > len(f.header) else "padded",
        )
        for f in files
        for n, row in enumerate(f.records, 1)
        if len(row) != len(f.header)
    ]


def expected_schema_drift(files: list[CsvFile]) -> list[tuple]:
    drift_rows = []
    files_with_header = sorted((f for f in files if f.header), key=lambda f: f.path)
    for f in files_with_header:
        schema_counts = Counter(
            tuple(other.columns)
            for other in files_with_header
            if other.table == f.table
        )
        baseline_columns = list(schema_counts.most_common(1)[0][0])
        if f.columns != baseline_columns:
            shared_columns = [
                [name for name in dict.fromkeys(left) if name in right]
                for left, right in (
                    (baseline_columns, f.columns),
                    (f.columns, baseline_columns),
                )
            ]
            missing = [name for name in baseline_columns if name not in f.columns]
            extra = [name for name in f.columns if name not in baseline_columns]
            drift_rows.append(
                (
                    f.path,
                    f.table,
                    missing,
                    extra,
                    shared_columns[0] != shared_columns[1],
                )
            )
    return drift_rows


def expected_encoding_audit(files: list[CsvFile]) -> list[tuple]:
    audit_rows = []
    for f in files:
        lines = io.BytesIO(f.content).readlines()
        invalid_count = sum(not is_utf8(line) for line in lines)
        valid_ratio = (len(lines) - invalid_count) / len(lines) if lines else None
        has_bom = f.content.startswith(b"\xef\xbb\xbf")
        audit_rows.append(
            (
                f.path,
                len(f.content),
                len(lines),
                invalid_count,
                has_bom,
                f.encoding,
                valid_ratio,
            )
        )
    return audit_rows
