"""Test license detection. All copyright holders are fictional."""

from __future__ import annotations

import re
import textwrap
from pathlib import Path

import pyarrow as pa
import pytest

from starloom.llm.known_licenses import LICENSE_DIGESTS, LICENSE_TEXTS, known_licenses
from starloom.llm.licenses import compute_digests, scan_licenses
from starloom.llm.queries import document_licenses
from tests.llm.corpus import make_documents, edge_case_texts, sample_rows
from tests.support import collect_sorted_rows, sample_data_path


def test_digest_ignores_formatting_but_detects_word_changes():
    for text in LICENSE_TEXTS.values():
        respelled = text.replace("sublicense", "sub-licence").replace("HOLDER", "owner")
        variants = [
            *(textwrap.fill(text, width) for width in range(30, 90, 7)),
            f"Copyright (c) 2031 Ann Example\nAll rights reserved.\n\n{text.upper()}",
            " * © Example Ltd\r\n * "
            + respelled.replace('"', "”").replace("\n", "\r\n * "),
        ]
        original_digest, *variant_digests, changed_digest = compute_digests(
            pa.array([text, *variants, text.replace(" ANY ", " SOME ")])
        )
        assert (
            set(variant_digests) == {original_digest}
            and changed_digest != original_digest
        )
    assert len(set(compute_digests(pa.array(list(LICENSE_TEXTS.values()))))) == len(
        LICENSE_TEXTS
    )


def test_matches_only_whole_texts_and_whole_lines(spark):
    rows = [
        (
            1,
            f"The MIT Licence (MIT)\n\nCopyright 2031 Ann Example\n{LICENSE_TEXTS['MIT']}",
        ),
        (
            2,
            "Words.\nDistributed under the terms of the GNU GPL v3\n// SPDX-License-Identifier: ISC",
        ),
        (
            3,
            "It is not licensed under the MIT License.\nLicensed under CC BY-NC 4.0 and others.",
        ),
        (4, LICENSE_TEXTS["MIT"] + " The Software shall be used for good."),
        (5, "Copyright 2031 Ann Example\n---"),
        *edge_case_texts(),
    ]
    actual = collect_sorted_rows(
        scan_licenses(make_documents(spark, rows), known_licenses(spark))
    )
    assert actual[1:3] == [
        (1, "MIT", ["MIT"], []),
        (2, None, ["GPL-3.0", "ISC"], [1, 2]),
    ]
    assert [actual[0], *actual[3:]] == [
        (n, None, [], []) for n in (None, 3, 4, 5, *range(901, 906))
    ]


def test_ties_and_empty_tables(spark, no_broadcasts):
    licenses = [
        ("b", "Ours."),
        ("a", "ours"),
        ("a", "ours"),
        (None, "ours"),
        ("c", None),
        ("d", "..."),
    ]
    licenses = spark.createDataFrame(licenses, "license_id string, text string")
    docs_df = make_documents(spark, [(1, "OURS!"), (2, "")])
    assert collect_sorted_rows(scan_licenses(docs_df, licenses)) == [
        (1, "a", ["a", "b"], [0]),
        (2, None, [], []),
    ]
    assert collect_sorted_rows(
        scan_licenses(docs_df, licenses.limit(0)), "licenses"
    ) == [([],), ([],)]
    assert scan_licenses(docs_df.limit(0), licenses).isEmpty()


def test_ignores_only_the_copyright_sentence(spark):
    mit = " ".join(LICENSE_TEXTS["MIT"].split())
    expected_by_text = {
        "Copyright 2020 Ann. Licensed under the MIT License.": "MIT",
        "(c) 2020 Dr. A. B. Example <ann@mail.example>; licensed under MIT": "MIT",
        f"Copyright 2020 Ann. All rights reserved. {mit}": "MIT",
        f"MIT License Copyright (c) 2020 Ann Example {mit}": "MIT",
        f"Copyright © 2020 Example, Inc. and its affiliates.\n{mit}": "MIT",
        f"{mit}\nCopyright 2020 Ann. Commercial use is forbidden.": None,
    }
    result_df = scan_licenses(
        make_documents(spark, enumerate(expected_by_text)), known_licenses(spark)
    )
    assert collect_sorted_rows(result_df, "doc_id", "license") == list(
        enumerate(expected_by_text.values())
    )


def test_detects_long_licenses_from_system_files(spark):
    license_dir = Path("/usr/share/common-licenses")
    paths = {
        name: license_dir / re.sub(r"(?<=GPL-\d)\.0|-1.0-Perl", "", name)
        for name in LICENSE_DIGESTS
    }
    if not all(path.exists() for path in paths.values()):
        pytest.skip("this system has no copies of the licences")
    texts = [(name, path.read_text()) for name, path in paths.items()]
    common_licenses = [
        (name, text)
        for name, text in texts
        if name in ("Apache-2.0", "GPL-3.0", "MPL-2.0")
    ]
    texts += [
        (name, textwrap.fill(" ".join(text.upper().split()), 200))
        for name, text in common_licenses
    ]
    apache = paths["Apache-2.0"].read_text()
    texts += [
        (
            "Apache-2.0",
            apache.replace("[yyyy] [name of copyright owner]", "2031 Ann Example"),
        )
    ]
    texts += [("Apache-2.0", apache.partition("APPENDIX")[0])]
    docs_df = make_documents(spark, [(n, text) for n, (_, text) in enumerate(texts)])
    actual = collect_sorted_rows(
        scan_licenses(docs_df, known_licenses(spark)), "doc_id", "license"
    )
    assert actual == [(n, name) for n, (name, _) in enumerate(texts)]


def test_license_query_matches_python_reference(spark):
    def normalize(line: str) -> str:
        line = re.sub(r"(copyright|©).*?(\. |$)|all rights reserved", "", line.lower())
        line = re.sub(
            r"^\W*(this \w+ is )?(licen[cs]ed|released|distributed) under (the )?",
            "under",
            line,
        )
        return re.sub(r"\W|\bv(ersion)? ?(?=\d)", "", line)

    license_by_text = {
        normalize(text): name
        for name, text, _ in known_licenses(spark).collect()
        if text
    }
    expected = [
        (
            n,
            sorted(
                {license_by_text.get(normalize(line)) for line in text.split("\n")}
                - {None}
            ),
        )
        for n, text in sample_rows("documents", "doc_id", "text")
    ]
    actual = collect_sorted_rows(
        document_licenses(spark, sample_data_path("sf0.01")), "doc_id", "licenses"
    )
    assert actual == sorted(expected) and any(names for _, names in actual)
