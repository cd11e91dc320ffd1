"""Default catalog for the license scan: public license texts and the notices that refer to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so"""
_MIT_CONDITION = """, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software"""
_MIT_DISCLAIMER = """. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted"""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""
_ISC_DISCLAIMER = """. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission.
"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

# Full license texts, keyed by SPDX identifier.
LICENSE_TEXTS = {
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "BSD-2-Clause": _BSD_CLAUSES + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CLAUSES + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "MIT": _MIT_GRANT + _MIT_CONDITION + _MIT_DISCLAIMER,
    "MIT-0": _MIT_GRANT + _MIT_DISCLAIMER,
}

# Precomputed `licenses.compute_digests` values for long licenses, with and without any appendix.
LICENSE_DIGESTS = {
    "Apache-2.0": [-7847177655363759434, 1589137605632467333],
    "Artistic-1.0-Perl": [769902312949813830],
    "CC0-1.0": [-3497201178359514744],
    "GFDL-1.2": [-7129746693464626377],
    "GFDL-1.3": [-8643869308285117435],
    "GPL-1.0": [1872744368156391641, 236510334422842345],
    "GPL-2.0": [-2811039091144296974, -2195128666236978522],
    "GPL-3.0": [-8261504924897785660, 566915742400831894],
    "LGPL-2.0": [-4979089106088089534, 2436079748822998069],
    "LGPL-2.1": [-1448241042090804471, 7586853811326752963],
    "LGPL-3.0": [5545908631551560975],
    "MPL-1.1": [567595283404658600],
    "MPL-2.0": [2724385409491063454],
}

# Aliases used in notices and titles, in addition to the SPDX identifier.
_LICENSE_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License 3", "GNU AGPL 3", "AGPL 3"],
    "Apache-2.0": ["Apache License 2.0", "Apache License 2", "Apache 2"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "GPL-2.0": ["GNU General Public License 2", "GNU GPL 2", "GPL 2"],
    "GPL-3.0": ["GNU General Public License 3", "GNU GPL 3", "GPL 3"],
    "LGPL-2.1": ["GNU Lesser General Public License 2.1", "GNU LGPL 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License 3", "GNU LGPL 3", "LGPL 3"],
    "MPL-2.0": ["Mozilla Public License 2.0"],
    "Unlicense": [],
}

# Creative Commons Attribution variants: SPDX identifier suffix -> additional conditions.
_CREATIVE_COMMONS_CONDITIONS = {
    "": "",
    "-SA": "ShareAlike",
    "-ND": "NoDerivatives",
    "-NC": "NonCommercial",
    "-NC-SA": "NonCommercial ShareAlike",
    "-NC-ND": "NonCommercial NoDerivatives",
}


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return one row per full license text or notice, with `license_id` and either `text` or `digest`."""
    aliases_by_id = {license_id: [] for license_id in LICENSE_TEXTS} | _LICENSE_NAMES
    for suffix, conditions in _CREATIVE_COMMONS_CONDITIONS.items():
        for version, scope in (("3.0", "Unported"), ("4.0", "International")):
            name = f"Creative Commons Attribution {conditions} {version}"
            aliases_by_id[f"CC-BY{suffix}-{version}"] = [name, f"{name} {scope}"]
    text_rows = [
        (license_id, template.format(name))
        for license_id, aliases in aliases_by_id.items()
        for name in (license_id, *aliases)
        for template in ("Licensed under {}", "Licensed under {} License")
    ]
    text_rows += [
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in aliases_by_id
    ]
    text_rows += [
        (license_id, title.format(license_id) + text)
        for license_id, text in LICENSE_TEXTS.items()
        for title in ("", "{} License\n", "The {0} License ({0})\n")
    ]
    digest_rows = [
        (license_id, None, digest)
        for license_id, digests in LICENSE_DIGESTS.items()
        for digest in digests
    ]
    rows = [*((*row, None) for row in text_rows), *digest_rows]
    return spark.createDataFrame(rows, "license_id string, text string, digest long")
