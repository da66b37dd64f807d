"""Built-in license catalog: full text of short licenses, digests of long ones, and one-line notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import create_literal_df

# License texts as published by their authors, excluding copyright lines.
MIT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC_TEMPLATE = """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD_TEMPLATE = """\
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

{0} Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

{1} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.

{2}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """\
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""

_ZLIB = """\
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software.
If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is
not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.
3. This notice may not be removed or altered from any source distribution.
"""

_APACHE_HEADER = """\
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""

# License texts by SPDX ID. BSD clauses can be numbered or bulleted, and ISC also has an older wording.
LICENSE_TEXTS = {
    "0BSD": [_ISC_TEMPLATE.format(condition="")],
    "Apache-2.0": [_APACHE_HEADER],
    "BSD-2-Clause": [
        _BSD_TEMPLATE.format("1.", "2.", ""),
        _BSD_TEMPLATE.format("*", "*", ""),
    ],
    "BSD-3-Clause": [
        _BSD_TEMPLATE.format("1.", "2.", f"3. {_BSD_THIRD_CLAUSE}"),
        _BSD_TEMPLATE.format("*", "*", f"* {_BSD_THIRD_CLAUSE}"),
    ],
    "ISC": [
        _ISC_TEMPLATE.format(condition=_ISC_CONDITION).replace("and/or", word)
        for word in ("and/or", "and")
    ],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
    "MIT": [MIT],
    "Zlib": [_ZLIB],
}

# (SPDX ID, digest) for long licenses, as computed by scan_licenses from the published text. Apache-2.0 has three
# variants: the full text, without the appendix, and also without the closing line before the appendix.
LICENSE_DIGESTS = [
    ("Apache-2.0", "8f51ba8004cece4e9d5f77fc6497659790f5e4ca8bc9b063bfdb39f261c78d01"),
    ("Apache-2.0", "d85e2fc8d2b2e4dd37900d94ad901578accae3057522a61d865f1d2a5ea6157a"),
    ("Apache-2.0", "9af50204404b193600598039fdfe2c7ea630aac23fce5d224a1c0ca02b2428c7"),
    (
        "Artistic-1.0-Perl",
        "e963bc30f4d3c45f45030c34409ee37315564625649c1394e32bb5ddd99e01b2",
    ),
    ("CC0-1.0", "de4b88a2c819a4661af54f735069ed878216da8b4992b919b84afa18cfc0e54c"),
    ("GFDL-1.2", "610a138d87da06825fd88410f8b5de6e6d73095bf2cce810bd5b4d0941534083"),
    ("GFDL-1.3", "b5e307004380d05e7d0e039a9c4d1f3c7c3da7c81fa630832109ba92f6f1a962"),
    ("GPL-1.0", "160c74cee4013ca5418bd3648b4e205c6e0d38b5507407deffe7f5a5a9f31b60"),
    ("GPL-2.0", "652aa03b0e13f5393ad2f49e9e203ef509d88747d904ab36b7ff23bc92c4a6f6"),
    ("GPL-3.0", "eaab5d82fdcca441d83a1913bbf07e4de3a739e190578c0bffde24f84e93bb2a"),
    ("LGPL-2.0", "5df277a264b0db9f656dea052fa76d8fbe46620768b01b8f09f76ef719771d95"),
    ("LGPL-2.1", "659bfcbba21e743ae02dd4d5518f6bf275275dfe701b5ff9c9b8d21e24d85589"),
    ("LGPL-3.0", "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be"),
    ("MPL-1.1", "ec2505010c58b36183acaffa047c9588d0c5f52ad0f82d1788e779cac50f2c0e"),
    ("MPL-2.0", "0c0e48da106b389986ac108e2ee0ad1c64670b63f2fbe0703edcbaedb049daa8"),
]

# License names used in titles and notices, by SPDX ID.
LICENSE_NAMES = {
    "0BSD": ["BSD Zero Clause License"],
    "AGPL-3.0": [
        "GNU Affero General Public License, version 3",
        "GNU Affero General Public License v3.0",
        "AGPLv3",
    ],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache Software License 2.0",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-NC-ND-4.0": [
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"
    ],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0"],
    "GPL-2.0": [
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
        "GPLv2",
    ],
    "GPL-3.0": [
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
        "GPLv3",
    ],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "MIT": ["MIT License", "MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "Zlib": ["zlib License"],
}

# Opening phrases of one-line license notices.
NOTICE_PREFIXES = [
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
]


def generate_license_variants() -> list[tuple[str, str]]:
    """Return (license_id, text) pairs: each text with and without a title, and notices for each name and article."""
    variants = []
    for license_id, texts in LICENSE_TEXTS.items():
        titles = [
            "",
            *(
                f"{article}{name}\n"
                for name in LICENSE_NAMES.get(license_id, [])
                for article in ("", "The ")
            ),
        ]
        variants += [(license_id, title + text) for text in texts for title in titles]
    for license_id, names in LICENSE_NAMES.items():
        aliases = [
            article + name
            for name in (license_id, *names)
            for article in ("", "the ", "a ")
        ]
        variants += [
            (license_id, f"{prefix} {name}.")
            for prefix in NOTICE_PREFIXES
            for name in aliases
        ]
        variants.append((license_id, f"SPDX-License-Identifier: {license_id}"))
    return variants


def build_license_catalog(spark: SparkSession) -> DataFrame:
    """Return the catalog as rows of ``license_id`` and ``text`` or ``canonical_digest``. Callers can add their own."""
    records = [
        {"license_id": license_id, "text": text}
        for license_id, text in generate_license_variants()
    ]
    records += [
        {"license_id": license_id, "canonical_digest": digest}
        for license_id, digest in LICENSE_DIGESTS
    ]
    return create_literal_df(
        spark, records, "license_id string, text string, canonical_digest string"
    )
