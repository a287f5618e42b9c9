from __future__ import annotations

import textwrap

import pytest

from clinstar.llm.license_scan import NoticeIndex, scan_licenses
from clinstar.llm.license_templates import NOTICES, TEXTS

MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction."


def test_notices_and_inheritance(spark):
    rows = [
        (1, "repo/LICENSE", f"Copyright someone\n\n{MIT}"),
        (2, "repo/src/a.py", "print(1)"),
        (3, "repo/src/deep/er/b.py", None),
        (4, "repo/vendor/COPYING", "This program is free. Licensed under the Apache License, Version 2.0."),
        (5, "repo/vendor/x/c.c", ""),
        (6, "repo/vendor/x/d.c", "# Released under the MIT License.\ncode"),
        (7, "other/e.py", "we may need a licence for the dog"),
        (8, None, "text"),
        (9, "top.txt", "text " * 50_000),
        (9, "top.txt", "text " * 50_000),
    ]
    files = spark.createDataFrame([(*r, "x", "x") for r in rows], "file_id long, path string, text string, license string, folder string")
    found = scan_licenses(files).collect()
    assert len(found) == len(rows)
    got = {r.file_id: (r.license, r.basis, r.found_in) for r in found}
    assert got == {
        1: ("MIT", "notice", None),
        2: ("MIT", "inherited", "repo"),
        3: ("MIT", "inherited", "repo"),
        4: ("Apache-2.0", "notice", None),
        5: ("Apache-2.0", "inherited", "repo/vendor"),
        6: ("MIT", "notice", None),
        7: (None, "none", None),
        8: (None, "none", None),
        9: (None, "none", None),
    }
    assert scan_licenses(files.limit(0)).count() == 0


@pytest.mark.parametrize("name", TEXTS)
def test_whole_licence_texts(name):
    text = "\n".join(textwrap.wrap(TEXTS[name], 70)).replace("copyright holder nor", "Example Project nor")
    index = NoticeIndex(NOTICES)
    for file in (f"Copyright (c) 2020 Someone\n\n{text}\n", textwrap.indent(f"Copyright Someone\n\n{text}\n", "# ", lambda _: True) + "\nimport os\n" * 50):
        similarity, found = index.find(file)
        assert found == name and similarity > 0.9


def test_headings_and_headers_of_related_licences():
    header = """# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version.
#
# This library is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY."""
    heading = "                    GNU AFFERO GENERAL PUBLIC LICENSE\n                       Version 3, 19 November 2007\n\n Copyright"
    index = NoticeIndex(NOTICES)
    assert index.find(header)[1] == "LGPL-2.1" and index.find(heading)[1] == "AGPL-3.0"


@pytest.mark.parametrize(
    "text, expected",
    [
        ("// SPDX-License-Identifier: MIT\nint x;", "MIT"),
        ("/* SPDX-License-Identifier: apache-2.0 */", "Apache-2.0"),
        ("<!-- SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0) or MIT -->", "(GPL-2.0-only WITH Classpath-exception-2.0) OR MIT"),
        ("# SPDX-License-Identifier: MIT OR Apache-2.0\n# SPDX-License-Identifier: CC0-1.0", "(MIT OR Apache-2.0) AND CC0-1.0"),
        ("# SPDX-License-Identifier:\n", None),
        ("Licensed under the Apache License, Version 2.0 or the MIT License", "Apache-2.0 OR MIT"),
        ("// Licensed under the Apache License, Version 2.0 <LICENSE-APACHE or\n// https://www.apache.org/licenses/LICENSE-2.0> or the MIT license\n// <LICENSE-MIT>, at your option.", "Apache-2.0 OR MIT"),
        ("Released under the MIT License or later", "MIT"),
    ],
)
def test_identifiers_and_choices(text, expected):
    similarity, found = NoticeIndex(NOTICES).find(text)
    assert (found if similarity >= 0.8 else None) == expected


def test_own_identifier_comes_before_the_directory(spark):
    rows = [(1, "r/LICENSE", "Released under the MIT License."), (2, "r/a.c", "// SPDX-License-Identifier: Apache-2.0"), (3, "r/b.c", "")]
    files = spark.createDataFrame(rows, "file_id long, path string, text string")
    assert {r.file_id: r.license for r in scan_licenses(files).collect()} == {1: "MIT", 2: "Apache-2.0", 3: "MIT"}
