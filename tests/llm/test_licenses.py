"""Tests for licence detection, using notices assembled from public licence texts."""

import random
import re

from rosterlake.llm.licenses import scan_licenses
from tests.compare import get_executed_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

BSD = """/* Copyright (c) 2001 Example Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary
 * forms, with or without modification, are permitted provided that these conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
ENDORSEMENT = """ * 3. Neither the name of Example nor the names of its contributors may be used to
 *    endorse or promote products derived from this software without permission.
"""
MIT_GRANT = "# Permission is hereby granted, free of charge,\n# to any person obtaining a copy. "
MIT_NOTICE = (
    "The above copyright notice and this permission notice shall be included in it. "
)
AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND. '
GNU = """; This program is free software; you can redistribute it and/or modify it under the terms
; of the GNU {}General Public License as published by the Free Software Foundation; either
; version {} of the License, or (at your option) any later version."""
GNU_TEXT = """GNU {}GENERAL PUBLIC LICENSE
Version {}

Everyone is permitted to copy and distribute verbatim copies
of this license document, but changing it is not allowed.
"""
TERMS = "It may be linked with a work licensed under other terms. "
APACHE_TITLE = "Apache License\nVersion 2.0, January 2004\n\n"
APACHE_TERMS = (
    '"License" shall mean the terms and conditions for use, reproduction, and more.'
)
APACHE_HEADER = """# Licensed under the Apache License, Version 2.0 (the "License").
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS."""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted"""
ISC_NOTICE = (
    ", if the above copyright notice and this permission notice appear in all copies. "
)
ZLIB = """Permission is granted to anyone to use this software for any purpose.
1. The origin of this software must not be misrepresented.
2. Altered source versions must be plainly marked as such, and not as the original software."""

CASES = [
    ("Released under the MIT License.", ["MIT"], "permissive"),
    (
        "junk |\nLicensed under the Apache License, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "It is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    (
        "Available under a Creative Commons Attribution-ShareAlike Licence",
        ["CC-BY-SA"],
        "copyleft",
    ),
    ("ALL RIGHTS RESERVED", ["All-Rights-Reserved"], "proprietary"),
    (
        "// SPDX-License-Identifier: MIT OR Apache-2.0",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    ("// SPDX-License-Identifier: MIT\nint main() {}", ["MIT"], "permissive"),
    (
        "Subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    (GNU.format("", 2), ["GPL-2.0"], "copyleft"),
    (GNU.format("Lesser ", 2.1), ["LGPL-2.1"], "weak_copyleft"),
    (BSD + AS_IS, ["BSD-2-Clause"], "permissive"),
    (BSD + ENDORSEMENT + AS_IS, ["BSD-3-Clause"], "permissive"),
    (MIT_GRANT + MIT_NOTICE + AS_IS, ["MIT"], "permissive"),
    (MIT_GRANT + AS_IS, ["MIT-0"], "permissive"),
    (MIT_NOTICE + MIT_GRANT, ["Unknown"], "unknown"),
    (
        "Licensed under the Example Licence. Released under CC0.",
        ["CC0-1.0", "Unknown"],
        "unknown",
    ),
    (GNU_TEXT.format("", "3, 29 June 2007") + TERMS * 5000, ["GPL-3.0"], "copyleft"),
    (GNU_TEXT.format("LESSER ", "2.1, February 1999"), ["LGPL-2.1"], "weak_copyleft"),
    (TERMS + GNU_TEXT.format("", "2, June 1991"), ["GPL-2.0", "Unknown"], "unknown"),
    (APACHE_TITLE + APACHE_TERMS, ["Apache-2.0"], "permissive"),
    (APACHE_TERMS + " " + APACHE_TITLE, [], "none"),
    (APACHE_HEADER, ["Apache-2.0"], "permissive"),
    (
        "Subject to the terms of the Mozilla Public License,\nv. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    (ISC_GRANT + ISC_NOTICE + AS_IS, ["ISC"], "permissive"),
    (f"{ISC_GRANT}. {AS_IS}", ["0BSD"], "permissive"),
    (AS_IS + ZLIB, ["Zlib"], "permissive"),
    ("A program is any work licensed under this License.", [], "none"),
    ("This is not licensed under the MIT License.", [], "none"),
    ("Software mit einer Lizenz. The Apache lost a driving license.", [], "none"),
    (
        generate_text(random.Random(1), 30_000) + ". Released under GPLv2." * 50,
        ["GPL-2.0"],
        "copyleft",
    ),
    *((text, [], "none") for text in EDGE_CASE_TEXTS),
]


def test_detects_licenses_from_ordered_sentences(spark):
    result = scan_licenses(documents(spark, enumerate(text for text, _, _ in CASES)))
    rows = sorted(result.collect())
    assert [(row.licenses, row.category) for row in rows] == [
        case[1:] for case in CASES
    ]
    assert rows[13].sentences == ["mit-grant", "mit-notice", "as-is"]
    assert not re.search("Python|Exchange", get_executed_plan(result))


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    result = scan_licenses(documents(spark, [(None, CASES[0][0])] * 2))
    assert result.collect() == [(None, ["MIT"], "permissive", ["MIT"])] * 2
    assert scan_licenses(documents(spark, [])).collect() == []
