"""Short licence notices as projects write them, and sentences that callers bring."""

from __future__ import annotations

from shoplens.llm.license_scan import scan_licenses

BSD_REGENTS = """Redistribution and use in source and binary forms, with or without modification, are permitted:
1. Redistributions of source code must retain the above copyright notice.
2. Redistributions in binary form must reproduce the above copyright notice.
3. Neither the name of the University nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS'' AND ANY EXPRESS WARRANTIES ARE DISCLAIMED."""
GNU = "You can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation; {}"

NOTICES = {
    "Released under CC BY 4.0.": ["CC-BY-4.0"],
    "Released under\n CC BY\n4.0.": ["CC-BY-4.0"],
    "# SPDX-License-Identifier: MIT\nimport os": ["MIT"],
    "/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note OR BSD-3-Clause) */": ["GPL-2.0-only", "BSD-3-Clause"],
    GNU.format("Lesser ", "either\nversion 2.1 of the License, or (at your option) any later version."): ["LGPL-2.1-or-later"],
    GNU.format("", "version 2 of the License."): ["GPL-2.0-only"],
    GNU.format("", "either version 2 of the License, or (at your option) any later version."): ["GPL-2.0-or-later"],
    BSD_REGENTS: ["BSD-3-Clause"],
    "Licensed under the Apache License 2.0.": ["Apache-2.0"],
    "This work has a Creative Commons Attribution 4.0\nInternational licence.": ["CC-BY-4.0"],
    "This is not released under the MIT License.": [],
    "This is released under the MIT License, not a commercial one.": ["MIT"],
}


def test_short_notices(spark):
    docs = spark.createDataFrame(list(enumerate(NOTICES)), "doc_id int, text string")
    found = {r.doc_id: r.licenses for r in scan_licenses(docs).collect()}
    assert found == dict(enumerate(NOTICES.values()))


def test_sentences_of_the_caller_need_no_word_about_licensing(spark):
    docs = spark.createDataFrame([(1, "Share it with your\nneighbours. Twice!"), (2, "Share it.")], "doc_id int, text string")
    found = scan_licenses(docs, {"share": "share it with your neighbours"}, [("Neighbourly", ["share"])])
    assert {r.doc_id: (r.licenses, r.unknown_sentences) for r in found.collect()} == {1: (["Neighbourly"], 0), 2: ([], 0)}
