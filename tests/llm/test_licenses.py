from tests.llm.corpus import collect_by_doc_id, create_documents_df, generate_sentence
from tests.support import get_data_dir, collect_sorted_tuples
from tillstream.llm import queries
from tillstream.llm.license_rules import SENTENCE_PATTERNS
from tillstream.llm.licenses import scan_licenses
from tillstream.llm.tables import read_documents

MIT = """/* Copyright (c) 2020 Example Inc. All rights reserved.
 *
 * Permission is hereby granted, free of charge, to any person obtaining
 * a copy of this software, to deal in the Software, subject to the following conditions:
 *
 * The above copyright notice and this permission notice shall be included in
 * all copies or substantial portions of the Software.
 *
 * THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND. */"""
BSD_GRANT = "Redistribution and use in source and binary forms, with or without modification, are permitted if:\n"
BSD_SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = "3. Neither name may be used to endorse or promote products derived from this software.\n"
GPL = """# This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}
# General Public License as published by the Free Software Foundation; either version {} of the License."""

CASES = {
    MIT: (["MIT"], "permissive"),
    BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE: (["BSD-2-Clause"], "permissive"),
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE + BSD_GRANT: (["unknown"], "unknown"),
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + "One. Two. Three.\n"
    + BSD_BINARY_CLAUSE: (["unknown"], "unknown"),
    GPL.format("", "2"): (["GPL-2.0"], "copyleft"),
    GPL.format("Lesser", "2.1"): (["LGPL-2.1"], "copyleft"),
    GPL.format("Affero", "3") + "\n" + MIT: (["AGPL-3.0", "MIT"], "copyleft"),
    "This form is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: Apache-2.0 OR MIT\nint main": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "Text is available under the Creative Commons Attribution-ShareAlike Licence.": (
        ["CC-BY-SA"],
        "copyleft",
    ),
    "Licensed under CC BY-NC-ND 4.0. Licensed under CC BY-NC-ND 4.0.": (
        ["CC-BY-NC-ND"],
        "restricted",
    ),
    "Licensed under the Example Community Terms.": (["unknown"], "unknown"),
    f"{generate_sentence(200_000)}\nALL RIGHTS RESERVED": (
        ["all-rights-reserved"],
        "proprietary",
    ),
    "She studied at MIT and wrote about the Apache License, Version 2.0.": ([], None),
    "This file is not licensed under the MIT License.": ([], None),
    "": ([], None),
    None: ([], None),
}

LICENSE_NAMES = (
    "MIT, Expat, ISC, zlib, _MIT_, MIT-style, Apache 2, BSD-2-Clause, new BSD, BSL-1.0, GPLv2, GPLv3, LGPL 2.1, "
    "LGPL 3, AGPL, GFDL, MPL 2, EPL, CC0, Creative Commons Zero, Unlicense, CC BY, CC BY-SA, CC BY-ND, CC BY-NC, "
    "CC BY-NC-SA, CC BY-NC-ND"
).split(", ")
CLAUSES = [
    *MIT.split("\n *\n"),
    *[BSD_GRANT, BSD_SOURCE_CLAUSE, BSD_BINARY_CLAUSE, BSD_ENDORSEMENT_CLAUSE],
    "Copyright 2020 Example Inc.",
    "All rights reserved.",
    "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is granted.",
    "All advertising materials mentioning features or use of this software must display this line.",
    "Permission is granted to anyone to use this software for any purpose, including commercial applications.",
    "The origin of this software must not be misrepresented.",
    "This is free and unencumbered software released into the public domain.",
    "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software.",
    "Apache License, Version 2.0, January 2004",
    "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    "GNU General Public License, Version 2, June 1991",
    "GNU General Public License, Version 3, 29 June 2007",
    "Everyone is permitted to copy and distribute verbatim copies of this license document.",
]


def test_detects_licenses_from_ordered_sentences(spark):
    rows = collect_by_doc_id(scan_licenses(create_documents_df(spark, CASES)))
    assert [(row["licenses"], row["category"]) for row in rows] == list(CASES.values())
    assert rows[0]["sentence_ids"] == [
        "copyright",
        "all-rights",
        "mit-grant",
        "mit-notice",
        "as-is",
    ]


def test_keyword_prefilter_does_not_change_results(spark, monkeypatch):
    grants = [f"Released under, at your option, {name}." for name in LICENSE_NAMES]
    docs = create_documents_df(
        spark,
        ["Released under either MIT or ISC.", "Kaffee mit Milch.", *grants, *CLAUSES],
    )
    prefiltered_rows = collect_by_doc_id(scan_licenses(docs))
    monkeypatch.setattr("tillstream.llm.licenses.KEYWORDS", "")
    assert prefiltered_rows == collect_by_doc_id(scan_licenses(docs))
    assert [row["licenses"] for row in prefiltered_rows[:2]] == [["ISC", "MIT"], []]
    assert {name for row in prefiltered_rows for name in row["sentence_ids"]} == set(
        SENTENCE_PATTERNS
    )


def test_sample_data_licenses_match_notices(spark):
    license_by_notice = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "all-rights-reserved",
    }
    texts = collect_sorted_tuples(
        read_documents(spark, get_data_dir("sf0.01")), "doc_id", "text"
    )
    expected = [
        [name for notice, name in license_by_notice.items() if notice in text]
        for _, text in texts
    ]
    assert (
        any(expected)
        and collect_by_doc_id(
            queries.document_licenses(spark, get_data_dir("sf0.01")), "licenses"
        )
        == expected
    )
