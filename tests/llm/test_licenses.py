"""Test license detection on common notice formats. The copyright holders are fictitious."""

from sheetpanel.llm import queries
from sheetpanel.llm.licenses import scan_licenses
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, corpus
from tests.samples import read_rows

BSD_LICENSE_PARTS = [
    "Copyright (c) 2004 Jo Example. All rights reserved.\n",
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"
    " the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. The name of the author may not be used to endorse or promote products\n   derived from this software"
    " without specific prior written permission.",
    'THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.',
]
MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining\na copy of this software, to deal in it,"
    " subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be included"
    " in all copies."
)

NOTICES = {
    "\n".join(BSD_LICENSE_PARTS).replace("\n", "\n * "): (
        ["BSD-3-Clause"],
        "permissive",
    ),
    "\n".join(BSD_LICENSE_PARTS[:4] + BSD_LICENSE_PARTS[5:]).replace("\n", "\r\n# "): (
        ["BSD-2-Clause"],
        "permissive",
    ),
    "\n".join([BSD_LICENSE_PARTS[1], BSD_LICENSE_PARTS[3], BSD_LICENSE_PARTS[2]]): (
        [],
        None,
    ),
    "\n".join(
        [
            *BSD_LICENSE_PARTS[1:3],
            "You need a paid licence for that.",
            BSD_LICENSE_PARTS[3],
        ]
    ): ([], None),
    MIT: (["MIT"], "permissive"),
    f"{LONG_TEXT}\nRELEASED  UNDER THE *MIT* LICENCE.": (["MIT"], "permissive"),
    "import os\n// SPDX-License-Identifier: Apache-2.0\nint main": (
        ["Apache-2.0"],
        "permissive",
    ),
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General"
    " Public License as published by the Free Software Foundation; either version 2.1.": (
        ["LGPL-2.1"],
        "copyleft",
    ),
    "Distributed under the GPLv2.": (["GPL-2.0"], "copyleft"),
    "This file is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Code released under the MIT License. Text is available under a Creative Commons"
    " Attribution-NonCommercial-ShareAlike 4.0 licence.": (
        ["CC-BY-NC-SA-4.0", "MIT"],
        "non-commercial",
    ),
    "© 2020 Example Ltd. All rights\nreserved.": (
        ["LicenseRef-All-Rights-Reserved"],
        "proprietary",
    ),
    "© 2020 Example Ltd. All rights reserved. Licensed under the Apache License 2.0.": (
        ["Apache-2.0"],
        "permissive",
    ),
    "This text is in the public domain.": (
        ["LicenseRef-Public-Domain"],
        "public-domain",
    ),
    "This is not licensed under the GPL. She studied at MIT and lost her driving license.": (
        [],
        None,
    ),
}


def test_detects_licenses_and_handles_edge_cases(spark):
    result_df = scan_licenses(
        corpus(spark, [*enumerate(NOTICES), *EDGE_CASE_ROWS])
    ).drop("sentence_ids")
    expected = [
        (doc_id, *license_info) for doc_id, license_info in enumerate(NOTICES.values())
    ]
    assert_same_rows(
        result_df, expected + [(doc_id, [], None) for doc_id, _ in EDGE_CASE_ROWS]
    )


def test_sentences_are_listed_in_order(spark):
    text = "Copyright 2001 Jo Example. Good morning. Ask us for a license. All rights reserved."
    assert scan_licenses(corpus(spark, [(1, text)])).first().sentence_ids == [
        "copyright",
        "unknown",
        "rights-reserved",
    ]


def test_sample_corpus_licenses_match_keyword_search(spark, sample_dir):
    license_by_keyword = {
        "APACHE": "Apache-2.0",
        "BY-NC": "CC-BY-NC-4.0",
        "GNU": "GPL-3.0",
        "RESERVED": "LicenseRef-All-Rights-Reserved",
        "RELEASED": "MIT",
    }
    documents = read_rows(sample_dir, "documents")
    expected = {
        row["doc_id"]: tuple(
            license_by_keyword[keyword]
            for keyword in license_by_keyword
            if keyword in row["text"].upper()
        )
        for row in documents
    }
    assert (
        dict(
            collect_rows(
                queries.document_licenses(spark, sample_dir).select(
                    "doc_id", "licenses"
                )
            )
        )
        == expected
    )


def test_empty_corpus_returns_no_rows(spark):
    assert scan_licenses(corpus(spark, [])).collect() == []
