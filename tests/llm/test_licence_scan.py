"""Test licence detection from sequences of known sentences. All copyright holders are fictitious."""

from shelfrank.llm.licence_rules import (
    CATEGORIES,
    KNOWN_SENTENCES,
    LEGAL_WORDS,
    LICENCE_RULES,
)
from shelfrank.llm.licence_scan import scan_licences
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, corpus, prose

BSD = """/*
 * Copyright (c) 2019 Example Works. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
ENDORSEMENT = """ * 3. Neither the name of the holder nor the names of its contributors may
 * be used to endorse or promote products."""
MIT = """# Permission is hereby granted, free of charge, to any person obtaining
# a copy of this software, to deal in it without restriction:
#
# The above copyright notice and this permission notice shall be
# included in all copies or substantial portions of the Software.
"""
GNU = """you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by
the Free Software Foundation; either version {} of the License, or (at your option) any later version."""

CASES = {
    BSD: (["BSD-2-Clause"], "permissive"),
    BSD + ENDORSEMENT: (["BSD-3-Clause"], "permissive"),
    MIT: (["MIT"], "permissive"),
    GNU.format("General", "2"): (["GPL-2.0-or-later"], "copyleft"),
    GNU.format("Lesser General", "2.1"): (["LGPL-2.1-or-later"], "copyleft"),
    GNU.format("Affero General", "3"): (["AGPL-3.0-or-later"], "copyleft"),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "Distributed under the GPLv2+.": (["GPL-2.0-or-later"], "copyleft"),
    "// SPDX-License-Identifier: Apache-2.0": (["Apache-2.0"], "permissive"),
    "LICENCED UNDER THE APACHE LICENCE, VERSION 2.0": (["Apache-2.0"], "permissive"),
    "This file is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Available under Creative Commons Attribution-ShareAlike 3.0.": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "Released under the MIT License.\nLicensed under CC BY-NC 4.0.": (
        ["MIT", "CC-BY-NC-4.0"],
        "non_commercial",
    ),
    "Released under the MIT License.\nReleased under the MIT License.": (
        ["MIT"],
        "permissive",
    ),
    "Licensed under MIT or Apache-2.0.": (["MIT", "Apache-2.0"], "permissive"),
    "This is free and unencumbered software released into the public domain.": (
        ["Unlicense"],
        "public_domain",
    ),
    "© 2020 Example Works. All rights reserved.": (
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    prose(1, 30_000) + "\nLicensed under CC BY 4.0.": (["CC-BY-4.0"], "permissive"),
    "This file is subject to the terms of the MPL 2.0": (["MPL-2.0"], "copyleft"),
    "This code is covered by the GPLv3": (["GPL-3.0-only"], "copyleft"),
    "Provided under GPLv2": (["GPL-2.0-only"], "copyleft"),
    "# Released\n# under MIT.": (["MIT"], "permissive"),
    "This text is in the public\r\n  domain.": (["Public-Domain"], "public_domain"),
    "Licensed under GPLv2. Needs Python 3 or later.": (["GPL-2.0-only"], "copyleft"),
    "Released\nunder terms of our own.": ([], "unknown"),
    "The path under the trees was covered by snow for 5+ days.": ([], "none"),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "They studied at MIT and got a driving licence.": ([], "unknown"),
    prose(2): ([], "none"),
    **dict.fromkeys(EDGE_CASE_TEXTS, ([], "none")),
}


def test_detects_expected_licences(spark):
    rows = collect_by_id(scan_licences(corpus(spark, CASES)))
    assert [
        (rows[doc_id].licences, rows[doc_id].licence_category)
        for doc_id in range(len(CASES))
    ] == list(CASES.values())
    assert rows[0].sentence_ids == [
        "copyright",
        "rights_reserved",
        "bsd_permission",
        "bsd_source",
        "bsd_binary",
    ]


def test_keyword_prefilter_does_not_change_results(spark, monkeypatch):
    grants = [
        "Provided under",
        "Modify it under",
        "Governed by",
        "Covered by",
        "Subject to the terms of",
    ]
    names = [
        "MIT",
        "ISC",
        "BSD-2-Clause",
        "new BSD",
        "Apache 2",
        "MPL 2",
        "CC0",
        "CC BY-ND 3.0",
        "AGPLv3",
        "LGPLv3+",
    ]
    clauses = [
        "You may obtain a copy of the terms",
        "It is provided as is",
        "On an as is basis",
        "Without any warranty",
        "In no event shall we be liable",
        "You may not use this file except in compliance with the License",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee",
        "GPLv2+",
        "CC BY-SA",
        "© 2020",
        *LEGAL_WORDS,
        *(f"{grant} {name}" for grant in grants for name in names),
    ]
    docs = corpus(
        spark,
        [
            *CASES,
            *(
                text.replace(" ", sep)
                for text in clauses
                for sep in (" ", "\n * ", "\u00a0")
            ),
        ],
    )
    with_prefilter = collect_by_id(scan_licences(docs))
    monkeypatch.setattr("shelfrank.llm.licence_scan.CUES", ("",))
    assert with_prefilter == collect_by_id(scan_licences(docs))
    assert {name for row in with_prefilter.values() for name in row.sentence_ids} == {
        *KNOWN_SENTENCES,
        "unknown",
    }


def test_custom_sentences_bypass_keyword_prefilter(spark):
    (row,) = scan_licences(
        corpus(spark, ["Hello. Do as you like."]), {"mit_grant": "do as you like"}
    ).collect()
    assert (row.sentence_ids, row.licences) == (["mit_grant"], ["MIT"])


def test_out_of_order_sentences_match_no_licence(spark):
    permission, notice = MIT.split("#\n")
    (row,) = scan_licences(corpus(spark, [notice + permission])).collect()
    assert (row.sentence_ids, row.licences) == (["mit_notice", "mit_permission"], [])


def test_rules_reference_only_known_sentences_and_categories():
    for rule in LICENCE_RULES:
        assert rule.category in CATEGORIES
        assert set(rule.sentences.replace("?", "").split()) <= set(KNOWN_SENTENCES)
