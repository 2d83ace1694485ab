"""Tests for license detection, using synthetic notices based on the original license texts."""

import pytest

from sirenlake.llm.license_rules import SENTENCE_PATTERNS, LicenseRule
from sirenlake.llm.licenses import scan_licenses
from sirenlake.llm.queries import document_licenses
from tests.comparison import assert_same_rows, rows, run_sql

BSD = """\
 * Copyright (c) 2020 Nobody Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions.
 * 2. Redistributions in binary form must reproduce the above
 *    copyright notice in the documentation.
 {}
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.
 * IN NO EVENT SHALL THE COPYRIGHT HOLDER BE LIABLE FOR ANY DAMAGES.
"""
ENDORSEMENT_CLAUSE = """* 3. Neither the name of the holder nor the names of its contributors may be used to endorse or
 * promote products derived from this software without specific prior written permission."""
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in it.",
    "The above copyright notice and this permission notice shall be included in all copies.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
]
GPL = """# This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
# General Public Licence as published by the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

CASES = {
    "three clauses": (
        BSD.format(ENDORSEMENT_CLAUSE),
        ["BSD-3-Clause", ALL_RIGHTS_RESERVED],
        "permissive",
    ),
    "two clauses": (
        BSD.format(""),
        ["BSD-2-Clause", ALL_RIGHTS_RESERVED],
        "permissive",
    ),
    "an added clause": (
        BSD.format("* 3. Redistribution for money is forbidden."),
        [ALL_RIGHTS_RESERVED],
        "reserved",
    ),
    "in order": (" ".join(MIT), ["MIT"], "permissive"),
    "out of order": (" ".join(reversed(MIT)), [], "unknown"),
    "or later": (GPL.format(""), ["GPL-3.0-or-later"], "copyleft"),
    "lesser": (GPL.format("Lesser"), ["LGPL-3.0-or-later"], "copyleft"),
    "tag": (
        "// SPDX-License-Identifier: GPL-2.0-only\nint main;",
        ["GPL-2.0-only"],
        "copyleft",
    ),
    "no version": ("It is licensed under the GPL.", ["GPL-1.0-or-later"], "copyleft"),
    "two notices": (
        "License: MIT\nText available under CC BY-NC-SA 4.0",
        ["MIT", "CC-BY-NC-SA-4.0"],
        "restricted",
    ),
    "bare restricted": ("Released under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    "bare long name": (
        "Available under Creative Commons Attribution-ShareAlike 4.0.",
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    "bare copyleft": (
        "Distributed under the GNU GPL v3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "bare permissive": ("Released under MIT.", ["MIT"], "permissive"),
    "bare or later": (
        "Published\n# under GPLv2 or later.",
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    "something else later": (
        "Released under GPLv2. Needs Python 3 or later.",
        ["GPL-2.0-only"],
        "copyleft",
    ),
    "everyday words": (
        "Tickets are available under the bridge from May 3 or later.",
        [],
        "none",
    ),
    "denied": ("This is not licensed under the MIT License.", [], "unknown"),
    "at the end": (
        "word. " * 200_000 + "Licensed under the Apache License, Version 2.0",
        ["Apache-2.0"],
        "permissive",
    ),
    "prose": ("She studied at MIT. Mit Apache 2.", [], "none"),
    "empty": ("", [], "none"),
    "null": (None, [], "none"),
}

LICENSE_NAMES = {
    "mit": "MIT",
    "bsd_2": "BSD 2-Clause",
    "bsd_3": "the new BSD",
    "apache_2": "Apache 2.0",
    "mpl_2": "MPL 2.0",
    "epl_2": "EPL-2.0",
    "gpl": "the GPL",
    "gpl_2": "GPLv2",
    "gpl_3": "the GNU GPL v3",
    "lgpl_2_1": "LGPL 2.1",
    "lgpl_3": "LGPLv3",
    "agpl_3": "AGPL-3.0",
    "cc0": "CC0",
    "cc_by_3": "CC BY 3.0",
    "cc_by_4": "CC BY 4.0",
    "cc_by_sa_3": "CC BY-SA 3.0",
    "cc_by_sa_4": "CC BY-SA 4.0",
    "cc_by_nd_4": "CC BY-ND 4.0",
    "cc_by_nc_3": "CC BY-NC 3.0",
    "cc_by_nc_4": "CC BY-NC 4.0",
    "cc_by_nc_sa_4": "CC BY-NC-SA 4.0",
    "cc_by_nc_nd_4": "CC BY-NC-ND 4.0",
}
EXAMPLES = {
    f"{key}_named": f"Released under {name}." for key, name in LICENSE_NAMES.items()
} | {
    "copyright": "Copyright (c) 2020 Nobody.",
    "public_domain": "Dedicated to the public domain.",
    "isc_grant": "Permission to use, copy, modify, and/or distribute this software for any purpose is granted.",
    "isc_as_is": 'The software is provided "as is" and the author disclaims all warranties.',
    "bsd_as_is": 'This software is provided by Nobody "as is" and any express or implied warranties are disclaimed.',
    "no_liability": "In no event shall Nobody be liable.",
    "or_later": "Or (at your option) any later version.",
    "gnu_see": "See the GNU General Public License for more details.",
}


@pytest.fixture(scope="module")
def scanned(spark):
    docs = [(name, text, 1) for name, (text, _, _) in CASES.items()] * 2
    return rows(
        scan_licenses(
            spark.createDataFrame(docs, "matched string, text string, licenses int")
        ).drop("text")
    )


@pytest.mark.parametrize("name", CASES)
def test_detects_licenses_and_category(scanned, name):
    assert [
        (licenses, category) for case, licenses, _, category in scanned if case == name
    ] == [CASES[name][1:]] * 2


def test_each_sentence_pattern_matches_in_isolation(spark):
    """Literal patterns need no entry in ``EXAMPLES``, since the pattern itself serves as the input text."""
    docs_df = spark.createDataFrame(
        list((SENTENCE_PATTERNS | EXAMPLES).items()), "name string, text string"
    )
    assert dict(scan_licenses(docs_df).select("name", "sentence_ids").collect()) == {
        name: [name] for name in SENTENCE_PATTERNS
    }


def test_custom_pattern_matches_without_license_keywords(spark):
    docs_df = spark.createDataFrame([("Do as you please!",)], "text string")
    scanned_df = scan_licenses(
        docs_df,
        {"free": "do as you please"},
        [LicenseRule("LicenseRef-Free", "permissive", "free")],
    )
    assert scanned_df.first().licenses == ["LicenseRef-Free"]


def test_detects_license_in_exactly_the_sample_documents_with_notices(
    spark, sample_tables
):
    has_notice = "regexp_matches(text, '(?i)license|rights reserved')"
    expected = run_sql(
        sample_tables, f"SELECT doc_id FROM documents WHERE {has_notice}"
    )
    assert_same_rows(
        document_licenses(spark, sample_tables)
        .where("licenses <> ''")
        .select("doc_id"),
        expected,
    )
