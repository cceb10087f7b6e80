"""Test license detection. The copyright holders are fictional."""

import random
from itertools import takewhile

from revpulse.llm import queries
from revpulse.llm.license_rules import RULES, SENTENCE_PATTERNS
from revpulse.llm.license_scan import scan_licenses
from tests.llm.corpus import column, documents, prose, read_rows

BSD = """/* Copyright (c) 2019, Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example Inc. nor the names of its contributors may be used to
 *    endorse or promote products derived from this software without specific prior written permission.
"""
MIT = """# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software, to deal in it without restriction, subject to these conditions:
#
# The above copyright notice and this permission notice shall be included in all copies."""
GNU = """// This program is free software: you can redistribute it and/or modify it under the terms of the GNU
// {}General Public License as published by the Free Software Foundation, either version {} of the
// License, or (at your option) any later version."""
RIGHTS_RESERVED_NOTICE = "Copyright 2020 Foo. All rights reserved."
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License."""

STATEMENTS = {
    BSD
    + SOURCE_CLAUSE
    + BINARY_CLAUSE
    + ENDORSEMENT_CLAUSE: ("BSD-3-Clause", "permissive"),
    BSD + SOURCE_CLAUSE + BINARY_CLAUSE: ("BSD-2-Clause", "permissive"),
    BSD + BINARY_CLAUSE + SOURCE_CLAUSE: ("All-Rights-Reserved", "proprietary"),
    MIT: ("MIT", "permissive"),
    GNU.format("", 3): ("GPL-3.0-or-later", "copyleft"),
    GNU.format("Lesser ", 2.1): ("LGPL-2.1-or-later", "weak_copyleft"),
    GNU.format("Affero ", 3): ("AGPL-3.0-or-later", "copyleft"),
    "Distributed under the GPLv2.": ("GPL-2.0-only", "copyleft"),
    "SPDX-License-Identifier: Apache-2.0 OR MIT": ("Apache-2.0,MIT", "permissive"),
    "This file is subject to the terms of the Mozilla Public License, v. 2.0.": (
        "MPL-2.0",
        "weak_copyleft",
    ),
    "RELEASED UNDER THE MIT LICENCE. Released under the MIT License.": (
        "MIT",
        "permissive",
    ),
    "Under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 licence": (
        "CC-BY-NC-SA-3.0",
        "restricted",
    ),
    "Text: CC BY-SA 4.0. Code is released under the MIT License.": (
        "CC-BY-SA-4.0,MIT",
        "copyleft",
    ),
    "This is free and unencumbered software released into the public domain.": (
        "Unlicense",
        "public_domain",
    ),
    "This file is not licensed under the MIT License.": ("", "unknown"),
    "This file isn't licensed under the MIT License.": ("", "unknown"),
    "It is no longer distributed under the terms of the MIT License.": ("", "unknown"),
    "Copyright 2019, published by MIT Press.": ("", "none"),
    "Research was conducted subject to approval by MIT.": ("", "none"),
    "Published under the auspices of MIT.": ("", "none"),
    "Its use is governed by a BSD-style license.": ("BSD", "permissive"),
    f"{RIGHTS_RESERVED_NOTICE} It bundles a parser released under the MIT License.": (
        "All-Rights-Reserved,MIT",
        "proprietary",
    ),
    f"{RIGHTS_RESERVED_NOTICE} {APACHE_HEADER}": ("Apache-2.0", "permissive"),
    "Text is CC BY-NC 4.0 and images are CC BY-SA 3.0.": (
        "CC-BY-NC-4.0,CC-BY-SA-3.0",
        "restricted",
    ),
    "Licensed under the GNU GPL version 2 or version 3.": (
        "GPL-2.0-only,GPL-3.0-only",
        "copyleft",
    ),
    "Licensed under the Example Corp. Source Licence.": ("", "unknown"),
    "They studied human rights at MIT and flew an Apache 2 times.": ("", "none"),
    prose(0, 100_000) + " Released under the MIT License.": ("MIT", "permissive"),
    "": ("", "none"),
    None: ("", "none"),
}

BARE_STATEMENTS = {
    "Released under MIT.": "MIT",
    "Distributed under the terms of Apache 2.0.": "Apache-2.0",
    "Available under BSD-3-Clause.": "BSD-3-Clause",
    "Published under MPL 2.0.": "MPL-2.0",
    "Use it under ISC": "ISC",
    "# Available under\n# the simplified BSD terms.": "BSD-2-Clause",
    "Released under, as of version 1.2.3, _BSD_.": "BSD",
    "Subject to MPLv1.1.": "MPL-1.1",
    "Governed by EPL-2.0.": "EPL-2.0",
    "Covered in full by Eclipse Public 1.0.": "EPL-1.0",
    "See the terms of BSL-1.0.": "BSL-1.0",
    "Available under the GFDL.": "GFDL",
    " * This is in the public\n * domain.": "Public-Domain",
    "Creative-Commons Attribution 4.0": "CC-BY-4.0",
    "CC - BY - SA 3.0": "CC-BY-SA-3.0",
    "It is provided as is.": "",
}


def test_rules_reference_only_known_sentence_patterns():
    assert {
        step.rstrip("?") for rule in RULES for step in rule.sequence.split()
    } <= set(SENTENCE_PATTERNS)


def test_detects_licenses_and_categories(spark):
    rows = (
        scan_licenses(documents(spark, list(STATEMENTS)))
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )
    assert [(",".join(row["licenses"]), row["category"]) for row in rows] == list(
        STATEMENTS.values()
    )
    assert (
        rows[0]["sentence_ids"]
        == "COPYRIGHT ALL_RIGHTS BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSEMENT".split()
    )


def apply_rules_one_by_one(sentence_ids: list[str]) -> list[str]:
    remaining, licenses = list(sentence_ids), set()
    for rule in RULES:
        for start in range(len(remaining)):
            pos = start
            if rule.spells_out_a_grant and remaining[pos : pos + 2] == [
                "COPYRIGHT",
                "ALL_RIGHTS",
            ]:
                pos += len(
                    list(
                        takewhile(
                            {"COPYRIGHT", "ALL_RIGHTS"}.__contains__, remaining[pos:]
                        )
                    )
                )
            for step in rule.sequence.split():
                if remaining[pos : pos + 1] == [step.rstrip("?")]:
                    pos += 1
                elif not step.endswith("?"):
                    break
            else:
                remaining[start:pos] = ["used"] * (pos - start)
                licenses.update(rule.license.split(" OR "))
    return sorted(licenses)


def test_scan_matches_reference_matcher_on_random_sequences(spark):
    rng = random.Random(0)
    words = {sentence_id: f"word{i}" for i, sentence_id in enumerate(SENTENCE_PATTERNS)}
    phrases = [rule.sequence.replace("?", "") for rule in RULES] + [
        "COPYRIGHT ALL_RIGHTS"
    ] * 20
    samples = (" ".join(rng.choices(phrases, k=4)).split() for _ in range(300))
    sequences = [
        [sentence_id for sentence_id in sample if rng.random() < 0.9]
        for sample in samples
    ]
    docs = documents(
        spark,
        [
            "".join(words[s] + rng.choice([" ", ". "]) for s in sequence)
            for sequence in sequences
        ],
    )
    result_df = scan_licenses(
        docs,
        sentences={name: rf"\b{word}\b" for name, word in words.items()},
        legal_words="",
    )
    actual = [
        (row["sentence_ids"], row["licenses"])
        for row in result_df.toArrow().sort_by("doc_id").to_pylist()
    ]
    assert actual == [
        (sequence, apply_rules_one_by_one(sequence)) for sequence in sequences
    ]


def test_legal_keyword_prefilter_keeps_bare_statements(spark):
    docs = documents(spark, list(BARE_STATEMENTS))
    rows = scan_licenses(docs).toArrow().sort_by("doc_id").to_pylist()
    assert [",".join(row["licenses"]) for row in rows] == list(BARE_STATEMENTS.values())
    assert (
        rows
        == scan_licenses(docs, legal_words="").toArrow().sort_by("doc_id").to_pylist()
    )


def test_unrelated_text_does_not_match_license_or_later_version_clause(spark):
    texts = [
        "Published by MIT Press.",
        "Distributed under the GPLv2. Sooner or later it will be done.",
    ]
    assert column(scan_licenses(documents(spark, texts)), "licenses") == [
        [],
        ["GPL-2.0-only"],
    ]


def test_document_licenses_matches_corpus_notices(spark, medium):
    license_by_notice = {
        "All rights reserved.": "All-Rights-Reserved",
        "Apache License, Version 2.0": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "GNU General Public License, version 3": "GPL-3.0-only",
        "MIT License": "MIT",
    }
    texts = [document["text"] for document in read_rows(medium, "documents")]
    expected = [
        ",".join(name for notice, name in license_by_notice.items() if notice in text)
        for text in texts
    ]
    assert column(queries.document_licenses(spark, medium), "licenses") == expected
