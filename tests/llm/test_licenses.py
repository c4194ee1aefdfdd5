"""Tests for license detection. Notices quote public license texts with fictional copyright holders."""

from pyspark.sql.functions import lit, struct

from namesieve.llm.license_rules import RULES, SENTENCE_PATTERNS
from namesieve.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered,
    make_docs_df,
    generate_prose,
    table,
)
from tests.support import get_physical_plan, collect_rows

BSD_2 = """/*
 * Copyright (c) 2011 Vorl Tools Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice, this list of conditions and the following disclaimer.
"""
ENDORSEMENT = """ * 3. Neither the name of Vorl nor the names of its contributors may be used to
 *    endorse or promote products derived from this software without
 *    specific prior written permission.
"""
MIT_GRANT = """# Permission is hereby granted, free of charge, to any person
# obtaining a copy of this software, to deal in it without restriction.
#
"""
MIT_NOTICE = "# The above copyright notice and this permission notice\n# shall be included in it.\n"
NO_WARRANTY = '# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GPL = """This program is free software; you can redistribute it and/or modify it under the terms of
the GNU {}General Public License as published by the Free Software Foundation; either version {}."""

CASES = [
    (BSD_2, ["BSD-2-Clause"], "permissive"),
    (BSD_2 + ENDORSEMENT, ["BSD-3-Clause"], "permissive"),
    (MIT_GRANT + MIT_NOTICE + NO_WARRANTY, ["MIT"], "permissive"),
    (MIT_GRANT + NO_WARRANTY, ["MIT-0"], "permissive"),
    (MIT_NOTICE + MIT_GRANT, [], None),
    (
        GPL.format("", "2 of the License, or any later version"),
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    (GPL.format("", "3"), ["GPL-3.0"], "copyleft"),
    (GPL.format("Lesser ", "2.1"), ["LGPL-2.1"], "copyleft"),
    (
        "no full stop\nLicensed under the Apache Licence, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: MIT OR Apache-2.0",
        ["MIT OR Apache-2.0"],
        "permissive",
    ),
    ("RELEASED UNDER GPLv3", ["GPL-3.0"], "copyleft"),
    (
        "Available under a Creative Commons Attribution-ShareAlike",
        ["CC-BY-SA"],
        "share-alike",
    ),
    (
        "Licensed under CC BY-NC 4.0.\nReleased under MIT.",
        ["MIT", "CC-BY-NC"],
        "non-commercial",
    ),
    ("© 2020 Vorl. All rights reserved.", ["All-Rights-Reserved"], "proprietary"),
    ("This is not licensed under the MIT License.", [], None),
    ("Sie kam mit der Lizenz. He studied at MIT under a tutor.", [], None),
    (
        generate_prose(60_000, 1) + "\nReleased under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    *((text, [], None) for text in EDGE_CASE_TEXTS),
]


def test_detects_licenses_by_sentence_sequence(spark):
    scanned = scan_licenses(make_docs_df(spark, [text for text, _, _ in CASES]))
    actual = collect_ordered(
        scanned.withColumn("both", struct("licenses", "terms")), "both"
    )
    assert [tuple(row.values()) for row in actual] == [case[1:] for case in CASES]


def test_labels_unmatched_legal_sentences_as_unknown(spark):
    text = "Copyright 2020 Vorl. Ask us for a license. Nice day. All rights reserved."
    actual = collect_ordered(
        scan_licenses(make_docs_df(spark, [text, None])), "sentence_ids"
    )
    assert actual == [["copyright", "unknown", "rights_reserved"], []]


def test_rules_reference_only_defined_sentence_patterns():
    sentence_ids = {
        name
        for r in RULES
        for name in r.sentences.replace("?", "").replace("|", " ").split()
    }
    assert sentence_ids <= SENTENCE_PATTERNS.keys()


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    docs = table(spark, [(None, "Released under MIT.")] * 2)
    docs_with_collisions = docs.withColumns(
        {name: lit(1) for name in ("licenses", "ids", "rules")}
    )
    assert (
        collect_rows(scan_licenses(docs_with_collisions))
        == [(None, ["MIT"], "permissive", ["mit_named"])] * 2
    )
    assert scan_licenses(table(spark, [])).count() == 0


def test_scan_plan_has_no_python_udfs_or_shuffles(spark, small_dir):
    plan = get_physical_plan(
        scan_licenses(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))
