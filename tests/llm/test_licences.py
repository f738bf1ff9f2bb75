from pyspark.sql.functions import lit

from starsift.llm.licences import scan_licences
from starsift.llm.queries import document_licences
from starsift.llm.tables import read_corpus_table
from tests.llm.support import make_documents, random_text
from tests.support import assert_rows_equal, get_executed_plan

# Excerpts from public licences, with fictitious copyright lines.
MIT_GRANT = """# Copyright (c) 2020 Example Ltd.
#
# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files (the "Software"), to deal
# in the Software without restriction, subject to the following conditions:
#
"""
MIT_NOTICE = """# The above copyright notice and this permission notice shall be included in
# all copies or substantial portions of the Software.
"""
BSD_GRANT = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = (
    "1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY = (
    "2. Redistributions in binary form must reproduce the above\r\n copyright notice.\n"
)
BSD_NAME = "3. No name may be used to endorse or promote products derived from this software.\n"
AS_IS = '\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS".'
GNU_NOTICE = """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU {}General Public License as published by
 * the Free Software Foundation; either version {} of the License, or
 * (at your option) any later version."""

CASES = [
    (MIT_GRANT + MIT_NOTICE + AS_IS, ["MIT"], "permissive"),
    (MIT_GRANT + AS_IS, ["MIT-0"], "permissive"),
    (BSD_GRANT + BSD_SOURCE + BSD_BINARY + AS_IS, ["BSD-2-Clause"], "permissive"),
    (
        BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_NAME + AS_IS,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (BSD_GRANT + BSD_BINARY + BSD_SOURCE + AS_IS, ["LicenseRef-Unknown"], "unknown"),
    (
        f"{BSD_GRANT}{BSD_SOURCE}{BSD_BINARY}3. Pay us.{AS_IS}",
        ["LicenseRef-Unknown"],
        "unknown",
    ),
    (GNU_NOTICE.format("", 2), ["GPL-2.0-or-later"], "copyleft"),
    (GNU_NOTICE.format("Lesser ", 2.1), ["LGPL-2.1-or-later"], "copyleft"),
    ("// SPDX-License-Identifier: AGPL-3.0-only", ["AGPL-3.0-only"], "copyleft"),
    ("// SPDX-License-Identifier: GPL-2.0+", ["GPL-2.0-or-later"], "copyleft"),
    ("// SPDX-License-Identifier: MIT\nint main() {}", ["MIT"], "permissive"),
    ("Licensed under MIT or Apache-2.0.", ["MIT", "Apache-2.0"], "permissive"),
    (
        "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("All rights reserved. Released under the MIT Licence.", ["MIT"], "permissive"),
    (
        "Text available under Creative Commons Attribution-NonCommercial-ShareAlike 4.0."
        " Code released under the ISC License.",
        ["CC-BY-NC-SA-4.0", "ISC"],
        "non-commercial",
    ),
    (
        "Copyright 2021 Example Ltd. All rights reserved.",
        ["LicenseRef-Proprietary"],
        "proprietary",
    ),
    ("Licensed under the Example Community Terms.", ["LicenseRef-Unknown"], "unknown"),
    (
        f"{random_text(200_000, 1)}\nLicensed under CC BY 4.0",
        ["CC-BY-4.0"],
        "permissive",
    ),
    ("This file is not licensed under the MIT License.", [], None),
    ("Some prefer the Apache License, Version 2.0. Sie ging mit.", [], None),
    ("", [], None),
    (None, [], None),
]


def test_identifies_licences_by_their_clauses(spark):
    result_df = scan_licences(
        make_documents(spark, [(n, case[0]) for n, case in enumerate(CASES)])
    )
    actual = result_df.sort("doc_id").select("licences", "licence_category").collect()
    assert list(map(tuple, actual)) == [case[1:] for case in CASES]


def test_query_detects_licences_without_python_udfs_or_shuffle(spark, sample_tables):
    licence_by_phrase = {
        "MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
        "General Public License, version 3": "GPL-3.0-only",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-Proprietary",
    }
    expected = [
        (
            row.doc_id,
            [
                licence
                for phrase, licence in licence_by_phrase.items()
                if phrase in row.text
            ],
        )
        for row in read_corpus_table(spark, sample_tables, "documents").collect()
    ]
    result_df = document_licences(spark, sample_tables)
    assert_rows_equal(result_df.select("doc_id", "licences"), expected)
    assert (
        "Exchange" not in (plan := get_executed_plan(result_df))
        and "Python" not in plan
    )


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark):
    extra_cols = {name: lit("own") for name in ("sequence", "found", "licences")}
    docs_df = make_documents(spark, [(None, MIT_GRANT + MIT_NOTICE)] * 2).withColumns(
        extra_cols
    )
    expected = (
        None,
        "own",
        "own",
        ["MIT"],
        "permissive",
        ["Copyright", "MitGrant", "MitNotice"],
    )
    assert_rows_equal(scan_licences(docs_df).drop("text"), [expected] * 2)
    assert scan_licences(make_documents(spark, [])).isEmpty()
